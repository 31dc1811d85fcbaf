"""Change-log merge and versioning against brute-force Python on small made-up logs."""

import datetime as dt
import random
from decimal import Decimal as D

from pyspark.sql import functions as F

from pipecast.operators.changes import opportunity_stage_history, upsert_changes
from pipecast.sources.schemas import CHANGES, OPPORTUNITIES

HISTORY = [
    (1, "A", "emea", D("10"), "open", dt.date(2024, 1, 1), 5),
    (1, "A", "emea", D("10"), "open", dt.date(2024, 1, 1), 5),  # exported twice
    (2, "B", "apac", None, "closed-won", dt.date(2024, 1, 2), 6),
    (3, "C", "us-east", D("30"), "discovery", dt.date(2024, 1, 3), 7),
    (None, "D", "emea", D("40"), "open", dt.date(2024, 1, 4), 8),
    (4, "E", None, D("50"), "closed-lost", None, None),
]


def _change(cid, id_, op, stage, day, hour=0):
    image = (None,) * 6 if op == "delete" else ("X", "emea", D(str(cid)), stage, dt.date(2024, 6, 1), cid)
    at = dt.datetime(2025, 1, day, hour)
    return (cid, id_, op, *image, at, at)


def _random_log(seed, n=300, ids=12):
    rnd = random.Random(seed)
    rows = []
    for cid in range(1, n + 1):
        op = rnd.choice(["insert", "update", "update", "delete"])
        id_ = rnd.choice([None, *range(1, ids + 1)])
        rows.append(_change(cid, id_, op, rnd.choice(["open", "closed-won", None]), rnd.randint(1, 20), rnd.randint(0, 2)))
    rows += rnd.sample(rows, 20)  # redelivered copies
    rnd.shuffle(rows)
    return rows


def _brute_upsert(history, log):
    latest = {}
    for r in log:
        if r[1] is None:
            continue
        if r[1] not in latest or (r[9], r[0]) > (latest[r[1]][9], latest[r[1]][0]):
            latest[r[1]] = r
    out = [(*h, None) for h in history if h[0] is None or h[0] not in latest]
    out += [(c[1], *c[3:9], c[0]) for c in latest.values() if c[2] != "delete"]
    return sorted(out, key=repr)


def test_upsert_matches_brute_force(spark):
    for seed in range(3):
        log = _random_log(seed)
        got = upsert_changes(spark.createDataFrame(HISTORY, OPPORTUNITIES), spark.createDataFrame(log, CHANGES))
        assert sorted((tuple(r) for r in got.collect()), key=repr) == _brute_upsert(HISTORY, log)


def test_upsert_reads_the_history_once(spark, tmp_path):
    spark.createDataFrame(HISTORY + HISTORY[-2:-1], OPPORTUNITIES).write.parquet(f"{tmp_path}/history")
    log = _random_log(4)
    merged = upsert_changes(spark.read.parquet(f"{tmp_path}/history"), spark.createDataFrame(log, CHANGES))
    assert merged._jdf.queryExecution().executedPlan().toString().count("FileScan parquet") == 1
    assert sorted((tuple(r) for r in merged.collect()), key=repr) == _brute_upsert(HISTORY + HISTORY[-2:-1], log)


def test_upsert_is_idempotent(spark):
    log = spark.createDataFrame(_random_log(7), CHANGES)
    once = upsert_changes(spark.createDataFrame(HISTORY, OPPORTUNITIES), log)
    twice = upsert_changes(once, log)
    assert sorted(once.collect(), key=repr) == sorted(twice.collect(), key=repr)


def _brute_history(log):
    seen = {}
    for r in log:
        if r[1] is not None:
            seen[r[0]] = r
    by_id = {}
    for r in seen.values():
        by_id.setdefault(r[1], []).append(r)
    out = []
    for versions in by_id.values():
        versions.sort(key=lambda r: (r[9], r[0]))
        for i, r in enumerate(versions):
            nxt = versions[i + 1][9] if i + 1 < len(versions) else None
            out.append((r[0], r[1], r[2], r[6], r[5], r[9], nxt, i + 1 == len(versions)))
    return sorted(out, key=repr)


def test_stage_history_matches_brute_force(spark):
    for seed in range(3):
        log = _random_log(seed)
        got = opportunity_stage_history(spark.createDataFrame(log, CHANGES))
        assert sorted((tuple(r) for r in got.collect()), key=repr) == _brute_history(log)


def test_stage_history_of_a_heavily_changed_id(spark):
    # One id takes most of the log, spread over many days, with equal-time changes.
    rows = [_change(cid, 1, "update", "open", 1 + cid % 25, cid % 3) for cid in range(1, 400)]
    rows += [_change(1000 + i, 2, "update", "open", 3, 0) for i in range(3)]
    got = opportunity_stage_history(spark.createDataFrame(rows, CHANGES))
    assert sorted((tuple(r) for r in got.collect()), key=repr) == _brute_history(rows)


def test_stage_history_of_a_busy_hour(spark):
    # Thousands of changes of one id within an hour, many of them in the same second.
    rows = []
    for cid in range(1, 3000):
        at = dt.datetime(2025, 1, 3, 9) + dt.timedelta(milliseconds=250 * (cid * 7919 % 3000))
        rows.append((*_change(cid, 1, "update", "open", 3)[:-2], at, at))
    rows.append(_change(5000, 1, "delete", None, 4))
    got = opportunity_stage_history(spark.createDataFrame(rows, CHANGES))
    assert sorted((tuple(r) for r in got.collect()), key=repr) == _brute_history(rows)


def test_stage_history_merges_later_log_slices(spark, tmp_path):
    from pipecast.plans.build import update_stage_history
    from pipecast.sources.tables import TableStore

    log = _random_log(11)
    first, second = log[: len(log) // 2], log[len(log) // 3:]  # overlapping slices, with copies
    store = TableStore(spark, str(tmp_path / "versions"))
    update_stage_history(store, spark.createDataFrame(first, CHANGES))
    merged = update_stage_history(store, spark.createDataFrame(second, CHANGES))
    assert sorted((tuple(r) for r in merged.collect()), key=repr) == _brute_history(log)


def test_cluster_conf_scales_partitions():
    from pipecast.session import cluster_conf

    small = cluster_conf(10 * 1024**2)
    mid = cluster_conf(1024**4)
    big = cluster_conf(100 * 1024**4)
    assert small["spark.sql.shuffle.partitions"] == "200"
    assert int(mid["spark.sql.shuffle.partitions"]) == 1024**4 // (128 * 1024**2)
    assert big["spark.sql.shuffle.partitions"] == "16384"


def test_stored_history_merge_is_idempotent(spark, tmp_path):
    from pipecast.plans.build import merge_changes_into_history
    from pipecast.sources.tables import TableStore

    store = TableStore(spark, str(tmp_path / "history"))
    history = spark.createDataFrame(HISTORY, OPPORTUNITIES)
    log = spark.createDataFrame(_random_log(5), CHANGES)
    first = sorted(merge_changes_into_history(store, history, log).collect(), key=repr)
    second = sorted(merge_changes_into_history(store, history, log).collect(), key=repr)
    assert first == second
    assert sorted((tuple(r) for r in first), key=repr) == _brute_upsert(HISTORY, _random_log(5))


def test_slices_merged_in_any_order_equal_one_merge(spark, sf_small, tmp_path):
    from pipecast.plans.build import merge_changes_into_history
    from pipecast.sources import scan
    from pipecast.sources.tables import TableStore

    history, log = scan.scan_opportunities(spark, sf_small), scan.scan_changes(spark, sf_small)
    whole = merge_changes_into_history(TableStore(spark, str(tmp_path / "whole")), history, log)
    store = TableStore(spark, str(tmp_path / "slices"))
    # The newest changes first, then all older ones, overlapping: late changes and deletes.
    for low, high in ((60, 100), (30, 70), (0, 40)):
        part = log.where(f"dayofyear(changed_at) * 100 / 181 BETWEEN {low} AND {high}")
        merged = merge_changes_into_history(store, history, part)
    assert sorted(map(str, merged.collect())) == sorted(map(str, whole.collect()))


def test_a_very_frequent_id_is_split_in_the_merge(spark, tmp_path):
    from pipecast.operators.changes import HISTORY_COLUMNS, apply_latest, latest_changes
    from pipecast.sources.schemas import CHANGES, OPPORTUNITIES

    # Made-up history in which one id has nearly all rows.
    rows = spark.range(300_000).selectExpr("if(id % 50 = 0, id, 7L) AS id", "uuid() AS company")
    kinds = {f.name: f.dataType for f in OPPORTUNITIES.fields}
    history = rows.select(*(c if c in rows.columns else F.lit(None).cast(kinds[c]).alias(c) for c in HISTORY_COLUMNS))
    path = str(tmp_path / "latest")
    latest_changes(spark.createDataFrame([], CHANGES).unionByName(spark.range(5000).select(
        *(F.col("id").alias(f.name) if f.name in ("id", "change_id") else F.lit(None).cast(f.dataType).alias(f.name) for f in CHANGES.fields)
    ))).write.parquet(path)
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k", "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "128k"}
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        merged = apply_latest(history.repartition(16), spark.read.parquet(path))
        merged.collect()
        assert "skew=true" in merged._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
