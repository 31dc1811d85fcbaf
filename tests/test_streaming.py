"""Change-log streams over small made-up logs split into several files.

The logs deliver changes out of order, redeliver copies, delete and re-touch ids, and the
streams must end in the same state as a batch computation over the whole log.
"""

import datetime as dt
import uuid
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from pipecast.operators.changes import latest_changes
from pipecast.sources.schemas import CHANGES
from pipecast.sources.tables import TableStore
from pipecast.streaming import changes as S


def _t(day, hour=0):
    return dt.datetime(2025, 1, day, hour)


def _row(change_id, id_, op, stage, amount, changed, logged, team="emea"):
    if op == "delete":
        return (change_id, id_, op, None, None, None, None, None, None, changed, logged)
    return (change_id, id_, op, "Acme", team, amount, stage, dt.date(2024, 12, 1), 10, changed, logged)


# Made-up log, in three deliveries. Id 1 gets a late older update that must not win;
# id 2 is deleted, then an older update arrives; id 3 is won then lost; change 10 is
# delivered twice; id 5 is deleted then inserted again later; a NULL id is ignored.
PIECES = [
    [
        _row(1, 1, "insert", "open", D("10"), _t(1), _t(1)),
        _row(2, 1, "update", "closed-won", D("100"), _t(3), _t(3)),
        _row(3, 2, "insert", "closed-lost", D("5"), _t(1), _t(1)),
        _row(4, 3, "insert", "closed-won", D("70"), _t(2), _t(2), team="us-east"),
        _row(10, 4, "insert", "closed_won", None, _t(2), _t(2), team="apac"),
        _row(11, None, "update", "closed-won", D("1"), _t(2), _t(2)),
    ],
    [
        _row(5, 1, "update", "closed-lost", D("50"), _t(2), _t(4)),
        _row(6, 2, "delete", None, None, _t(4), _t(4)),
        _row(7, 3, "update", "closed-lost", D("70"), _t(5), _t(5), team="us-east"),
        _row(10, 4, "insert", "closed_won", None, _t(2), _t(2), team="apac"),
        _row(12, 5, "insert", "closed-won", D("20"), _t(1), _t(5)),
        _row(13, 5, "delete", None, None, _t(3), _t(5)),
    ],
    [
        _row(8, 2, "update", "closed-won", D("9"), _t(3), _t(9)),
        _row(14, 5, "insert", "closed-won", D("30"), _t(8), _t(9)),
        _row(15, 6, "update", "Closed-Won", D("3"), _t(8), _t(9)),
    ],
]


def _write_pieces(spark, folder, pieces):
    for i, rows in enumerate(pieces):
        spark.createDataFrame(rows, CHANGES).coalesce(1).write.parquet(f"{folder}/log/part-{i:03d}")


def _expected_state(spark, pieces):
    log = spark.createDataFrame([r for p in pieces for r in p], CHANGES)
    return S.current_state(latest_changes(log))


def _run(spark, folder, store, on_batch=None):
    q = S.start_opportunity_state(spark, f"{folder}/log/*/*.parquet", store, f"{folder}/checkpoint",
                                  max_files_per_trigger=1, on_batch=on_batch)
    q.awaitTermination()


@pytest.fixture()
def folder(tmp_path):
    return str(tmp_path / f"stream-{uuid.uuid4().hex[:8]}")


def test_state_matches_batch_result(spark, folder):
    _write_pieces(spark, folder, PIECES)
    store = TableStore(spark, f"{folder}/tables")
    _run(spark, folder, store)
    got = sorted(S.read_current_state(store).collect())
    assert got == sorted(_expected_state(spark, PIECES).collect())
    ids = {r.id: r for r in got}
    assert set(ids) == {1, 3, 4, 5, 6}
    assert ids[1].change_id == 2 and ids[5].change_id == 14 and ids[3].stage == "closed-lost"


def test_team_counts_retract_old_contributions(spark, folder):
    _write_pieces(spark, folder, PIECES)
    store = TableStore(spark, f"{folder}/tables")
    _run(spark, folder, store)
    streamed = sorted(S.read_team_win_metrics(store).collect())
    batch = sorted(S.team_win_metrics(S.win_contributions(_expected_state(spark, PIECES))).collect())
    assert streamed == batch
    teams = {r.team: r for r in streamed}
    # us-east's only opportunity moved from won to lost; apac's win has a NULL amount.
    assert (teams["us-east"].won, teams["us-east"].lost) == (0, 1)
    assert teams["apac"].closed_won_asp == D("0")


def _stop_at(event, batch_id):
    def hook(*at):
        if at == (event, batch_id):
            raise RuntimeError("stop")
    return hook


@pytest.mark.parametrize("event, batch_id", [("state", 0), ("state", 1), ("compacted", 1)])
def test_one_restart_after_a_stop_at_any_published_table(spark, folder, event, batch_id):
    _write_pieces(spark, folder, PIECES[:2])
    store = TableStore(spark, f"{folder}/tables")

    def run(on_batch=None):
        S.start_opportunity_state(spark, f"{folder}/log/*/*.parquet", store, f"{folder}/checkpoint", compact_every=2,
                                  max_files_per_trigger=1, on_batch=on_batch).awaitTermination()

    with pytest.raises(Exception):
        run(_stop_at(event, batch_id))
    spark.createDataFrame(PIECES[2], CHANGES).coalesce(1).write.parquet(f"{folder}/log/part-002")
    run()
    assert sorted(S.read_current_state(store).collect()) == sorted(_expected_state(spark, PIECES).collect())
    batch = S.team_win_metrics(S.win_contributions(_expected_state(spark, PIECES)))
    assert sorted(S.read_team_win_metrics(store).collect()) == sorted(batch.collect())


def test_a_new_checkpoint_on_existing_tables_loses_nothing(spark, folder):
    _write_pieces(spark, folder, PIECES[:2])
    store = TableStore(spark, f"{folder}/tables")
    for checkpoint in ("first", "second"):
        q = S.start_opportunity_state(spark, f"{folder}/log/*/*.parquet", store, f"{folder}/{checkpoint}")
        q.awaitTermination()
        q = S.start_daily_stage_changes(spark, f"{folder}/log/*/*.parquet", store, f"{folder}/days-{checkpoint}")
        q.awaitTermination()
        if checkpoint == "first":
            spark.createDataFrame(PIECES[2], CHANGES).coalesce(1).write.parquet(f"{folder}/log/part-002")
    assert sorted(S.read_current_state(store).collect()) == sorted(_expected_state(spark, PIECES).collect())
    assert (dt.date(2025, 1, 8), "closed_won", 1) in [tuple(r) for r in S.read_daily_stage_changes(store).collect()]


def test_daily_counts_restart_once_after_a_stop(spark, folder):
    _write_pieces(spark, folder, PIECES)
    whole, stopped = (TableStore(spark, f"{folder}/{name}") for name in ("whole", "stopped"))

    def run(store, on_batch=None):
        S.start_daily_stage_changes(spark, f"{folder}/log/*/*.parquet", store, f"{store.root}-checkpoint",
                                    max_files_per_trigger=1, on_batch=on_batch).awaitTermination()

    run(whole)
    with pytest.raises(Exception):
        run(stopped, _stop_at("days", 1))
    run(stopped)
    days = lambda store, **more: sorted(map(str, S.read_daily_stage_changes(store, **more).collect()))
    assert days(stopped) == days(whole)
    assert 0 < len(days(whole, ended=False)) < len(days(whole))


def test_regions_add_up_their_teams(spark, folder):
    _write_pieces(spark, folder, PIECES)
    store = TableStore(spark, f"{folder}/tables")
    _run(spark, folder, store)
    regions = {r.region: (r.won, r.lost) for r in S.read_region_win_metrics(store).collect()}
    # us-east's only opportunity is lost. Of emea, 1 and 5 are won, 2 is deleted, and the stage of 6 is no known one.
    assert regions == {"na": (0, 1), "emea": (2, 0), "apac": (1, 0)}


def test_daily_counts_are_distinct_changes(spark, folder):
    _write_pieces(spark, folder, PIECES)
    store = TableStore(spark, f"{folder}/tables")
    q = S.start_daily_stage_changes(spark, f"{folder}/log/*/*.parquet", store, f"{folder}/daily-checkpoint")
    q.awaitTermination()
    got = {(r.day, r.stage): r.n for r in S.read_daily_stage_changes(store).collect()}
    log = spark.createDataFrame([r for p in PIECES for r in p], CHANGES).dropDuplicates(["change_id"])
    upper = {(r.day, r.stage): r.n for r in log.groupBy(
        F.to_date("changed_at").alias("day"), F.replace("stage", F.lit("-"), F.lit("_")).alias("stage")
    ).count().withColumnRenamed("count", "n").collect()}
    # Every count lies between the on-time changes and all changes of that day and stage.
    for key, n in got.items():
        assert 0 < n <= upper[key]
    # Changes 4, 10 (delivered twice) and 11 (NULL id, still a change).
    assert got[(dt.date(2025, 1, 2), "closed_won")] == 3


def test_compaction_keeps_state_and_counts(spark, folder):
    _write_pieces(spark, folder, PIECES)
    store = TableStore(spark, f"{folder}/tables")
    q = S.start_opportunity_state(spark, f"{folder}/log/*/*.parquet", store, f"{folder}/checkpoint",
                                  max_files_per_trigger=1, compact_every=2)
    q.awaitTermination()
    assert store.exists(S.STATE_TABLE)  # compacted after the second batch
    assert sorted(S.read_current_state(store).collect()) == sorted(_expected_state(spark, PIECES).collect())
    batch = S.team_win_metrics(S.win_contributions(_expected_state(spark, PIECES)))
    assert sorted(S.read_team_win_metrics(store).collect()) == sorted(batch.collect())


def test_daily_counts_use_utc_days_in_any_session_zone(spark, folder):
    # Made-up changes just before and after UTC midnight.
    rows = [
        _row(1, 1, "insert", "open", D("1"), dt.datetime(2025, 1, 1, 23, 30), dt.datetime(2025, 1, 1, 23, 30)),
        _row(2, 2, "insert", "open", D("1"), dt.datetime(2025, 1, 2, 0, 30), dt.datetime(2025, 1, 2, 0, 30)),
    ]
    _write_pieces(spark, folder, [rows])
    store = TableStore(spark, f"{folder}/tables")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        q = S.start_daily_stage_changes(spark, f"{folder}/log/*/*.parquet", store, f"{folder}/daily-checkpoint")
        q.awaitTermination()
        got = sorted((r.day, r.n) for r in S.read_daily_stage_changes(store).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert got == [(dt.date(2025, 1, 1), 1), (dt.date(2025, 1, 2), 1)]


def _created(change_id, id_, team, created, op="insert"):
    return (change_id, id_, op, "Acme", team, D("1"), "open", created, 1, _t(1), _t(1))


# Made-up log. Opportunity 1 is delivered twice and inserted again under another change; 2 also
# counts for the team of its second insert; updates, deletes and missing keys count nowhere.
CREATIONS = [
    [_created(1, 1, "emea", dt.date(2025, 1, 5)), _created(2, 2, "emea", dt.date(2025, 1, 31)), _created(3, None, "emea", dt.date(2025, 1, 1)),
     _created(4, 3, None, dt.date(2025, 1, 1)), _created(5, 4, "apac", None)],
    [_created(1, 1, "emea", dt.date(2025, 1, 5)), _created(6, 1, "emea", dt.date(2025, 1, 9)), _created(7, 2, "apac", dt.date(2025, 1, 2)),
     _created(8, 9, "emea", dt.date(2025, 2, 1), "update"), _row(9, 1, "delete", None, None, _t(2), _t(2))],
    [_created(10, 5, "EMEA", dt.date(2025, 3, 3)), _created(11, 6, "latam", dt.date(2025, 3, 1))],
]
# Made-up goals: emea has two rows in January that share a goal, and February has no creations at all.
GOALS = [("emea", dt.date(2025, 1, 1), 4.0), ("emea", dt.date(2025, 1, 1), 4.0), ("emea", dt.date(2025, 2, 1), 5.0), ("emea", dt.date(2025, 3, 1), 2.0),
         ("japan", dt.date(2025, 1, 1), None), ("latam", dt.date(2025, 3, 1), 0.0), ("emea", None, 1.0)]
PROGRESS = {
    ("emea", dt.date(2025, 1, 1), 2, 4.0, 0.5), ("apac", dt.date(2025, 1, 1), 1, None, None), ("japan", dt.date(2025, 1, 1), 0, None, None),
    ("EMEA", dt.date(2025, 3, 1), 1, None, None), ("emea", dt.date(2025, 3, 1), 0, 2.0, 0.0), ("latam", dt.date(2025, 3, 1), 1, 0.0, None),
}


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 1, 0)])
def test_creation_progress_after_a_stop_and_a_replay_in_any_order(spark, folder, order):
    _write_pieces(spark, folder, [CREATIONS[i] for i in order])
    store = TableStore(spark, f"{folder}/tables")

    def run(checkpoint, on_batch=None):
        S.start_created_opportunities(spark, f"{folder}/log/*/*.parquet", store, f"{folder}/{checkpoint}", compact_every=2,
                                      max_files_per_trigger=1, on_batch=on_batch).awaitTermination()

    goals = spark.createDataFrame(GOALS, "team string, month date, opps_needed double")
    with pytest.raises(Exception):
        run("first", _stop_at("state", 1))
    run("first")
    assert sorted(map(str, map(tuple, S.read_creation_progress(store, goals).collect()))) == sorted(map(str, PROGRESS))
    run("second")  # reads the whole log again into the same tables
    assert sorted(map(str, map(tuple, S.read_creation_progress(store, goals).collect()))) == sorted(map(str, PROGRESS))


def test_no_creations_give_no_progress(spark, folder):
    goals = spark.createDataFrame(GOALS, "team string, month date, opps_needed double")
    assert S.read_creation_progress(TableStore(spark, f"{folder}/tables"), goals).count() == 0
