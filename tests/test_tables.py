"""The table store replaces tables atomically and lets a stopped build resume."""

import uuid

import pytest

from pipecast.plans import build as B
from pipecast.plans import jobs
from pipecast.sources.tables import TableStore, publish_model_view

from .example import frames


@pytest.fixture()
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path / f"store-{uuid.uuid4().hex[:8]}"))


def test_write_replaces_in_full(spark, store):
    store.write(spark.range(5), "t")
    store.write(spark.range(3), "t")
    assert sorted(r.id for r in store.read("t").collect()) == [0, 1, 2]


def test_unpublished_write_is_invisible(spark, store):
    store.write(spark.range(2), "t")
    store.write_data(spark.range(100), "t")  # written but never published: a stopped write
    assert store.read("t").count() == 2


def test_empty_table_keeps_schema(spark, store):
    df = spark.createDataFrame([], "a int, b string")
    assert store.write(df, "empty").schema == df.schema
    assert store.read("empty").count() == 0


def test_resumed_build_equals_uninterrupted(spark, store):
    sources = B.Sources(*frames(spark))
    whole = sorted(B.build_demand_goals(sources, store).collect())
    events = []

    def stop(event, name):
        events.append((event, name))
        if (event, name) == ("written", "team_historical_inputs"):
            raise B.StopBuild(name)

    build_id = B.new_build_id()
    with pytest.raises(B.StopBuild):
        B.build_demand_goals(sources, store, build_id, on_event=stop)
    assert store.completed("clean_opportunities", build_id)
    assert not store.completed("team_historical_inputs", build_id)
    resumed_events = []
    resumed = B.build_demand_goals(sources, store, build_id, on_event=lambda e, n: resumed_events.append((e, n)))
    assert sorted(resumed.collect()) == whole
    # Tables the first attempt published are kept, not rebuilt.
    assert ("written", "clean_opportunities") not in resumed_events
    assert ("written", "team_historical_inputs") in resumed_events
    for name in B.MODELS:
        assert store.completed(name, build_id)


def test_checked_build_skips_dependents_of_failed_check(spark, store):
    opps, seas, tgts = frames(spark)
    dirty = opps.unionByName(opps.limit(1))  # one id now occurs twice
    rows = {r.node: r for r in B.build_and_check_goals(B.Sources(dirty, seas, tgts), store).collect()}
    assert rows["unique_id"].status == "fail" and rows["unique_id"].failures == 1
    assert rows["demand_model_goals"].status == "skipped"
    assert not store.exists("demand_model_goals")
    clean_rows = {r.node: r for r in B.build_and_check_goals(B.Sources(opps, seas, tgts), store).collect()}
    assert all(r.status in ("success", "pass") for r in clean_rows.values())
    assert store.exists("demand_model_goals")


def test_model_view_reads_current_source(spark, tmp_path):
    path = str(tmp_path / "src")
    spark.range(3).write.parquet(path)
    assert publish_model_view(spark, "numbers_view", f"SELECT * FROM parquet.`{path}`").count() == 3
    spark.range(10, 12).write.mode("append").parquet(path)
    assert spark.newSession().table("numbers_view").count() == 5


def test_jobs_on_one_store_replace_and_merge(spark, sf_small, tmp_path):
    store = TableStore(spark, str(tmp_path / "lasting"))
    for run in range(2):
        for job in (jobs.materialize_table, jobs.upsert_opportunity_changes, jobs.opportunity_stage_history):
            again = job(spark, sf_small, store)
            assert again.count() == job(spark, sf_small).count()
    assert store.read("monthly_revenue_targets").count() == jobs.monthly_revenue_targets(spark, sf_small).count()
