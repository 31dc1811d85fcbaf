"""The command line lists jobs, runs one, and builds the planning tables."""

import os

from pipecast.__main__ import main
from pipecast.sources.tables import TableStore


def test_lists_jobs(capsys):
    assert main(["jobs"]) == 0
    names = capsys.readouterr().out.split()
    assert "demand_model_goals" in names and "stream_daily_stage_changes" in names


def test_runs_one_job_to_parquet(spark, sf_small, tmp_path):
    out = str(tmp_path / "win_rate")
    assert main(["job", "win_rate", "--sources", sf_small, "--output", out]) == 0
    assert spark.read.parquet(out).count() > 0


def test_build_publishes_tables(spark, sf_small, tmp_path, capsys):
    store = str(tmp_path / "store")
    assert main(["build", "--sources", sf_small, "--store", store, "--build-id", "b1"]) == 0
    assert "opps_needed" in capsys.readouterr().out
    tables = TableStore(spark, store)
    for name in ("clean_opportunities", "monthly_revenue_targets", "team_historical_inputs",
                 "win_conversion_cohorts", "demand_model_goals"):
        assert tables.completed(name, "b1")
    assert os.path.isdir(store)
