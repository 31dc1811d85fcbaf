"""Stays and moves between stages, and goals compared across stored builds."""

import datetime as dt
import random
from collections import defaultdict

import pytest

from pipecast.operators import changes as C
from pipecast.plans import build as B
from pipecast.plans import jobs
from pipecast.sources import scan
from pipecast.sources.tables import TableStore

SCHEMA = "change_id long, id long, op string, team string, stage string, changed_at timestamp"


def test_moves_of_ids_with_very_many_changes(spark):
    pick, start, log = random.Random(3), dt.datetime(2025, 1, 1), []
    for change_id in range(3000):  # one id has most changes, many of them within a second
        gap = pick.choice([0, 0, 0.2, 0.4, 30, 4000, 90000])
        start += dt.timedelta(seconds=gap)
        stage = pick.choice(["open", "open", "closed-won", "closed_won", None])
        log.append((change_id, 1 if pick.random() < 0.9 else pick.choice([2, 3, None]), "update", pick.choice(["apac", None]), stage, start))
    want, last = defaultdict(list), {}
    for change_id, key, _, team, stage, at in log:
        stage = stage and stage.replace("-", "_")
        if key is None or key in last and last[key][1] == stage:
            continue
        if key in last:
            want[last[key][0], last[key][1], stage].append((at - last[key][2]).total_seconds() / 86400)
        last[key] = (team, stage, at)
    pick.shuffle(log)
    changes = spark.createDataFrame(log + log[:500], SCHEMA).repartition(4)
    got = {tuple(r)[:3]: tuple(r)[3:] for r in C.stage_transition_times(C.stage_stays(changes)).collect()}
    assert got == {k: (len(v), pytest.approx(sum(v) / len(v))) for k, v in want.items()}
    assert C.stage_stays(changes.limit(0)).count() == 0


def test_goals_change_once_with_a_log_and_never_without(spark, sf_small, tmp_path):
    sources, log = B.Sources.read(spark, sf_small), scan.scan_changes(spark, sf_small)
    B.build_demand_goals(sources, TableStore(spark, str(tmp_path)))

    def differing(changes):
        # Each run opens the store anew, as a later application would.
        found = B.goal_changes_since_last_build(sources, changes, TableStore(spark, str(tmp_path)))
        same = " AND ".join(f"previous_{c} <=> current_{c}" for c in ("revenue_target", "won_deals_target", "opps_needed"))
        assert found.count() > 0
        return found.where(f"NOT ({same})").count()

    assert differing(log.limit(0)) == 0
    assert differing(log) > 0
    assert differing(log) == 0


def test_first_run_builds_the_goals_it_compares_with(spark, sf_small):
    found = jobs.goal_changes_since_last_build(spark, sf_small)
    assert found.where("previous_revenue_target IS NOT NULL AND current_revenue_target IS NOT NULL").count() > 0
