"""Diagnostics over the hand-worked example, and approximate quantiles within their rank bound."""

import math
import os
from datetime import date
from decimal import Decimal as D

from pyspark.sql import functions as F

from pipecast.operators import diagnostics
from pipecast.operators.diagnostics import close_days_quantiles
from pipecast.operators.history import clean_opportunities
from pipecast.operators.targets import monthly_revenue_targets
from pipecast.sources.scan import scan_opportunities

from .example import TARGET_ROWS, frames


def _ranks_within(ages, value, q, tolerance):
    ages = sorted(ages)
    target = math.ceil(q * len(ages))
    first = ages.index(value) + 1
    last = len(ages) - ages[::-1].index(value)
    return first - tolerance <= target <= last + tolerance


def test_quantiles_within_rank_bound(spark, data_dir):
    clean = clean_opportunities(scan_opportunities(spark, os.path.join(data_dir, "sf0.01")))
    got = {r.team: r for r in close_days_quantiles(clean).collect()}
    wins = clean.filter((F.col("stage") == "closed_won") & F.col("age").isNotNull() & (F.col("age") >= 0))
    ages = {}
    for r in wins.select("team", "age").collect():
        ages.setdefault(r.team, []).append(r.age)
    assert set(got) == set(ages)
    for team, values in ages.items():
        row = got[team]
        assert row.wins == len(values)
        tolerance = max(1, 0.01 * len(values))
        assert _ranks_within(values, row.p50_days, 0.5, tolerance)
        assert _ranks_within(values, row.p90_days, 0.9, tolerance)


def test_goals_beside_what_was_won_and_created(spark):
    clean = clean_opportunities(frames(spark)[0])
    expected = [
        ("us-east", date(2021, 1, 1), D("100"), 2),
        ("us-east", date(2021, 2, 1), D("300"), 2),
        ("us-east", date(2021, 2, 1), D("300"), 2),  # a repeated goal stays
        ("us-west", date(2020, 12, 1), D("100"), 4),
        ("us-west", date(2021, 4, 1), D("200"), 0),
        ("emea", date(2020, 5, 1), D("500"), 0),
        ("emea", date(2021, 3, 1), D("0"), 2),  # a win without a close date counts as created only
        ("latam", date(2021, 2, 1), D("250"), 0),
        ("latam", date(2021, 3, 1), D("0"), 2),
        ("none", date(2021, 3, 1), D("0"), 0),
    ]
    goals = spark.createDataFrame(
        [(team, month, D("1"), 2.0) for team, month, *_ in expected] + [("us-east", None, D("1"), 2.0)],
        "team string, month date, revenue_target decimal(38,9), opps_needed double")
    got = [(r.team, r.month, r.won_revenue, r.opps_created) for r in diagnostics.goals_vs_actuals(clean, goals).collect()]
    assert sorted(got) == sorted(expected)


def test_teams_and_regions_that_vanish_from_the_goals(spark):
    opportunities, seasonality, targets = frames(spark, targets=[*TARGET_ROWS, (2022, "EMEA", 4)])
    teams = diagnostics.teams_with_wins(clean_opportunities(opportunities))
    got = diagnostics.dropped_teams_and_regions(teams, monthly_revenue_targets(seasonality, targets)).collect()
    assert sorted(map(tuple, got)) == [
        ("region_without_team", "EMEA"), ("region_without_team", "apac"), ("team_without_target", "latam"), ("team_without_win", "apac")]


def test_stages_of_each_team(spark):
    got = diagnostics.team_stage_summary(clean_opportunities(frames(spark)[0])).collect()
    assert len(got) == 25
    assert {(r.team, r.stage): (r.opportunities, r.avg_amount) for r in got if r.opportunities or r.avg_amount is not None} == {
        ("us-east", "closed_won"): (2, D("200")), ("us-east", "closed_lost"): (2, D("25")),
        ("us-west", "closed_won"): (4, D("100")),
        ("emea", "closed_won"): (2, D("600")), ("emea", "open"): (1, D("900")),
        ("apac", "closed_lost"): (1, D("400")), ("apac", "discovery"): (1, D("80")),
        ("latam", "closed_won"): (1, D("250")), ("latam", "qualified"): (1, D("60")),
    }


def test_months_that_wins_took_by_month_of_creation(spark):
    got = diagnostics.cohort_lag_by_creation_month(clean_opportunities(frames(spark)[0])).collect()
    assert {(r.team, r.cohort_month, r.month_num): (r.wins, r.cohort_wins, r.share) for r in got} == {
        **{("us-west", date(2020, 12, 1), lag): (1, 4, 0.25) for lag in (0, 2, 4, 5)},
        **{("us-east", date(2021, 1, 1), lag): (1, 2, 0.5) for lag in (0, 1)},
        ("emea", date(2020, 2, 1), 3): (1, 1, 1.0), ("emea", date(2021, 3, 1), None): (1, 1, 1.0),
        ("latam", date(2021, 3, 1), -1): (1, 1, 1.0),
    }
