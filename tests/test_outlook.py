"""Hand-worked rows for yearly totals, normalized goals, the backtest and the revenue outlook."""

from datetime import date
from decimal import Decimal as D

import pytest

from pipecast.operators import diagnostics as DI
from pipecast.operators import goals as G
from pipecast.operators import history as H
from pipecast.operators import targets as T

from .example import EXPECTED_GOALS, SEASONALITY_ROWS, frames


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_needs_by_year(spark):
    opportunities, seasonality, targets = frames(spark)
    inputs = H.team_historical_inputs(H.clean_opportunities(opportunities))
    goals = G.demand_model_goals(inputs, T.monthly_revenue_targets(seasonality, targets), sort=False)
    assert {tuple(r)[:3]: tuple(r)[3:] for r in DI.needs_by_year(goals).collect()} == {
        ("emea", "emea", 2021): (None, None, 2.0),
        ("emea", "emea", 2022): (D("2400"), D("4"), None),
        ("us-east", "na", 2021): (None, None, 3.0),
        ("us-east", "na", 2022): (D("2400"), D("12"), 18.0),
        ("us-west", "na", 2021): (None, None, 3.0),
        ("us-west", "na", 2022): (D("2400"), D("24"), 9.0),
    }


def test_repeated_months_count_their_creation_goal_once(spark):
    opportunities, seasonality, targets = frames(spark, targets=[(2022, "na", 16), (2022, "na", 16)])
    inputs = H.team_historical_inputs(H.clean_opportunities(opportunities))
    goals = G.demand_model_goals(inputs, T.monthly_revenue_targets(seasonality, targets), sort=False)
    east = {r.year: r for r in DI.needs_by_year(goals).collect() if r.team == "us-east"}
    assert east[2022].revenue_target == D("4800") and east[2022].opps_needed == 36.0 and east[2021].opps_needed == 3.0


def test_normalized_goals_do_not_depend_on_the_sum_of_weights(spark):
    doubled = [(year, month, weight * 2 if year == 2022 else weight) for year, month, weight in SEASONALITY_ROWS]
    opportunities, seasonality, targets = frames(spark, seasonality=doubled)
    inputs = H.team_historical_inputs(H.clean_opportunities(opportunities))
    got = G.goals_beside_normalized(inputs, T.normalized_revenue_targets(seasonality, targets))
    normalized = got.select("team", "region", "month", *(f"normalized_{c}" for c in G.GOAL_COLUMNS[3:]))
    assert _rows(normalized) == _rows(spark.createDataFrame(EXPECTED_GOALS, G.demand_model_goals(
        inputs, T.monthly_revenue_targets(seasonality, targets)).schema))
    default = G.demand_model_goals(inputs, T.monthly_revenue_targets(seasonality, targets))
    assert _rows(got.select(*G.GOAL_COLUMNS)) == _rows(default)


def test_weights_that_add_up_to_zero_give_no_normalized_target(spark):
    _, seasonality, targets = frames(spark, seasonality=[(2022, "May", D("1")), (2022, "June", D("-1")), (None, "May", None)])
    rows = T.normalized_revenue_targets(seasonality, targets).collect()
    assert len(rows) == 7 and all(r.normalized_revenue_target is None for r in rows)


def test_backtest(spark):
    clean = H.clean_opportunities(frames(spark)[0])
    assert _rows(DI.backtest_team_inputs(clean)) == [
        ("apac", 2021, 1, 0, None, D("0.00"), None),
        ("emea", 2020, 1, 1, None, D("500.00"), None),
        ("latam", 2021, 1, 1, None, D("250.00"), None),
        ("us-east", 2021, 4, 2, None, D("400.00"), None),
        ("us-west", 2020, 1, 1, None, D("100.00"), None),
        ("us-west", 2021, 3, 3, 3.0, D("300.00"), 300.0),
    ]


def test_outlook(spark):
    weights = [(2021, "January", D("0.25")), (2021, "February", D("0.25")), (2021, "March", D("0.5"))]
    opportunities, seasonality, targets = frames(spark, seasonality=weights, targets=[(2021, "na", 16)])
    clean = H.clean_opportunities(opportunities)
    got = DI.revenue_outlook(clean, H.team_historical_inputs(clean), T.monthly_revenue_targets(seasonality, targets))
    east = sorted(tuple(r)[1:] for r in got.collect() if r.team == "us-east")
    assert east == [
        (date(2021, 1, 1), pytest.approx(0.5), pytest.approx(100.0), D("600")),
        (date(2021, 2, 1), pytest.approx(1.0), pytest.approx(200.0), D("600")),
        (date(2021, 3, 1), pytest.approx(0.5), pytest.approx(100.0), D("1200")),
        *((date(2021, month, 1), 0.0, 0.0, None) for month in (4, 5, 6)),
    ]
