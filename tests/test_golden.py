"""The hand-worked example end to end: cleaning, cohorts, team inputs, targets and goals."""

from datetime import date
from decimal import Decimal as D

import pytest

from pipecast.operators import goals as G
from pipecast.operators import history as H
from pipecast.operators import targets as T

from .example import EXPECTED_CORRECTED, EXPECTED_GOALS, OPPORTUNITY_ROWS, frames


@pytest.fixture(scope="module")
def models(spark):
    opps, seas, tgts = frames(spark)
    clean = H.clean_opportunities(opps)
    inputs = H.team_historical_inputs(clean)
    monthly = T.monthly_revenue_targets(seas, tgts)
    return clean, inputs, monthly


def test_clean_rows(models):
    clean, _, _ = models
    rows = {r.id: r for r in clean.collect()}
    assert len(rows) == 15 and 16 not in rows
    assert rows[4].amount == D("0.00") and rows[8].amount == D("0.00")
    assert rows[2].closed == date(2021, 2, 1) and rows[2].stage == "closed_won"
    assert rows[10].closed is None
    assert rows[14].closed == date(2021, 2, 28)


def test_team_inputs(models):
    _, inputs, _ = models
    got = {r.team: r for r in inputs.collect()}
    assert set(got) == {"emea", "latam", "us-east", "us-west"}
    e = got["us-east"]
    assert (e.region, e.closed_won_asp, e.closed_lost_asp, e.win_rate) == ("na", D("200"), D("25"), D("0.5"))
    assert (e.pct_conversions_num_month_0, e.pct_conversions_num_month_1) == (0.5, 0.5)
    w = got["us-west"]
    assert w.closed_won_asp == D("100") and w.closed_lost_asp is None and w.win_rate == D("1")
    assert [w[f"pct_conversions_num_month_{k}"] for k in range(5)] == [0.25, None, 0.25, None, 0.25]
    m = got["emea"]
    assert m.closed_won_asp == D("600")
    assert [m[f"pct_conversions_num_month_{k}"] for k in range(5)] == [None, None, None, 0.5, None]
    assert [got["latam"][f"pct_conversions_num_month_{k}"] for k in range(5)] == [None] * 5


def test_one_pass_inputs_equal_joined_models(models):
    clean, inputs, _ = models
    assert sorted(inputs.collect()) == sorted(H.join_metrics_cohorts(clean).collect())
    assert sorted(H.win_conversion_cohorts(clean).collect()) == sorted(
        H.pivot_lag_shares(H.lag_win_shares(H.join_cohort_totals(clean))).collect()
    )


def test_monthly_targets(models):
    _, _, monthly = models
    rows = sorted(monthly.collect(), key=lambda r: (r.date, r.region or ""))
    assert len(rows) == 10
    assert (2023, "2023-01-01", None, None) in [tuple(r) for r in rows]
    na = {r.date: r.revenue_target for r in rows if r.region == "na"}
    assert na == {"2022-01-01": D("1200"), "2022-02-01": D("1200"), "2022-03-01": D("2400")}


def _key(r):
    return (r[0], r[2] or date.min, r[5] if r[5] is not None else -1)


def test_default_goals(models):
    _, inputs, monthly = models
    got = [tuple(r) for r in G.demand_model_goals(inputs, monthly).collect()]
    assert sorted(got, key=_key) == sorted(EXPECTED_GOALS, key=_key)


def test_goals_are_sorted(models):
    _, inputs, monthly = models
    got = [(r.team, r.month) for r in G.demand_model_goals(inputs, monthly).collect()]
    assert got == sorted(got)


def test_corrected_goals(models):
    _, inputs, monthly = models
    got = {(r.team, r.month): r.opps_needed for r in G.demand_goals_corrected(inputs, monthly).collect()}
    assert got == EXPECTED_CORRECTED


def test_corrected_goals_conserve_need(models):
    _, inputs, monthly = models
    goals = G.demand_goals_corrected(inputs, monthly).collect()
    totals = {}
    for r in goals:
        totals[r.team] = totals.get(r.team, 0.0) + (r.opps_needed or 0.0)
    assert totals == pytest.approx({"emea": 2.0, "us-east": 24.0, "us-west": 18.0})


def test_repeated_target_multiplies(spark):
    opps, seas, tgts = frames(spark, targets=[(2022, "na", 16), (2022, "na", 16), (2022, "emea", 8)])
    inputs = H.team_historical_inputs(H.clean_opportunities(opps))
    monthly = T.monthly_revenue_targets(seas, tgts)
    rows = [r for r in G.demand_model_goals(inputs, monthly).collect() if r.team == "us-east"]
    feb = [r for r in rows if r.month == date(2022, 2, 1)]
    dec = [r for r in rows if r.month == date(2021, 12, 1)]
    assert len(feb) == 2 and all(r.opps_needed == 18.0 for r in feb)
    assert len(dec) == 1 and dec[0].opps_needed == 3.0


def test_misspelled_month_gives_null_month_row(spark):
    seas = [(2022, "January", D("0.25")), (2022, "February", D("0.25")), (2022, "march", D("0.5"))]
    opps, s, t = frames(spark, seasonality=seas)
    inputs = H.team_historical_inputs(H.clean_opportunities(opps))
    rows = [r for r in G.demand_model_goals(inputs, T.monthly_revenue_targets(s, t)).collect()
            if r.team == "us-east" and r.month is None]
    assert len(rows) == 1 and rows[0].revenue_target is None and rows[0].opps_needed == 6.0


def test_zero_asp_raises(spark):
    rows = [r if r[0] not in (9, 10) else (r[0], r[1], r[2], None, r[4], r[5], r[6]) for r in OPPORTUNITY_ROWS]
    opps, s, t = frames(spark, opportunities=rows)
    inputs = H.team_historical_inputs(H.clean_opportunities(opps))
    with pytest.raises(Exception):
        G.demand_model_goals(inputs, T.monthly_revenue_targets(s, t)).collect()


def test_renamed_team_shares_na(spark):
    rows = [r if r[2] != "latam" else (r[0], r[1], "us-south", *r[3:]) for r in OPPORTUNITY_ROWS]
    opps, s, t = frames(spark, opportunities=rows)
    inputs = H.team_historical_inputs(H.clean_opportunities(opps))
    goals = G.demand_model_goals(inputs, T.monthly_revenue_targets(s, t)).collect()
    jan = {r.team: r.revenue_target for r in goals if r.month == date(2022, 1, 1)}
    assert jan["us-east"] == jan["us-west"] == jan["us-south"] == D("600")
