"""Properties: exact division, share laws, partitioning independence and plan shape."""

import os
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pipecast.functions import exact_quotient
from pipecast.operators import goals as G
from pipecast.operators import history as H
from pipecast.operators import targets as T
from pipecast.sources import scan
from pipecast.sources.scan import SchemaMismatch, read_declared
from pipecast.sources.schemas import OPPORTUNITIES


def _python_quotient(a: Decimal, b: Decimal) -> Decimal:
    with localcontext() as ctx:
        ctx.prec = 80
        q = (abs(a) / abs(b)).quantize(Decimal("1e-9"), rounding=ROUND_HALF_UP)
    return -q if (a < 0) != (b < 0) else q


amounts = st.decimals(min_value=Decimal("-1e13"), max_value=Decimal("1e13"), places=2, allow_nan=False)
divisors = st.decimals(min_value=Decimal("0.001"), max_value=Decimal("1e8"), places=3, allow_nan=False)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(amounts, divisors), min_size=1, max_size=40))
def test_exact_quotient_matches_decimal(spark, pairs):
    df = spark.createDataFrame(pairs, "a decimal(16,2), b decimal(12,3)")
    got = [r.q for r in df.select(exact_quotient(F.col("a"), F.col("b")).alias("q")).collect()]
    assert got == [_python_quotient(a, b) for a, b in pairs]


@pytest.fixture(scope="module")
def mid_clean(spark, data_dir):
    return H.clean_opportunities(scan.scan_opportunities(spark, os.path.join(data_dir, "sf0.01")))


def test_shares_sum_to_at_most_one(mid_clean):
    shares = H.win_conversion_cohorts(mid_clean)
    total = sum(F.coalesce(F.col(H.share_column(k)), F.lit(0.0)) for k in H.COHORT_LAGS)
    for r in shares.select(total.alias("t"), *[H.share_column(k) for k in H.COHORT_LAGS]).collect():
        assert r.t <= 1.0 + 1e-12
        assert all(v is None or 0 < v <= 1 for v in r[1:])


def test_one_row_per_team(mid_clean):
    inputs = H.team_historical_inputs(mid_clean)
    assert inputs.count() == inputs.select("team").distinct().count()


def test_results_do_not_depend_on_partitioning(spark, data_dir, mid_clean):
    d = os.path.join(data_dir, "sf0.01")
    monthly = T.monthly_revenue_targets(scan.scan_seasonality(spark, d), scan.scan_revenue_targets(spark, d))
    a = G.demand_model_goals(H.team_historical_inputs(mid_clean), monthly, sort=False)
    shuffled = mid_clean.repartition(13, "company")
    b = G.demand_model_goals(H.team_historical_inputs(shuffled), monthly.repartition(5), sort=False)
    rnd = lambda rows: sorted((r[:5] + (round(r[5], 6) if r[5] is not None else None,) for r in rows), key=repr)
    assert rnd(a.collect()) == rnd(b.collect())


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_team_inputs_plan_reads_history_once_without_python(spark, data_dir, mid_clean):
    plan = _plan(H.team_historical_inputs(mid_clean))
    assert plan.count("FileScan parquet") == 1
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan


def test_goal_plan_has_no_python_or_cartesian(spark, data_dir, mid_clean):
    d = os.path.join(data_dir, "sf0.01")
    monthly = T.monthly_revenue_targets(scan.scan_seasonality(spark, d), scan.scan_revenue_targets(spark, d))
    plan = _plan(G.demand_model_goals(H.team_historical_inputs(mid_clean), monthly))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan


def test_scan_prunes_columns_and_pushes_filters(spark, data_dir):
    d = os.path.join(data_dir, "sf0.01")
    df = scan.scan_opportunities(spark, d).filter(F.col("team").isNotNull()).select("team")
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(team)]" in plan
    assert "ReadSchema: struct<team:string>" in plan


def test_mistyped_source_column_is_an_error(spark, tmp_path):
    path = str(tmp_path / "bad")
    spark.createDataFrame([(1, "A", "emea", "12.5", "open", "2024-01-01", 3)],
                          "id long, company string, team string, amount string, stage string, "
                          "created string, age int").write.parquet(path)
    with pytest.raises(SchemaMismatch):
        read_declared(spark, path, OPPORTUNITIES, "historical_optys_raw")


def test_narrower_stored_integers_are_read(spark, tmp_path):
    path = str(tmp_path / "narrow")
    spark.createDataFrame([(1, "A", "emea", None, "open", None, 3)],
                          "id int, company string, team string, amount decimal(10,2), stage string, "
                          "created date, age short").write.parquet(path)
    df = read_declared(spark, path, OPPORTUNITIES, "historical_optys_raw")
    assert df.schema == OPPORTUNITIES and df.count() == 1


MONTHS = ["January", "February", "March", "April", "May", "June",
          "July", "August", "September", "October", "November", "December"]

opportunity = st.tuples(
    st.sampled_from(["us-east", "us-west", "emea", "apac"]),
    st.sampled_from(["closed-won", "closed-won", "closed-lost", "open"]),
    st.integers(min_value=1, max_value=500),
    st.integers(min_value=0, max_value=12),
    st.integers(min_value=-5, max_value=200),
)


@settings(max_examples=8, deadline=None)
@given(
    st.lists(opportunity, min_size=4, max_size=40),
    st.lists(st.integers(min_value=1, max_value=100), min_size=3, max_size=3),
    st.lists(st.sampled_from(MONTHS), min_size=1, max_size=6, unique=True),
)
def test_corrected_goals_conserve_need(spark, opps, targets, months):
    import datetime as dt

    from pipecast.operators.diagnostics import creation_goal_crosscheck
    from pipecast.sources.schemas import SEASONALITY, TARGETS

    rows = [(i, "made-up", team, Decimal(amount), stage, dt.date(2020, 1 + m % 12, 1 + m), age)
            for i, (team, stage, amount, m, age) in enumerate(opps)]
    # Every team has one id-bearing win so that win rates and deal sizes are defined.
    rows += [(1000 + i, "made-up", t, Decimal(50), "closed-won", dt.date(2020, 3, 1), 10)
             for i, t in enumerate(["us-east", "us-west", "emea", "apac"])]
    seasonality = [(2022, m, Decimal("0.1")) for m in months]
    target_rows = [(2022, r, t) for r, t in zip(["na", "emea", "apac"], targets)]
    inputs = H.team_historical_inputs(H.clean_opportunities(spark.createDataFrame(rows, OPPORTUNITIES)))
    monthly = T.monthly_revenue_targets(spark.createDataFrame(seasonality, SEASONALITY),
                                        spark.createDataFrame(target_rows, TARGETS))
    needs = G.monthly_needs(inputs, monthly)
    check = creation_goal_crosscheck(needs, inputs, G.demand_goals_corrected(inputs, monthly, sort=False))
    results = check.collect()
    assert len(results) == 4
    assert all(r.holds for r in results)
