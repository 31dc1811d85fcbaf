"""Diagnostics around the planning model: what silently multiplies, vanishes or drifts.

All of these aggregate either the small planning sheets and model outputs, or the
opportunity history with a ``groupBy`` whose partial aggregates collapse map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import LOST, MONTH_NAMES, NUMERIC, STAGES, WON, months_to_close, team_to_region
from .goals import join_teams_targets
from .history import COHORT_LAGS, share_column, stage_metrics, _stage_asp


def duplicate_target_keys(seasonality: DataFrame, targets: DataFrame) -> DataFrame:
    """Keys that occur on more than one row of a planning sheet, which multiply goals."""
    def repeated(df, name_col, value_col, source):
        return (
            df.filter(F.col("year").isNotNull() & F.col(name_col).isNotNull())
            .groupBy("year", name_col)
            .agg(F.count(F.lit(1)).alias("n"), F.countDistinct(value_col).alias("distinct_values"))
            .filter(F.col("n") > 1)
            .select(F.lit(source).alias("source"), "year", F.col(name_col).alias("name"), "n", "distinct_values")
        )

    return repeated(seasonality, "month", "rev_percentage", "revenue_seasonality_raw").unionByName(
        repeated(targets, "region", "rev_target", "revenue_targets_raw")
    )


def seasonality_weight_check(seasonality: DataFrame, targets: DataFrame) -> DataFrame:
    """Per year: named months covered, unmatched rows, weight sum and whether a target exists."""
    named = F.col("month").isin(list(MONTH_NAMES))
    per_year = seasonality.filter(F.col("year").isNotNull()).groupBy("year").agg(
        F.countDistinct(F.when(named, F.col("month"))).alias("months"),
        F.count(F.when(~named | F.col("month").isNull(), F.lit(1))).alias("unmatched_rows"),
        F.sum("rev_percentage").cast(NUMERIC).alias("weight_sum"),
    )
    target_years = targets.filter(F.col("year").isNotNull()).select("year").distinct().withColumn(
        "has_target", F.lit(True)
    )
    return per_year.join(target_years, "year", "left").select(
        "year", "months", "unmatched_rows", "weight_sum", F.coalesce("has_target", F.lit(False)).alias("has_target")
    )


def teams_with_wins(clean: DataFrame) -> DataFrame:
    """Each team with its region and whether it has ever won."""
    won = F.coalesce(F.max(F.col("stage") == WON), F.lit(False))
    return clean.groupBy("team").agg(won.alias("has_won")).withColumn("region", team_to_region(F.col("team")))


def dropped_teams_and_regions(teams: DataFrame, monthly: DataFrame) -> DataFrame:
    """(kind, name) of teams and regions that vanish from the goals without an error.

    ``teams`` is ``teams_with_wins``.
    """
    never_won = teams.filter(~F.col("has_won")).select(
        F.lit("team_without_win").alias("kind"), F.col("team").alias("name"))
    winners = teams.filter("has_won")
    target_regions = monthly.select("region").filter(F.col("region").isNotNull()).distinct()
    team_regions = winners.select("region").distinct()
    no_target = winners.join(target_regions, "region", "left_anti").select(
        F.lit("team_without_target").alias("kind"), F.col("team").alias("name")
    )
    no_team = target_regions.join(team_regions, "region", "left_anti").select(
        F.lit("region_without_team").alias("kind"), F.col("region").alias("name")
    )
    return never_won.unionByName(no_target).unionByName(no_team)


def revenue_allocation_reconciliation(monthly: DataFrame, goals: DataFrame) -> DataFrame:
    """Each region's monthly target beside the revenue goals its teams received."""
    regional = (
        monthly.filter(F.col("region").isNotNull() & F.col("date").isNotNull())
        .select("region", F.col("date").cast("date").alias("month"), "revenue_target")
        .groupBy("region", "month")
        .agg(F.sum("revenue_target").cast(NUMERIC).alias("regional_target"))
    )
    allocated = goals.filter(F.col("month").isNotNull()).groupBy("region", "month").agg(
        F.sum("revenue_target").cast(NUMERIC).alias("allocated"),
        F.countDistinct("team").alias("teams"),
    )
    return regional.join(allocated, ["region", "month"], "left").select(
        "region", "month", "regional_target", "allocated",
        F.coalesce("teams", F.lit(0)).cast("bigint").alias("teams"),
        (F.col("regional_target") - F.col("allocated")).cast(NUMERIC).alias("gap"),
    )


def creation_goal_crosscheck(needs: DataFrame, inputs: DataFrame, corrected: DataFrame) -> DataFrame:
    """Per team: do corrected creation goals add up to total need × total lag share?"""
    totals = needs.groupBy("team").agg(F.sum(F.col("opps_needed").cast("double")).alias("total_need"))
    shares = inputs.select(
        "team",
        sum((F.coalesce(F.col(share_column(k)), F.lit(0.0)) for k in COHORT_LAGS), F.lit(0.0)).alias("share_sum"),
    )
    goal_sums = corrected.groupBy("team").agg(F.sum("opps_needed").alias("goals_sum"))
    expected = F.col("total_need") * F.col("share_sum")
    return (
        totals.join(shares, "team", "inner")
        .join(goal_sums, "team", "left")
        .select(
            "team", "total_need", "share_sum", expected.alias("expected"),
            F.coalesce("goals_sum", F.lit(0.0)).alias("goals_sum"),
        )
        .withColumn(
            "holds",
            F.abs(F.col("goals_sum") - F.col("expected"))
            <= F.lit(1e-6) * F.greatest(F.lit(1.0), F.abs(F.col("expected"))),
        )
    )


def monthly_actuals(clean: DataFrame) -> DataFrame:
    """Per team and month: amount won (by close month) and opportunities created.

    One pass over the history: each row yields a close-month and a creation-month
    record, and both are summed in one aggregation.
    """
    won = F.col("stage") == WON
    events = F.explode(F.array(
        F.struct(F.trunc("closed", "month").alias("month"),
                 F.when(won, F.col("amount")).alias("won_amount"), F.lit(0).alias("created_n")),
        F.struct(F.trunc("created", "month").alias("month"),
                 F.lit(None).cast("decimal(18,2)").alias("won_amount"), F.lit(1).alias("created_n")),
    )).alias("e")
    return (
        clean.select("team", events)
        .filter(F.col("e.month").isNotNull())
        .groupBy("team", F.col("e.month").alias("month"))
        .agg(F.sum("e.won_amount").alias("won_revenue"), F.sum("e.created_n").alias("opps_created"))
    )


def goals_vs_actuals(clean: DataFrame, goals: DataFrame) -> DataFrame:
    """Each dated goal row beside what the team actually won and created in that month."""
    actual = monthly_actuals(clean)
    return goals.filter(F.col("month").isNotNull()).join(actual, ["team", "month"], "left").select(
        "team",
        "month",
        "revenue_target",
        F.coalesce("won_revenue", F.lit(0)).cast("decimal(38,2)").alias("won_revenue"),
        "opps_needed",
        F.coalesce("opps_created", F.lit(0)).cast("bigint").alias("opps_created"),
    )


def team_stage_summary(clean: DataFrame, stages=STAGES) -> DataFrame:
    """Funnel per team in long form: five rows per team, one per stage."""
    m = stage_metrics(clean, stages)
    rows = F.explode(F.array(*[
        F.struct(F.lit(s).alias("stage"), F.col(f"{s}_count").alias("opportunities"),
                 _stage_asp(s).alias("avg_amount"))
        for s in stages
    ])).alias("r")
    return m.select("team", rows).select("team", "r.stage", "r.opportunities", "r.avg_amount")


def cohort_lag_by_creation_month(clean: DataFrame) -> DataFrame:
    """Close-lag shares of wins per team and creation-month cohort.

    The window runs over the aggregated (team, cohort, lag) rows, not over opportunities.
    """
    wins = clean.filter((F.col("stage") == WON) & F.col("created").isNotNull()).select(
        "team",
        F.trunc("created", "month").alias("cohort_month"),
        months_to_close(F.col("created"), F.col("closed")).alias("month_num"),
    )
    counts = wins.groupBy("team", "cohort_month", "month_num").agg(F.count(F.lit(1)).alias("wins"))
    cohort = Window.partitionBy("team", "cohort_month")
    return counts.select(
        "team", "cohort_month", "month_num", "wins",
        F.sum("wins").over(cohort).alias("cohort_wins"),
    ).withColumn("share", F.col("wins").cast("double") / F.col("cohort_wins").cast("double"))


def close_days_quantiles(clean: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of days to close of each team's wins.

    ``percentile_approx`` keeps a mergeable sketch per team and task, so the shuffle
    carries sketches rather than ages; the rank error is at most wins / ``accuracy``.
    """
    wins = clean.filter((F.col("stage") == WON) & F.col("age").isNotNull() & (F.col("age") >= 0))
    return wins.groupBy("team").agg(
        F.count(F.lit(1)).alias("wins"),
        F.percentile_approx("age", 0.5, accuracy).cast("int").alias("p50_days"),
        F.percentile_approx("age", 0.9, accuracy).cast("int").alias("p90_days"),
    )


def goal_attainment_by_year(goals_actuals: DataFrame) -> DataFrame:
    """Per team and calendar year: revenue goal against revenue won, and creation goal
    against opportunities created, from ``goals_vs_actuals`` rows.

    attainment = won_revenue / revenue_goal (NULL without a goal), creation_ratio =
    opps_created / creation_goal (NULL without one); both as doubles.
    """
    yearly = goals_actuals.groupBy("team", F.year("month").cast("int").alias("year")).agg(
        F.sum("revenue_target").cast(NUMERIC).alias("revenue_goal"),
        F.sum("won_revenue").cast("decimal(38,2)").alias("won_revenue"),
        F.sum("opps_needed").alias("creation_goal"),
        F.sum("opps_created").cast("bigint").alias("opps_created"),
    )
    return yearly.select(
        "team", "year", "revenue_goal", "won_revenue",
        F.when(F.col("revenue_goal") != 0, F.col("won_revenue").cast("double") / F.col("revenue_goal").cast("double"))
        .alias("attainment"),
        "creation_goal", "opps_created",
        F.when(F.col("creation_goal") != 0, F.col("opps_created").cast("double") / F.col("creation_goal"))
        .alias("creation_ratio"),
    )


def needs_by_year(goals: DataFrame) -> DataFrame:
    """Per team and calendar year: total revenue, won-deal and creation goals.

    Goals repeat a month's creation goal on each of its rows, so it counts once per month.
    Goals without a month have a row of their own, with a NULL year.
    """
    months = goals.groupBy("team", "region", "month").agg(
        F.sum("revenue_target").alias("revenue_target"), F.sum("won_deals_target").alias("won_deals_target"),
        F.max("opps_needed").alias("opps_needed"))
    return months.groupBy("team", "region", F.year("month").alias("year")).agg(
        F.sum("revenue_target").cast(NUMERIC).alias("revenue_target"),
        F.sum("won_deals_target").cast(NUMERIC).alias("won_deals_target"), F.sum("opps_needed").alias("opps_needed"))


def backtest_team_inputs(clean: DataFrame) -> DataFrame:
    """Per team and year of close: deals won and their revenue, beside what the win rate and
    deal size of all earlier years would have predicted for as many decided deals.

    The window runs over a team's years, not over its opportunities.
    """
    won = F.col("stage") == WON
    closed = clean.filter(F.col("stage").isin(WON, LOST) & F.col("closed").isNotNull())
    years = closed.groupBy("team", F.year("closed").alias("year")).agg(
        F.count("id").alias("decided"), F.count(F.when(won, F.col("id"))).alias("won"),
        F.count(F.when(won, F.lit(1))).alias("deals"),
        F.coalesce(F.sum(F.when(won, F.col("amount"))), F.lit(0)).cast("decimal(38,2)").alias("won_revenue"))
    earlier = Window.partitionBy("team").orderBy("year").rowsBetween(Window.unboundedPreceding, -1)
    past = {c: F.sum(c).over(earlier).cast("double") for c in ("decided", "won", "deals", "won_revenue")}
    years = years.withColumns({f"past_{c}": total for c, total in past.items()})
    wins = F.when(F.col("past_decided") > 0, F.col("decided") * F.col("past_won") / F.col("past_decided"))
    size = F.when(F.col("past_deals") > 0, F.col("past_won_revenue") / F.col("past_deals"))
    return years.select("team", "year", "decided", "won", wins.alias("expected_wins"), "won_revenue",
                        (wins * size).alias("expected_revenue"))


def revenue_outlook(clean: DataFrame, inputs: DataFrame, monthly: DataFrame, lags=COHORT_LAGS) -> DataFrame:
    """Per team and month: wins and revenue to expect from the opportunities created up to
    then, beside the revenue goal.

    Runs the planning model forwards: a month's new opportunities are won at the team's win
    rate, spread over the following months by its lag shares.
    """
    created = clean.filter(F.col("created").isNotNull()).groupBy(
        "team", F.trunc("created", "month").alias("created_month")).agg(F.count(F.lit(1)).alias("created"))
    shares = F.posexplode(F.array(*(F.coalesce(F.col(share_column(k)), F.lit(0.0)) for k in lags))).alias("lag", "share")
    spread = created.join(inputs.select("team", "win_rate", "closed_won_asp", shares), "team")
    wins = F.col("win_rate").cast("double") * F.sum(F.col("created") * F.col("share"))
    outlook = spread.groupBy("team", "win_rate", "closed_won_asp", F.expr("add_months(created_month, lag)").alias("month")).agg(
        wins.alias("expected_wins"))
    goals = join_teams_targets(inputs, monthly).groupBy("team", "month").agg(
        F.sum("revenue_target").cast(NUMERIC).alias("revenue_target"))
    return outlook.join(goals, ["team", "month"], "left").select(
        "team", "month", "expected_wins",
        (F.col("expected_wins") * F.col("closed_won_asp").cast("double")).alias("expected_revenue"), "revenue_target")


def lag_share_trend_by_year(clean: DataFrame, lags=COHORT_LAGS) -> DataFrame:
    """Per team and creation year: wins and the share of them closing 0..4 months later.

    Shows whether a team's time to close drifts from year to year, which decides how far
    back the cohort shares should look. Same rules as the all-time shares: every win
    counts in the denominator and a lag without wins is NULL.
    """
    wins = clean.filter((F.col("stage") == WON) & F.col("created").isNotNull())
    lag = months_to_close(F.col("created"), F.col("closed"))
    agg = wins.groupBy("team", F.year("created").cast("int").alias("year")).agg(
        F.count(F.lit(1)).alias("wins"),
        *[F.count(F.when(lag == k, F.lit(1))).alias(f"_lag{k}") for k in lags],
    )
    return agg.select(
        "team", "year", "wins",
        *[F.when(F.col(f"_lag{k}") > 0, F.col(f"_lag{k}") / F.col("wins")).alias(share_column(k)) for k in lags],
    )
