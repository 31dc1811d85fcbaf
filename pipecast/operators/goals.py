"""Demand goals: revenue, won deals and opportunities to create per team and month.

Works back from monthly revenue targets through average deal size and win rate to the
opportunities a team needs, then spreads each need over the months in which those
opportunities must be created, using the team's historical close-lag shares.

Everything here runs on per-team and per-month rows (teams × months × lags), never on
the opportunity history, so the plans are small; joins are left to Spark's size-based
selection and adaptive execution.

Two behaviours hold by default and can be switched off:

* ``goal_lags`` defaults to lags 0-3: the lag-4 contribution is left out.
* ``distinct_contributions`` defaults to True: contributions equal in team, region,
  month and value count once, whichever lag or need produced them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import (
    NUMERIC,
    cast_to_date,
    opportunities_needed,
    shift_month_back,
    split_regional_target,
    weight_need_by_share,
    won_deals_target,
)
from .history import COHORT_LAGS, share_column

DEFAULT_GOAL_LAGS = (0, 1, 2, 3)
CORRECTED_GOAL_LAGS = (0, 1, 2, 3, 4)

GOAL_COLUMNS = ("team", "region", "month", "revenue_target", "won_deals_target", "opps_needed")


def join_teams_targets(inputs: DataFrame, monthly: DataFrame) -> DataFrame:
    """Every team with a win paired with each monthly target of its region (inner join).

    ``month`` is the target's date; the target is split between teams sharing a region.
    """
    targets = monthly.select("region", "date", "revenue_target")
    return inputs.select("team", "region", "closed_won_asp", "win_rate").join(
        targets, "region", "inner"
    ).select(
        "team",
        "region",
        cast_to_date(F.col("date")).alias("month"),
        "closed_won_asp",
        "win_rate",
        split_regional_target(F.col("region"), F.col("revenue_target")).alias("revenue_target"),
    )


def team_won_deals(inputs: DataFrame, monthly: DataFrame) -> DataFrame:
    """Won deals each team needs per month: revenue goal / average won deal size."""
    return join_teams_targets(inputs, monthly).select(
        "team", "region", "month", "revenue_target",
        won_deals_target(F.col("revenue_target"), F.col("closed_won_asp")).alias("won_deals_target"),
    )


def team_opportunities_needed(inputs: DataFrame, monthly: DataFrame) -> DataFrame:
    """Opportunities each team must have per month: won deals / win rate, unshifted."""
    paired = join_teams_targets(inputs, monthly)
    deals = won_deals_target(F.col("revenue_target"), F.col("closed_won_asp"))
    return paired.select(
        "team", "region", "month",
        deals.alias("won_deals_target"),
        opportunities_needed(deals, F.col("win_rate")).alias("opps_needed"),
    )


def monthly_needs(inputs: DataFrame, monthly: DataFrame) -> DataFrame:
    """Needs: team, region, month, revenue_target, won_deals_target and opps_needed."""
    paired = join_teams_targets(inputs, monthly)
    deals = won_deals_target(F.col("revenue_target"), F.col("closed_won_asp"))
    return paired.select(
        "team", "region", "month", "revenue_target",
        deals.alias("won_deals_target"),
        opportunities_needed(deals, F.col("win_rate")).cast(NUMERIC).alias("opps_needed"),
    )


def join_lag_shares(needs: DataFrame, inputs: DataFrame, lags=COHORT_LAGS) -> DataFrame:
    """Each need with its team's lag shares (inner join on team and region)."""
    shares = inputs.select("team", "region", *[share_column(k) for k in lags])
    return needs.select("team", "region", "month", "opps_needed").join(
        shares, ["team", "region"], "inner"
    )


def _explode_lags(lagged: DataFrame, lags=COHORT_LAGS) -> DataFrame:
    pairs = F.posexplode(F.array(*[F.col(share_column(k)) for k in lags])).alias("lag", "share")
    return lagged.select("team", "region", "month", "opps_needed", pairs)


def weight_needs_by_share(lagged: DataFrame, lags=COHORT_LAGS) -> DataFrame:
    """Five rows per need, one per lag: need × that lag's share; month unshifted."""
    return _explode_lags(lagged, lags).select(
        "team", "region", "month", F.col("lag").cast("int").alias("lag"),
        weight_need_by_share(F.col("opps_needed"), F.col("share")).alias("weighted"),
    )


def shift_needs_by_lag(lagged: DataFrame, lags=COHORT_LAGS) -> DataFrame:
    """Per need and lag k: need × share_k, dated k calendar months before the need."""
    return _explode_lags(lagged, lags).select(
        "team",
        "region",
        F.col("lag").cast("int").alias("lag"),
        shift_month_back(F.col("month"), F.col("lag")).alias("month"),
        weight_need_by_share(F.col("opps_needed"), F.col("share")).alias("opps_needed"),
    )


def union_lag_contributions(
    shifted: DataFrame, goal_lags=DEFAULT_GOAL_LAGS, distinct: bool = True
) -> DataFrame:
    """Contributions of the chosen lags with the lag dropped; distinct tuples by default."""
    out = shifted.filter(F.col("lag").isin(list(goal_lags))).select(
        "team", "region", "month", "opps_needed"
    )
    return out.distinct() if distinct else out


def join_contributions_needs(contributions: DataFrame, needs: DataFrame) -> DataFrame:
    """Contributions left-joined to needs of the same team and month.

    No column of the needs is kept: the join repeats a contribution once per need of its
    team and month, which multiplies that month's total where targets or weights repeat.
    """
    keys = needs.select("team", "month").filter(F.col("month").isNotNull())
    return contributions.join(keys, ["team", "month"], "left").select(
        "team", "region", "month", "opps_needed"
    )


def sum_creation_goals(joined: DataFrame) -> DataFrame:
    """Total creation goal per team, region and month; NULL when every value is NULL."""
    return joined.groupBy("team", "region", "month").agg(F.sum("opps_needed").alias("opps_needed"))


def join_final_goals(sums: DataFrame, needs: DataFrame) -> DataFrame:
    """Creation goals with revenue and won-deal goals of the same team and month.

    Lead-in months, which only receive shifted contributions, keep NULL revenue.
    """
    goals = needs.select("team", "month", "revenue_target", "won_deals_target").filter(
        F.col("month").isNotNull()
    )
    return sums.join(goals, ["team", "month"], "left").select(*GOAL_COLUMNS)


def sort_goals(goals: DataFrame) -> DataFrame:
    """Goals ordered by team, then month, NULLs first."""
    return goals.orderBy(F.col("team").asc_nulls_first(), F.col("month").asc_nulls_first())


def demand_model_goals(
    inputs: DataFrame,
    monthly: DataFrame,
    goal_lags=DEFAULT_GOAL_LAGS,
    distinct_contributions: bool = True,
    sort: bool = True,
) -> DataFrame:
    """Monthly revenue, won-deal and opportunity-creation goals per team.

    ``inputs`` is ``team_historical_inputs``; ``monthly`` is ``monthly_revenue_targets``.
    """
    needs = monthly_needs(inputs, monthly)
    goals = join_final_goals(_creation_goals(needs, inputs, goal_lags, distinct_contributions), needs)
    return sort_goals(goals) if sort else goals


def _creation_goals(needs: DataFrame, inputs: DataFrame, goal_lags=DEFAULT_GOAL_LAGS, distinct: bool = True) -> DataFrame:
    shifted = shift_needs_by_lag(join_lag_shares(needs, inputs))
    return sum_creation_goals(join_contributions_needs(union_lag_contributions(shifted, goal_lags, distinct), needs))


def goals_beside_normalized(inputs: DataFrame, monthly: DataFrame) -> DataFrame:
    """The goals of ``demand_model_goals``, each beside the goals that the normalized target gives.

    ``monthly`` is ``normalized_revenue_targets``, which has both targets of a month on one row.
    """
    targets = monthly.select("region", cast_to_date(F.col("date")).alias("month"), "revenue_target", "normalized_revenue_target")
    needs = inputs.select("team", "region", "closed_won_asp", "win_rate").join(targets, "region")
    for kind in ("", "normalized_"):
        needs = needs.withColumn(f"{kind}revenue_target", split_regional_target(F.col("region"), F.col(f"{kind}revenue_target")))
        needs = needs.withColumn(f"{kind}won_deals_target", won_deals_target(F.col(f"{kind}revenue_target"), F.col("closed_won_asp")))
        opportunities = opportunities_needed(F.col(f"{kind}won_deals_target"), F.col("win_rate"))
        needs = needs.withColumn(f"{kind}opps_needed", opportunities.cast(NUMERIC))

    created = _creation_goals(needs, inputs).alias("created")
    normalized = _creation_goals(needs.withColumn("opps_needed", F.col("normalized_opps_needed")), inputs).select(
        F.col("team").alias("_team"), F.col("month").alias("_month"), F.col("opps_needed").alias("normalized_opps_needed"))
    both = created.join(normalized, F.expr("team = _team AND month <=> _month"), "left").drop("_team", "_month")
    own = needs.filter(F.col("month").isNotNull()).select(
        "team", "month", *(f"{kind}{c}" for kind in ("", "normalized_") for c in ("revenue_target", "won_deals_target")))
    return both.join(own, ["team", "month"], "left").select(*GOAL_COLUMNS, *(f"normalized_{c}" for c in GOAL_COLUMNS[3:]))


def demand_goals_corrected(inputs: DataFrame, monthly: DataFrame, sort: bool = True) -> DataFrame:
    """Goals with the lag-4 contribution restored and equal contributions kept apart."""
    return demand_model_goals(inputs, monthly, CORRECTED_GOAL_LAGS, False, sort)


def goal_changes(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Per team and month of two sets of goals: the targets and needs of each, NULL where a set lacks them.

    Targets are summed over a set's rows of that team and month. Its rows share one ``opps_needed``.
    """
    both = previous.withColumn("_set", F.lit("previous")).unionByName(current.withColumn("_set", F.lit("current")))

    def side(name: str, column: str) -> Column:
        return F.when(F.col("_set") == name, F.col(column))

    sums = [F.sum(side(s, c)).cast("decimal(38,9)").alias(f"{s}_{c}") for c in ("revenue_target", "won_deals_target") for s in ("previous", "current")]
    needs = [F.max(side(s, "opps_needed")).alias(f"{s}_opps_needed") for s in ("previous", "current")]
    return both.groupBy("team", "month").agg(*sums, *needs)
