"""Opportunity-history models: cleaning, win-lag cohorts and per-team deal metrics.

Only these models read the opportunity history, the one table that grows with the
business. Every per-team result is a single ``groupBy("team")`` with conditional
aggregates, so Spark combines partial aggregates map-side and shuffles at most one row
per team and task: a team holding a large share of the rows costs nothing extra, and
each model reads the history once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import (
    LOST,
    NUMERIC,
    STAGES,
    WON,
    derive_close_date,
    exact_quotient,
    fill_null_amount,
    lag_win_share,
    months_to_close,
    normalize_stage,
    team_to_region,
    win_rate,
)
from ..functions.dates import cohort_month, cohort_year

COHORT_LAGS = (0, 1, 2, 3, 4)
"""Close lags, in calendar months after creation, that get their own share column."""

OPPORTUNITY_COLUMNS = ("id", "company", "team", "amount", "stage", "created", "age")
CLEAN_COLUMNS = ("id", "company", "closed", "team", "amount", "stage", "created", "age")


def share_column(lag: int) -> str:
    """Name of the share column for one close lag."""
    return f"pct_conversions_num_month_{lag}"


def filter_assigned_team(opportunities: DataFrame) -> DataFrame:
    """Opportunities that have a team; only a NULL team is dropped (blank teams stay)."""
    return opportunities.filter(F.col("team").isNotNull())


def project_columns(opportunities: DataFrame) -> DataFrame:
    """The history as opportunity_id, team, stage, amount, created, values unchanged."""
    return opportunities.select(
        F.col("id").alias("opportunity_id"), "team", "stage", "amount", "created"
    )


# The same cleaning as SQL text, for a view over the source files.
CLEAN_VIEW = """
SELECT id, company, date_add(created, CAST(age AS INT)) AS closed, team,
       CAST(coalesce(amount, 0) AS DECIMAL(18,2)) AS amount, replace(stage, '-', '_') AS stage, created, age
FROM {source} WHERE team IS NOT NULL
"""


def clean_opportunities(opportunities: DataFrame) -> DataFrame:
    """Cleaned history: teamless rows dropped, close date derived, amount zero-filled,
    stage separators normalized. A narrow map: no shuffle."""
    return filter_assigned_team(opportunities).select(
        "id",
        "company",
        derive_close_date(F.col("created"), F.col("age")).alias("closed"),
        "team",
        fill_null_amount(F.col("amount")).alias("amount"),
        normalize_stage(F.col("stage")).alias("stage"),
        "created",
        "age",
    )


def filter_closed_won(clean: DataFrame) -> DataFrame:
    """Cleaned opportunities whose stage is exactly 'closed_won'."""
    return clean.filter(F.col("stage") == WON)


def cohort_month_year(clean: DataFrame) -> DataFrame:
    """Month number and year in which each won opportunity was created."""
    return filter_closed_won(clean).select(
        "id",
        "team",
        "created",
        cohort_month(F.col("created")).alias("cohort_month"),
        cohort_year(F.col("created")).alias("cohort_year"),
    )


def wins_with_lag(clean: DataFrame) -> DataFrame:
    """Won opportunities with ``month_num``, the calendar months from creation to close."""
    return filter_closed_won(clean).select(
        "id", "team", "created", "closed",
        months_to_close(F.col("created"), F.col("closed")).alias("month_num"),
    )


def wins_per_team(clean: DataFrame) -> DataFrame:
    """Won opportunities per team, whatever their close lag."""
    return filter_closed_won(clean).groupBy("team").agg(F.count(F.lit(1)).alias("num_wins"))


def wins_per_team_lag(clean: DataFrame) -> DataFrame:
    """Histogram of each team's wins by close lag; a NULL lag is its own group."""
    return (
        wins_with_lag(clean)
        .groupBy("team", "month_num")
        .agg(F.count(F.lit(1)).alias("num_wins"))
    )


def join_cohort_totals(clean: DataFrame) -> DataFrame:
    """Each team's wins per close lag beside its total wins.

    The totals are summed from the (small) lag histogram rather than from a second pass
    over the history, then joined back on team.
    """
    per_lag = wins_per_team_lag(clean)
    totals = per_lag.groupBy("team").agg(F.sum("num_wins").alias("total_wins"))
    return per_lag.join(totals, "team", "left").select(
        "team", "month_num", F.col("num_wins").alias("month_num_wins"), "total_wins"
    )


def lag_win_shares(cohort_totals: DataFrame) -> DataFrame:
    """Share of each team's wins at each lag (NULL lag included)."""
    return cohort_totals.select(
        "team", "month_num",
        lag_win_share(F.col("month_num_wins"), F.col("total_wins")).alias("percentage_of_wins"),
    )


def sort_lag_distribution(cohort_totals: DataFrame) -> DataFrame:
    """Long-form lag distribution ordered by team, then lag, NULLs first."""
    return cohort_totals.select(
        "team", "total_wins", "month_num_wins", "month_num",
        lag_win_share(F.col("month_num_wins"), F.col("total_wins")).alias("percentage_of_wins"),
    ).orderBy(F.col("team").asc_nulls_first(), F.col("month_num").asc_nulls_first())


def pivot_lag_shares(shares: DataFrame, lags=COHORT_LAGS) -> DataFrame:
    """Long lag shares (team, month_num, percentage_of_wins) turned into one column per lag.

    The lag values are passed to ``pivot`` so Spark needs no extra job to discover them.
    Lags outside the list are dropped from the columns but keep the team's row.
    """
    wide = shares.groupBy("team").pivot("month_num", list(lags)).agg(F.sum("percentage_of_wins"))
    return wide.select("team", *[F.col(str(k)).cast("double").alias(share_column(k)) for k in lags])


def _lag_count(lag: int) -> Column:
    won = F.col("stage") == WON
    return F.count(F.when(won & (months_to_close(F.col("created"), F.col("closed")) == lag), F.lit(1)))


def _share(count_col: str, total_col: str) -> Column:
    # A lag with no wins has a NULL share, not zero.
    return F.when(F.col(count_col) > 0, lag_win_share(F.col(count_col), F.col(total_col)))


def win_conversion_cohorts(clean: DataFrame, lags=COHORT_LAGS) -> DataFrame:
    """Per team with a win, the share of its wins closing 0..4 calendar months after creation.

    One aggregation over the wins: the denominator counts every win (NULL ids, NULL or
    out-of-range lags included); a lag without wins gets a NULL share.
    """
    agg = filter_closed_won(clean).groupBy("team").agg(
        F.count(F.lit(1)).alias("_wins"),
        *[_lag_count(k).alias(f"_lag{k}") for k in lags],
    )
    return agg.select("team", *[_share(f"_lag{k}", "_wins").alias(share_column(k)) for k in lags])


def _stage_aggregates(stages=STAGES) -> list[Column]:
    cols = []
    for s in stages:
        in_stage = F.col("stage") == s
        cols += [
            F.sum(F.when(in_stage, F.col("amount"))).alias(f"_{s}_sum"),
            F.count(F.when(in_stage, F.lit(1))).alias(f"_{s}_rows"),
            F.count(F.when(in_stage, F.col("id"))).alias(f"{s}_count"),
        ]
    return cols


def _stage_asp(stage: str) -> Column:
    return F.when(
        F.col(f"_{stage}_rows") > 0, exact_quotient(F.col(f"_{stage}_sum"), F.col(f"_{stage}_rows"))
    ).cast(NUMERIC)


def stage_metrics(clean: DataFrame, stages=STAGES) -> DataFrame:
    """Per team: amount sums, row counts and id counts for each stage, in one aggregation.

    The ``filter`` repeats the cleaning's team test, which keeps the aggregate correct
    when a caller passes uncleaned rows; the optimizer drops it when it is redundant.
    """
    return (
        clean.filter(F.col("team").isNotNull())
        .groupBy("team")
        .agg(*_stage_aggregates(stages))
        .withColumn("region", team_to_region(F.col("team")))
    )


def stage_average_amount(clean: DataFrame, stages=STAGES) -> DataFrame:
    """Mean amount per team for each stage; NULL where the team has no row in it."""
    return stage_metrics(clean, stages).select(
        "team", "region", *[_stage_asp(s).alias(f"{s}_asp") for s in stages]
    )


def stage_opportunity_count(clean: DataFrame, stages=STAGES) -> DataFrame:
    """Opportunities with an id per team for each stage; 0 where none."""
    return stage_metrics(clean, stages).select("team", "region", *[f"{s}_count" for s in stages])


def team_deal_metrics(clean: DataFrame) -> DataFrame:
    """Region, average won and lost deal size and win rate for every team.

    Teams without won or lost opportunities are kept here with NULL metrics; the win
    rate is only evaluated for teams that have some.
    """
    m = stage_metrics(clean, (WON, LOST))
    return m.select(
        "team",
        "region",
        _stage_asp(WON).alias("closed_won_asp"),
        _stage_asp(LOST).alias("closed_lost_asp"),
        F.when(
            F.col(f"_{WON}_rows") > 0, win_rate(F.col(f"{WON}_count"), F.col(f"{LOST}_count"))
        ).cast(NUMERIC).alias("win_rate"),
    )


TEAM_INPUT_COLUMNS = (
    "team", "region", "closed_won_asp", "closed_lost_asp", "win_rate",
    *[share_column(k) for k in COHORT_LAGS],
)


def join_metrics_cohorts(clean: DataFrame) -> DataFrame:
    """Per-team deal metrics joined to the lag shares; teams that never won drop out."""
    return team_deal_metrics(clean).join(win_conversion_cohorts(clean), "team", "inner").select(
        *TEAM_INPUT_COLUMNS
    )


def team_historical_inputs(clean: DataFrame, lags=COHORT_LAGS) -> DataFrame:
    """Per team with a win: region, won and lost deal size, win rate and lag shares.

    Computed in one pass over the cleaned history, equal row for row to joining the
    deal metrics with the lag shares (``join_metrics_cohorts``). A team whose wins and
    losses all lack an id has a zero win-rate denominator, which raises.
    """
    won = F.col("stage") == WON
    lost = F.col("stage") == LOST
    agg = clean.filter(F.col("team").isNotNull()).groupBy("team").agg(
        F.sum(F.when(won, F.col("amount"))).alias("_won_sum"),
        F.count(F.when(won, F.lit(1))).alias("_won_rows"),
        F.count(F.when(won, F.col("id"))).alias("_won_ids"),
        F.sum(F.when(lost, F.col("amount"))).alias("_lost_sum"),
        F.count(F.when(lost, F.lit(1))).alias("_lost_rows"),
        F.count(F.when(lost, F.col("id"))).alias("_lost_ids"),
        *[_lag_count(k).alias(f"_lag{k}") for k in lags],
    )
    return agg.filter(F.col("_won_rows") > 0).select(
        "team",
        team_to_region(F.col("team")).alias("region"),
        exact_quotient(F.col("_won_sum"), F.col("_won_rows")).alias("closed_won_asp"),
        F.when(F.col("_lost_rows") > 0, exact_quotient(F.col("_lost_sum"), F.col("_lost_rows")))
        .cast(NUMERIC).alias("closed_lost_asp"),
        win_rate(F.col("_won_ids"), F.col("_lost_ids")).alias("win_rate"),
        *[_share(f"_lag{k}", "_won_rows").alias(share_column(k)) for k in lags],
    )


def won_amount_mean(clean: DataFrame) -> DataFrame:
    """Sum, row count and exact mean of won amounts per team with a win."""
    won = F.col("stage") == WON
    agg = clean.groupBy("team").agg(
        F.sum(F.when(won, F.col("amount"))).cast("decimal(38,2)").alias("won_sum"),
        F.count(F.when(won, F.lit(1))).alias("won_rows"),
    )
    return agg.filter(F.col("won_rows") > 0).select(
        "team", "won_sum", "won_rows",
        exact_quotient(F.col("won_sum"), F.col("won_rows")).alias("closed_won_asp"),
    )


def team_win_rate(clean: DataFrame) -> DataFrame:
    """won, lost (rows with an id) and their win rate per team with any of either."""
    m = stage_metrics(clean, (WON, LOST))
    return m.filter((F.col(f"{WON}_count") + F.col(f"{LOST}_count")) > 0).select(
        "team",
        F.col(f"{WON}_count").alias("won"),
        F.col(f"{LOST}_count").alias("lost"),
        win_rate(F.col(f"{WON}_count"), F.col(f"{LOST}_count")).alias("win_rate"),
    )
