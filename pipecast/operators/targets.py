"""Monthly revenue targets: annual regional targets spread over months by seasonality.

Both planning sheets hold a few rows per year and do not grow with the history, so these
plans are small; Spark's size-based join selection (re-checked at runtime by adaptive
execution) broadcasts them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import (
    cast_to_date,
    month_name_to_date_string,
    scale_revenue_target,
    shift_month_back,
    split_regional_target,
)
from ..functions.columns import TARGET_MULTIPLIER
from ..functions.decimals import exact_quotient


def join_seasonality_targets(seasonality: DataFrame, targets: DataFrame) -> DataFrame:
    """Each month's weight paired with every regional target of the same year.

    A left join: a month whose year has no target (or a NULL year) keeps one row with
    NULL region and target; repeated rows on either side multiply.
    """
    s = seasonality.alias("s")
    t = targets.alias("t")
    return s.join(t, F.col("s.year") == F.col("t.year"), "left").select(
        F.col("s.year").alias("year"),
        F.col("s.month").alias("month"),
        F.col("s.rev_percentage").alias("rev_percentage"),
        F.col("t.region").alias("region"),
        F.col("t.rev_target").alias("rev_target"),
    )


def scale_revenue_targets(paired: DataFrame, multiplier: int = TARGET_MULTIPLIER) -> DataFrame:
    """Monthly revenue target per paired row: weight × annual target × multiplier."""
    return paired.select(
        "year", "month", "region",
        scale_revenue_target(F.col("rev_percentage"), F.col("rev_target"), multiplier).alias("revenue_target"),
    )


def month_dates(seasonality: DataFrame) -> DataFrame:
    """Each seasonality row with its first-of-month date string (NULL for unknown names)."""
    return seasonality.select(
        "year", "month", month_name_to_date_string(F.col("year"), F.col("month")).alias("date")
    )


def monthly_revenue_targets(
    seasonality: DataFrame, targets: DataFrame, multiplier: int = TARGET_MULTIPLIER
) -> DataFrame:
    """year, date ('YYYY-MM-01' string), region and monthly revenue_target."""
    paired = join_seasonality_targets(seasonality, targets)
    return paired.select(
        "year",
        month_name_to_date_string(F.col("year"), F.col("month")).alias("date"),
        "region",
        scale_revenue_target(F.col("rev_percentage"), F.col("rev_target"), multiplier).alias("revenue_target"),
    )


def normalized_revenue_targets(
    seasonality: DataFrame, targets: DataFrame, multiplier: int = TARGET_MULTIPLIER
) -> DataFrame:
    """``monthly_revenue_targets`` with ``normalized_revenue_target``: what the month gets if its
    year's weights are scaled to a sum of one. NULL where they add up to zero."""
    sums = seasonality.groupBy("year").agg(F.sum("rev_percentage").alias("weights"))
    paired = join_seasonality_targets(seasonality, targets).join(sums, "year", "left")
    target = scale_revenue_target(F.col("rev_percentage"), F.col("rev_target"), multiplier)
    return paired.select(
        "year",
        month_name_to_date_string(F.col("year"), F.col("month")).alias("date"),
        "region",
        target.alias("revenue_target"),
        F.when(F.col("weights") != 0, exact_quotient(target, F.col("weights"))).alias("normalized_revenue_target"),
    )


def split_regional_targets(monthly: DataFrame) -> DataFrame:
    """Monthly targets with a region, plus each team's share of it (``team_target``)."""
    return monthly.filter(F.col("region").isNotNull()).select(
        "year", "date", "region", "revenue_target",
        split_regional_target(F.col("region"), F.col("revenue_target")).alias("team_target"),
    )


def target_months(monthly: DataFrame) -> DataFrame:
    """The date strings of the monthly targets with their calendar dates."""
    return monthly.select("date", cast_to_date(F.col("date")).alias("month"))


def shifted_target_months(monthly: DataFrame, lags=(1, 2, 3, 4)) -> DataFrame:
    """Each distinct planning month moved back by each lag."""
    months = target_months(monthly).select("month").filter(F.col("month").isNotNull()).distinct()
    ks = F.explode(F.array(*[F.lit(k) for k in lags])).alias("k")
    return months.select("month", ks).select(
        "month", F.col("k").cast("int").alias("k"), shift_month_back(F.col("month"), F.col("k")).alias("shifted")
    )
