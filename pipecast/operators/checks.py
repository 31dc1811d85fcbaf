"""Data tests on the cleaned opportunities: id unique, id not NULL, stage accepted.

Each test returns its violations as a DataFrame, so nothing reaches the driver but a
count when a caller asks for one. The uniqueness test groups by id with map-side partial
counts, so a heavily repeated id costs one row per task, not one task for all its rows.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import STAGES

CHECK_NAMES = ("unique_id", "not_null_id", "accepted_values_stage")
REASONS = ("id_null", "id_repeated", "stage_not_accepted")


def check_unique(df: DataFrame, columns=("id",)) -> DataFrame:
    """Non-NULL key values occurring on more than one row, with their row count ``n``."""
    cols = list(columns)
    keyed = df.filter(reduce(and_, [F.col(c).isNotNull() for c in cols]))
    return keyed.groupBy(*cols).agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1)


def check_not_null(df: DataFrame, column: str = "id") -> DataFrame:
    """Rows whose ``column`` is NULL, all columns kept."""
    return df.filter(F.col(column).isNull())


def check_accepted_values(df: DataFrame, column: str = "stage", values=STAGES) -> DataFrame:
    """Distinct non-NULL values outside ``values`` (exact comparison) with their row count."""
    bad = df.filter(F.col(column).isNotNull() & ~F.col(column).isin(list(values)))
    return bad.groupBy(F.col(column)).agg(F.count(F.lit(1)).alias("n"))


def _summary_row(name: str, failures: DataFrame) -> DataFrame:
    return failures.select(
        F.lit(name).alias("check"),
        F.col("failures").cast("bigint").alias("failures"),
        F.when(F.col("failures") == 0, "pass").otherwise("fail").alias("status"),
    )


def summarize_violations(violations: dict[str, DataFrame]) -> DataFrame:
    """Three rows (check, failures, status) from the violations of ``check_violations``.

    failures: distinct repeated ids, rows with NULL id, distinct unaccepted stages; each
    violation frame already has one row per such item. Passing the stored violation
    tables summarizes without reading the history again.
    """
    rows = None
    for name in CHECK_NAMES:
        row = _summary_row(name, violations[name].agg(F.count(F.lit(1)).alias("failures")))
        rows = row if rows is None else rows.unionByName(row)
    return rows


def check_summary(clean: DataFrame) -> DataFrame:
    """Exactly three rows (check, failures, status) for the three tests on ``clean``."""
    return summarize_violations(check_violations(clean))


def check_violations(clean: DataFrame) -> dict[str, DataFrame]:
    """The violating rows of each test, for storing beside the summary."""
    return {
        "unique_id": check_unique(clean),
        "not_null_id": check_not_null(clean),
        "accepted_values_stage": check_accepted_values(clean),
    }


def tag_failed_checks(clean: DataFrame, repeated: DataFrame, values=STAGES) -> DataFrame:
    """``clean`` with ``reasons``, the sorted names of the tests each row fails.

    ``repeated`` holds the ids that ``check_unique`` found. Where it is a stored table, Spark
    broadcasts it if it is small, and otherwise splits an id that holds very many rows.
    """
    rows = clean.join(repeated.select("id", F.lit(True).alias("_repeated")), "id", "left")
    stage = F.col("stage")
    reasons = F.array_compact(F.array(
        F.when(F.col("id").isNull(), F.lit("id_null")),
        F.when(F.col("_repeated"), F.lit("id_repeated")),
        F.when(stage.isNotNull() & ~stage.isin(list(values)), F.lit("stage_not_accepted")),
    ))
    return rows.select(*clean.columns, F.array_sort(reasons).alias("reasons"))
