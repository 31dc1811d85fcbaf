"""Declared column types of the source tables."""

from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

OPPORTUNITIES = StructType([
    StructField("id", LongType()),
    StructField("company", StringType()),
    StructField("team", StringType()),
    StructField("amount", DecimalType(18, 2)),
    StructField("stage", StringType()),
    StructField("created", DateType()),
    StructField("age", IntegerType()),
])

SEASONALITY = StructType([
    StructField("year", IntegerType()),
    StructField("month", StringType()),
    StructField("rev_percentage", DecimalType(12, 9)),
])

TARGETS = StructType([
    StructField("year", IntegerType()),
    StructField("region", StringType()),
    StructField("rev_target", LongType()),
])

CHANGES = StructType([
    StructField("change_id", LongType()),
    StructField("id", LongType()),
    StructField("op", StringType()),
    StructField("company", StringType()),
    StructField("team", StringType()),
    StructField("amount", DecimalType(18, 2)),
    StructField("stage", StringType()),
    StructField("created", DateType()),
    StructField("age", IntegerType()),
    StructField("changed_at", TimestampType()),
    StructField("logged_at", TimestampType()),
])

# Source table name -> declared schema.
SOURCES = {
    "historical_optys_raw": OPPORTUNITIES,
    "revenue_seasonality_raw": SEASONALITY,
    "revenue_targets_raw": TARGETS,
    "opty_changes": CHANGES,
}
