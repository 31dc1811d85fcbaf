"""Typed readers of the source tables.

Each reader hands Parquet the declared schema, so the scan reads exactly those columns
(no schema inference over many footers) and the optimizer can push filters and column
pruning into it. Before that, the stored schema is compared with the declared one: a
column stored as a type that cannot be read as the declared one is an error, never a
silent NULL. Integral and decimal columns may be stored narrower than declared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ByteType,
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    ShortType,
    StructType,
)

from .schemas import CHANGES, OPPORTUNITIES, SEASONALITY, SOURCES, TARGETS


class SchemaMismatch(ValueError):
    """A stored column cannot be read as its declared type."""


_INTEGRAL_WIDTH = {ByteType(): 1, ShortType(): 2, IntegerType(): 4, LongType(): 8}


def _readable_as(stored: DataType, declared: DataType) -> bool:
    if stored == declared:
        return True
    if stored in _INTEGRAL_WIDTH and declared in _INTEGRAL_WIDTH:
        return _INTEGRAL_WIDTH[stored] <= _INTEGRAL_WIDTH[declared]
    if isinstance(stored, DecimalType) and isinstance(declared, DecimalType):
        return stored.scale <= declared.scale and (
            stored.precision - stored.scale <= declared.precision - declared.scale
        )
    return False


def validate_schema(stored: StructType, declared: StructType, table: str) -> None:
    """Raise ``SchemaMismatch`` unless every declared column is stored readably."""
    fields = {f.name: f.dataType for f in stored.fields}
    problems = []
    for field in declared.fields:
        if field.name not in fields:
            problems.append(f"{field.name}: missing")
        elif not _readable_as(fields[field.name], field.dataType):
            problems.append(
                f"{field.name}: stored {fields[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{table}: " + "; ".join(problems))


def read_declared(spark: SparkSession, path: str, schema: StructType, table: str = "") -> DataFrame:
    """Read a Parquet source at ``path`` with its declared ``schema`` enforced."""
    stored = spark.read.parquet(path).schema
    validate_schema(stored, schema, table or path)
    return spark.read.schema(schema).parquet(path)


def source_path(source_dir: str, table: str) -> str:
    """Location of a source table inside a folder of Parquet tables."""
    return f"{source_dir.rstrip('/')}/{table}.parquet"


def read_source(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """Read one of the known source tables from ``source_dir`` with its declared types."""
    return read_declared(spark, source_path(source_dir, table), SOURCES[table], table)


def scan_opportunities(spark: SparkSession, source_dir: str) -> DataFrame:
    """Opportunity history: id, company, team, amount, stage, created, age."""
    return read_declared(spark, source_path(source_dir, "historical_optys_raw"), OPPORTUNITIES,
                         "historical_optys_raw")


def scan_seasonality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly seasonality weights: year, month, rev_percentage."""
    return read_declared(spark, source_path(source_dir, "revenue_seasonality_raw"), SEASONALITY,
                         "revenue_seasonality_raw")


def scan_revenue_targets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Annual regional revenue targets: year, region, rev_target."""
    return read_declared(spark, source_path(source_dir, "revenue_targets_raw"), TARGETS,
                         "revenue_targets_raw")


def scan_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Opportunity change log, as a batch."""
    return read_declared(spark, source_path(source_dir, "opty_changes"), CHANGES, "opty_changes")
