"""Columns of vectors as numpy arrays."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def finite_vectors(rows: DataFrame, vector: str) -> tuple[DataFrame, int]:
    """The rows whose vector has finite numbers only and as many as most others (a tie goes to the longer), and that length.

    Without any such row the length is 0.
    """
    finite = rows.where(F.col(vector).isNotNull() & ~F.coalesce(
        F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))), F.lit(True)))
    sizes = finite.groupBy(F.size(vector).alias("size")).agg(F.count("*").alias("count"))
    common = sizes.where("size > 0").orderBy(F.desc("count"), F.desc("size")).first()
    size = common["size"] if common else 0
    return finite.where(F.size(vector) == size), size


def to_matrix(column: pa.Array, size: int) -> np.ndarray:
    """One row of doubles for each vector; all have the same size."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), size)
