"""Texts of Arrow batches as numpy arrays, and tables written between steps.

Operators that need Python read their documents through ``with_columns``: Spark deals out
the rows, and each task works through small slices of whole texts, so its memory follows
the longest single text and not the table.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable, Iterator
from contextvars import ContextVar
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from pipecast.session import storage_root

SLICE_BYTES = 2 << 20
_PAD = 16
_LONG_SPAN = 256
_steps: ContextVar[list[str] | None] = ContextVar("steps", default=None)  # folders to remove later

LOWER_ASCII = np.arange(256, dtype=np.uint8)
LOWER_ASCII[ord("A"):ord("Z") + 1] += 32

# Bytes of words in the two senses used here: runs of digits, letters and anything beyond
# ASCII; and runs of anything but white space.
LETTERS_AND_DIGITS = np.zeros(256, bool)
LETTERS_AND_DIGITS[ord("0"):ord("9") + 1] = True
LETTERS_AND_DIGITS[ord("a"):ord("z") + 1] = True
LETTERS_AND_DIGITS[ord("A"):ord("Z") + 1] = True
LETTERS_AND_DIGITS[128:] = True
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[9, 10, 11, 12, 13, 32]] = False

_KEEP = np.array([(1 << (8 * n)) - 1 for n in range(9)], np.uint64)
_MIX = np.uint64(0xD6E8FEB86659FD93)
_HALF = np.uint64(32)


class Texts(NamedTuple):
    """UTF-8 bytes of several texts, end to end, with a few spare bytes behind them."""

    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def size(self) -> int:
        return int(self.offsets[-1])

    def lower(self) -> Texts:
        return Texts(LOWER_ASCII[self.data], self.offsets)

    def words(self, is_word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and end of every word, and the number of words before each text and after the last."""
        size = self.size
        inside = is_word[self.data[:size]]
        borders = self.offsets[(self.offsets > 0) & (self.offsets < size)]
        before = np.zeros(size + 1, bool)
        before[1:] = inside
        before[borders] = False
        starts = np.flatnonzero(inside > before[:-1])
        after = np.zeros(size + 1, bool)
        after[:-1] = inside
        after[borders] = False
        ends = np.flatnonzero(inside > after[1:]) + 1
        return starts, ends, np.searchsorted(starts, self.offsets)


def to_texts(column: pa.Array) -> Texts:
    """Null counts as an empty text."""
    if column.null_count:
        column = pc.fill_null(column, "")
    wide = pa.types.is_large_string(column.type)
    offsets = np.frombuffer(column.buffers()[1], np.int64 if wide else np.int32) if len(column) else np.zeros(1)
    offsets = offsets[column.offset:column.offset + len(column) + 1].astype(np.int64)
    first, last = int(offsets[0]), int(offsets[-1])
    data = np.zeros(last - first + _PAD, np.uint8)
    if last > first:
        data[:last - first] = np.frombuffer(column.buffers()[2], np.uint8)[first:last]
    return Texts(data, offsets - first)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers in place, one to one."""
    for _ in range(2):
        values ^= values >> _HALF
        values *= _MIX
    values ^= values >> _HALF
    return values


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of bytes, eight bytes at a time for all spans at once."""
    eights = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    sizes = ends - starts
    hashes = mix(sizes.astype(np.uint64) ^ _MIX)
    at, left, live = starts, np.minimum(sizes, _LONG_SPAN), slice(None)
    while len(at):
        hashes[live] = mix(hashes[live] ^ (eights[at] & _KEEP[np.minimum(left, 8)]))
        more = np.flatnonzero(left > 8)
        live = more if isinstance(live, slice) else live[more]
        at, left = at[more] + 8, left[more] - 8
    for i in np.flatnonzero(sizes > _LONG_SPAN):
        digest = hashlib.blake2b(data[starts[i]:ends[i]], digest_size=8).digest()
        hashes[i] = int.from_bytes(digest, "little")
    return hashes


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """start, start + 1, … for each start, size of them, end to end."""
    before = np.cumsum(sizes) - sizes
    return np.repeat(starts - before, sizes) + np.arange(int(sizes.sum()))


def slices(batch: pa.RecordBatch, column: str) -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """Runs of rows with few bytes of text each; a longer text makes a slice of its own."""
    at = batch.schema.get_field_index(column)
    sizes = pc.fill_null(pc.binary_length(batch.column(at)), 0).to_numpy(zero_copy_only=False)
    total, first = np.cumsum(sizes, dtype=np.int64), 0
    while first < batch.num_rows:
        used = int(total[first - 1]) if first else 0
        last = max(first + 1, int(np.searchsorted(total, used + SLICE_BYTES, "right")))
        part = batch.slice(first, last - first)
        yield part, to_texts(part.column(at))
        first = last


def with_columns(
    docs: DataFrame, column: str, fields: list[StructField], make: Callable[[pa.RecordBatch, Texts], list]
) -> DataFrame:
    """Each row of ``docs`` with further columns that ``make`` computes from a slice of texts.

    A column of ``docs`` that has the name of a new one, in any letter case, gives way to it.
    """
    new = {f.name.lower() for f in fields}
    kept = [f.name for f in docs.schema if f.name.lower() not in new]
    schema = StructType([docs.schema[name] for name in kept] + fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in slices(batch, column):
                made = [x if isinstance(x, pa.Array) else pa.array(x) for x in make(part, texts)]
                old = [part.column(part.schema.get_field_index(name)) for name in kept]
                yield pa.RecordBatch.from_arrays(old + made, names=kept + [f.name for f in fields])

    return docs.mapInArrow(run, schema)


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once, in the folder that the whole cluster shares, and read back.

    Later steps read the files and not the steps before, also after executors were lost.
    Spark knows the size of files, so it broadcasts small tables, and it splits hot keys
    when it joins them.
    """
    spark = df.sparkSession
    path = f"{storage_root(spark)}/steps/{uuid.uuid4().hex}"
    if (steps := _steps.get()) is not None:
        steps.append(path)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def stored_result(spark: SparkSession, make: Callable[[], DataFrame]) -> DataFrame:
    """What ``make`` returns, stored; the tables that ``stored`` has written on the way to it are removed."""
    steps: list[str] = []
    before = _steps.set(steps)
    try:
        try:
            result = make()
        finally:
            _steps.reset(before)
        return stored(result)
    finally:
        for step in steps:
            path = spark._jvm.org.apache.hadoop.fs.Path(step)
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def numbered_rows(docs: DataFrame) -> DataFrame:
    """(_row, _doc): the rows of ``docs``, each with a number that stays the same whenever they are read."""
    return stored(docs.select(F.monotonically_increasing_id().alias("_row"), F.struct(*docs.columns).alias("_doc")))
