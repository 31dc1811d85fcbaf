"""Write token ids of documents in a compact binary form, and read them back.

Frequent ids get small numbers. A number takes one to four whole bytes; how many is kept
apart, two bits each, in control bytes. So numpy decodes a block by looking up the control
bytes in a table, without a loop over ids.

The folder holds ``ranks`` (the id of each number) and ``blocks``. A row of ``blocks`` has
some documents in ascending order of their ids; file and block numbers follow that order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType

from .texts import slices
from .tokens import encoder, with_end

BLOCK_TOKENS = 1 << 18

# Sizes in bytes of the four numbers that a control byte describes.
SIZES = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3).astype(np.uint8) + 1
_FOUR = np.arange(4, dtype=np.uint8)


def encode_numbers(numbers: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and data bytes of unsigned 32-bit numbers."""
    sizes = 1 + (numbers >= 1 << 8) + (numbers >= 1 << 16).astype(np.uint8) + (numbers >= 1 << 24)
    codes = np.zeros(-(-len(numbers) // 4) * 4, np.uint8)
    codes[:len(numbers)] = sizes - 1
    control = (codes.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(1, dtype=np.uint8)
    data = numbers.astype("<u4").view(np.uint8).reshape(-1, 4)[_FOUR < sizes[:, None]]
    return control.tobytes(), data.tobytes()


def decode_numbers(control: bytes, data: bytes, count: int) -> np.ndarray:
    sizes = SIZES[np.frombuffer(control, np.uint8)].reshape(-1)[:count]
    numbers = np.zeros((count, 4), np.uint8)
    numbers[_FOUR < sizes[:, None]] = np.frombuffer(data, np.uint8)
    return numbers.reshape(-1).view("<u4")


def count_tokens(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """How often each id occurs in the column ``text``: at most one row for each id of the tokenizer."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(0, np.int64)
        for batch in batches:
            for _, texts in slices(batch, "text"):
                some = np.bincount(encoder(tokenizer).encode(texts)[0], minlength=max(len(counts), end_id + 1))
                some[end_id] += len(texts)
                some[:len(counts)] += counts
                counts = some
        ids = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(counts[ids])], names=["id", "n"])

    return docs.select("text").mapInArrow(run, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))


def write_token_files(
    docs: DataFrame, path: str, tokenizer: str, end_id: int, doc_id: str = "doc_id", text: str = "text"
) -> None:
    """Write the ids of all documents, each with ``end_id`` at its end, to the new folder ``path``.

    ``tokenizer`` is the content of a tokenizer file. A null or empty text has the end id
    alone. Null ids come first; rows that share an id follow each other in the order of
    their texts. Other columns are left out.
    """
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    spark = docs.sparkSession
    ranked = count_tokens(docs, tokenizer, end_id).orderBy(F.desc("n"), "id").toPandas()["id"].to_numpy()
    spark.createDataFrame([(ranked.tolist(),)], "ids array<long>").write.parquet(f"{path}/ranks")
    rank_of = np.zeros(int(ranked.max(initial=0)) + 1, np.uint32)
    rank_of[ranked] = np.arange(len(ranked))
    schema = StructType([
        StructField("file", LongType()), StructField("block", LongType()), StructField("first_token", LongType()),
        StructField("doc_ids", ArrayType(docs.schema["doc_id"].dataType)), StructField("lengths", ArrayType(LongType())),
        StructField("control", BinaryType()), StructField("data", BinaryType()),
    ])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file, block, first = TaskContext.get().partitionId(), 0, 0
        keys, lengths, parts, held = [], [], [], 0

        def row() -> pa.RecordBatch:
            control, data = encode_numbers(rank_of[np.concatenate(parts)])
            values = [file, block, first, pa.concat_arrays(keys), np.concatenate(lengths), control, data]
            return pa.RecordBatch.from_arrays([
                *(pa.array([v], pa.int64()) for v in values[:3]),
                *(pa.ListArray.from_arrays(pa.array([0, len(v)], pa.int32()), v if isinstance(v, pa.Array) else pa.array(v))
                  for v in values[3:5]),
                *(pa.array([v], pa.binary()) for v in values[5:]),
            ], names=schema.names)

        for batch in batches:
            for part, texts in slices(batch, "text"):
                ids, before = with_end(*encoder(tokenizer).encode(texts), end_id)
                keys.append(part["doc_id"])
                lengths.append(np.diff(before))
                parts.append(ids)
                held += len(ids)
                if held >= BLOCK_TOKENS:
                    yield row()
                    block, first = block + 1, first + held
                    keys, lengths, parts, held = [], [], [], 0
        if held:
            yield row()

    # The text's hash in the ranges splits an id that many rows share.
    ordered = docs.withColumn("_hash", F.xxhash64("text")).repartitionByRange("doc_id", "_hash")
    ordered = ordered.sortWithinPartitions("doc_id", "_hash", "text").drop("_hash")
    ordered.mapInArrow(run, schema).write.option("compression", "zstd").parquet(f"{path}/blocks")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Per document: doc_id, start (ids of all documents before it), n_tokens and its ids as
    unsigned 32-bit little-endian integers."""
    blocks = spark.read.parquet(f"{path}/blocks")
    ranked = np.array(spark.read.parquet(f"{path}/ranks").first()[0], np.uint32)
    total = F.aggregate("lengths", F.lit(0).cast("long"), lambda x, n: x + n)
    files = blocks.groupBy("file").agg(F.max(F.col("first_token") + total).alias("n")).orderBy("file").toPandas()
    before = dict(zip(files["file"].tolist(), (files["n"].cumsum() - files["n"]).tolist()))
    schema = StructType([
        StructField("doc_id", blocks.schema["doc_ids"].dataType.elementType), StructField("start", LongType()),
        StructField("n_tokens", LongType()), StructField("ids", BinaryType()),
    ])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                block = {name: batch.column(k)[i] for k, name in enumerate(batch.schema.names)}
                lengths = np.array(block["lengths"].as_py(), np.int64)
                numbers = decode_numbers(block["control"].as_py(), block["data"].as_py(), int(lengths.sum()))
                ids, ends = ranked[numbers].astype("<u4").tobytes(), np.cumsum(lengths)
                starts = ends - lengths
                yield pa.RecordBatch.from_arrays([
                    block["doc_ids"].values, pa.array(before[block["file"].as_py()] + block["first_token"].as_py() + starts),
                    pa.array(lengths), pa.array([ids[4 * a:4 * b] for a, b in zip(starts.tolist(), ends.tolist())], pa.binary()),
                ], names=schema.names)

    return blocks.mapInArrow(run, schema)


def token_file_report(read: DataFrame) -> DataFrame:
    """Where each document's ids lie, with a checksum in their place."""
    return read.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
