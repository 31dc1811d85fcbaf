"""A quality classifier: boosted trees over statistics of whole texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField

from .boosting import Trees, fit_trees
from .texts import NOT_SPACE, Texts, hash_spans, mix, with_columns

TRAINING_ROWS = 20_000

# Kinds of bytes whose shares of a text are statistics: small letters, capitals, digits,
# blanks, line ends, marks of sentences, other ASCII signs, and bytes beyond ASCII.
_KIND = np.full(256, 6, np.uint8)
for _kind, _bytes in enumerate((b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t", b"\n\r", b".,;:'\"()-")):
    _KIND[list(_bytes)] = _kind
_KIND[128:] = 7


def text_statistics(texts: Texts) -> np.ndarray:
    """A row of statistics for each text; an empty text has zeros."""
    sizes = np.diff(texts.offsets).astype(float)
    kinds = _KIND[texts.data[:texts.size]]
    shares = []
    for kind in range(8):
        before = np.zeros(len(kinds) + 1, np.int64)
        np.cumsum(kinds == kind, out=before[1:])
        shares.append(np.diff(before[texts.offsets]) / np.maximum(sizes, 1))
    starts, ends, before = texts.words(NOT_SPACE)
    words = np.diff(before)
    lengths = np.concatenate([[0], np.cumsum(ends - starts)])
    squares = np.concatenate([[0], np.cumsum((ends - starts) ** 2)])
    mean = (lengths[before[1:]] - lengths[before[:-1]]) / np.maximum(words, 1)
    spread = (squares[before[1:]] - squares[before[:-1]]) / np.maximum(words, 1) - mean**2
    doc = np.repeat(np.arange(len(texts)), words)
    hashes = hash_spans(texts.data, starts, ends)
    follow = hashes[:-1] * np.uint64(3) + hashes[1:]
    distinct = []
    for values, of in ((hashes, doc), (follow, doc[1:])):
        own = np.sort(mix(values ^ of.astype(np.uint64)) >> np.uint64(24) | of.astype(np.uint64) << np.uint64(40))
        own = own[np.append(True, own[1:] != own[:-1])] if len(own) else own
        distinct.append(np.bincount((own >> np.uint64(40)).astype(np.int64), minlength=len(texts)) / np.maximum(words, 1))
    return np.stack([np.log1p(sizes), np.log1p(words), mean, np.sqrt(np.maximum(spread, 0)), *distinct, *shares], 1)


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int = TRAINING_ROWS) -> DataFrame:
    """Up to ``rows`` labelled documents, chosen by a hash of their ids, as doc_id, text and label."""
    chosen = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull()).select("doc_id", F.col(label).alias("label"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(rows)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # at most ``rows`` pairs of numbers


def fit_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", rows: int = TRAINING_ROWS) -> Trees:
    """Fit trees on up to ``rows`` labelled documents, whose statistics (not texts) go to the driver."""
    statistics = StructField("statistics", ArrayType(DoubleType()))
    sample = with_columns(labelled_sample(docs, labels, label, rows), "text", [statistics], lambda _, texts: [
        pa.array(list(text_statistics(texts)), pa.list_(pa.float64()))])
    known = sample.select("doc_id", "label", "statistics").toPandas().sort_values(["doc_id", "label"], kind="stable")
    table = np.stack(known["statistics"]) if len(known) else np.zeros((0, 14))
    return fit_trees(table, known["label"].to_numpy(float))


def score_quality(docs: DataFrame, trees: Trees, text: str = "text", score: str = "score") -> DataFrame:
    """``docs`` with the probability that a text is of good quality. Null counts as an empty text, which
    gets a score too; repeated rows get equal ones. A column of the score's name is replaced."""
    return with_columns(docs, text, [StructField(score, DoubleType())], lambda _, texts: [trees.predict(text_statistics(texts))])


def held_out(part: int, parts: int) -> Column:
    """Whether a row belongs to the part of all documents kept from training, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == part, F.lit(False))


def quality_report(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Scores of all documents, with trees fitted on two thirds of the labels."""
    scored = score_quality(docs.select("doc_id", "text"), fit_quality(docs, labels.where(~held_out(1, 3))))
    return scored.select("doc_id", held_out(1, 3).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
