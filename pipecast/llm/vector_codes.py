"""Compress vectors to a few bytes: each part of a vector becomes the number of its nearest codebook entry.

Components are whole numbers and so are all distances, hence codebooks and codes are the same
however Spark deals out the rows. Codebooks are learned over all rows, in a fixed number of rounds.

Most distances are never evaluated. Those from every part to a few fixed pivots are computed once
and stored. In each round the distances from pivots to entries are new, but few; the difference of
the two is a lower bound for the distance from the part to the entry. Entries are tried in the order
of their bounds, until no bound is below the nearest distance found.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .texts import stored
from .vectors import finite_vectors, to_matrix

PARTS = 8
ENTRIES = 16
ROUNDS = 6
SCALE = 4096
PIVOTS = 4
LARGEST = 1 << 26  # of a component as a whole number, so that sums of squares fit into 64 bits
SLICE_ROWS = 8192
_SLACK = 1e-6  # relative error of stored distances, which have 32 bits


class Codebooks(NamedTuple):
    """Entries by part, entry and component, and pivots by part, pivot and component."""

    entries: np.ndarray
    pivots: np.ndarray

    @property
    def sha256(self) -> str:
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()


def choose_pivots(entries: np.ndarray, count: int = PIVOTS) -> np.ndarray:
    """For each part some of its entries, each as far as possible from those before."""
    chosen = []
    for part in entries:
        at, near = [0], ((part - part[0]) ** 2).sum(1)
        while len(at) < min(count, len(part)):
            at.append(int(near.argmax()))
            near = np.minimum(near, ((part - part[at[-1]]) ** 2).sum(1))
        chosen.append(part[at])
    return np.stack(chosen)


def pivot_distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """The distance from each part (row, part, component) to each pivot of its position."""
    return np.stack([np.sqrt(((vectors - pivots[None, :, k]) ** 2).sum(2)) for k in range(pivots.shape[1])], 2)


def nearest_entries(vectors: np.ndarray, to_pivots: np.ndarray, books: Codebooks) -> tuple[np.ndarray, np.ndarray, int]:
    """For each part the nearest entry (the first of equals), its squared distance, and how many distances were evaluated in all."""
    rows, parts, size = vectors.shape
    of_entries = np.sqrt(((books.entries[:, None] - books.pivots[:, :, None]) ** 2).sum(3))  # part, pivot, entry
    bounds = np.zeros((rows, parts, books.entries.shape[1]))
    for k in range(books.pivots.shape[1]):
        a, b = to_pivots[:, :, k, None].astype(float), of_entries[None, :, k]
        np.maximum(bounds, np.abs(a - b) - _SLACK * (a + b + 1), out=bounds)
    bounds = bounds.reshape(rows * parts, -1)
    order = np.argsort(bounds, axis=1, kind="stable")
    flat, position = vectors.reshape(rows * parts, size), np.tile(np.arange(parts), rows)
    best, code = np.full(rows * parts, np.iinfo(np.int64).max), np.zeros(rows * parts, np.int64)
    live, evaluated = np.arange(rows * parts), 0
    for step in range(order.shape[1]):
        entry = order[live, step]
        bound = bounds[live, entry]
        open_ = bound * np.abs(bound) <= best[live]  # all later bounds are no smaller, so others are done
        live, entry = live[open_], entry[open_]
        if not len(live):
            break
        distance = ((flat[live] - books.entries[position[live], entry]) ** 2).sum(1)
        nearer = (distance < best[live]) | ((distance == best[live]) & (entry < code[live]))
        best[live[nearer]], code[live[nearer]] = distance[nearer], entry[nearer]
        evaluated += len(live)
    return code.reshape(rows, parts), best.reshape(rows, parts), evaluated


def _parts_of(rows: DataFrame, size: int, pivots: np.ndarray) -> DataFrame:
    """(vec_id, label, parts, to_pivots): whole numbers and distances that every round reads."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = to_matrix(batch["parts"], size).astype(np.int64)
            far = pivot_distances(vectors.reshape(len(vectors), PARTS, -1), pivots).astype(np.float32)
            cuts = pa.array(np.arange(len(vectors) + 1, dtype=np.int32) * (PARTS * pivots.shape[1]))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(cuts, pa.array(far.ravel()))],
                                             names=[*batch.schema.names, "to_pivots"])

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema)
    return stored(rows.mapInArrow(run, f"{fields}, to_pivots array<float>"))


def _assigned(batches: Iterator[pa.RecordBatch], size: int, books: Codebooks) -> Iterator[tuple]:
    for whole in batches:
        for first in range(0, whole.num_rows, SLICE_ROWS):
            batch = whole.slice(first, SLICE_ROWS)
            vectors = to_matrix(batch["parts"], size).astype(np.int64).reshape(batch.num_rows, PARTS, -1)
            far = to_matrix(batch["to_pivots"], PARTS * books.pivots.shape[1]).reshape(batch.num_rows, PARTS, -1)
            yield batch, vectors, *nearest_entries(vectors, far, books)[:2]


def _next_entries(parts: DataFrame, size: int, books: Codebooks) -> np.ndarray:
    """Entries moved to the rounded-down mean of the parts nearest to them; those without any stay."""
    count, width = books.entries.shape[1], size // PARTS

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros((PARTS * count, width), np.int64), np.zeros(PARTS * count, np.int64)
        for _, vectors, codes, _ in _assigned(batches, size, books):
            slot = (codes + np.arange(PARTS) * count).ravel()
            order = np.argsort(slot, kind="stable")
            slots, first = np.unique(slot[order], return_index=True)
            sums[slots] += np.add.reduceat(vectors.reshape(-1, width)[order], first)
            counts += np.bincount(slot, minlength=len(counts))
        used = np.repeat(counts > 0, width)
        yield pa.RecordBatch.from_arrays([pa.array(x[used]) for x in (np.arange(sums.size), sums.ravel(), np.repeat(counts, width))],
                                         names=["at", "total", "n"])

    found = parts.select("parts", "to_pivots").mapInArrow(run, "at long, total long, n long")
    found = found.groupBy("at").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).toPandas()  # at most one row for each component
    entries = books.entries.copy().ravel()
    entries[found["at"].to_numpy(np.int64)] = found["total"].to_numpy(np.int64) // found["n"].to_numpy(np.int64)
    return entries.reshape(books.entries.shape)


def compress_vectors(rows: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", label: str = "label") -> tuple[DataFrame, Codebooks]:
    """(vec_id, label, code, error) for each row with a usable vector, and the codebooks.

    ``code`` has two hexadecimal digits for each part; ``error`` is the squared distance between
    the vector and what its code stands for, in units of 1/4096. Codebooks start from the vectors
    with the smallest ids. Rows are left out whose vector is null, holds null or non-finite numbers or
    any beyond 16,384, or has another length than most. Of repeated rows each gets the same code. The
    length must be a multiple of eight. Without usable rows the result and the codebooks are empty.
    """
    rows, size = finite_vectors(rows.select(F.col(vec_id).alias("vec_id"), F.col(label).alias("label"), F.col(vector).alias("vector")), "vector")
    if size % PARTS:
        raise ValueError(f"vectors of {size} components can't be cut into {PARTS} equal parts")
    whole = F.transform("vector", lambda x: F.floor(x.cast("double") * SCALE))
    rows = rows.where(~F.exists("vector", lambda x: F.abs(x) > LARGEST // SCALE)).select("vec_id", "label", whole.cast("array<int>").alias("parts"))
    first = rows.select("vec_id", "parts").orderBy(F.col("vec_id").isNull(), "vec_id", "parts").limit(ENTRIES).collect()
    entries = np.array([r["parts"] for r in first], np.int64).reshape(len(first), PARTS, size // PARTS).transpose(1, 0, 2)
    if not first:
        return rows.select("vec_id", "label", F.lit("").alias("code"), F.lit(0).cast("long").alias("error")), Codebooks(entries, entries)
    books = Codebooks(entries, choose_pivots(entries))
    parts = _parts_of(rows, size, books.pivots)
    for _ in range(ROUNDS):
        books = books._replace(entries=_next_entries(parts, size, books))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, _, codes, distances in _assigned(batches, size, books):
            text = [row.tobytes().hex() for row in codes.astype(np.uint8)]
            yield pa.RecordBatch.from_arrays([batch["vec_id"], batch["label"], pa.array(text), pa.array(distances.sum(1))],
                                             names=["vec_id", "label", "code", "error"])

    kinds = {f.name: f.dataType.simpleString() for f in parts.schema}
    return parts.mapInArrow(run, f"vec_id {kinds['vec_id']}, label {kinds['label']}, code string, error long"), books


def compression_report(rows: DataFrame) -> DataFrame:
    """Each vector's code and error beside the error of all vectors with its label, and a checksum of the codebooks."""
    codes, books = compress_vectors(rows)
    codes = stored(codes)
    totals = codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return codes.join(totals, F.expr("label <=> of"), "left").select(
        "vec_id", "code", "error", "label_error", F.lit(books.sha256).alias("codebooks_sha256"))
