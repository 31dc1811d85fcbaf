"""Find the nearest vectors by cosine with a forest of random-projection trees.

Each inner node of a tree projects vectors on a random direction and splits them at the median, so
leaves hold about as many vectors each. A query goes down all trees at once: one queue holds the
branches of all trees, ordered by how far the query lies beyond the splits on the way, and the
nearest branch is next. Vectors of the leaves reached that way are candidates, whose cosines are then
computed exactly.

The trees are fitted on a bounded sample of vectors, which also tells how many leaves queries must
reach: as many as find the wanted share of true neighbours within the sample. In a larger table
neighbours are closer and easier to find. Every vector is then put into its leaf of each tree, and
Spark brings queries and leaves together.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from heapq import heappop, heappush
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .texts import stored
from .vectors import finite_vectors, to_matrix

TREES = 4
SAMPLE_ROWS = 16_384  # vectors that the trees are fitted on
LEAF_ROWS = 256  # of these in a leaf, at least
TEST_QUERIES = 256
RECALL = 0.97  # share of true neighbours to find in the sample
BLOCK_ROWS = 65_536  # of a leaf that one task compares with queries
BLOCK_QUERIES = 16_384
TILE_ROWS = 8192  # of these at once
TILE_QUERIES = 512
_SPARE = 3  # more neighbours kept than wanted, for rounding
_TIE = 2.0 ** 44  # cosines that differ by less than its inverse count as equal at first
_NEVER = np.iinfo(np.int64).min


class Forest(NamedTuple):
    """Complete trees of one depth; node i of a tree has the children 2i + 1 and 2i + 2."""

    directions: np.ndarray  # by tree, inner node and component
    medians: np.ndarray  # by tree and inner node

    @property
    def leaves(self) -> int:
        return self.medians.shape[1] + 1

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector in each tree, numbered through the forest."""
        found = []
        for tree, (directions, medians) in enumerate(zip(self.directions, self.medians)):
            node = np.zeros(len(vectors), np.int64)
            for _ in range((len(medians) + 1).bit_length() - 1):
                beyond = np.einsum("ij,ij->i", vectors, directions[node]) > medians[node]
                node = 2 * node + 1 + beyond
            found.append(node - len(medians) + tree * self.leaves)
        return np.stack(found, 1) if found else np.zeros((len(vectors), 0), np.int64)

    def nearest_leaves(self, vectors: np.ndarray, count: int) -> np.ndarray:
        """The first ``count`` leaves that each vector reaches."""
        inner, reached = self.medians.shape[1], np.zeros((len(vectors), min(count, len(self.medians) * self.leaves)), np.int64)
        for row, vector in enumerate(vectors):
            beyond = (self.directions @ vector - self.medians).tolist()
            queue, found = [(0.0, tree, 0) for tree in range(len(beyond))], 0
            while found < reached.shape[1]:
                cost, tree, node = heappop(queue)
                while node < inner:  # on to the near side; the far side waits at its price
                    by = beyond[tree][node]
                    heappush(queue, (cost + by * by, tree, 2 * node + 1 + (by <= 0)))
                    node = 2 * node + 1 + (by > 0)
                reached[row, found] = node - inner + tree * self.leaves
                found += 1
        return reached


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def fit_forest(sample: np.ndarray, seed: int = 1) -> Forest:
    """Trees over unit vectors, as deep as leaves keep ``LEAF_ROWS`` of them."""
    pick, depth = np.random.default_rng(seed), max(0, (len(sample) // LEAF_ROWS).bit_length() - 1)
    directions, medians = pick.standard_normal((TREES, 2**depth - 1, sample.shape[1])), np.zeros((TREES, 2**depth - 1))
    directions /= np.linalg.norm(directions, axis=2, keepdims=True)
    for tree in range(TREES):
        parts = [np.arange(len(sample))]
        for node in range(2**depth - 1):
            rows = parts[node]
            along = sample[rows] @ directions[tree, node]
            medians[tree, node] = np.median(along) if len(rows) else 0
            parts += [rows[along <= medians[tree, node]], rows[along > medians[tree, node]]]
    return Forest(directions, medians)


def leaves_needed(forest: Forest, sample: np.ndarray, count: int, recall: float = RECALL) -> int:
    """How many leaves some of the sample's vectors must reach to find ``recall`` of their nearest ``count`` others."""
    total = len(forest.medians) * forest.leaves
    queries = sample[:TEST_QUERIES]
    near = queries @ sample.T
    near[np.arange(len(queries)), np.arange(len(queries))] = -2
    near = np.argsort(-near, axis=1, kind="stable")[:, :min(count, len(sample) - 1)]
    if not near.size:
        return total
    order, rank = forest.nearest_leaves(queries, total), np.zeros((len(queries), total), np.int64)
    np.put_along_axis(rank, order, np.arange(total)[None], 1)
    leaves = forest.leaves_of(sample)[near]  # query, neighbour, tree
    first = np.sort(np.take_along_axis(rank[:, None], leaves, 2).min(2).ravel())
    return int(first[int(np.ceil(recall * len(first))) - 1]) + 1


def _cosines(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """The cosine of each pair of rows, in double precision."""
    lengths = np.sqrt((queries * queries).sum(1)) * np.sqrt((vectors * vectors).sum(1))
    return (queries * vectors).sum(1) / lengths


def _nearest_in_block(queries: pa.Table, rows: pa.Table, size: int, count: int) -> pa.Table:
    """Of one block of a leaf, the nearest vectors to each query that reaches it."""
    if not (queries.num_rows and rows.num_rows):
        kind = queries["query_id"].type if queries.num_rows else rows["vec_id"].type
        return pa.table({"query_id": pa.array([], kind), "vec_id": pa.array([], kind), "score": pa.array([], pa.float64())})
    rows = rows.sort_by("vec_id")
    ids, vectors = rows["vec_id"].to_numpy(), to_matrix(rows["vector"].combine_chunks(), size)
    own, wanted = queries["query_id"].to_numpy(), to_matrix(queries["vector"].combine_chunks(), size)
    asked, near = [], []
    for low, first in product(range(0, len(ids), TILE_ROWS), range(0, len(own), TILE_QUERIES)):
        tile, some = vectors[low:low + TILE_ROWS], wanted[first:first + TILE_QUERIES]
        # Nearest first and, of equals, the smallest id: one whole number for each pair.
        key = np.rint(unit_rows(some) @ unit_rows(tile).T * _TIE).astype(np.int64) * TILE_ROWS + np.arange(len(tile))[::-1]
        itself = [np.searchsorted(ids[low:low + TILE_ROWS], own[first:first + TILE_QUERIES], side) for side in ("left", "right")]
        for row in np.flatnonzero(itself[0] < itself[1]):
            key[row, itself[0][row]:itself[1][row]] = _NEVER
        keep = min(count + _SPARE, len(tile))
        best = np.argpartition(-key, keep - 1, axis=1)[:, :keep]
        row, place = np.nonzero(np.take_along_axis(key, best, 1) > _NEVER)
        asked.append(row + first)
        near.append(best[row, place] + low)
    asked, near = np.concatenate(asked), np.concatenate(near)
    return pa.table({"query_id": queries["query_id"].take(pa.array(asked)), "vec_id": rows["vec_id"].take(pa.array(near)),
                     "score": _cosines(wanted[asked], vectors[near])})


def nearest_vectors(rows: DataFrame, is_query: Column, count: int = 5, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): for each row where ``is_query`` holds, its ``count`` nearest others, by cosine.

    Of equally near ones the smaller id is first. If there are fewer others, all are returned. Rows
    without an id take no part, nor do vectors that are null, zero, of another length than most, or
    hold null or non-finite numbers. Rows that repeat id and vector count once. Other columns are left out.
    """
    rows = rows.select(F.col(vec_id).alias("vec_id"), F.col(vector).alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asks"))
    rows, size = finite_vectors(rows.where("vec_id IS NOT NULL"), "vector")
    rows = rows.where(F.exists("vector", lambda x: x != 0))
    chosen = rows.select("vec_id", "vector").orderBy(F.xxhash64("vec_id"), "vec_id", "vector").limit(SAMPLE_ROWS).toPandas()
    sample = unit_rows(np.stack(chosen["vector"]).astype(float)) if len(chosen) else np.zeros((0, size))
    forest = fit_forest(sample)
    reach = leaves_needed(forest, sample, count)

    def dealt(find: Callable[[np.ndarray], np.ndarray]) -> Callable:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = find(unit_rows(to_matrix(batch["vector"], size)))
                cuts = pa.array(np.arange(len(found) + 1, dtype=np.int32) * found.shape[1])
                yield pa.RecordBatch.from_arrays([batch["vec_id"], batch["vector"], pa.ListArray.from_arrays(cuts, pa.array(found.ravel()))],
                                                 names=["vec_id", "vector", "leaves"])
        return run

    kind = rows.schema["vec_id"].dataType.simpleString()
    fields = f"vec_id {kind}, vector {rows.schema['vector'].dataType.simpleString()}, leaves array<long>"
    vectors = stored(rows.select("vec_id", "vector").mapInArrow(dealt(forest.leaves_of), fields))
    queries = stored(rows.where("asks").select("vec_id", "vector").mapInArrow(dealt(lambda x: forest.nearest_leaves(x, reach)), fields))

    def blocks(table: DataFrame, most: int) -> DataFrame:  # one row for each leaf of the forest, whose number is bounded
        return table.select(F.explode("leaves").alias("leaf")).groupBy("leaf").agg(F.ceil(F.count("*") / most).cast("int").alias("blocks"))

    sizes = stored(blocks(vectors, BLOCK_ROWS).withColumnRenamed("blocks", "row_blocks").join(
        blocks(queries, BLOCK_QUERIES).withColumnRenamed("blocks", "query_blocks"), "leaf"))

    def split(table: DataFrame, own: str, other: str) -> DataFrame:
        """Each row in its own block of every leaf, once for each block of the other side."""
        placed = table.select("vec_id", "vector", F.explode("leaves").alias("leaf")).join(F.broadcast(sizes), "leaf")
        placed = placed.withColumn(own, F.expr(f"cast(pmod(xxhash64(vec_id), {own}s) AS int)"))
        return placed.withColumn(other, F.explode(F.expr(f"sequence(0, {other}s - 1)"))).select("leaf", "row_block", "query_block", "vec_id", "vector")

    keys = ["leaf", "row_block", "query_block"]
    found = split(queries, "query_block", "row_block").withColumnRenamed("vec_id", "query_id").groupBy(*keys).cogroup(
        split(vectors, "row_block", "query_block").groupBy(*keys)).applyInArrow(
            lambda left, right: _nearest_in_block(left, right, size, count), f"query_id {kind}, vec_id {kind}, score double")
    order = [F.desc("score"), F.col("vec_id")]
    best = found.withColumn("place", F.dense_rank().over(Window.partitionBy("query_id").orderBy(*order))).where(F.col("place") <= count)
    best = best.select("query_id", "vec_id", "score").distinct()  # a vector can be found in several trees
    return best.select("query_id", F.row_number().over(Window.partitionBy("query_id").orderBy(*order)).alias("rank"), "vec_id", "score").where(
        F.col("rank") <= count)

