"""Join documents whose sets of word shingles overlap, along one global order of all shingles.

The rarest shingles come first in that order. Of two similar sets, so few shingles are not common that
one of the first of each is, and a set most of whose first shingles occur nowhere else is similar to none.
That settles most documents. The others meet where they share one of their first shingles.
For those that meet, the order is cut into quarters; the overlap is counted separately for each, and summed
for each pair.

Documents with equal sets go on as one. Where documents share a shingle, all are first compared
with one of them, which joins most groups of copies. Those that share one and are still
apart form families; blocks of bounded size of a family are compared with each other in
one task each, which reports links and never lists pairs. So every link is followed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .blocks import ASKED, DOC_BITS, answers, ask, key_bits, read_tokens, token_blocks, total_counts
from .components import components
from .texts import mix, numbered_rows, ranges, stored, stored_result

SHINGLE_WORDS = 5
PERCENT = 80
QUARTERS = 4
BLOCK_ROWS = 512
BLOCK_SHINGLES = 500_000
MATRIX_COLUMNS = 4096


class Sets:
    """The different shingles of each text of a block, or of ``some`` of its texts, sorted: all texts end to end.

    A text of fewer words is one shingle, an empty one has none.
    """

    def __init__(self, row: dict, words: int, some: np.ndarray | None = None) -> None:
        keys, tokens, sizes = read_tokens(row)
        if some is not None:
            tokens, sizes = tokens[ranges((np.cumsum(sizes) - sizes)[some], sizes[some])], sizes[some]
        hashes, starts, length = keys[tokens], np.cumsum(sizes) - sizes, sizes - 1  # without the end
        count = np.where(length < words, np.minimum(length, 1), length - words + 1)
        ends = np.cumsum(count)
        made, doc = np.empty(int(count.sum()), np.uint64), np.repeat(np.arange(len(sizes)), count)
        for n in range(1, words + 1):
            texts = np.flatnonzero(length >= n if n == words else length == n)
            at, total = ranges(starts[texts], count[texts]), np.full(int(count[texts].sum()), n, np.uint64)
            for k in range(n):
                total = mix(total + hashes[at + k])
            made[ranges((ends - count)[texts], count[texts])] = total
        for first, end in zip((ends - count).tolist(), ends.tolist()):  # many short sorts cost less than one of the block
            made[first:end].sort()
        new = np.append(True, (made[1:] != made[:-1]) | (doc[1:] != doc[:-1]))[:len(made)]
        self.shingles, self.doc = made[new], doc[new]
        self.sizes = np.bincount(self.doc, minlength=len(sizes))
        self.starts = np.cumsum(self.sizes) - self.sizes

    def names(self) -> np.ndarray:
        """128 bits for each set, the same for equal ones."""
        names = np.zeros((2, len(self.sizes)), np.uint64)
        some = np.flatnonzero(self.sizes)
        if len(some):
            names[:, some] = [np.add.reduceat(x, self.starts[some]) for x in (self.shingles, mix(self.shingles + np.uint64(7)))]
        return names.view(np.int64)

    def first_of_equals(self) -> np.ndarray:
        """For each shingle whether its text is the first of those in the block with an equal set."""
        _, first = np.unique(self.names(), axis=1, return_index=True)
        return np.isin(np.arange(len(self.sizes)), first)[self.doc]


def _named_sets(blocks: DataFrame, words: int) -> DataFrame:
    """For each document a row number, its set's size and its name (a, b)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                sets, kind = Sets(row, words), batch.schema.field("doc_id").type.value_type
                yield pa.RecordBatch.from_arrays([
                    pa.array((row["block"] << DOC_BITS) + np.arange(len(sets.sizes))), pa.array(row["doc_id"], kind),
                    pa.array(sets.sizes), *map(pa.array, sets.names())], names=["row", "doc_id", "n", "a", "b"])

    kind = blocks.schema["doc_id"].dataType.elementType.simpleString()
    return blocks.mapInArrow(run, f"row long, doc_id {kind}, n long, a long, b long")


def _asked(blocks: DataFrame, words: int, bits: int, shares: int) -> DataFrame:
    """The shingles of each block, with the number of different sets that have them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                sets = Sets(row, words)
                keys, count = np.unique(sets.shingles[sets.first_of_equals()] >> np.uint64(64 - bits), return_counts=True)
                yield ask(1, row["block"], keys, count, bits, shares)

    return blocks.mapInArrow(run, ASKED)


def first_shingles(sizes: np.ndarray, percent: int) -> np.ndarray:
    """How many of a set's shingles, first in any global order, must hold one of those in common with any similar set."""
    return sizes + 1 + (-sizes * percent) // 100


def _shared_firsts(blocks: DataFrame, totals: DataFrame, words: int, percent: int, bits: int) -> DataFrame:
    """(key, row, n): each document's first shingles in the global order, without those that no other has."""

    def choose(block: pa.Table, found: pa.Table) -> pa.Table:
        row = block.to_pylist()[0]
        sets = Sets(row, words)
        own = sets.first_of_equals()
        keys, doc = sets.shingles[own] >> np.uint64(64 - bits), sets.doc[own]
        count = answers(found, 1)[np.unique(keys, return_inverse=True)[1]]
        sizes = np.bincount(doc, minlength=len(sets.sizes))
        # Shingles that no other text has come first. Only texts with room behind them have any to put in order.
        room = first_shingles(sizes, percent) - np.bincount(doc[count == 1], minlength=len(sizes))
        shared = (count > 1) & (room > 0)[doc]
        keys, doc, count = keys[shared], doc[shared], count[shared]
        order = np.lexsort((keys, count, doc))
        keys, doc, left = keys[order], doc[order], np.bincount(doc, minlength=len(sizes))
        taken = np.arange(len(doc)) - (np.cumsum(left) - left)[doc] < room[doc]
        return pa.table({"key": keys[taken].view(np.int64), "row": (row["block"] << DOC_BITS) + doc[taken], "n": sizes[doc[taken]]})

    return blocks.groupBy("block").cogroup(totals.select("block", "kind", "share", "size", "totals").groupBy("block")).applyInArrow(
        choose, "key long, row long, n long")


def _sets(rows: DataFrame, blocks: DataFrame, words: int) -> DataFrame:
    """(row, n, quarter, shingles) for some rows: their sets, by quarter of all hashes."""

    def cut(block: pa.Table, wanted: pa.Table) -> pa.Table:
        made = []
        if block.num_rows and wanted.num_rows:
            row = block.to_pylist()[0]
            numbers = wanted["row"].to_numpy()
            sets = Sets(row, words, numbers - (row["block"] << DOC_BITS))
            for doc, number in enumerate(numbers.tolist()):
                own = sets.shingles[sets.starts[doc]:sets.starts[doc] + sets.sizes[doc]]
                cuts = np.searchsorted(own, np.arange(1, QUARTERS, dtype=np.uint64) << np.uint64(62))
                made += [(number, len(own), quarter, part.tobytes()) for quarter, part in enumerate(np.split(own, cuts))]
        columns = zip(*made) if made else [[]] * 4
        return pa.table([pa.array(c, kind) for c, kind in zip(columns, (pa.int64(), pa.int64(), pa.int64(), pa.binary()))], names=["row", "n", "quarter", "shingles"])

    wanted = rows.select("row").distinct().withColumn("block", F.shiftright("row", DOC_BITS))
    return stored(blocks.groupBy("block").cogroup(wanted.groupBy("block")).applyInArrow(cut, "row long, n long, quarter long, shingles binary"))


def _similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs`` (a, b) of rows that are similar enough."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = [[np.frombuffer(v.as_py(), np.uint64) for v in batch[name]] for name in ("left", "right")]
            common = [len(np.intersect1d(left, right, assume_unique=True)) for left, right in zip(*sides)]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in "abn"), pa.array(common, pa.int64())], names=["a", "b", "n", "common"])

    left = sets.select(F.col("row").alias("a"), F.col("n").alias("n_a"), "quarter", F.col("shingles").alias("left"))
    right = sets.select(F.col("row").alias("b"), F.col("n").alias("n_b"), "quarter", F.col("shingles").alias("right"))
    both = pairs.join(left, "a").join(right, ["b", "quarter"]).select("a", "b", F.expr("n_a + n_b AS n"), "left", "right")
    common = both.mapInArrow(run, "a long, b long, n long, common long").groupBy("a", "b", "n").agg(F.sum("common").alias("common"))
    return common.where(f"100 * common >= {percent} * (n - common)").select("a", "b")


def _links_in_families(apart: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Links between all components that have similar documents and share a key in ``apart``."""

    def compare(table: pa.Table) -> pa.Table:
        block = {c: table[c].to_numpy() for c in ("row", "n", "component", "own", "low", "high", "quarter")}
        rows, first, of = np.unique(block["row"], return_index=True, return_inverse=True)
        common = np.zeros((len(rows), len(rows)), np.float32)
        for quarter in range(QUARTERS):
            at = np.flatnonzero(block["quarter"] == quarter)
            some = [np.frombuffer(table["shingles"][int(i)].as_py(), np.uint64) for i in at]
            _, column, count = np.unique(np.concatenate(some), return_inverse=True, return_counts=True)
            number = np.cumsum(count > 1) - 1  # a shingle of one document is common to no pair
            owner = np.repeat(of[at], [len(x) for x in some])[count[column] > 1]
            column = number[column[count[column] > 1]]
            order = np.argsort(column, kind="stable")
            owner, column = owner[order], column[order]
            for start in range(0, int(column[-1]) + 1 if len(column) else 0, MATRIX_COLUMNS):
                a, b = np.searchsorted(column, [start, start + MATRIX_COLUMNS])
                has = np.zeros((len(rows), MATRIX_COLUMNS), np.float32)
                has[owner[a:b], column[a:b] - start] = 1
                common += has @ has.T
        n, component, own = (block[c][first] for c in ("n", "component", "own"))
        meets = (own[:, None] == block["low"][0]) & (own == block["high"][0]) & (component[:, None] != component)
        x, y = np.nonzero(meets & (100 * common >= percent * (n[:, None] + n - common)))
        _, one = np.unique(np.stack([component[x], component[y]]), axis=1, return_index=True)  # is enough for two components
        return pa.table({"a": rows[x[one]], "b": rows[y[one]]})

    least = apart.groupBy("key").agg(F.min("row").alias("b"))
    family = stored(components(apart.join(stored(least), "key").select(F.col("row").alias("a"), "b")).withColumnRenamed("component", "family"))
    members = stored(apart.select("row", "n", "component").distinct().join(family, "row"))
    blocks = members.groupBy("family").agg(F.greatest(
        F.ceil(F.count("*") / BLOCK_ROWS), F.ceil(F.sum("n") / BLOCK_SHINGLES)).cast("int").alias("blocks"))
    members = members.join(stored(blocks), "family").withColumn("own", F.expr("cast(pmod(xxhash64(row), blocks) AS int)"))
    members = members.withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)"))).drop("n", "blocks")
    sets = _sets(apart, texts, words).join(members, "row")
    sets = sets.withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other")).drop("other")
    return sets.groupBy("family", "low", "high").applyInArrow(compare, "a long, b long")


def _with_components(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Each document's row, doc_id, set size n, and component: the smallest row that links lead to."""
    texts = stored(token_blocks(docs))
    bits, shares = key_bits(texts, 1)
    # Rows with equal sets go on as their first; rows without shingles each on its own.
    sets = stored(_named_sets(texts, words)).withColumn("alone", F.when(F.col("n") == 0, F.col("row")).otherwise(-1))
    nodes = stored(sets.groupBy("n", "a", "b", "alone").agg(F.min("row").alias("node")))
    named = stored(sets.join(nodes, ["n", "a", "b", "alone"]).select("row", "doc_id", "n", "node"))

    totals = stored(total_counts(_asked(texts, words, bits, shares)))
    apart = stored(_shared_firsts(texts, totals, words, percent, bits))
    apart = stored(apart.join(named.where("row = node").select("row"), "row", "left_semi"))

    least = stored(apart.groupBy("key").agg(F.min(F.struct("row", "n")).alias("of")).select("key", "of.*").toDF("key", "b", "n_b"))
    pairs = apart.join(least, "key").where(f"row != b AND 100 * least(n, n_b) >= {percent} * greatest(n, n_b)")
    pairs = stored(pairs.select(F.col("row").alias("a"), "b").distinct())
    rows = pairs.select(F.explode(F.array("a", "b")).alias("row"))
    links = stored(_similar(pairs, _sets(rows, texts, words), percent))
    known = stored(components(links))

    apart = stored(apart.join(known, "row", "left").withColumn("component", F.coalesce("component", "row")))
    mixed = apart.groupBy("key").agg(F.min("component").alias("least"), F.max("component").alias("most")).where("least < most")
    apart = stored(apart.join(stored(mixed.select("key")), "key"))
    more = stored(_links_in_families(apart, texts, words, percent))
    if not more.isEmpty():
        known = stored(components(known.toDF("a", "b").union(more)))
    result = named.join(known.withColumnRenamed("row", "node"), "node", "left")
    return result.withColumn("component", F.coalesce("component", "node"))


def near_duplicates(
    docs: DataFrame, text: str = "text", doc_id: str = "doc_id", words: int = SHINGLE_WORDS, percent: int = PERCENT
) -> DataFrame:
    """For each row of ``docs``: doc_id, n_shingles, component_id and first.

    Two documents are linked where their common shingles make up ``percent`` of all they
    have. A component is what links lead to, named by its smallest doc_id (null only if
    all are); ``first`` marks one row of it. Documents without words are linked with
    nothing, each a component of its own. Repeated rows are linked. Other columns are left out.
    """
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    result = stored_result(docs.sparkSession, lambda: _with_components(docs, words, percent))
    least = stored(result.groupBy("component").agg(F.min("doc_id").alias("component_id"), F.min(
        F.struct(F.col("doc_id").isNull(), "doc_id", "row")).alias("least")))
    return result.join(least, "component").select(
        "doc_id", F.col("n").alias("n_shingles"), "component_id", (F.col("row") == F.col("least.row")).alias("first"))


def drop_near_duplicates(
    docs: DataFrame, text: str = "text", words: int = SHINGLE_WORDS, percent: int = PERCENT
) -> DataFrame:
    """One row of ``docs`` from each component that ``near_duplicates`` finds, with all its columns."""
    numbered = numbered_rows(docs)
    rows = numbered.select("_row", F.col("_doc")[text].alias("text"))
    dropped = near_duplicates(rows, doc_id="_row", words=words, percent=percent).where("not first")
    return numbered.join(stored(dropped.select(F.col("doc_id").alias("_row"))), "_row", "left_anti").select("_doc.*")
