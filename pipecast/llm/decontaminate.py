"""Find passages of benchmark items in training documents, and remove them.

Windows of ten consecutive benchmark words go to every task as a set of sorted hashes; an item
with fewer words is one window. Tasks hash all windows of their documents, look them up, and
compare the words of each hit, so a hash alone never decides. A benchmark too large for
one set is looked up in blocks of bounded size, each against all documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from .texts import LETTERS_AND_DIGITS, Texts, hash_spans, ranges, stored, with_columns

WINDOW_WORDS = 10
BLOCK_BYTES = 16 << 20
_STEP = np.uint64(0x9E3779B97F4A7C15)
_SLOTS = 20

_SPANS = ArrayType(StructType([StructField("start", LongType()), StructField("end", LongType())]))
_ARROW_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def _as_texts(texts: list[str]) -> Texts:
    parts = [t.encode() for t in texts]
    offsets = np.concatenate([[0], np.cumsum([len(p) for p in parts], dtype=np.int64)])
    return Texts(np.frombuffer(b"".join(parts) + bytes(16), np.uint8), offsets)


def _windows(texts: Texts, width: int) -> Iterator[tuple[int, np.ndarray]]:
    """For 1, 2, … width words: the hash of the window that begins at each word."""
    starts, ends, _ = texts.words(LETTERS_AND_DIGITS)
    words = hash_spans(texts.data, starts, ends)
    hashes = np.zeros(len(words), np.uint64)
    for n in range(1, min(width, len(words)) + 1):
        hashes = hashes[:len(words) - n + 1] * _STEP + words[n - 1:]
        yield n, hashes


class Windows(NamedTuple):
    """All windows of one length, sorted by hash. ``runs`` are the places where a window of other words begins."""

    hashes: np.ndarray
    words: np.ndarray  # the first word of each
    runs: np.ndarray


class WindowSet:
    """Windows of a block of benchmark items, as flat arrays of a few times the size of its texts."""

    def __init__(self, ids: list[str], texts: list[str], width: int):
        self.ids, self.width, items = ids, width, _as_texts(texts).lower()
        starts, ends, before = items.words(LETTERS_AND_DIGITS)
        self.data, self.starts, self.ends, self.before = items.data, starts.astype(np.int32), ends.astype(np.int32), before
        sizes = np.minimum(np.diff(before), width)
        self.windows, self.slots = {}, {}
        for n, hashes in _windows(items, width):
            own = np.flatnonzero(sizes == n)
            first = ranges(before[own], before[own + 1] - before[own] - n + 1).astype(np.int32)
            if not len(first):
                continue
            first = first[np.argsort(hashes[first], kind="stable")]
            found = hashes[first]
            new = np.append(True, found[1:] != found[:-1])
            for i in np.flatnonzero(~new):
                new[i] = self.text(first[i], n) != self.text(first[i - 1], n)
            self.windows[n] = Windows(found, first, np.append(np.flatnonzero(new), len(first)).astype(np.int32))
            self.slots[n] = np.zeros(1 << _SLOTS, bool)
            self.slots[n][found >> np.uint64(64 - _SLOTS)] = True

    @property
    def size(self) -> int:
        """Bytes that the set takes, ids and slots aside."""
        arrays = [self.data, self.starts, self.ends, self.before, *(x for w in self.windows.values() for x in w)]
        return sum(x.nbytes for x in arrays)

    def text(self, word: int, n: int) -> bytes:
        return _words(self.data, self.starts, self.ends, word, n)

    def scan(self, texts: Texts, hit: np.ndarray, items: list[set[str]]) -> None:
        """Mark the words of ``texts`` that lie in windows, and collect the items of each text."""
        starts, ends, before = texts.words(LETTERS_AND_DIGITS)
        for n, hashes in _windows(texts, self.width):
            if n not in self.windows:
                continue
            found, words, runs = self.windows[n]
            near = np.flatnonzero(self.slots[n][hashes >> np.uint64(64 - _SLOTS)])
            low, high = (np.searchsorted(found, hashes[near], side) for side in ("left", "right"))
            doc = np.searchsorted(before, near, "right") - 1
            real = (low < high) & (near + n <= before[doc + 1])
            met = set()
            for w, a, b, d in zip(*(x[real].tolist() for x in (near, low, high, doc))):
                own = _words(texts.data, starts, ends, w, n)
                for run in range(int(np.searchsorted(runs, a)), int(np.searchsorted(runs, b))):
                    if self.text(words[runs[run]], n) != own:
                        continue
                    hit[w:w + n] = True
                    if (d, run) not in met:
                        met.add((d, run))
                        of = np.searchsorted(self.before, words[runs[run]:runs[run + 1]], "right") - 1
                        items[d].update(self.ids[i] for i in of.tolist())


def _words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, word: int, n: int) -> bytes:
    return b" ".join(data[starts[i]:ends[i]].tobytes() for i in range(word, word + n))


def _blocks(benchmark: DataFrame, item_id: str, text: str) -> Iterator[tuple[list[str], list[str]]]:
    ids, texts, size = [], [], 0
    rows = benchmark.where(F.col(text).isNotNull()).select(F.coalesce(F.col(item_id).cast("string"), F.lit("")), text)
    for item, passage in rows.toLocalIterator():
        ids.append(item)
        texts.append(passage)
        size += len(passage)
        if size >= BLOCK_BYTES:
            yield ids, texts
            ids, texts, size = [], [], 0
    if ids:
        yield ids, texts


def find_benchmark(
    docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id",
    item_text: str = "text", width: int = WINDOW_WORDS,
) -> DataFrame:
    """``docs`` with the columns n_words, n_hit (words inside benchmark passages), items (ids
    of the items met, sorted) and passages (start and end of each in bytes of the text).

    Rows keep their order and number, repeated ones too. A null or empty text has no words and
    no hits. An item without words is met nowhere; one without an id goes by an empty id.
    Columns of ``docs`` with these names are replaced.
    """

    def scan(windows: WindowSet | None, again: bool):
        def make(part: pa.RecordBatch, texts: Texts) -> list:
            texts = texts.lower()
            starts, ends, before = texts.words(LETTERS_AND_DIGITS)
            hit, items = np.zeros(len(starts) + 1, bool), [set() for _ in range(len(texts))]
            if again:  # what earlier blocks of the benchmark have met
                for i, (old, spans) in enumerate(zip(part["items"].to_pylist(), part["passages"].to_pylist())):
                    items[i] |= set(old)
                    for span in spans:
                        first, last = np.searchsorted(starts, texts.offsets[i] + [span["start"], span["end"]])
                        hit[first:last] = True
            if windows is not None:
                windows.scan(texts, hit, items)
            hit = hit[:-1]
            begins = hit.copy()
            begins[1:] &= ~hit[:-1]
            heads = before[:-1][before[:-1] < len(hit)]  # a run never goes on into the next text
            begins[heads] = hit[heads]
            runs = np.flatnonzero(begins)
            total = np.concatenate([[0], np.cumsum(hit)])
            lengths = np.diff(np.append(total[runs], total[-1]))  # all hits lie in runs
            docs_of = np.searchsorted(before, runs, "right") - 1
            passages = [[] for _ in range(len(texts))]
            for run, n, doc in zip(runs.tolist(), lengths.tolist(), docs_of.tolist()):
                at = int(texts.offsets[doc])
                passages[doc].append({"start": int(starts[run]) - at, "end": int(ends[run + n - 1]) - at})
            return [np.diff(before).astype(np.int64), (total[before[1:]] - total[before[:-1]]).astype(np.int64),
                    pa.array([sorted(x) for x in items], pa.list_(pa.string())), pa.array(passages, _ARROW_SPANS)]

        return make

    fields = [StructField("n_words", LongType()), StructField("n_hit", LongType()),
              StructField("items", ArrayType(StringType())), StructField("passages", _SPANS)]
    found = None
    for ids, texts in _blocks(benchmark, item_id, item_text):
        # What one block has met is stored before the next one is looked up, so tasks never hold two.
        earlier = None if found is None else stored(found)
        found = with_columns(docs if earlier is None else earlier, text, fields, scan(WindowSet(ids, texts, width), earlier is not None))
    return with_columns(docs, text, fields, scan(None, False)) if found is None else found


def remove_passages(found: DataFrame, text: str = "text") -> DataFrame:
    """The documents that ``find_benchmark`` returned, with the passages cut from their texts."""

    def make(part: pa.RecordBatch, texts: Texts) -> list:
        kept = []
        for i, (null, spans) in enumerate(zip(part[text].is_null().to_pylist(), part["passages"].to_pylist())):
            data = texts.data[texts.offsets[i]:texts.offsets[i + 1]].tobytes()
            edges = [0, *(x for span in spans for x in (span["start"], span["end"])), len(data)]
            kept.append(None if null else b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])).decode())
        return [pa.array(kept, pa.string())]

    return with_columns(found, text, [StructField(text, StringType())], make)


def contamination_report(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """How much of each document of ``docs`` is benchmark text, and of which items."""
    found = find_benchmark(docs.select("doc_id", "text"), benchmark)
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )
