"""Group spelling variants: words that differ by one letter, each led to the usual form.

All words that one deletion or replacement makes of a word are generated, and most of them are no
words at all. Blocked Bloom filters of the vocabulary, one for each word length, sort those out
inside the tasks: every word has five bits in one 64-bit block. Only edits that pass are joined with
the vocabulary, which removes what passed by chance.

The filters take four bytes for each word. Tasks get no more than ``FILTER_BYTES`` of them at once;
a larger vocabulary is gone through in several passes, each with the next blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .texts import Texts, hash_spans, mix, ranges, slices, stored

LEAST_LETTERS = 7
LEAST_COUNT = 2
MUCH_MORE = 10  # times as many occurrences make a near word the form of another
FILTER_BYTES = 32 << 20
LENGTHS = 64  # filters; longer words share the last one
TASK_WORDS = 50_000  # whose edits one task generates
CHUNK = 1 << 15  # places in words whose edits are generated at once

# Letters are A to Z in both cases and all signs from U+00C0 to U+00FF, each of which is one byte in Latin-1.
ALPHABET = np.array([*range(ord("a"), ord("z") + 1), *range(0xC0, 0x100)], np.uint8)
_LEAD = 0xC3  # first of the two bytes in UTF-8 of signs from U+00C0 to U+00FF
_ASCII = np.zeros(256, bool)
_ASCII[[*range(ord("a"), ord("z") + 1), *range(ord("A"), ord("Z") + 1)]] = True
_ONLY = np.arange(256) == 1
_BASE = 0x9E3779B97F4A7C15
_INVERSE = np.uint64(pow(_BASE, -1, 2**64))
_ONE = np.uint64(1)


def letter_runs(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every run of letters, and the number of runs before each text and after the last."""
    letter = _ASCII[texts.data] | (texts.data == _LEAD)
    letter[1:] |= texts.data[:-1] == _LEAD
    return Texts(letter.view(np.uint8), texts.offsets).words(_ONLY)


def count_words(docs: DataFrame, text: str = "text") -> DataFrame:
    """(word, n): runs of letters, A to Z as small letters, of at least ``LEAST_LETTERS``, with the occurrences in all texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in slices(batch, "text"):
                texts = texts.lower()
                starts, ends, _ = letter_runs(texts)
                wide = np.concatenate([[0], np.cumsum(texts.data == _LEAD)])
                long = ends - starts - (wide[ends] - wide[starts]) >= LEAST_LETTERS
                starts, ends = starts[long], ends[long]
                _, first, count = np.unique(hash_spans(texts.data, starts, ends), return_index=True, return_counts=True)
                words = [texts.data[a:b].tobytes() for a, b in zip(starts[first].tolist(), ends[first].tolist())]
                yield pa.RecordBatch.from_arrays([pa.array(words, pa.binary()).cast(pa.string()), pa.array(count)], names=["word", "n"])

    found = docs.select(F.col(text).alias("text")).mapInArrow(run, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n"))


class Letters:
    """Words of a batch letter by letter, with hashes that change with a letter in one step."""

    def __init__(self, words: pa.Array) -> None:
        self.codes = np.frombuffer("".join(words.to_pylist()).encode("latin-1"), np.uint8)
        self.sizes = pa.compute.utf8_length(words).to_numpy().astype(np.int64)
        self.firsts = np.cumsum(self.sizes) - self.sizes
        powers = np.full(int(self.sizes.max(initial=0)) + 1, _BASE, np.uint64)
        powers[0] = 1
        self.powers = np.cumprod(powers)
        self.places = ranges(np.zeros(len(self.sizes), np.int64), self.sizes)
        self.before = np.concatenate([np.zeros(1, np.uint64), np.cumsum(self.codes * self.powers[self.places])])
        self.hashes = self.before[self.firsts + self.sizes] - self.before[self.firsts]


def filter_bits(hashes: np.ndarray, blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The block of each word among those of its length, and its bits there."""
    hashes = mix(hashes.copy())
    block = (hashes >> np.uint64(32)) * blocks >> np.uint64(32)
    return block, reduce(np.bitwise_or, (_ONE << (hashes >> np.uint64(6 * k) & np.uint64(63)) for k in range(5)))


def edits_that_pass(words: pa.Array, blocks: np.ndarray, low: int, bits: np.ndarray) -> tuple[list[int], list[str]]:
    """Words made by deleting a letter or putting a later one of the alphabet in its place, if the filter may hold them.

    So of two near words only one leads to the other. ``blocks`` has the number of blocks of each
    length, all of them end to end; ``bits`` are those from ``low`` on. Returns the number of the word
    that each edit comes from, and the edit.
    """
    letters, firsts = Letters(words), np.cumsum(blocks) - blocks
    word = np.repeat(np.arange(len(words)), letters.sizes)
    found: tuple[list[int], list[str]] = ([], [])

    def probe(at: np.ndarray, hashes: np.ndarray, sizes: np.ndarray, put: np.ndarray | None) -> None:
        length = np.minimum(sizes, LENGTHS) - 1
        block, mask = filter_bits(hashes, blocks[length].astype(np.uint64))
        block = block.astype(np.int64) + firsts[length] - low
        block, known = np.clip(block, 0, len(bits) - 1), (block >= 0) & (block < len(bits)) & (blocks[length] > 0)
        for i in np.flatnonzero(known & (bits[block] & mask == mask)).tolist():
            of, place = int(word[at[i]]), int(letters.places[at[i]])
            text = words[of].as_py()
            found[0].append(of)
            found[1].append(text[:place] + (chr(put[i]) if put is not None else "") + text[place + 1:])

    for start in range(0, len(letters.codes), CHUNK):
        at = np.arange(start, min(start + CHUNK, len(letters.codes)))
        own, size, power = letters.codes[at], letters.sizes[word[at]], letters.powers[letters.places[at]]
        for code in ALPHABET:
            later = np.flatnonzero(own < code)
            put = np.full(len(later), code)
            probe(at[later], letters.hashes[word[at[later]]] + (code - own[later]) * power[later], size[later], put)
        last = letters.places[at] == size - 1
        once = np.flatnonzero(last | (own != letters.codes[np.minimum(at + 1, len(letters.codes) - 1)]))  # of equal letters in a row, one
        at, of = at[once], word[at[once]]
        ends = letters.firsts[of] + letters.sizes[of]
        without = letters.before[at] - letters.before[letters.firsts[of]] + (letters.before[ends] - letters.before[at + 1]) * _INVERSE
        shorter = np.flatnonzero(size[once] > 1)
        probe(at[shorter], without[shorter], size[once][shorter] - 1, None)
    return found


def near_words(counts: DataFrame) -> DataFrame:
    """(word, near, near_n): all pairs of different words of ``counts`` (word, n) that one inserted, deleted or replaced letter turns into each other."""
    length = F.least(F.length("word"), F.lit(LENGTHS))
    sizes = {r["length"]: r["count"] for r in counts.groupBy(length.alias("length")).count().collect()}  # at most LENGTHS rows
    blocks = np.array([-(-sizes.get(k + 1, 0) // 2) for k in range(LENGTHS)], np.int64)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        firsts = np.cumsum(blocks) - blocks
        for batch in batches:
            letters = Letters(batch["word"])
            of = np.minimum(letters.sizes, LENGTHS) - 1
            block, bits = filter_bits(letters.hashes, blocks[of].astype(np.uint64))
            yield pa.RecordBatch.from_arrays([pa.array(block.astype(np.int64) + firsts[of]), pa.array(bits.view(np.int64))], names=["block", "bits"])

    placed = counts.select("word").mapInArrow(place, "block long, bits long").groupBy("block").agg(F.bit_or("bits").alias("bits"))
    total, most = int(blocks.sum()), FILTER_BYTES // 8
    if total > most:
        placed = stored(placed)
    tasks = max(counts.sparkSession.sparkContext.defaultParallelism, sum(sizes.values()) // TASK_WORDS)
    passed = []
    for low in range(0, max(total, 1), most):
        part = placed.where(F.col("block").between(low, low + most - 1)).toPandas()  # at most ``most`` rows
        bits = np.zeros(min(most, max(total - low, 1)), np.uint64)
        bits[part["block"].to_numpy(np.int64) - low] = part["bits"].to_numpy(np.int64).view(np.uint64)

        def edit(batches: Iterator[pa.RecordBatch], low: int = low, bits: np.ndarray = bits) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                of, made = edits_that_pass(batch["word"], blocks, low, bits)
                yield pa.RecordBatch.from_arrays([*(c.take(pa.array(of, pa.int64())) for c in batch.columns), pa.array(made, pa.string())],
                                                 names=["word", "n", "near"])

        passed.append(stored(counts.select("word", "n").repartition(tasks).mapInArrow(edit, "word string, n long, near string")))
    pairs = reduce(DataFrame.union, passed).join(counts.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    both = F.array(F.struct("word", "near", "near_n"), F.struct(F.col("near").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n")))
    return pairs.select(F.explode(both).alias("pair")).select("pair.*")


def follow_forms(forms: DataFrame) -> DataFrame:
    """(word, root) for (word, form): the last word that forms lead to. Each round doubles the steps taken."""
    roots = stored(forms.select("word", F.col("form").alias("root")))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if roots.join(further, "root", "left_semi").isEmpty():
            return roots
        roots = stored(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")))


def spelling_variants(docs: DataFrame, text: str = "text") -> DataFrame:
    """For each word of the texts: word, form, root, n, n_near and form_n.

    Words are runs of letters of A to Z, taken as small ones, and U+00C0 to U+00FF; they have at least
    seven letters and two occurrences (``n``). Near words differ by one inserted, deleted or replaced
    letter; ``n_near`` counts them. A word's form is the near word with the most occurrences, of equals the
    first in the order of code points, if it has ten times as many as the word; else it is null. ``root`` is where
    forms lead in the end, or the word itself. Null and empty texts have no words; repeated rows count
    each time. An empty table gives an empty result.
    """
    counts = stored(count_words(docs, text).where(F.col("n") >= LEAST_COUNT))
    near = near_words(counts).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("most"))
    near = near.select("word", "n_near", F.col("most.near").alias("form"), (-F.col("most.less")).alias("form_n"))
    words = counts.join(near, "word", "left").withColumn("led", F.coalesce(F.col("form_n") >= MUCH_MORE * F.col("n"), F.lit(False)))
    words = stored(words.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), *(F.when(F.col("led"), F.col(c)).alias(c) for c in ("form", "form_n"))))
    roots = follow_forms(words.where("form IS NOT NULL"))
    return words.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
