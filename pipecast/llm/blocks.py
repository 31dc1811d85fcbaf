"""Texts as blocks of numbered words, and counts over all blocks of what each of them has.

A block sends every different item once, with its own count, to the task that adds up the counts of
such items: one of many shares of all keys. That answers with the totals in the order asked, so answers
need no keys. What is sent is sorted, so only small differences are stored: a few bytes for each item,
where rows of their own would take several times as many.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .texts import NOT_SPACE, Texts, hash_spans, slices

BLOCK_TOKENS = 1_500_000  # of texts that one task holds at once; a longer text is a block of its own
SHARE_KEYS = 6_000_000  # items whose counts one task adds up
SPARE_BITS = 24  # one in 2^24 items shares its key with another
DOC_BITS = 21  # of a row's number; a block has fewer texts than tokens
END = np.uint64(0x454E44)

ASKED = "kind int, share long, block long, size long, keys binary, counts binary"


def token_keys(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of each text and of its end, and the number of tokens before each text."""
    texts = texts.lower()
    starts, ends, before = texts.words(NOT_SPACE)
    return np.insert(hash_spans(texts.data, starts, ends), before[1:], END), before + np.arange(len(before))


def pack(values: np.ndarray) -> bytes:
    """Whole numbers without a sign, compressed byte by byte of equal rank; leading zeros take no room."""
    planes = np.ascontiguousarray(values, "<u8").view(np.uint8).reshape(-1, 8).T
    used = int(max(1, np.flatnonzero(planes.any(1)).max(initial=0) + 1))
    return bytes([used]) + pa.compress(planes[:used].tobytes(), "zstd", asbytes=True)


def unpack(data: bytes, size: int) -> np.ndarray:
    planes = np.zeros((size, 8), np.uint8)
    raw = pa.decompress(data[1:], data[0] * size, "zstd", asbytes=True)
    planes[:, :data[0]] = np.frombuffer(raw, np.uint8).reshape(data[0], size).T
    return planes.view("<u8").ravel()


def token_blocks(docs: DataFrame) -> DataFrame:
    """The column ``text`` in blocks of tokens, as small as they can be stored, with each other column as an array.

    Tokens are runs of anything but white space, A to Z as small letters, and one end for each text.
    """
    others = [f for f in docs.schema if f.name != "text"]

    def rows(number: int, columns: list[list], keys: list, sizes: list) -> pa.RecordBatch:
        sizes, keys = np.concatenate(sizes), np.concatenate(keys)
        words, tokens, count = np.unique(keys, return_inverse=True, return_counts=True)
        order = np.argsort(-count, kind="stable")  # frequent words get small numbers
        rank = np.empty(len(order), np.int64)
        rank[order] = np.arange(len(order))
        cuts = pa.array([0, len(sizes)], pa.int32())
        return pa.RecordBatch.from_arrays([
            pa.array([TaskContext.get().partitionId() << 20 | number]), pa.array([pack(sizes)]), pa.array([words[order].tobytes()]),
            pa.array([len(tokens)]), pa.array([pack(rank[tokens])]), *(pa.ListArray.from_arrays(cuts, pa.concat_arrays(c)) for c in columns),
        ], names=["block", "sizes", "words", "n_tokens", "tokens", *(f.name for f in others)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, held, size = 0, [], 0
        for batch in batches:
            for part, texts in slices(batch, "text"):
                keys, before = token_keys(texts)
                if size and size + len(keys) > BLOCK_TOKENS:
                    yield rows(number, *_columns(held))
                    number, held, size = number + 1, [], 0
                held.append(([part[f.name] for f in others], keys, np.diff(before)))
                size += len(keys)
        if size:
            yield rows(number, *_columns(held))

    fields = "".join(f", {f.name} array<{f.dataType.simpleString()}>" for f in others)
    return docs.mapInArrow(run, f"block long, sizes binary, words binary, n_tokens long, tokens binary{fields}")


def _columns(held: list[tuple]) -> tuple[list[list], list, list]:
    columns, keys, sizes = zip(*held)
    return [list(c) for c in zip(*columns)], list(keys), list(sizes)


def read_tokens(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of a block: the keys of its words, its tokens as numbers of these, and the number of tokens of each text."""
    tokens = unpack(row["tokens"], row["n_tokens"]).astype(np.int64)
    texts = next(len(v) for v in row.values() if isinstance(v, list))
    return np.frombuffer(row["words"], np.uint64), tokens, unpack(row["sizes"], texts).astype(np.int64)


def key_bits(blocks: DataFrame, items: int) -> tuple[int, int]:
    """Size of keys that are different enough for ``items`` of them for each token, and in how many shares they are counted."""
    size = blocks.agg(F.coalesce(F.sum("n_tokens"), F.lit(0))).first()[0]
    return min(64, size.bit_length() + SPARE_BITS), 1 + items * size // SHARE_KEYS


def ask(kind: int, block: int, keys: np.ndarray, counts: np.ndarray, bits: int, shares: int) -> pa.RecordBatch:
    """What a block sends: different sorted keys of so many bits, with their counts, by share. Kinds are counted apart."""
    high = keys >> np.uint64(bits - 32) if bits > 32 else keys << np.uint64(32 - bits)
    share = (high * np.uint64(shares) >> np.uint64(32)).astype(np.int64)
    cuts = [*np.flatnonzero(np.append(True, share[1:] != share[:-1])).tolist(), len(share)] if len(share) else [0]
    parts = list(zip(cuts[:-1], cuts[1:]))
    return pa.RecordBatch.from_arrays([
        pa.array([kind] * len(parts), pa.int32()), pa.array([int(share[a]) for a, _ in parts], pa.int64()),
        pa.array([block] * len(parts), pa.int64()), pa.array([b - a for a, b in parts], pa.int64()),
        pa.array([pack(np.diff(keys[a:b], prepend=np.uint64(0))) for a, b in parts], pa.binary()),
        pa.array([pack(counts[a:b]) for a, b in parts], pa.binary()),
    ], names=["kind", "share", "block", "size", "keys", "counts"])


def total_counts(asked: DataFrame) -> DataFrame:
    """For each row of ``ask``: the total counts in the same order, and for each share once how many different items have any, and how many in all."""

    def add(asked: pa.Table) -> pa.Table:
        sizes = asked["size"].to_pylist()
        keys = np.concatenate([np.cumsum(unpack(k, n), dtype=np.uint64) for k, n in zip(asked["keys"].to_pylist(), sizes)])
        counts = np.concatenate([unpack(c, n) for c, n in zip(asked["counts"].to_pylist(), sizes)])
        _, of = np.unique(keys, return_inverse=True)
        totals = np.bincount(of, counts).astype(np.int64)
        parts, others = np.split(totals[of], np.cumsum(sizes)[:-1]), [0] * (len(sizes) - 1)
        return pa.table({"kind": asked["kind"], "share": asked["share"], "block": asked["block"], "size": asked["size"], "totals": pa.array(map(pack, parts), pa.binary()),
                         "n_learned": [int((totals > 0).sum()), *others], "n_tokens": [int(totals.sum()), *others]})

    return asked.groupBy("kind", "share").applyInArrow(add, "kind int, share long, block long, size long, totals binary, n_learned long, n_tokens long")


def answers(totals: pa.Table, kind: int) -> np.ndarray:
    """The total of each key that a block has asked for, in the order of the keys."""
    rows = [r for r in totals.sort_by("share").to_pylist() if r["kind"] == kind]
    return np.concatenate([np.zeros(0, np.int64), *(unpack(r["totals"], r["size"]).astype(np.int64) for r in rows)])
