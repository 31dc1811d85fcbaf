"""Pack documents into training sequences whose cost is balanced.

Attention within a piece of a document costs a linear part and one that grows with the
square of its length. Documents go in descending length to the cheapest sequence with
room for them whole; only when none has room is a document cut. Each task packs groups of
documents of bounded size, so nothing is shuffled and no task depends on another.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from .texts import slices
from .tokens import encoder, with_end

SEQUENCE_TOKENS = 2048
GROUP_TOKENS = 1 << 20
LINEAR_COST = 1.0
QUADRATIC_COST = 1.0 / SEQUENCE_TOKENS


def capacities(tokens: int, longest: int = SEQUENCE_TOKENS) -> np.ndarray:
    """Lengths of the sequences for so many tokens: full ones, then powers of two, which need no padding."""
    rest = tokens % longest
    return np.array([longest] * (tokens // longest) + [1 << b for b in range(rest.bit_length())[::-1] if rest >> b & 1])


def balance(lengths: np.ndarray, longest: int = SEQUENCE_TOKENS) -> Iterator[tuple[int, int, int, int, int]]:
    """(document, start, length, sequence, offset) of pieces that fill every sequence to its end."""
    room = capacities(int(lengths.sum()), longest)
    size, cost = room.copy(), np.zeros(len(room))
    waiting = [(-n, i, 0) for i, n in enumerate(lengths.tolist())]
    heapq.heapify(waiting)
    while waiting:
        negative, doc, start = heapq.heappop(waiting)
        length = -negative
        fits = room >= length
        to = int(np.argmin(np.where(fits, cost, np.inf))) if fits.any() else int(np.argmax(room))
        taken = min(length, int(room[to]))
        yield doc, start, taken, to, int(size[to] - room[to])
        room[to] -= taken
        cost[to] += LINEAR_COST * taken + QUADRATIC_COST * taken**2
        if taken < length:
            heapq.heappush(waiting, (taken - length, doc, start + taken))


def pack_documents(
    docs: DataFrame, tokenizer: str, end_id: int, doc_id: str = "doc_id", text: str = "text",
    longest: int = SEQUENCE_TOKENS, group_tokens: int = GROUP_TOKENS,
) -> DataFrame:
    """Pieces of documents with their place in a sequence and their ids as unsigned 32-bit
    little-endian integers. ``tokenizer`` is the content of a tokenizer file.

    Each document ends with ``end_id``; a null or empty text is that id alone. Rows that
    repeat are packed each on its own, and a null id stays null. Other columns are left out.
    """
    if longest & (longest - 1):
        raise ValueError("the sequence length must be a power of two")
    names = ("start", "length", "doc_tokens", "sequence_id", "offset")
    schema = StructType([StructField("doc_id", docs.schema[doc_id].dataType), *(StructField(n, LongType()) for n in names),
                         StructField("ids", BinaryType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence = TaskContext.get().partitionId() << 36
        group: list[tuple] = []  # (id as an Arrow scalar, token ids)
        held = 0

        def pack() -> Iterator[pa.RecordBatch]:
            nonlocal sequence
            lengths = np.array([len(ids) for _, ids in group])
            pieces = sorted(balance(lengths, longest), key=lambda p: (p[3], p[4]))
            for at in range(0, len(pieces), 1000):
                some = pieces[at:at + 1000]
                doc, start, length, to, offset = map(np.array, zip(*some))
                data = [group[d][1][s:s + n].tobytes() for d, s, n, _, _ in some]
                yield pa.RecordBatch.from_arrays([
                    pa.array([group[d][0].as_py() for d in doc], group[0][0].type), pa.array(start), pa.array(length),
                    pa.array(lengths[doc]), pa.array(sequence + to), pa.array(offset), pa.array(data, pa.binary()),
                ], names=schema.names)
            sequence += pieces[-1][3] + 1

        for batch in batches:
            for part, texts in slices(batch, "text"):
                ids, before = with_end(*encoder(tokenizer).encode(texts), end_id)
                for i, key in enumerate(part["doc_id"]):
                    group.append((key, ids[before[i]:before[i + 1]].astype("<u4")))
                    held += len(group[-1][1])
                    if held >= group_tokens:
                        yield from pack()
                        group, held = [], 0
        if group:
            yield from pack()

    return docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).mapInArrow(run, schema)


def packing_report(packed: DataFrame) -> DataFrame:
    """Where each piece lies, with a checksum in place of its ids."""
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
