"""Remove passages that an earlier document, or an earlier place of the same one, already has.

A passage counts from ``LENGTH`` bytes on. Sorting every suffix of the corpus would write many
times its size, so places are narrowed down first, without missing any:

1. Each window of ``LENGTH`` bytes has an anchor: the place whose next ``ANCHOR`` bytes hash
   lowest. Equal windows have it at the same distance. Only anchors met twice go on.
2. The surroundings of an anchor hold all windows around it. Where equal surroundings came
   before, all of these are repeats. What is left are the ends of passages.
3. There, suffixes are ordered by a difference cover: triples of bytes at every third place,
   counted from the anchor, are sorted and named, then triples of names, until names stand for
   96 bytes. The suffixes between follow from the next name and the bytes around it. Neighbours
   in that order with a common prefix of ``LENGTH`` bytes are repeats, but for the first.
4. A task orders the suffixes around some anchors. Those around a very common anchor are too many
   for that, so Spark sorts the sampled ones across all tasks, and each task compares neighbours.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField

from .texts import Texts, hash_spans, mix, numbered_rows, ranges, slices, stored, stored_result, with_columns

LENGTH = 100
ANCHOR = 32
PLACES = LENGTH - ANCHOR + 1  # of an anchor in a window
WIDTH = PLACES - 1 + LENGTH  # of an anchor's surroundings
GROUP = 2048  # surroundings of one anchor that a task sorts; more are sorted across tasks
BATCH = 16384  # surroundings sorted at once; names of their triples fit into 21 bits
SAMPLED = LENGTH - 2  # bytes from a sampled place on that the windows from there and from the two places before share

_BYTE_CODES = (mix(np.arange(1, 257, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32)
_BASE = 0x9E3779B1


def _slide(values: np.ndarray, best: np.ufunc, width: int) -> np.ndarray:
    """The smallest or largest of each ``width`` neighbours."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values, done = best(values[:-step], values[step:]), done + step
    return values


def find_anchors(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For each anchor its text's number, its place, and where its surroundings start and end."""
    if texts.size < LENGTH:
        return (np.zeros(0, np.int64),) * 4
    order, done = _BYTE_CODES[texts.data[:texts.size]], 1
    while done < ANCHOR:
        order = order[:-done] * np.uint32(pow(_BASE, done, 1 << 32)) + order[done:]
        done *= 2
    order ^= order >> np.uint32(15)
    order *= np.uint32(0x2C1B3C6D)
    order ^= order >> np.uint32(12)
    order |= np.uint32(1)
    least = _slide(order, np.minimum, PLACES)
    for border in texts.offsets[1:-1].tolist():  # no window reaches into the next text
        least[max(border - LENGTH + 1, 0):border] = 0
    around = np.zeros(len(least) + 2 * (PLACES - 1), np.uint32)
    around[PLACES - 1:PLACES - 1 + len(least)] = least
    at = np.flatnonzero(_slide(around, np.maximum, PLACES) == order)
    of = np.searchsorted(texts.offsets, at, "right") - 1
    starts = np.maximum(texts.offsets[of], at - PLACES + 1)
    return of, at, starts, np.minimum(texts.offsets[of + 1], at + LENGTH)


def _anchors(rows: DataFrame, whole: bool) -> DataFrame:
    """The key of each anchor; if ``whole``, also its row and place, the name of its surroundings, and how far
    these reach to either side (span: before times 256 plus behind)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in slices(batch, "text"):
                of, at, starts, ends = find_anchors(texts)
                made = {"key": hash_spans(texts.data, at, at + ANCHOR).view(np.int64)}
                if whole:
                    names = mix(hash_spans(texts.data, starts, ends) + (at - starts).astype(np.uint64))
                    made |= {"id": part["id"].take(pa.array(of)), "row": part["row"].to_numpy()[of], "at": at - texts.offsets[of],
                             "name": names.view(np.int64), "span": ((at - starts << 8) + ends - at).astype(np.int32)}
                yield pa.RecordBatch.from_arrays([v if isinstance(v, pa.Array) else pa.array(v) for v in made.values()], names=list(made))

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"key long, id {kind}, row long, at long, name long, span int" if whole else "key long")


def _named(*parts: np.ndarray) -> np.ndarray:
    """The rank of each tuple of up to three names among all different ones."""
    packed = np.zeros(parts[0].shape, np.uint64)
    for part in parts:
        packed = packed << np.uint64(21) | part
    return np.unique(packed, return_inverse=True)[1].reshape(packed.shape).astype(np.uint64)


def repeated_windows(around: np.ndarray, usable: np.ndarray) -> np.ndarray:
    """Which windows a row above has at the same place.

    ``around`` has surroundings as rows of ``WIDTH`` bytes, and ``usable`` tells for each of the
    ``PLACES`` windows in a row whether the text has all of it.
    """
    wide = around.astype(np.uint64)
    triples = wide[:, 0:WIDTH - 2:3] << np.uint64(16) | wide[:, 1:WIDTH - 1:3] << np.uint64(8) | wide[:, 2:WIDTH:3]
    names, size = np.unique(triples, return_inverse=True)[1].reshape(triples.shape).astype(np.uint64), 1
    while size < 27:  # triples in a name; columns are triples apart
        names = _named(names[:, :-2 * size], names[:, size:-size], names[:, 2 * size:])
        size *= 3
    names = _named(names[:, :-5], names[:, 5:])  # 27 + 5 triples
    keys = np.empty((len(around), PLACES), np.uint64)
    for p in range(PLACES):
        c = -(-p // 3)
        key = names[:, c] << np.uint64(7) | np.uint64(p)
        for k in [*range(p, 3 * c), *range(3 * c + 96, p + LENGTH)]:
            key = key << np.uint64(8) | wide[:, k]
        keys[:, p] = key
    live = np.flatnonzero(usable)
    keys = keys.reshape(-1)[live]
    order = np.argsort(keys, kind="stable")
    again = order[1:][keys[order[1:]] == keys[order[:-1]]]
    found = np.zeros(usable.size, bool)
    found[live[again]] = True
    return found.reshape(usable.shape)


def _surroundings(rows: DataFrame, ends: DataFrame) -> DataFrame:
    """For the anchors (row, at) in ``ends`` their keys and the bytes of their surroundings, from ``low`` on."""
    # Only places are joined with the texts: what is small enough then goes to the texts, and not they to it.
    places = stored(ends.groupBy("row").agg(F.sort_array(F.collect_list("at")).alias("places")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in slices(batch, "text"):
                of = np.repeat(np.arange(len(part)), part["places"].value_lengths().to_numpy())
                first, at = texts.offsets[of], part["places"].flatten().to_numpy()
                low, high = np.maximum(at - PLACES + 1, 0), np.minimum(at + LENGTH, texts.offsets[of + 1] - first)
                offsets = np.append(0, np.cumsum(high - low)).astype(np.int32)
                data = texts.data[ranges(first + low, high - low)]
                around = pa.Array.from_buffers(pa.binary(), len(of), [None, pa.py_buffer(offsets), pa.py_buffer(data)])
                keys = hash_spans(texts.data, first + at, first + at + ANCHOR).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys), part["id"].take(pa.array(of)), part["row"].take(pa.array(of)), pa.array(at), pa.array(low), around],
                    names=["key", "id", "row", "at", "low", "around"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.join(places, "row").mapInArrow(run, f"key long, id {kind}, row long, at long, low long, around binary")


def _frames(ends: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Surroundings as rows of ``WIDTH`` bytes with the anchor at the same column, which windows in
    them the texts have whole, and the places in the texts where the rows begin."""
    at, low = ends["at"].to_numpy(), ends["low"].to_numpy()
    texts = ends["around"].combine_chunks()
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1]
    sizes, begin = np.diff(offsets), at - PLACES + 1
    around = np.zeros((len(at), WIDTH), np.uint8)
    around.reshape(-1)[ranges(np.arange(len(at)) * WIDTH + low - begin, sizes)] = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    p = np.arange(PLACES)
    return around, (p >= (low - begin)[:, None]) & (p + LENGTH <= (low - begin + sizes)[:, None]), begin


def _sorted_repeats(ends: DataFrame) -> DataFrame:
    """Spans (row, low, high) of the repeated windows in ``ends``, by sorting the suffixes of each anchor's surroundings."""

    def spans(table: pa.Table) -> pa.RecordBatch:
        around, usable, begin = _frames(table)
        row, found = table["row"].to_numpy(), repeated_windows(around, usable)
        edge = np.diff(np.pad(found, ((0, 0), (1, 1))).astype(np.int8), axis=1)
        (i, start), (_, end) = np.nonzero(edge == 1), np.nonzero(edge == -1)
        return pa.RecordBatch.from_arrays(
            [pa.array(v) for v in (row[i], begin[i] + start, begin[i] + end - 1 + LENGTH)], names=["row", "low", "high"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, count = [], 0
        for batch in (batch.slice(k, BATCH) for batch in batches for k in range(0, len(batch), BATCH)):
            held.append(batch)
            count += len(batch)
            if count >= BATCH:
                table = pa.Table.from_batches(held)
                keys = table["key"].to_numpy()
                whole = int(np.searchsorted(keys, keys[-1]))  # the last anchor may go on in the next batch
                if whole:
                    yield spans(table.slice(0, whole))
                    held, count = table.slice(whole).to_batches(), count - whole
        if count:
            yield spans(pa.Table.from_batches(held))

    ends = ends.repartition("key").sortWithinPartitions("key", "id", "row", "at")
    return ends.mapInArrow(run, "row long, low long, high long")


def _sampled_suffixes(ends: DataFrame) -> DataFrame:
    """The suffixes at every third place of each surroundings, as far as the windows of three places share them.

    ``sides`` has the two bytes before and the two behind; bit k of ``windows`` tells whether the
    text has all of the window that begins k places before the suffix.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            around, usable, begin = _frames(pa.Table.from_batches([batch]))
            wide = np.lib.stride_tricks.sliding_window_view(np.pad(around, ((0, 0), (2, 1))), SAMPLED + 4, axis=1)[:, ::3]
            whole = np.pad(usable, ((0, 0), (2, 1)))
            windows = whole[:, 2::3] | whole[:, 1:-1:3] << 1 | whole[:, :-2:3] << 2
            of, place = np.nonzero(windows)
            some = wide[of, place]
            offsets = np.arange(len(of) + 1, dtype=np.int32) * SAMPLED
            suffixes = pa.Array.from_buffers(pa.binary(), len(of), [None, pa.py_buffer(offsets), pa.py_buffer(some[:, 2:-2].tobytes())])
            sides = np.ascontiguousarray(some[:, [0, 1, -2, -1]]).view(np.int32).reshape(-1)
            yield pa.RecordBatch.from_arrays(
                [suffixes, batch["id"].take(pa.array(of)), batch["row"].take(pa.array(of)), pa.array(begin[of] + 3 * place),
                 pa.array(sides), pa.array(windows[of, place].astype(np.int8))], names=["suffix", "id", "row", "start", "sides", "windows"])

    kind = ends.schema["id"].dataType.simpleString()
    return ends.mapInArrow(run, f"suffix binary, id {kind}, row long, start long, sides int, windows byte")


def _neighbour_repeats(suffixes: DataFrame) -> DataFrame:
    """(id, row, low, window) for the windows that one further ahead in the same task equals, with a null window.

    Equal suffixes may go on in the next task. So for the first and the last suffix of a task, the windows
    that come first there are also returned, with their bytes.
    """

    def compare(table: pa.Table, known: int, opening: bool) -> tuple[pa.RecordBatch, pa.Table, bool]:
        """Repeats in sorted suffixes, those to be compared with the next ones, and whether all are still the task's first."""
        texts = table["suffix"].combine_chunks()
        data = np.frombuffer(texts.buffers()[2], np.uint8)[texts.offset * SAMPLED:][:len(texts) * SAMPLED].reshape(-1, SAMPLED)
        group = np.append(0, np.cumsum((data[1:] != data[:-1]).any(axis=1)))
        row, start, windows = (table[c].to_numpy() for c in ("row", "start", "windows"))
        sides = np.ascontiguousarray(table["sides"].to_numpy()).view(np.uint8).reshape(-1, 4)
        leads, made = np.zeros(len(row), bool), []
        for before in range(3):
            some = np.flatnonzero(windows >> before & 1)
            rest = sides[some, 2 - before:4 - before].astype(np.int64)
            _, first, same = np.unique(group[some] << 16 | rest[:, 0] << 8 | rest[:, 1], return_index=True, return_inverse=True)
            leads[some[first]] = True
            lead = some[first][same]
            again = some[(row[some] != row[lead]) | (start[some] != start[lead])]
            made.append((again, start[again] - before, pa.nulls(len(again), pa.binary())))
            edge = some[first][opening & (group[some[first]] == 0) & (some[first] >= known)]
            made.append((edge, start[edge] - before, _windows(data, sides, edge, before)))
        at = pa.array(np.concatenate([m[0] for m in made]))
        found = pa.RecordBatch.from_arrays(
            [table["id"].combine_chunks().take(at), table["row"].combine_chunks().take(at), pa.array(np.concatenate([m[1] for m in made])),
             pa.concat_arrays([m[2] for m in made])], names=["id", "row", "low", "window"])
        return found, table.filter(pa.array(leads & (group == group[-1]))), opening and group[-1] == 0

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, opening = None, True
        for batch in batches:
            if len(batch):
                table = pa.Table.from_batches([batch])
                known = len(held) if held else 0
                found, held, opening = compare(pa.concat_tables([held, table]) if held else table, known, opening)
                yield found
        if held and not opening:
            yield compare(held, 0, True)[0]

    kind = suffixes.schema["id"].dataType.simpleString()
    return suffixes.mapInArrow(run, f"id {kind}, row long, low long, window binary")


def _windows(suffixes: np.ndarray, sides: np.ndarray, rows: np.ndarray, before: int) -> pa.Array:
    """The bytes of the windows that begin some places before the suffixes in ``rows``."""
    wide = np.concatenate([sides[rows, :2], suffixes[rows], sides[rows, 2:]], axis=1)
    return pa.array([w.tobytes() for w in wide[:, 2 - before:2 - before + LENGTH]], pa.binary())


def _repeats_across_tasks(ends: DataFrame) -> DataFrame:
    """The same spans for anchors with very many different surroundings: Spark sorts the sampled suffixes."""
    order = ["suffix", "id", "row", "start"]  # equal suffixes may fill several tasks
    found = stored(_neighbour_repeats(_sampled_suffixes(ends).repartitionByRange(*order).sortWithinPartitions(*order)))
    edges = found.where("window IS NOT NULL")
    first = edges.groupBy("window").agg(F.min(F.struct("id", "row", "low")).alias("first"))
    again = edges.join(first, "window").where("row != first.row OR low != first.low")
    spans = found.where("window IS NULL").select("row", "low").union(again.select("row", "low"))
    return spans.select("row", "low", (F.col("low") + LENGTH).alias("high"))


def repeated_spans(rows: DataFrame) -> DataFrame:
    """For (row, id, text): spans of bytes (row, low, high) that together are all repeats; they may overlap."""
    shared = stored(_anchors(rows, False).groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key"))
    met = stored(_anchors(rows, True).join(shared, "key"))
    place = F.struct("id", "row", "at", "span")
    first = stored(met.groupBy("key", "name").agg(F.min(place).alias("first"), F.count("*").alias("n")))
    span = [F.expr("at - shiftright(span, 8)").alias("low"), F.expr("at + span % 256").alias("high")]
    copied = first.where("n > 1").select("key", "name", F.col("first.row").alias("first_row"), F.col("first.at").alias("first_at"))
    copies = met.drop("id").join(copied, ["key", "name"]).where("row != first_row OR at != first_at").select("row", *span)

    counts = stored(first.groupBy("key").agg(F.count("*").alias("n")).where("n > 1"))
    ends = _surroundings(rows, first.select("key", "first.*").join(counts, "key").select("row", "at"))
    many = stored(counts.where(F.col("n") > GROUP).select("key"))
    if many.isEmpty():
        return copies.union(_sorted_repeats(ends))
    ends = stored(ends)  # read by several steps; the texts are shuffled once
    few, more = ends.join(many, "key", "left_anti"), ends.join(many, "key", "left_semi")
    return copies.union(_sorted_repeats(few)).union(_repeats_across_tasks(more))


def _merged(spans: DataFrame) -> DataFrame:
    """For each row its spans in order, with those that overlap or touch made one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            flat = batch["spans"].flatten()
            apart = np.repeat(np.arange(len(batch)) << 40, batch["spans"].value_lengths().to_numpy())
            low, high = (flat.field(name).to_numpy() + apart for name in ("low", "high"))
            order = np.argsort(low, kind="stable")
            low, reach = low[order], np.maximum.accumulate(high[order])
            begins = np.flatnonzero(np.append(True, low[1:] > reach[:-1]))
            ends = np.append(begins[1:], len(low)) - 1
            offsets = np.searchsorted(low[begins], np.arange(len(batch) + 1) << 40)
            kept = pa.StructArray.from_arrays([pa.array(x & (1 << 40) - 1) for x in (low[begins], reach[ends])], names=["low", "high"])
            yield pa.RecordBatch.from_arrays(
                [batch["row"], pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), kept)], names=["_row", "_spans"])

    lists = spans.groupBy("row").agg(F.collect_set(F.struct("low", "high")).alias("spans"))
    return lists.mapInArrow(run, "_row long, _spans array<struct<low: long, high: long>>")


def remove_repeats(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """``docs`` with kept (the bytes left of each text), n_bytes, n_removed and n_spans (runs of removed bytes).

    A byte goes if a string of ``LENGTH`` bytes around it also starts earlier: in a row with a
    smaller id (null is the smallest), in an earlier one of the rows that share an id, or further
    ahead in the same text. Cuts may fall within a character, so what is left is binary. Null
    counts as an empty text. Columns of ``docs`` with these names give way.
    """
    numbered = numbered_rows(docs)
    doc = F.col("_doc")
    texts = numbered.select(F.col("_row").alias("row"), doc[doc_id].alias("id"), doc[text].alias("text"))
    spans = stored_result(docs.sparkSession, lambda: _merged(repeated_spans(texts)))
    rows = numbered.join(spans, "_row", "left").select("_doc", "_spans", doc[text].alias("_text"))
    fields = [StructField("_kept", BinaryType())] + [StructField(f"_{n}", LongType()) for n in ("n_bytes", "n_removed", "n_spans")]

    def cut(part: pa.RecordBatch, texts: Texts) -> list:
        lists = part["_spans"]
        flat, of = lists.flatten(), np.repeat(np.arange(len(part)), lists.value_lengths().fill_null(0).to_numpy())
        change = np.zeros(texts.size + 1, np.int32)
        np.add.at(change, texts.offsets[of] + flat.field("low").to_numpy(), 1)
        np.add.at(change, texts.offsets[of] + flat.field("high").to_numpy(), -1)
        gone = np.cumsum(change)[:-1] > 0
        begins = gone & ~np.append(False, gone[:-1])
        inner = texts.offsets[:-1][texts.offsets[:-1] < texts.size]
        begins[inner] = gone[inner]
        removed, runs = (np.append(0, np.cumsum(x))[texts.offsets] for x in (gone, begins))
        left = texts.data[:texts.size][~gone]
        offsets = (texts.offsets - removed).astype(np.int32)
        kept = pa.Array.from_buffers(pa.binary(), len(texts), [None, pa.py_buffer(offsets), pa.py_buffer(left)])
        return [kept, np.diff(texts.offsets), np.diff(removed), np.diff(runs)]

    new = {f.name[1:]: f.name for f in fields}
    made = with_columns(rows, "_text", fields, cut)
    own = [doc[c].alias(c) for c in docs.columns if c.lower() not in new]
    return made.select(*own, *(F.col(name).alias(plain) for plain, name in new.items()))


def repeats_report(docs: DataFrame) -> DataFrame:
    """Per document how much of it is repeated, and a checksum of what is left."""
    cut = remove_repeats(docs.select("doc_id", "text"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
