"""Compressed vectors and nearest neighbours against brute force, with odd vectors, ties and repeated rows."""

import hashlib

import numpy as np
import pytest

from pipecast.llm import neighbours, vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, code string"


def some_vectors(count, size=16, seed=3):
    pick = np.random.default_rng(seed)
    centers = pick.standard_normal((20, size))
    return (centers[pick.integers(0, 20, count)] + 0.3 * pick.standard_normal((count, size))).astype(np.float32)


def table(spark, vectors):
    """Made-up rows, some of them odd."""
    rows = [(i, [float(x) for x in v], i % 3 if i % 7 else None, "kept") for i, v in enumerate(vectors)]
    odd = [None, [], [None] * 16, [float("nan")] * 16, [float("inf")] + [0.0] * 15, [1.0] * 8]
    return spark.createDataFrame(rows + [(10_000 + i, v, 1, "x") for i, v in enumerate(odd)], SCHEMA).repartition(3)


def brute_codes(ids, vectors):
    """Codes and errors by trying every entry in every round."""
    whole = [[int(np.floor(4096 * float(x))) for x in v] for v in vectors]
    width = len(whole[0]) // 8
    parts = np.array(whole, object).reshape(len(ids), 8, width)
    codes, errors, books = np.zeros((len(ids), 8), int), [0] * len(ids), []
    for p in range(8):
        own = parts[:, p]
        book = [list(own[i]) for i in np.argsort(ids)[:16]]
        for turn in range(7):
            far = [[sum((a - b) ** 2 for a, b in zip(x, entry)) for entry in book] for x in own]
            near = [row.index(min(row)) for row in far]
            for k in range(len(book) if turn < 6 else 0):
                mine = [x for x, n in zip(own, near) if n == k]
                book[k] = [sum(c) // len(mine) for c in zip(*mine)] if mine else book[k]
        codes[:, p] = near
        errors = [e + row[n] for e, row, n in zip(errors, far, near)]
        books += [x for entry in book for x in entry]
    return ["".join(f"{c:02x}" for c in row) for row in codes], errors, hashlib.sha256(",".join(map(str, books)).encode()).hexdigest()


@pytest.mark.parametrize("count", [5, 400])
def test_codes_equal_those_of_all_distances(spark, count):
    vectors = some_vectors(count)
    vectors[count // 2:count // 2 + 2] = vectors[0]
    codes, errors, sha = brute_codes(np.arange(count), vectors)
    labels = [i % 3 if i % 7 else None for i in range(count)]
    got = {r.vec_id: tuple(r)[1:] for r in vector_codes.compression_report(table(spark, vectors)).collect()}
    assert got == {i: (codes[i], errors[i], sum(e for e, label in zip(errors, labels) if label == labels[i]), sha) for i in range(count)}


def test_pivots_spare_most_distances():
    parts = np.floor(4096 * some_vectors(2000, 64)).astype(np.int64).reshape(2000, 8, 8)
    entries = parts[:16].transpose(1, 0, 2)
    books = vector_codes.Codebooks(entries, vector_codes.choose_pivots(entries))
    codes, errors, evaluated = vector_codes.nearest_entries(parts, vector_codes.pivot_distances(parts, books.pivots), books)
    far = ((parts[:, :, None] - entries[None]) ** 2).sum(3)
    assert (codes == far.argmin(2)).all() and (errors == far.min(2)).all() and evaluated < 0.6 * far.size


def test_codes_of_empty_tables(spark):
    assert vector_codes.compression_report(table(spark, [])).where("vec_id < 10000").count() == 0
    assert vector_codes.compression_report(table(spark, []).limit(0)).count() == 0


def brute_nearest(ids, vectors, queries, count=5):
    wide = vectors.astype(float)
    lengths = np.sqrt((wide * wide).sum(1))
    found = {}
    for q in queries:
        score = (wide * wide[q]).sum(1) / (lengths * lengths[q])
        found[ids[q]] = sorted((-s, ids[i]) for i, s in enumerate(score) if i != q)[:count]
    return found


def test_small_tables_are_searched_whole(spark):
    vectors = some_vectors(300)
    vectors[100:120] = vectors[50]  # ties
    vectors[200] = 0
    docs = table(spark, vectors)
    got = neighbours.nearest_vectors(docs.union(docs.where("vec_id = 50 OR vec_id = 110")), docs.vec_id % 50 == 0).collect()
    kept = np.flatnonzero(vectors.any(1))
    want = brute_nearest(kept.tolist(), vectors[kept], np.flatnonzero(kept % 50 == 0))
    assert {(r.query_id, r.rank): r.vec_id for r in got} == {(q, k + 1): i for q, found in want.items() for k, (_, i) in enumerate(found)}
    assert all(r.score == pytest.approx(-want[r.query_id][r.rank - 1][0], abs=1e-15) for r in got) and len(got) == 25


def test_few_or_no_vectors(spark):
    few = table(spark, some_vectors(3))
    assert sorted(tuple(r)[:2] for r in neighbours.nearest_vectors(few, few.vec_id == 0).collect()) == [(0, 1), (0, 2)]
    assert neighbours.nearest_vectors(few, few.vec_id < 0).count() == 0
    assert neighbours.nearest_vectors(few.limit(0), few.vec_id == 0).count() == 0


def test_most_neighbours_are_found_in_few_leaves(spark, monkeypatch):
    for name, value in {"SAMPLE_ROWS": 2000, "LEAF_ROWS": 30, "BLOCK_ROWS": 50, "BLOCK_QUERIES": 20, "TILE_ROWS": 16, "TILE_QUERIES": 8}.items():
        monkeypatch.setattr(neighbours, name, value)
    vectors = some_vectors(6000)
    docs = table(spark, vectors)
    got = neighbours.nearest_vectors(docs, docs.vec_id % 50 == 0).collect()
    want = brute_nearest(list(range(6000)), vectors, range(0, 6000, 50))
    true = {(q, i) for q, found in want.items() for _, i in found}
    assert len(got) == len(true) and len(true & {(r.query_id, r.vec_id) for r in got}) >= 0.9 * len(true)
    sample = neighbours.unit_rows(vectors[:2000].astype(float))
    forest = neighbours.fit_forest(sample)
    assert neighbours.leaves_needed(forest, sample, 5) < 0.5 * forest.leaves * neighbours.TREES
