"""Repeated passages against brute force."""

import hashlib
import random

import pytest

from pipecast.llm import repeats


def expected(rows):
    """For rows (doc_id, text) in order: bytes, removed bytes, removed runs and a checksum of the rest."""
    seen, result = set(), []
    for doc_id, text in rows:
        data = (text or "").encode()
        gone = [False] * len(data)
        for k in range(len(data) - 99):
            if data[k:k + 100] in seen:
                gone[k:k + 100] = [True] * 100
            seen.add(data[k:k + 100])
        runs = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        kept = bytes(b for b, g in zip(data, gone) if not g)
        result.append((doc_id, len(data), sum(gone), runs, hashlib.sha256(kept).hexdigest()))
    return result


def made_up_texts():
    pick = random.Random(4)
    prose = lambda n: "".join(pick.choice("abcde éß,") for _ in range(n))
    passage, other = prose(300), prose(130)
    texts = [prose(500), None, "", "short", "short", passage[:99], passage[1:100]]
    for size in (98, 99, 100, 101, 150, 300):
        start = pick.randrange(0, 301 - size)
        texts += [prose(pick.randrange(200)) + passage[start:start + size] + prose(pick.randrange(200)) for _ in range(4)]
    texts += [prose(20) + other + other + prose(30), other, "a" * 450, "a" * 99, "ab" * 300, passage, passage, prose(150000)]
    texts += [texts[-1][:70000] + "!" + texts[-1][70001:], passage[50:250] + texts[-1][300:700]]
    pick.shuffle(texts)
    return texts


@pytest.mark.parametrize("group, batch", [(2048, 16384), (2048, 5), (1, 16384), (3, 64)])
def test_repeated_passages(spark, monkeypatch, group, batch):
    monkeypatch.setattr(repeats, "GROUP", group)
    monkeypatch.setattr(repeats, "BATCH", batch)
    rows = list(enumerate(made_up_texts()))
    docs = spark.createDataFrame([(i, t, "kept", 7) for i, t in rows], "doc_id long, text string, N_bytes string, row int")
    got = repeats.repeats_report(docs.repartition(3)).collect()
    assert sorted(tuple(r) for r in got) == expected(rows)


def test_repeated_rows_and_other_columns(spark):
    text = "".join(random.Random(1).choices("abcdefgh ", k=400))
    docs = spark.createDataFrame([(1, text, 5, 6), (1, text, 5, 6), (None, "x", 5, 6)], "doc_id long, text string, low int, N_bytes int")
    cut = repeats.remove_repeats(docs)
    assert cut.columns == ["doc_id", "text", "low", "kept", "n_bytes", "n_removed", "n_spans"]
    assert sorted(r.n_removed for r in cut.collect()) == [0, 0, 400]
    assert repeats.remove_repeats(docs.limit(0)).count() == 0


def test_a_common_passage_is_sorted_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(repeats, "GROUP", 1)
    pick = random.Random(9)
    passage = "".join(pick.choices("abcdefgh ", k=100))  # a single window, so no other one covers for it
    texts = [f"{''.join(pick.choices('xyz', k=pick.randrange(90)))}{passage}{''.join(pick.choices('xyz', k=pick.randrange(90)))}" for _ in range(200)]
    rows = list(enumerate(texts))
    settings = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.shuffle.partitions": "40", "spark.sql.execution.arrow.maxRecordsPerBatch": "50"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        got = repeats.repeats_report(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert sorted(tuple(r) for r in got) == expected(rows)
