"""Spelling variants against brute force, with odd texts and filters that need several passes."""

import re
from collections import Counter

import pytest

from pipecast.llm import spelling

RUN = re.compile("[A-Za-zÀ-ÿ]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def edits(word):
    letters = [chr(c) for c in spelling.ALPHABET]
    for i in range(len(word) + 1):
        yield word[:i] + word[i + 1:]
        yield from (word[:i] + c + word[i:] for c in letters)
        yield from (word[:i] + c + word[i + 1:] for c in letters if i < len(word))


def expected(texts):
    count = Counter(w.translate(LOWER) for t in texts for w in RUN.findall(t or ""))
    count = {w: n for w, n in count.items() if len(w) >= 7 and n >= 2}
    near = {w: sorted({e for e in edits(w) if e in count and e != w}, key=lambda e: (-count[e], e)) for w in count}
    form = {w: v[0] for w, v in near.items() if v and count[v[0]] >= 10 * count[w]}
    rows = {}
    for w, n in count.items():
        root = w
        while root in form:
            root = form[root]
        rows[w] = (form.get(w), root, n, len(near[w]), count[form[w]] if w in form else None)
    return rows


@pytest.mark.parametrize("limit", [spelling.FILTER_BYTES, 16])
def test_variants(spark, monkeypatch, limit):
    monkeypatch.setattr(spelling, "FILTER_BYTES", limit)
    monkeypatch.setattr(spelling, "CHUNK", 50)
    # Made-up misspellings: chains of forms, ties, repeated letters, accents and very long words.
    texts = ["Generation " * 300, "generatoin generaton " * 3, "generaton,generatio " * 12, "gënération GËNÉRATION Ëgénération " * 2,
             "aaaaaaa aaaaaaaa aaaaaaaaa " * 2, "aaaaaaa×÷ aaaaaaa×÷", "bbbbbbb cbbbbbb bcbbbbb " * 2, "b" * 5000 + " " + "b" * 5001 + " ", "b" * 5000 + "1" + "b" * 5001,
             None, "", "short short", "onlyonce", "straßeneck strasseneck straßenecke " * 2, "日本語generation日本語", "Generation\x00generation"]
    docs = spark.createDataFrame([(i, t, 5) for i, t in enumerate(texts)], "doc_id long, text string, n int").repartition(3)
    got = {r.word: tuple(r)[1:] for r in spelling.spelling_variants(docs).collect()}
    assert got == expected(texts)
    assert got["generaton"][1] == "generation"


def test_no_words(spark):
    docs = spark.createDataFrame([(1, None), (2, "a b")], "doc_id long, text string")
    assert spelling.spelling_variants(docs).count() == 0 and spelling.spelling_variants(docs.limit(0)).count() == 0
