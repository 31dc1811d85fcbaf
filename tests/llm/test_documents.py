"""Operators on documents against brute force, with null, empty, repeated and very long texts."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from pipecast.llm import decontaminate, exact_dedup, jaccard, licenses, quality, toxicity
from pipecast.llm.blocks import token_blocks
from pipecast.llm.texts import to_texts

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(text):
    return WORD.findall((text or "").translate(LOWER))


def made_up(count, size=40, seed=5):
    pick = random.Random(seed)
    return [" ".join(pick.choice(["an", "over", "Été", "run", "x1", "so", "tree", "go,", "by-law"]) + str(pick.randrange(9)) for _ in range(size)) for _ in range(count)]


def table(spark, texts):
    rows = [(i, t, "kept", 7) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, n_words string, row int").repartition(3)


def test_benchmark_passages(spark, monkeypatch):
    items = ["one two THREE four", made_up(1, 14, 9)[0], None, "", "...", "über,all"]
    base = made_up(6)
    texts = [base[0], f"{base[1]} One, two three-four {base[2]}", base[3] + " " + items[1] + " " + items[1], "one two three",
             " ".join(items[1].split()[1:12]), None, "", "über all ÜBER all", "one two three four", "one two", "three four", "x " * 50000 + "one two three four"]
    docs = table(spark, texts)
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")

    def expected(text):
        own, hit, met = words(text), set(), set()
        for i, item in enumerate(items):
            parts = words(item)
            n = min(10, len(parts))
            windows = {tuple(parts[k:k + n]) for k in range(len(parts) - n + 1)} if n else set()
            for k in range(len(own) - n + 1) if n else ():
                if tuple(own[k:k + n]) in windows:
                    hit |= set(range(k, k + n))
                    met.add(str(i))
        return len(own), len(hit), len(met), hashlib.sha256(",".join(sorted(met)).encode()).hexdigest(), bool(hit)

    for size in (decontaminate.BLOCK_BYTES, 1):  # in one block, and each item in a block of its own
        monkeypatch.setattr(decontaminate, "BLOCK_BYTES", size)
        got = {r[0]: tuple(r)[1:] for r in decontaminate.contamination_report(docs, benchmark).collect()}
        assert got == {i: expected(t) for i, t in enumerate(texts)}
    cut = {r.doc_id: r.text for r in decontaminate.remove_passages(decontaminate.find_benchmark(docs, benchmark)).collect()}
    assert cut[8] == "" and cut[5] is None and cut[0] == texts[0] and cut[1] == f"{base[1]}  {base[2]}"
    assert decontaminate.contamination_report(docs, benchmark.limit(0)).where("contaminated").count() == 0


def test_a_set_of_windows_takes_few_times_the_size_of_its_texts():
    texts = made_up(400, 200) + ["one two three"] * 50
    assert decontaminate.WindowSet([str(i) for i in range(450)], texts, 10).size < 9 * sum(map(len, texts))


def test_windows_that_share_a_hash_are_told_apart(monkeypatch):
    monkeypatch.setattr(decontaminate, "hash_spans", lambda data, starts, ends: (ends - starts).astype(np.uint64))
    found = decontaminate.WindowSet(["a", "b", "c", "d"], ["one two", "six ten", "one two", "two one"], 10)
    hit, items = np.zeros(7, bool), [set(), set(), set()]
    found.scan(to_texts(pa.array(["one two", "six one", "two one"])), hit, items)
    assert items == [{"a", "c"}, set(), {"d"}] and hit.tolist() == [True, True, False, False, True, True, False]


def test_exact_duplicates(spark):
    long = made_up(1, 9000)[0]
    texts = ["a b", "ab", "a  b", "a\tb\n", None, "", " ", "b a", long, long + " ", long[:-1] + "!", "a b"]
    docs = table(spark, texts).union(table(spark, texts).where("doc_id = 8"))
    groups = defaultdict(list)
    for i, t in [*enumerate(texts), (8, long)]:
        groups[re.sub(r"[\x20\x09-\x0D]", "", t or "")].append((-len(t or ""), i))
    want = Counter()
    for text, group in groups.items():
        for k, (_, i) in enumerate(sorted(group)):
            want[i, sorted(group)[0][1], len(group), k == 0, hashlib.sha256(text.encode()).hexdigest()] += 1
    assert Counter(tuple(r) for r in exact_dedup.exact_duplicates(docs).collect()) == want
    kept = exact_dedup.drop_exact_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == len(groups)
    assert exact_dedup.exact_duplicates(docs.limit(0)).count() == 0


def test_blocks_that_share_a_hash_get_names_of_their_own(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup.F, "xxhash64", lambda *columns: exact_dedup.F.length(columns[0]).cast("long"))
    texts = ["abcd", "abce", "abcd", "xbcdabcd", "abcdxbcd", "abcd" * 3, "abcd" * 3]
    rows = spark.createDataFrame(list(enumerate(texts)), "row long, text string")
    names = {r.row: (r.n_blocks, r.name) for r in exact_dedup.name_texts(rows, 4).collect()}
    assert all((names[i] == names[k]) == (texts[i] == texts[k]) for i in names for k in names)


@pytest.mark.parametrize("size, percent", [(3, 90), (5, 80)])
def test_near_duplicates(spark, size, percent):
    pick, texts = random.Random(2), []
    for base in made_up(12, 120):
        for changes in (0, 0, 1, 2, 3, 5, 8):
            own = base.split()
            for _ in range(changes):
                own[pick.randrange(len(own))] = f"new{pick.randrange(99)}"
            texts.append("  ".join(own))
    texts += ["same", "same", "two words", "two  words", None, "", " ", "a b c", "a b c d"]
    sets = []
    for t in texts:
        own = re.findall(r"[^\x20\x09-\x0D]+", (t or "").translate(LOWER))
        n = min(size, len(own))
        sets.append({tuple(own[k:k + n]) for k in range(len(own) - n + 1)} if n else set())
    root = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for k in range(i):
                if a and 100 * len(a & sets[k]) >= percent * len(a | sets[k]):
                    root[i] = root[k] = min(root[i], root[k])
    docs = table(spark, texts)
    got = jaccard.near_duplicates(docs, words=size, percent=percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(s), root[i]) for i, s in enumerate(sets)}
    assert sum(r.first for r in got) == len(set(root))


@pytest.mark.parametrize("percent", [30, 80, 100])
def test_sets_that_are_just_similar_enough_are_linked(spark, percent):
    # Single words as shingles, so sizes and overlaps can be set: one pair at the limit and one just below it for each size.
    texts, linked = [], []
    for few in range(1, 120, 3):
        many = few * 100 // percent
        for size in (many, many + 1):
            name = len(texts)
            texts += [" ".join(f"w{name}x{k}" for k in range(n)) for n in (few, size)]
            linked.append(100 * few >= percent * size)
    got = {r.doc_id: r.component_id for r in jaccard.near_duplicates(table(spark, texts), words=1, percent=percent).collect()}
    assert [got[2 * i + 1] == 2 * i for i in range(len(linked))] == linked and all(got[2 * i] == 2 * i for i in range(len(linked)))


def test_many_documents_with_common_passages_but_no_links(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "BLOCK_ROWS", 20)
    pick, passages = random.Random(1), made_up(6, 60)
    texts = [" ".join([*pick.sample(passages, 2), *(f"own{i}x{k}" for k in range(60))]) for i in range(150)]
    texts += [" ".join(pick.sample(passages, 3)) for i in range(150)]  # nothing of their own
    sets = [{tuple(w[k:k + 5]) for k in range(len(w) - 4)} for w in (t.translate(LOWER).split() for t in texts)]
    root = list(range(len(texts)))
    for i, a in enumerate(sets):
        for k in range(i):
            if 100 * len(a & sets[k]) >= 80 * len(a | sets[k]) and root[i] != root[k]:
                low, high = sorted((root[i], root[k]))
                root = [low if r == high else r for r in root]
    assert {r.doc_id: r.component_id for r in jaccard.near_duplicates(table(spark, texts)).collect()} == dict(enumerate(root))
    assert len(set(root)) > 150


def test_shingle_sets_can_be_made_for_some_texts_of_a_block(spark):
    texts = ["a b c d a b c d", None, "", "a", "a b", "b a", "a b c", "A b  c", *made_up(3), "d a b c d a b c d", "a b"]
    block = token_blocks(table(spark, texts).select("doc_id", "text").coalesce(1)).toArrow().to_pylist()[0]
    own = [(texts[i] or "").lower().split() for i in block["doc_id"]]
    expected = [{tuple(w[k:k + 3]) for k in range(max(len(w) - 2, 1))} - {()} for w in own]
    some = np.array([k for k, i in enumerate(block["doc_id"]) if i % 3 != 1][::-1])
    for sets, numbers in ((jaccard.Sets(block, 3), range(len(texts))), (jaccard.Sets(block, 3, some), some)):
        got = [part.tolist() for part in np.split(sets.shingles, sets.starts[1:])]
        assert all(part == sorted(set(part)) for part in got)
        for x, i in zip(got, numbers):
            assert [len(set(x) & set(y)) for y in got] == [len(expected[i] & expected[j]) for j in numbers]


def test_short_texts_with_two_more_words_are_near_duplicates(spark):
    texts = [t for i in range(60) for t in (" ".join(f"w{i}x{k}" for k in range(n)) for n in (12, 14))]
    got = {r.doc_id: r.component_id for r in jaccard.near_duplicates(table(spark, texts)).collect()}
    assert got == {i: i // 2 * 2 for i in range(len(texts))}


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_license_notices(spark, ansi):
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        check_license_notices(spark)
    finally:
        spark.conf.set("spark.sql.ansi.enabled", "true")


def check_license_notices(spark):
    texts = ["Licensed under the MIT License.", "under the mit license " * 3, "Apache License, Version 2.0", "CC BY-NC 4.0 and cc by", None, "", "nothing",
             "ab " * 990 + "under the MIT license " + "cd " * 1500 + "apache license version 2", "SPDX-License-Identifier: GPL-3.0", "mit-license under the", "Ky the MIT license"]
    phrases = {"mit": "under the mit license", "apache-2": "apache license version 2", "cc-by-nc": "cc by nc"}
    got = {r.doc_id: r for r in licenses.license_report(table(spark, texts)).collect()}
    for i, text in enumerate(texts):
        own = words(text)
        found = [(k, label) for label, p in phrases.items() for k in range(len(own)) if own[k:k + len(p.split())] == p.split()]
        places = [k for k, _ in found]
        assert tuple(got[i])[1:6] == (len(own), len(found), min(places, default=None), max(places, default=None), ",".join(sorted({b for _, b in found})))
        assert set(got[i].base_labels.split(",")) - {""} <= set(got[i].labels.split(",")) and 0 <= got[i].score <= 1
    assert got[8].labels == "gpl-3" and got[0].labels == "mit" and got[6].labels == ""


@pytest.mark.parametrize("name, report", [("quality", quality.quality_report), ("toxic", toxicity.toxicity_report)])
def test_classifiers_hold_on_unseen_documents(spark, data_dir, name, report):
    docs, labels = (spark.read.parquet(f"{data_dir}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    rows = report(docs, labels).join(labels, "doc_id").where("held_out").select("predicted", name).collect()
    assert len(rows) > 500 and sum(a == b for a, b in rows) >= 0.97 * len(rows)


def test_classifiers_take_odd_tables(spark):
    docs = table(spark, [None, "", "a", "a", "!" * 70000])
    labels = spark.createDataFrame([(0, 1, 0), (1, None, None), (2, 0, 1), (None, 1, 1)], "doc_id long, quality int, toxic int")
    for report in (quality.quality_report, toxicity.toxicity_report):
        for known in (labels, labels.limit(0)):
            rows = report(docs, known).collect()
            assert len(rows) == 5 and all(0 <= r.score <= 1 for r in rows)
        assert report(docs.limit(0), labels).count() == 0


def test_rare_insults_are_learned(spark):
    # Made-up insults: "zorgling" is in 4 of 400 toxic texts, "blarfus" in the others.
    texts = [f"you {'zorgling' if i < 4 else 'blarfus'} over there" for i in range(400)] + ["over there by the tree"] * 400
    labels = spark.createDataFrame([(i, int(i < 400)) for i in range(800)], "doc_id long, toxic int")
    lexicon = toxicity.learn_lexicon(table(spark, texts), labels)
    rare, common, clean = toxicity.clause_statistics(to_texts(pa.array(["you zorgling", "you blarfus", "over there"])), lexicon)[:, 1:].any(1)
    assert rare and common and not clean


def test_insults_are_learned_from_a_bounded_number_of_documents(spark):
    texts = ["you blarfus over there"] * 900 + ["over there by the tree"] * 900  # a made-up insult
    docs, labels = table(spark, texts), spark.createDataFrame([(i, int(i < 900)) for i in range(1800)], "doc_id long, toxic int")
    blarfus = to_texts(pa.array(["you blarfus"]))
    found = [toxicity.learn_lexicon(docs, labels, rows=rows) for rows in (1800, 400)]
    assert all(toxicity.clause_statistics(blarfus, lexicon)[:, 1:].any() for lexicon in found)
    assert found[1].weights.max() < found[0].weights.max() - 1  # fewer documents, less certain


def test_strong_words_count_only_where_they_are_meant():
    lexicon = toxicity.Lexicon(np.zeros(0, np.uint64), np.zeros(0), *toxicity.listed_words())
    texts = ["you are an idiot", "you are not an idiot", "he said idiot"]  # made-up insults
    strong = toxicity.clause_statistics(to_texts(pa.array(texts)), lexicon)[:, -3:]
    assert strong[0].all() and not strong[1:].any()
