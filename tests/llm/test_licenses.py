"""License rules against the same rules applied to whole texts in plain Python."""

import random
import re

from pipecast.llm import licenses
from pipecast.llm.license_texts import SENTENCES


def example(expression):
    """A text that an expression matches: without what is optional, and with the first of its choices."""
    return re.sub(r"\(\?:([^()|]*)[^()]*\)(\??)", lambda group: "" if group[2] else group[1], expression).replace("\\d", "4")


def detections(text):
    """(first word, word behind the last, label, priority, plain) of every match of every rule."""
    padded, found = f" {' '.join(text.lower().split())} ", set()
    for label, _, expression, priority, plain in licenses.signature_rules():
        for match in re.finditer(expression, padded):
            first = padded[:match.start()].count(" ") - 1
            found.add((first, first + match[0].count(" ") + 1, label, priority, plain))
    return found


def standing(found):
    """Detections that no other makes fall."""
    def inside(a, b):
        return b[0] <= a[0] and a[1] <= b[1] and b[1] - b[0] > a[1] - a[0]

    def falls(a, b):
        if b[0] >= a[1] or a[0] >= b[1] or inside(b, a):
            return False
        return inside(a, b) or (-b[3], b[0], b[2]) < (-a[3], a[0], a[2])

    return {a for a in found if not any(falls(a, b) for b in found)}


def rows(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)


def test_each_sentence_is_found_by_its_own_rule(spark):
    texts = [example(sentence) for _, _, sentence in SENTENCES]
    assert all(f" {keyword} " in f" {text} " for (_, keyword, _), text in zip(SENTENCES, texts))
    wrapped = [" * " + text.upper().replace(" ", ",\n * ") + "." for text in texts]  # as comments in source files have them
    got = {r.doc_id: r for r in licenses.license_report(rows(spark, wrapped)).collect()}
    missed = [(label, got[i].labels) for i, (label, _, _) in enumerate(SENTENCES) if label not in got[i].labels.split(",")]
    assert missed == [] and all(r.score == 0.98 for r in got.values())


def test_no_rule_matches_more_words_than_stretches_overlap():
    assert max(expression.count(" ") - 1 for _, _, expression, _, _ in licenses.signature_rules()) <= licenses.LONGEST


def test_overlaps_are_resolved_as_over_whole_texts(spark):
    # Made-up texts: pieces of notices in any order, so that many overlap, also where stretches meet.
    pick = random.Random(3)
    pieces = [example(sentence) for _, _, sentence in SENTENCES] + [
        "licensed under the", "distributed under the terms of the", "under the mit license", "apache license version 2", "cc by nc", "cc by nc sa 4 0", "gnu gpl v3",
        "spdx license identifier", "gpl 2", "mit license", "available under the"]
    texts = ["word " * pick.choice([0, 3, 960, 990, 1985]) + " ".join(pick.choice(pieces) for _ in range(pick.randrange(1, 9))) for _ in range(150)]
    got = {r.doc_id: r.notices for r in licenses.find_licenses(rows(spark, texts)).collect()}
    for i, text in enumerate(texts):
        found = detections(text)
        assert {tuple(n)[:5] for n in got[i]} == found
        assert {tuple(n)[:5] for n in got[i] if n.stands} == standing(found)


def test_words_are_told_apart_once_for_counting_and_for_keywords(spark):
    texts = [None, "", " ", "...", "a", " a", "a\n", "\t(MIT License)\t", "Été,über--all  x1", "smith mitre", "\u00a0", "MIT", "mit-0 CC\u00e9 cc", "x\x00y\x7fz"]
    report = licenses.license_report(rows(spark, texts + texts))
    got = {r.doc_id: (r.n_words, r.labels) for r in report.collect()}
    labels = {7: "mit", 12: "mit-0"}
    for i, text in enumerate(texts + texts):
        words = re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")
        assert got[i] == (len(words), labels.get(i % len(texts), ""))
    plan = report._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_replace(") == 1 and "regexp_count(text" not in plan
