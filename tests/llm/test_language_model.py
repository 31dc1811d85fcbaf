"""Scores of the automaton against probabilities worked out n-gram by n-gram."""

import math
import zlib
from collections import Counter

import numpy as np
import pytest

from pipecast.llm import blocks, language_model
from .test_documents import LOWER, made_up, table


def tokens(text):
    return [*(text or "").translate(LOWER).split(), None]  # the end is a token, too


def expected(texts, learns):
    own = [tokens(t) for t in texts]
    count = Counter(tuple(w[k:k + n]) for w, known in zip(own, learns) if known for n in (1, 2, 3) for k in range(len(w) - n + 1))
    words = {g: n for g, n in count.items() if len(g) == 1}
    total = sum(words.values()) + 0.5 * (len(words) + 1)

    def chance(gram):
        if len(gram) == 1:
            return (count[gram] + 0.5) / total
        return (count[gram] + language_model.PRIOR * chance(gram[1:])) / (count[gram[:-1]] + language_model.PRIOR)

    for w in own:
        yield (len(w), sum((x,) in count for x in w), sum(words.values()), pytest.approx(sum(math.log10(chance((x,))) for x in w)),
               pytest.approx(sum(math.log10(chance(tuple(w[max(k - 2, 0):k + 1]))) for k in range(len(w)))))


@pytest.mark.parametrize("limits", [{}, {"BLOCK_TOKENS": 200, "SHARE_KEYS": 500, "STRETCH": 7}])
def test_scores_equal_those_of_all_counts(spark, monkeypatch, limits):
    for name, value in limits.items():  # few blocks, or many that ask many tasks
        monkeypatch.setattr(language_model if hasattr(language_model, name) else blocks, name, value)
    texts = made_up(150, 30) + made_up(1, 20000, 8) + [None, "", "never seen", "never seen", "Red fox runs home", "a red fox runs", "fox runs"]
    learns = [zlib.crc32(str(i).encode()) % 5 != 1 for i in range(len(texts))]
    rows = language_model.language_model_report(table(spark, texts)).collect()
    assert {r.doc_id: r.held_out for r in rows} == {i: not known for i, known in enumerate(learns)}
    assert {r.doc_id: tuple(r)[2:] for r in rows} == dict(enumerate(expected(texts, learns)))


def test_nothing_to_learn_from_or_to_score(spark):
    docs = table(spark, ["a b", None])
    rows = language_model.score_texts(docs, docs.doc_id < 0).collect()
    assert all(r.n_known == r.train_tokens == 0 and r.score == r.base_score == 0 for r in rows) and len(rows) == 2
    assert language_model.score_texts(docs.limit(0), docs.doc_id >= 0).count() == 0


def test_chances_of_all_next_words_add_up_to_one():
    pick = np.random.default_rng(1)
    sizes = pick.integers(1, 9, 60)
    ends = np.cumsum(sizes)
    words = pick.integers(1, 6, ends[-1])
    words[ends - 1] = 0  # number 0 is the end; 6 is never seen
    texts = language_model.Block(np.arange(7, dtype=np.uint64), words, sizes, np.ones(60, bool))
    count = np.bincount(words, minlength=7)
    pairs, triples = texts.longer
    longer = np.concatenate([np.bincount(g.of, minlength=len(g.numbers)) * (g.numbers >= 0) for g in (pairs, triples)])
    automaton = language_model.Automaton(texts, count, longer, count.sum() + 0.5 * (6 + 1))
    for state in range(len(automaton.fail)):
        if state == 0 or automaton.price[state] < 0 and (state <= 7 or pairs.numbers[state - 8] % 7):
            chances = 10 ** automaton.step(np.full(7, state), np.arange(7))[1]
            assert state == 1 or chances.sum() == pytest.approx(1)


def test_word_order_matters(spark):
    docs = table(spark, ["red fox runs home now"] * 40 + ["home red now fox runs"])
    scores = {r.doc_id: r for r in language_model.score_texts(docs, docs.doc_id >= 0).collect()}
    assert scores[0].base_score == pytest.approx(scores[40].base_score) and scores[0].score > scores[40].score + 2


@pytest.mark.parametrize("values", [[], [0], [0, 0, 7], [2**64 - 1, 3], list(range(0, 10**6, 999))])
def test_packed_numbers_come_back(values):
    values = np.array(values, np.uint64)
    assert (blocks.unpack(blocks.pack(values), len(values)) == values).all()
