"""Score texts with a backoff automaton of word n-grams, learned from all of a corpus.

Its states are the contexts of up to two words that occur in the texts learned from. A state has an
arc for every word that ever follows there; it carries the log-probability of that word and leads to
the longest context that then holds. For any other word the failure arc leads to the context without
its first word, at the price of the probability left over there. A text's score is the sum along its
path, which is read from left to right and carries nothing but its state. The last resort is a word's
smoothed share of all tokens.

Probabilities are smoothed by the next shorter context: a context seen c times trusts its own counts
as much as c / (c + PRIOR), and the shorter one for the rest. So counts of n-grams are all there is to learn.

The automaton of a large corpus fits into no task, but few of its arcs can be reached from one block of
texts. Each block asks for the counts of the n-grams that it has, builds its own part of the automaton
from the answers, and runs its texts through.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .blocks import ASKED, answers, ask, key_bits, read_tokens, token_blocks, total_counts
from .quality import held_out
from .texts import mix, ranges, stored, stored_result

PRIOR = 20.0
STRETCH = 256  # tokens of a text that are read one after another, side by side with other stretches
_STEP = np.uint64(0x9E3779B97F4A7C15)


class Grams(NamedTuple):
    """Different n-grams of a block as sorted numbers, and the number of the one at each place."""

    numbers: np.ndarray
    of: np.ndarray


class Block:
    """Texts of one block: the keys of their words, the tokens as numbers of these, the size of each text, and whether to learn from it."""

    def __init__(self, words: np.ndarray, tokens: np.ndarray, sizes: np.ndarray, learns: np.ndarray) -> None:
        self.words, self.tokens, self.sizes, self.learns = words, tokens, sizes, learns
        self.learned = np.repeat(learns, sizes)

    @cached_property
    def longer(self) -> tuple[Grams, Grams]:
        """Pairs, as first word times the number of words plus second; and triples, as pair times that plus third. Places across texts hold -1."""
        many, ends = len(self.words), np.cumsum(self.sizes)
        pairs = self.tokens[:-1] * many + self.tokens[1:]
        pairs[ends[:-1] - 1] = -1
        pairs = Grams(*np.unique(pairs, return_inverse=True))
        triples = pairs.of[:-1] * many + self.tokens[2:]
        triples[(pairs.numbers[pairs.of[:-1]] < 0) | (pairs.numbers[pairs.of[1:]] < 0)] = -1
        return pairs, Grams(*np.unique(triples, return_inverse=True))

    def keys(self, bits: int) -> tuple[np.ndarray, np.ndarray]:
        """Sorted keys of all pairs and triples, and where that of each one is."""
        (pairs, _), (triples, _), many = *self.longer, len(self.words)
        hashes = mix(self.words[pairs // many] * _STEP + self.words[pairs % many])
        more = mix(hashes[triples // many] * _STEP + self.words[triples % many])
        return np.unique(np.concatenate([hashes, more]) >> np.uint64(64 - bits), return_inverse=True)

    def counts(self, at: np.ndarray) -> np.ndarray:
        """How often each key of ``keys`` occurs in texts to learn from."""
        pairs, triples = self.longer
        learned = [np.bincount(g.of, self.learned[:len(g.of)], len(g.numbers)) * (g.numbers >= 0) for g in (pairs, triples)]
        return np.bincount(at, np.concatenate(learned)).astype(np.int64)


def _read(row: dict) -> Block:
    return Block(*read_tokens(row), np.array(row["learns"], bool))


def _asked(blocks: DataFrame, bits: int, shares: int) -> DataFrame:
    """The n-grams of each block with their counts. Words are one kind, longer n-grams the other."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                block = _read(row)
                keys, at = block.keys(bits)
                order = np.argsort(block.words)
                single = np.bincount(block.tokens, block.learned, len(order)).astype(np.int64)[order]
                yield ask(1, row["block"], block.words[order], single, 64, shares)
                yield ask(2, row["block"], keys, block.counts(at), bits, shares)

    return blocks.select("block", "learns", "sizes", "words", "n_tokens", "tokens").mapInArrow(run, ASKED)


class Automaton:
    """The states and arcs that a block can reach. State 0 is the empty context; words and then pairs follow, in their order."""

    def __init__(self, block: Block, words: np.ndarray, longer: np.ndarray, total: float) -> None:
        (pairs, pair_at), (triples, triple_at), self.many = *block.longer, len(words)
        count2, count3 = longer[:len(pairs)], longer[len(pairs):]
        first, second, pair = pairs // self.many, pairs % self.many, triples // self.many
        self.base = np.log10((words + 0.5) / total)
        chance2 = (count2 + PRIOR * (words[second] + 0.5) / total) / (words[first] + PRIOR)
        below = np.zeros(len(triples), np.int64)  # the pair that each triple ends with
        below[triple_at] = pair_at[1:]
        chance3 = (count3 + PRIOR * chance2[below]) / (count2[pair] + PRIOR)
        # Arcs from each state, sorted by state and word, with where they lead.
        seen2, seen3 = (np.flatnonzero((c > 0) & (g >= 0)) for c, g in ((count2, pairs), (count3, triples)))
        self.arcs = np.concatenate([pairs[seen2] + self.many, (1 + self.many + pair[seen3]) * self.many + triples[seen3] % self.many])
        self.weights = np.log10(np.concatenate([chance2[seen2], chance3[seen3]]))
        self.leads = np.concatenate([1 + self.many + seen2, 1 + self.many + below[seen3]])
        self.enter = np.where(words > 0, 1 + np.arange(self.many), 0)  # from the empty context
        self.fail = np.concatenate([[0], np.zeros(self.many, np.int64), np.where(words[second] > 0, 1 + second, 0)])
        self.price = np.log10(PRIOR / (np.concatenate([[0], words, count2]) + PRIOR))

    def step(self, states: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where each state goes with a word, and the log-probability of that."""
        gained, live, states = np.zeros(len(states)), np.arange(len(states)), states.copy()
        while len(live):
            root = states[live] == 0
            done = live[root]
            gained[done] += self.base[words[done]]
            states[done] = self.enter[words[done]]
            live = live[~root]
            wanted = states[live] * self.many + words[live]
            order = np.argsort(wanted)  # in order, neighbouring arcs are looked up one after another
            live, wanted = live[order], wanted[order]
            at = np.minimum(np.searchsorted(self.arcs, wanted), max(len(self.arcs) - 1, 0))
            found = self.arcs[at] == wanted if len(self.arcs) else np.zeros(len(live), bool)
            gained[live[found]] += self.weights[at[found]]
            states[live[found]] = self.leads[at[found]]
            live = live[~found]
            gained[live] += self.price[states[live]]
            states[live] = self.fail[states[live]]
        return states, gained

    def read(self, block: Block) -> np.ndarray:
        """The log-probability of each text. Long texts are read in stretches; each begins two words early, as no state knows more."""
        ends = np.cumsum(block.sizes)
        parts = -(-block.sizes // STRETCH)
        text = np.repeat(np.arange(len(parts)), parts)
        start = (ends - block.sizes)[text] + ranges(np.zeros(len(parts), np.int64), parts) * STRETCH
        stop, at = np.minimum(start + STRETCH, ends[text]), np.maximum(start - 2, (ends - block.sizes)[text])
        states, sums, live = np.zeros(len(text), np.int64), np.zeros(len(text)), np.arange(len(text))
        while len(live):
            states[live], gained = self.step(states[live], block.tokens[at[live]])
            sums[live] += np.where(at[live] >= start[live], gained, 0)
            at[live] += 1
            live = live[at[live] < stop[live]]
        return np.bincount(text, sums, len(parts))


def _scored(block: pa.Table, totals: pa.Table, bits: int, tokens: int, total: float) -> pa.Table:
    """All texts of one block, scored with the totals of the n-grams it has."""
    row = block.to_pylist()[0]
    own, single, longer = _read(row), answers(totals, 1), answers(totals, 2)
    words = np.empty(len(single), np.int64)
    words[np.argsort(own.words)] = single
    automaton = Automaton(own, words, longer[own.keys(bits)[1]], total)
    text = np.repeat(np.arange(len(own.sizes)), own.sizes)
    known, base = (np.bincount(text, x[own.tokens], len(own.sizes)) for x in (words > 0, automaton.base))
    return pa.table({"doc_id": pa.array(row["doc_id"], block.schema.field("doc_id").type.value_type), "n_tokens": own.sizes, "n_known": known.astype(np.int64),
                     "train_tokens": np.full(len(own.sizes), tokens), "base_score": base, "score": automaton.read(own)})


def score_texts(docs: DataFrame, learns: Column, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """For each row: doc_id, n_tokens, n_known, train_tokens, base_score (of the words alone) and score, both log10 probabilities.

    The model learns from the rows where ``learns`` holds. Tokens are runs of anything but white space, A to Z
    as small letters, and one end for each text. A null or empty text is an end alone, which has a
    score too; repeated rows are learned each time and get equal scores. Without rows to learn from all words are equally
    unknown. Other columns are left out.
    """
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.coalesce(learns, F.lit(False)).alias("learns"))

    def make() -> DataFrame:
        blocks = stored(token_blocks(docs))
        bits, shares = key_bits(blocks, 2)
        totals = stored(total_counts(_asked(blocks, bits, shares)))
        words, tokens = totals.where("kind = 1").agg(*(F.coalesce(F.sum(c), F.lit(0)) for c in ("n_learned", "n_tokens"))).first()
        kind = docs.schema["doc_id"].dataType.simpleString()
        return blocks.groupBy("block").cogroup(totals.drop("n_learned", "n_tokens").groupBy("block")).applyInArrow(
            lambda block, found: _scored(block, found, bits, tokens, tokens + 0.5 * (words + 1)),
            f"doc_id {kind}, n_tokens long, n_known long, train_tokens long, base_score double, score double")

    return stored_result(docs.sparkSession, make)


def language_model_report(docs: DataFrame) -> DataFrame:
    """Scores of all documents by a model of four fifths of them."""
    scored = score_texts(docs, ~held_out(1, 5))
    return scored.select("doc_id", held_out(1, 5).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
