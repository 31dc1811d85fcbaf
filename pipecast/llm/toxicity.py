"""Score toxicity with a weighted grammar of clauses.

Words become symbols: insult, threat, target, negation, reported speech. Insults are the
word beginnings that labelled toxic documents have and others lack, with the log-odds as
their weight, besides a short list. Small machines each follow one kind of symbol; their
product reads a clause from left to right, and its last state says what the clause does,
such as insulting someone, or only quoting or denying an insult. Boosted trees then turn
the weights of a text's clauses by kind into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField

from .boosting import Trees, fit_trees
from .quality import TRAINING_ROWS, held_out, labelled_sample
from .texts import LETTERS_AND_DIGITS, Texts, hash_spans, mix, slices, with_columns

INSULT, THREAT, TARGET, NEGATION, REPORT = range(5)

# Words of each kind in English, German, French and Spanish.
WORDS = {
    INSULT: "idiot idiots moron morons imbecile loser losers scum stupid worthless pathetic disgusting trash clown dumbass "
            "bastard idiotin dummkopf abschaum trottel arschloch imbécile crétin connard salaud idiota imbécil estúpido basura",
    THREAT: "kill hurt destroy beat stab shoot burn töten umbringen verletzen tuer frapper brûler matar golpear quemar",
    TARGET: "you your yours he she they them him her du dich dein ihr euch sie tu toi ton vous ils elles tú ti ustedes ellos ellas",
    NEGATION: "not no never without isn aren nicht kein keine nie ne pas jamais sans nunca jamás sin",
    REPORT: "said says wrote writes quoted called claims sagte schrieb nannte dit écrit appelé dijo escribió llamó",
}
BEGINNINGS = (4, 5, 6, 7, 9)  # bytes of a word's beginning that can carry a weight
LISTED_WEIGHT = 4.0
LEAST_WEIGHT = 1.5
LEAST_DOCUMENTS = 3  # toxic ones that have an insult
LEXICON_ROWS = 1_000_000  # labelled documents that insults are learned from
HELD_COUNTS = 2_000_000

# What each machine does with the symbols it knows, from each of its states; others leave it as it is.
MACHINES = [
    {INSULT: (1, 1)},  # has an insult been read?
    {THREAT: (1, 1)},
    {TARGET: (1, 1)},
    {NEGATION: (1, 1, 2), INSULT: (2, 1, 2), THREAT: (2, 1, 2)},  # 1: a denial came before what it denies
    {REPORT: (1, 1, 2), INSULT: (2, 1, 2), THREAT: (2, 1, 2)},  # 1: someone's words are told
]


def compose(machines: list[dict[int, tuple[int, ...]]]) -> tuple[np.ndarray, np.ndarray]:
    """The product of machines: its next state by state and symbol, and the kind of clause of each state."""
    sizes = [max(map(len, m.values())) for m in machines]
    states = list(product(*map(range, sizes)))
    number = {state: i for i, state in enumerate(states)}
    step = [[number[tuple(m[symbol][s] if symbol in m else s for m, s in zip(machines, state))] for symbol in range(5)] for state in states]
    kinds = []
    for insult, threat, target, denied, told in states:
        meant = insult or threat
        kinds.append(0 if not meant else 1 if denied == 1 else 2 if told == 1 else 3 if threat and target else 4 if target else 5)
    return np.array(step), np.array(kinds)


STEP, KIND = compose(MACHINES)


def _word_keys(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends and numbers of words, and for each word the keys of its beginnings and of the whole."""
    starts, ends, before = texts.words(LETTERS_AND_DIGITS)
    keys = [mix(hash_spans(texts.data, starts, np.minimum(ends, starts + n)) + np.uint64(n)) >> np.uint64(20) for n in BEGINNINGS]
    return starts, ends, before, np.stack(keys), mix(hash_spans(texts.data, starts, ends)) >> np.uint64(20)


class Lexicon(NamedTuple):
    """Symbols and weights of word beginnings and of whole words, sorted by key."""

    keys: np.ndarray
    weights: np.ndarray
    words: np.ndarray
    symbols: np.ndarray


def listed_words() -> tuple[np.ndarray, np.ndarray]:
    texts = [(word, symbol) for symbol, line in WORDS.items() for word in line.split()]
    raw = [word.encode() for word, _ in texts]
    offsets = np.cumsum([0, *map(len, raw)])
    keys = mix(hash_spans(np.frombuffer(b"".join(raw) + bytes(16), np.uint8), offsets[:-1], offsets[1:])) >> np.uint64(20)
    order = np.argsort(keys)
    return keys[order], np.array([symbol for _, symbol in texts])[order]


def _count_beginnings(docs: DataFrame) -> DataFrame:
    """In how many toxic and in how many other documents each word beginning occurs, counted in each task before Spark adds them up."""

    def merged(held: list[np.ndarray]) -> np.ndarray:
        table = np.concatenate(held, 1)
        found, of = np.unique(table[0], return_inverse=True)
        return np.stack([found, *(np.bincount(of, x, len(found)).astype(np.int64) for x in table[1:])])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [np.zeros((3, 0), np.int64)], 0
        for batch in batches:
            for part, texts in slices(batch, "text"):
                _, _, before, keys, _ = _word_keys(texts.lower())
                doc = np.repeat(np.arange(len(texts)), np.diff(before)).astype(np.uint64) << np.uint64(44)
                own = np.unique(keys | doc)  # once for each document
                toxic = part["label"].to_numpy()[(own >> np.uint64(44)).astype(np.int64)] == 1
                held.append(merged([np.stack([(own & np.uint64((1 << 44) - 1)).astype(np.int64), toxic, ~toxic])]))
                size += held[-1].shape[1]
                if size > HELD_COUNTS:
                    held = [merged(held)]
                    size = held[0].shape[1]
                    if size > HELD_COUNTS / 2:
                        yield pa.RecordBatch.from_arrays([*map(pa.array, held[0])], names=["key", "toxic", "clean"])
                        held, size = [np.zeros((3, 0), np.int64)], 0
        yield pa.RecordBatch.from_arrays([*map(pa.array, merged(held))], names=["key", "toxic", "clean"])

    made = docs.select("text", F.col("label").cast("long").alias("label")).mapInArrow(run, "key long, toxic long, clean long")
    return made.groupBy("key").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


def learn_lexicon(docs: DataFrame, labels: DataFrame, label: str = "toxic", rows: int = LEXICON_ROWS) -> Lexicon:
    """Find word beginnings that toxic documents have and others lack, over about ``rows`` labelled documents at most.

    A few toxic documents are enough for one, so rare insults count too. The documents are chosen by a hash
    of their ids, which are all that moves; texts stay where they are.
    """
    known = labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull()).select("doc_id", F.col(label).alias("label"))
    total = known.count()
    if total > rows:
        known = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40)) < int((1 << 40) * rows / total))
    sizes = {row["label"]: row["count"] for row in known.groupBy("label").count().collect()}
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    counts = _count_beginnings(docs.select("doc_id", "text").join(F.broadcast(known), "doc_id")).where(F.col("toxic") >= LEAST_DOCUMENTS)
    weight = F.log((F.col("toxic") + 0.5) / (toxic + 1)) - F.log((F.col("clean") + 0.5) / (clean + 1))
    found = counts.select("key", weight.alias("weight")).where(F.col("weight") >= LEAST_WEIGHT).orderBy("key").toPandas()
    return Lexicon(found["key"].to_numpy(np.uint64), found["weight"].to_numpy(float), *listed_words())


def _look_up(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray, missing: float) -> np.ndarray:
    if not len(keys):
        return np.full(len(wanted), missing)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], missing)


def clause_statistics(texts: Texts, lexicon: Lexicon) -> np.ndarray:
    """For each text: by kind of clause the number and weight of such clauses, their weight per word, and the strongest words of those that insult or threaten."""
    texts = texts.lower()
    starts, ends, before, keys, whole = _word_keys(texts)
    weights = np.zeros(len(starts))
    for k in keys:
        weights = np.maximum(weights, _look_up(lexicon.keys, lexicon.weights, k, 0))
    symbols = _look_up(lexicon.words, lexicon.symbols, whole, -1).astype(np.int64)
    weights[symbols == INSULT] = np.maximum(weights[symbols == INSULT], LISTED_WEIGHT)
    weights[symbols > INSULT] = 0
    symbols[weights > 0] = INSULT
    weights[symbols == THREAT] = LISTED_WEIGHT / 2

    stops = np.zeros(texts.size + 1, np.int64)
    np.cumsum(np.isin(texts.data[:texts.size], list(b".!?;\n")), out=stops[1:])
    doc = np.repeat(np.arange(len(texts)), np.diff(before))
    read = np.flatnonzero(symbols >= 0)  # other words leave every machine as it is
    clause = stops[starts[read]] + doc[read]
    first = np.flatnonzero(np.append(True, clause[1:] != clause[:-1])) if len(read) else read
    lengths = np.diff(np.append(first, len(read)))
    state, live, step = np.zeros(len(first), np.int64), np.arange(len(first)), 0
    while len(live):  # one more symbol of every clause that has one
        state[live] = STEP[state[live], symbols[read[first[live] + step]]]
        step += 1
        live = live[lengths[live] > step]
    weight = np.add.reduceat(weights[read], first) if len(first) else np.zeros(0)
    of, kind, count = doc[read[first]], KIND[state], len(texts)
    table = [np.log1p(np.diff(before))]
    for k in range(1, 6):
        table += [np.bincount(of, kind == k, count), np.bincount(of, weight * (kind == k), count)]
    total = np.bincount(of, weight * (kind > 0), count)
    meant = read[np.repeat(kind >= 3, lengths)]  # not words that are only quoted or denied
    strong = np.bincount(doc[meant], weights[meant] >= 3, count)
    top = np.zeros(count)
    np.maximum.at(top, doc[meant], weights[meant])
    return np.stack([*table, total, total / np.maximum(np.diff(before), 1), strong, strong / np.maximum(np.diff(before), 1), top], 1)


def fit_toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic", rows: int = TRAINING_ROWS) -> tuple[Lexicon, Trees]:
    """Learn insults from up to ``LEXICON_ROWS`` labelled documents, and the weight of clauses from up to ``rows`` of them."""
    lexicon = learn_lexicon(docs, labels, label)
    sample = with_columns(labelled_sample(docs, labels, label, rows), "text", [StructField("statistics", ArrayType(DoubleType()))],
                          lambda _, texts: [pa.array(list(clause_statistics(texts, lexicon)), pa.list_(pa.float64()))])
    known = sample.select("doc_id", "label", "statistics").toPandas().sort_values(["doc_id", "label"], kind="stable")
    table = np.stack(known["statistics"]) if len(known) else np.zeros((0, 16))
    return lexicon, fit_trees(table, known["label"].to_numpy(float))


def score_toxicity(docs: DataFrame, model: tuple[Lexicon, Trees], text: str = "text", score: str = "score") -> DataFrame:
    """``docs`` with the probability that a text is toxic. Null counts as an empty text, which gets a
    score too; repeated rows get equal ones. A column of the score's name is replaced."""
    lexicon, trees = model
    return with_columns(docs, text, [StructField(score, DoubleType())],
                        lambda _, texts: [trees.predict(clause_statistics(texts, lexicon))])


def toxicity_report(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Scores of all documents, with a grammar learned from three quarters of the labels."""
    scored = score_toxicity(docs.select("doc_id", "text"), fit_toxicity(docs, labels.where(~held_out(2, 4))))
    return scored.select("doc_id", held_out(2, 4).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
