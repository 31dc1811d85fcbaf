"""Token ids of whole texts, by the tokenizers library.

A tokenizer spends nearly all its time on rare words, and looks at each word by itself.
So texts are cut at the ends of words, each different piece is encoded once per worker, and
the ids are put together with numpy. The result is that of encoding the texts in one go.
"""

from __future__ import annotations

import os
from itertools import chain

import numpy as np

from .texts import Texts, hash_spans, ranges

CACHED_PIECES = 1_000_000
_workers: dict[str, Encoder] = {}


# Kinds of bytes, for finding the ends of words.
_SPACE, _MARK, _LETTER, _VISIBLE = 1, 2, 4, 8
KINDS = np.zeros(256, np.uint8)
KINDS[[9, 10, 11, 12, 13, 32]] = _SPACE
KINDS[33:127] = _VISIBLE
KINDS[list(b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ")] = _VISIBLE | _LETTER
KINDS[list(b'!"#$%&()*+,-./:;<=>?@[]^_`{|}~')] |= _MARK  # no apostrophe: "don't" is cut differently


def word_ends(data: np.ndarray) -> np.ndarray:
    """Whether a text can be cut before each byte without changing its ids.

    That holds for white space after a visible character, and for punctuation after a
    letter: no tokenizer pattern reaches across them, and no accent combines with them.
    Characters from U+00C0 to U+07FF are visible; those to U+00FF are letters, but for two.
    """
    kinds = KINDS[data]
    before = np.zeros(len(data), np.uint8)
    before[1:] = kinds[:-1]
    before[2:][(data[:-2] >= 0xC3) & (data[:-2] <= 0xDF)] = _VISIBLE
    before[2:][(data[:-2] == 0xC3) & (data[1:-1] != 0x97) & (data[1:-1] != 0xB7)] = _VISIBLE | _LETTER
    return (kinds & _SPACE > 0) & (before & _VISIBLE > 0) | (kinds & _MARK > 0) & (before & _LETTER > 0)


class Encoder:
    """Encodes slices of texts, and remembers up to ``CACHED_PIECES`` pieces and one slice's more."""

    def __init__(self, spec: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(spec)
        self.added = [token.content.encode() for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.forget()

    def forget(self) -> None:
        self.keys, self.starts, self.sizes = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """All ids end to end, and where those of each text begin, with the total last."""
        size = texts.size
        data = texts.data[:size]
        cuts = np.append(word_ends(data), False)
        raw = data.tobytes()
        for content in self.added:  # found in texts before anything else, and only as a whole
            at = raw.find(content)
            while at >= 0:
                cuts[at + 1:at + len(content)] = False
                at = raw.find(content, at + 1)
        cuts[texts.offsets[:-1]] = True
        cuts[size] = False
        starts = np.flatnonzero(cuts)
        ends = np.append(starts[1:], size)[:len(starts)]
        keys, first, of = np.unique(hash_spans(texts.data, starts, ends), return_index=True, return_inverse=True)
        self.learn(raw, keys, starts[first], ends[first])
        at = np.searchsorted(self.keys, keys)[of]
        sizes = self.sizes[at]
        ids = self.ids[ranges(self.starts[at], sizes)]
        total = np.concatenate([[0], np.cumsum(sizes)])
        return ids, total[np.searchsorted(starts, texts.offsets)]

    def learn(self, raw: bytes, keys: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        if len(self.keys) > CACHED_PIECES:
            self.forget()
        at = np.searchsorted(self.keys, keys)
        new = np.ones(len(keys), bool)
        if len(self.keys):
            new = self.keys[np.minimum(at, len(self.keys) - 1)] != keys
        if new.any():
            pieces = [raw[a:b].decode() for a, b in zip(starts[new].tolist(), ends[new].tolist())]
            made = [x.ids for x in self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]
            sizes = np.fromiter(map(len, made), np.int64, len(made))
            ids = np.fromiter(chain.from_iterable(made), np.uint32, int(sizes.sum()))
            self.starts = np.insert(self.starts, at[new], len(self.ids) + np.cumsum(sizes) - sizes)
            self.sizes = np.insert(self.sizes, at[new], sizes)
            self.keys = np.insert(self.keys, at[new], keys[new])
            self.ids = np.concatenate([self.ids, ids])


def encoder(spec: str) -> Encoder:
    """The worker process's encoder for a tokenizer file's content."""
    if spec not in _workers:
        _workers[spec] = Encoder(spec)
    return _workers[spec]


def with_end(ids: np.ndarray, before: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """The same with ``end_id`` after the ids of each text."""
    return np.insert(ids, before[1:], end_id), before + np.arange(len(before))
