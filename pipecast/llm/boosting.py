"""Gradient-boosted trees over binned columns, kept as flat arrays for numpy."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class Trees(NamedTuple):
    """Complete binary trees of one depth; the children of node i are 2i + 1 and 2i + 2."""

    prior: float
    features: np.ndarray  # of each tree's inner nodes
    thresholds: np.ndarray  # a row goes right where its value is larger
    leaves: np.ndarray

    def predict(self, rows: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row."""
        total, every = np.full(len(rows), self.prior), np.arange(len(rows))
        for features, thresholds, leaves in zip(self.features, self.thresholds, self.leaves):
            node = np.zeros(len(rows), np.int64)
            while len(node) and node[0] < len(features):
                node = 2 * node + 1 + (rows[every, features[node]] > thresholds[node])
            total += leaves[node - len(features)]
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def fit_trees(
    rows: np.ndarray, labels: np.ndarray, rounds: int = 60, depth: int = 4, bins: int = 64, rate: float = 0.2,
    least_rows: int = 10,
) -> Trees:
    """Fit the log-loss of 0/1 labels. Without rows, or with one label only, the share of ones is the answer."""
    count, columns = rows.shape
    share = (labels.sum() + 0.5) / (count + 1)
    prior = float(np.log(share / (1 - share)))
    inner = 2**depth - 1
    edges = [np.unique(np.quantile(rows[:, f], np.linspace(0, 1, bins)[1:-1])) if count else np.zeros(1) for f in range(columns)]
    binned = np.stack([np.searchsorted(edges[f], rows[:, f]) for f in range(columns)], 1) if columns else rows
    made: list[tuple] = []
    total = np.full(count, prior)
    for _ in range(rounds if 0 < labels.sum() < count else 0):
        chance = 1 / (1 + np.exp(-total))
        slope, weight = labels - chance, chance * (1 - chance)
        features, thresholds = np.zeros(inner, np.int64), np.full(inner, np.inf)
        node = np.zeros(count, np.int64)
        for level in range(depth):
            first, width = 2**level - 1, 2**level
            best = np.full(width, 1e-6)
            cut = np.full(width, bins)
            for f in range(columns):
                slot = (node - first) * bins + binned[:, f]
                s, w, n = (np.bincount(slot, x, width * bins).reshape(width, bins).cumsum(1) for x in (slope, weight, None))
                gain = s**2 / (w + 1) + (s[:, -1:] - s) ** 2 / (w[:, -1:] - w + 1) - s[:, -1:] ** 2 / (w[:, -1:] + 1)
                gain[(n < least_rows) | (n[:, -1:] - n < least_rows)] = 0
                at = gain[:, :len(edges[f])].argmax(1)
                better = gain[np.arange(width), at] > best
                best[better] = gain[np.arange(width), at][better]
                cut[better] = at[better]
                features[first:first + width][better] = f
                thresholds[first:first + width][better] = edges[f][at[better]]
            node = 2 * node + 1 + (binned[np.arange(count), features[node]] > cut[node - first])
        leaf = node - inner
        leaves = rate * np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, weight, inner + 1) + 1)
        total += leaves[leaf]
        made.append((features, thresholds, leaves))
    parts = [np.stack(x) for x in zip(*made)] if made else [np.zeros((0, inner), np.int64), np.zeros((0, inner)), np.zeros((0, inner + 1))]
    return Trees(prior, *parts)
