"""Gradient-boosted trees for two classes, small enough to fit on one bounded sample."""

from __future__ import annotations

import numpy as np

BINS = 32


class BoostedTrees:
    """Logistic boosting with full binary trees of ``depth`` levels over binned features."""

    def __init__(self, trees: int = 60, depth: int = 4, rate: float = 0.2):
        self.n_trees, self.depth, self.rate = trees, depth, rate
        self.base, self.trees = 0.0, []

    def fit(self, features: np.ndarray, truth: np.ndarray, weights: np.ndarray) -> "BoostedTrees":
        steps = np.linspace(0, 1, BINS + 1)[1:-1]
        self.edges = [np.unique(np.quantile(column, steps)) for column in features.T]
        binned = np.stack([np.searchsorted(e, c, "left") for e, c in zip(self.edges, features.T)], 1)
        share = np.clip(np.average(truth, weights=weights), 1e-3, 1 - 1e-3)
        self.base = float(np.log(share / (1 - share)))
        score = np.full(len(truth), self.base)
        for _ in range(self.n_trees):
            chance = 1 / (1 + np.exp(-score))
            node, splits = np.zeros(len(truth), np.int64), []
            slope, curve = weights * (truth - chance), weights * chance * (1 - chance) + 1e-9
            for level in range(self.depth):
                width = 1 << level
                best = np.full(width, -np.inf)
                split = np.zeros((width, 2), np.int64)
                for f in range(features.shape[1]):
                    cell = node * BINS + binned[:, f]
                    sums = [np.bincount(cell, v, width * BINS).reshape(width, BINS).cumsum(1) for v in (slope, curve)]
                    left, right = sums, [s[:, -1:] - s for s in sums]
                    gain = left[0] ** 2 / (left[1] + 1) + right[0] ** 2 / (right[1] + 1)
                    at = gain.argmax(1)
                    better = gain[np.arange(width), at] > best
                    best[better] = gain[np.arange(width), at][better]
                    split[better] = np.stack([np.full(width, f), at], 1)[better]
                node = node * 2 + (binned[np.arange(len(node)), split[node, 0]] > split[node, 1])
                splits.append(split)
            leaves = 1 << self.depth
            values = np.bincount(node, slope, leaves) / (np.bincount(node, curve, leaves) + 1) * self.rate
            self.trees.append((splits, values))
            score += values[node]
        return self

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        binned = np.stack([np.searchsorted(e, c, "left") for e, c in zip(self.edges, features.T)], 1)
        score, rows = np.full(len(features), self.base), np.arange(len(features))
        for splits, values in self.trees:
            node = np.zeros(len(features), np.int64)
            for split in splits:
                node = node * 2 + (binned[rows, split[node, 0]] > split[node, 1])
            score += values[node]
        return score
