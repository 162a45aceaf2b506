"""Gradient-boosted decision trees for yes-or-no labels, in NumPy."""

from __future__ import annotations

import numpy as np

BINS = 32


class BoostedTrees:
    """Trees of equal depth, each split found on binned features."""

    def __init__(self, rounds: int = 40, depth: int = 4, rate: float = 0.3, smooth: float = 1.0):
        self.rounds, self.depth, self.rate, self.smooth = rounds, depth, rate, smooth
        self.start, self.trees = 0.0, []

    def fit(self, x: np.ndarray, y: np.ndarray) -> BoostedTrees:
        cuts = [np.unique(np.quantile(column, np.linspace(0, 1, BINS + 1)[1:-1])) for column in x.T]
        binned = np.stack([np.searchsorted(c, column, "left") for c, column in zip(cuts, x.T)], 1)
        share = np.clip(y.mean(), 1e-3, 1 - 1e-3)
        self.start, self.trees = float(np.log(share / (1 - share))), []
        score = np.full(len(x), self.start)
        for _ in range(self.rounds):
            p = 1 / (1 + np.exp(-score))
            gradient, weight = y - p, p * (1 - p)
            node, splits = np.zeros(len(x), np.int64), []
            for level in range(self.depth):
                feature, cut = np.zeros(2**level, np.int64), np.full(2**level, np.inf)
                best = np.full(2**level, 1e-9)
                for f, at in enumerate(cuts):
                    if not len(at):
                        continue
                    cell = node * BINS + binned[:, f]
                    g, h = (np.bincount(cell, v, 2**level * BINS).reshape(-1, BINS) for v in (gradient, weight))
                    left, low = g.cumsum(1)[:, : len(at)], h.cumsum(1)[:, : len(at)]
                    all_g, all_h = g.sum(1, keepdims=True), h.sum(1, keepdims=True)
                    gain = left**2 / (low + self.smooth) + (all_g - left) ** 2 / (all_h - low + self.smooth) - all_g**2 / (all_h + self.smooth)
                    where = gain.argmax(1)
                    better = gain.max(1) > best
                    best, feature = np.where(better, gain.max(1), best), np.where(better, f, feature)
                    cut = np.where(better, at[where], cut)
                splits.append((feature, cut))
                node = node * 2 + (x[np.arange(len(x)), feature[node]] > cut[node])
            g, h = (np.bincount(node, v, 2**self.depth) for v in (gradient, weight))
            leaves = self.rate * g / (h + self.smooth)
            self.trees.append((splits, leaves))
            score += leaves[node]
        return self

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Log-odds of yes for each row."""
        rows, total = np.arange(len(x)), np.full(len(x), self.start)
        for splits, leaves in self.trees:
            node = np.zeros(len(x), np.int64)
            for feature, cut in splits:
                node = node * 2 + (x[rows, feature[node]] > cut[node])
            total += leaves[node]
        return total
