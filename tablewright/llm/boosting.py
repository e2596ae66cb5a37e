"""Gradient-boosted regression trees for yes-or-no labels, over a few numeric features."""

from __future__ import annotations

import numpy as np


class BoostedTrees:
    """Trees of fixed depth, each fitted to what the earlier ones leave of the logistic loss."""

    def __init__(self, trees: int = 80, depth: int = 4, rate: float = 0.2):
        self.trees, self.depth, self.rate = trees, depth, rate
        self.splits: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

    def _leaves(self, x: np.ndarray, feature: np.ndarray, cut: np.ndarray) -> np.ndarray:
        node = np.zeros(len(x), "i8")
        for _ in range(self.depth):
            node = 2 * node + 1 + (x[np.arange(len(x)), feature[node]] > cut[node])
        return node - (2**self.depth - 1)

    def fit(self, x: np.ndarray, y: np.ndarray) -> "BoostedTrees":
        cuts = [np.unique(np.quantile(column, np.linspace(0, 1, 17)[:-1])) for column in x.T]
        logit = np.zeros(len(x))
        for _ in range(self.trees):
            p = 1 / (1 + np.exp(-logit))
            slope, bend = y - p, p * (1 - p)
            inner = 2**self.depth - 1
            feature, cut, node = np.zeros(inner, "i8"), np.full(inner, np.inf), np.zeros(len(x), "i8")
            for at in range(inner):
                own = np.flatnonzero(node == at)
                best = 1e-6
                total, weight = slope[own].sum(), bend[own].sum() + 1
                for f, values in enumerate(cuts):
                    above = x[own, f][:, None] > values
                    g, h = slope[own] @ above, bend[own] @ above
                    gain = g**2 / (h + 1) + (total - g) ** 2 / (weight - h) - total**2 / weight
                    if len(own) and gain.max() > best:
                        best, feature[at], cut[at] = gain.max(), f, values[gain.argmax()]
                node[own] = 2 * at + 1 + (x[own, feature[at]] > cut[at])
            leaf = node - inner
            value = np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, bend, inner + 1) + 1)
            self.splits.append((feature, cut, self.rate * value))
            logit += self.rate * value[leaf]
        return self

    def probability(self, x: np.ndarray) -> np.ndarray:
        logit = sum((value[self._leaves(x, feature, cut)] for feature, cut, value in self.splits), np.zeros(len(x)))
        return 1 / (1 + np.exp(-logit))
