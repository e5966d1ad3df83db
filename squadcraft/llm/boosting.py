"""Small gradient-boosted trees for binary labels, fitted on a bounded sample."""

from __future__ import annotations

import numpy as np


class BoostedTrees:
    """Logistic boosting of depth-limited trees over numeric features."""

    def __init__(self, trees: int = 40, depth: int = 3, rate: float = 0.2, bins: int = 32, ridge: float = 1.0):
        self.trees, self.depth, self.rate, self.bins, self.ridge = trees, depth, rate, bins, ridge
        self.start, self.nodes = 0.0, []

    def fit(self, x: np.ndarray, y: np.ndarray) -> BoostedTrees:
        self.cuts = [np.unique(np.quantile(c, np.linspace(0, 1, self.bins), method="nearest")) for c in x.T]
        binned = self._binned(x)
        share = (y.sum() + 0.5) / (len(y) + 1)
        self.start = float(np.log(share / (1 - share)))
        score = np.full(len(y), self.start)
        for _ in range(self.trees):
            p = 1 / (1 + np.exp(-score))
            tree = self._grow(binned, y - p, p * (1 - p))
            self.nodes.append(tree)
            score += self._values(tree, binned)
        return self

    def _binned(self, x: np.ndarray) -> np.ndarray:
        return np.column_stack([np.searchsorted(c, v, side="left") for c, v in zip(self.cuts, x.T, strict=True)])

    def _grow(self, x: np.ndarray, pull: np.ndarray, weight: np.ndarray) -> list[tuple[int, int, float]]:
        """A full binary tree in heap order: (feature, highest bin that goes left, value of a leaf)."""
        nodes = [(-1, 0, 0.0)] * (2 ** (self.depth + 1) - 1)
        rows = {0: np.arange(len(x))}
        for at in range(len(nodes)):
            if at not in rows:
                continue
            own = rows.pop(at)
            g, h = pull[own].sum(), weight[own].sum()
            best = (1e-6, -1, 0)
            if at < 2**self.depth - 1:
                for f in range(x.shape[1]):
                    left_g = np.cumsum(np.bincount(x[own, f], pull[own], self.bins + 1))
                    left_h = np.cumsum(np.bincount(x[own, f], weight[own], self.bins + 1))
                    gain = left_g**2 / (left_h + self.ridge) + (g - left_g) ** 2 / (h - left_h + self.ridge) - g**2 / (h + self.ridge)
                    if gain.max() > best[0]:
                        best = (float(gain.max()), f, int(gain.argmax()))
            _, feature, cut = best
            nodes[at] = (feature, cut, self.rate * g / (h + self.ridge))
            if feature >= 0:
                left = x[own, feature] <= cut
                rows[2 * at + 1], rows[2 * at + 2] = own[left], own[~left]
        return nodes

    def _values(self, tree: list[tuple[int, int, float]], x: np.ndarray) -> np.ndarray:
        feature, cut, value = (np.array(c) for c in zip(*tree, strict=True))
        at = np.zeros(len(x), np.int64)
        for _ in range(self.depth):
            f = feature[at]
            go = f >= 0
            at[go] = 2 * at[go] + 1 + (x[go, f[go]] > cut[at[go]])
        return value[at]

    def predict(self, x: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row."""
        binned = self._binned(x)
        return 1 / (1 + np.exp(-(self.start + sum(self._values(t, binned) for t in self.nodes))))
