"""Gradient-boosted trees for binary labels over small integer features, in numpy."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BINS = 16


@dataclass
class BoostedTrees:
    """Complete binary trees of one depth; node k has the children 2k + 1 and 2k + 2."""

    features: np.ndarray  # [tree, inner node]
    cuts: np.ndarray  # go right where the feature is above the cut
    values: np.ndarray  # [tree, leaf]
    start: float

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        total = np.full(len(x), self.start)
        rows = np.arange(len(x))
        for feature, cut, value in zip(self.features, self.cuts, self.values, strict=True):
            node = np.zeros(len(x), np.int64)
            while len(x) and node[0] < len(feature):
                node = 2 * node + 1 + (x[rows, feature[node]] > cut[node])
            total += value[node - len(feature)] if len(x) else 0
        return total


def boost(x: np.ndarray, y: np.ndarray, trees: int = 60, depth: int = 4, rate: float = 0.2, penalty: float = 1.0) -> BoostedTrees:
    """Fit trees to the logistic loss; features are integers from 0 to ``BINS`` - 1."""
    share = min(max(y.mean(), 1e-3), 1 - 1e-3)
    model = BoostedTrees(np.zeros((trees, 2**depth - 1), np.int64), np.full((trees, 2**depth - 1), BINS), np.zeros((trees, 2**depth)), float(np.log(share / (1 - share))))
    odds = np.full(len(y), model.start)
    width = x.shape[1]
    cell = x + np.arange(width) * BINS
    for t in range(trees):
        p = 1 / (1 + np.exp(-odds))
        slope, curve = y - p, p * (1 - p)
        node = np.zeros(len(y), np.int64)
        for level in range(depth):
            first, count = 2**level - 1, 2**level
            flat = ((node - first)[:, None] * width * BINS + cell).ravel()
            sums = [np.bincount(flat, np.repeat(v, width), count * width * BINS).reshape(count, width, BINS) for v in (slope, curve)]
            left = [s.cumsum(2) for s in sums]
            right = [s[:, :, -1:] - s for s in left]
            gain = (left[0] ** 2 / (left[1] + penalty) + right[0] ** 2 / (right[1] + penalty)).reshape(count, -1)
            best = gain.argmax(1)
            model.features[t, first : first + count], model.cuts[t, first : first + count] = best // BINS, best % BINS
            node = 2 * node + 1 + (x[np.arange(len(y)), model.features[t][node]] > model.cuts[t][node])
        leaf = node - (2**depth - 1)
        model.values[t] = rate * np.bincount(leaf, slope, 2**depth) / (np.bincount(leaf, curve, 2**depth) + penalty)
        odds += model.values[t][leaf]
    return model
