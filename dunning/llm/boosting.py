"""Gradient-boosted trees for a yes/no target, with monotonic features, in numpy.

Trees are full and stored as flat node arrays, so that scoring is one gather per level
for all rows at once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Trees:
    """Per tree the inner nodes' feature and threshold in heap order, and the leaves' values."""
    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray
    start: float

    def chance(self, x: np.ndarray) -> np.ndarray:
        """Probability of yes for each row of features."""
        total, rows = np.full(len(x), self.start), np.arange(len(x))
        inner = self.feature.shape[1]
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf):
            node = np.zeros(len(x), np.int64)
            while len(node) and node[0] < inner:
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += leaf[node - inner]
        return 1 / (1 + np.exp(-total))


def fit(x: np.ndarray, y: np.ndarray, signs: tuple[int, ...], rounds: int = 60, depth: int = 3,
        bins: int = 32, rate: float = 0.2, smooth: float = 5.0) -> Trees:
    """Fit trees; ``signs`` has 1 or -1 where the chance may only rise or fall with a feature.

    A split on such a feature must order its two values, and their middle bounds all
    values further down on either side.
    """
    cuts = [np.unique(np.quantile(c, np.linspace(0, 1, bins + 1)[1:-1], method="lower")) for c in x.T]
    binned = np.stack([np.searchsorted(c, v) for c, v in zip(cuts, x.T)])
    share = float(np.clip(y.mean(), 0.01, 0.99))
    total = np.full(len(y), start := float(np.log(share / (1 - share))))
    inner = 2 ** depth - 1
    features, thresholds, leaves = [], [], []
    for _ in range(rounds):
        chance = 1 / (1 + np.exp(-total))
        pull, weight = y - chance, chance * (1 - chance)
        feature, threshold = np.zeros(inner, np.int64), np.full(inner, np.inf)
        node = np.zeros(len(y), np.int64)
        bounds = np.tile([-4.0, 4.0], (2 * inner + 1, 1))
        for at in range(inner):
            rows = np.flatnonzero(node == at)
            split = _best_split(binned[:, rows], pull[rows], weight[rows], signs, bounds[at], bins, smooth)
            bounds[2 * at + 1] = bounds[2 * at + 2] = bounds[at]
            right = np.zeros(len(rows), bool)
            if split:
                f, cut, middle = split
                feature[at], threshold[at] = f, cuts[f][cut]
                right = binned[f, rows] > cut
                if signs[f]:
                    bounds[2 * at + 1, int(signs[f] > 0)] = middle
                    bounds[2 * at + 2, int(signs[f] < 0)] = middle
            node[rows] = 2 * at + 1 + right
        leaf = node - inner
        value = np.bincount(leaf, pull, inner + 1) / (np.bincount(leaf, weight, inner + 1) + smooth)
        value = np.clip(value, *bounds[inner:].T) * rate
        total += value[leaf]
        features.append(feature), thresholds.append(threshold), leaves.append(value)
    return Trees(np.array(features), np.array(thresholds), np.array(leaves), start)


def _best_split(binned, pull, weight, signs, bounds, bins, smooth) -> tuple[int, int, float] | None:
    """(feature, last bin of the left side, middle of the two values) of the largest gain."""
    best, found = 1e-6, None
    for f, own in enumerate(binned):
        g, h = (np.cumsum(np.bincount(own, v, bins)) for v in (pull, weight))
        left, right = g / (h + smooth), (g[-1] - g) / (h[-1] - h + smooth)
        low, high = np.clip(left, *bounds), np.clip(right, *bounds)
        gain = g * left + (g[-1] - g) * right - g[-1] ** 2 / (h[-1] + smooth)
        gain[(high - low) * signs[f] < 0] = 0
        gain[-1] = 0
        if gain.max() > best:
            cut = int(gain.argmax())
            best, found = gain[cut], (f, cut, (low[cut] + high[cut]) / 2)
    return found
