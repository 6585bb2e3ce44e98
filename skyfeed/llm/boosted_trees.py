"""Gradient-boosted decision trees for two classes, small enough to fit on the
Spark driver and to send to every task."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Trees:
    """Complete trees of equal depth: for each inner node the feature and the
    threshold (greater goes right), for each leaf a step in log-odds."""

    start: float
    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray

    def log_odds(self, rows: np.ndarray) -> np.ndarray:
        total = np.full(len(rows), self.start)
        every = np.arange(len(rows))
        inner = self.feature.shape[1]
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf):
            node = np.zeros(len(rows), np.int64)
            while len(node) and node[0] < inner:
                node = 2 * node + 1 + (rows[every, feature[node]] > threshold[node])
            total += leaf[node - inner]
        return total


def fit_trees(rows: np.ndarray, labels: np.ndarray, n_trees: int = 40, depth: int = 4,
              rate: float = 0.3, bins: int = 24, ridge: float = 1.0) -> Trees:
    """Fit by second-order boosting of the logistic loss; splits are searched at
    quantiles of every feature."""
    n, width = rows.shape
    cuts = [np.unique(np.quantile(rows[:, f], np.linspace(0, 1, bins + 1)[:-1], method="lower"))
            for f in range(width)]
    binned = [np.searchsorted(cuts[f], rows[:, f]) for f in range(width)]
    size = bins + 2
    share = float(np.clip(labels.mean(), 1e-3, 1 - 1e-3))
    start = float(np.log(share / (1 - share)))
    score = np.full(n, start)
    inner, leaves = 2 ** depth - 1, 2 ** depth
    features, thresholds, steps = [], [], []
    columns = [f for f in range(width) if len(cuts[f]) > 1]
    for _ in range(n_trees):
        chance = 1 / (1 + np.exp(-score))
        slope, curve = labels - chance, chance * (1 - chance)
        feature, threshold = np.zeros(inner, np.int64), np.full(inner, np.inf)
        node = np.zeros(n, np.int64)
        for level in range(depth):
            first, here = 2 ** level - 1, 2 ** level
            best = np.full(here, 1e-6)
            place = (node - first) * size
            for f in columns:
                at = place + binned[f]
                g = np.bincount(at, slope, here * size).reshape(here, size).cumsum(1)
                h = np.bincount(at, curve, here * size).reshape(here, size).cumsum(1)
                rest_g, rest_h = g[:, -1:] - g, h[:, -1:] - h
                gain = (g ** 2 / (h + ridge) + rest_g ** 2 / (rest_h + ridge)
                        - g[:, -1:] ** 2 / (h[:, -1:] + ridge))[:, :len(cuts[f])]
                k = gain.argmax(1)
                top = gain[np.arange(here), k]
                better = top > best
                best[better] = top[better]
                feature[first:first + here][better] = f
                threshold[first:first + here][better] = cuts[f][k[better]]
            node = 2 * node + 1 + (rows[np.arange(n), feature[node]] > threshold[node])
        g = np.bincount(node - inner, slope, leaves)
        h = np.bincount(node - inner, curve, leaves)
        leaf = rate * g / (h + ridge)
        score += leaf[node - inner]
        features.append(feature)
        thresholds.append(threshold)
        steps.append(leaf)
    return Trees(start, np.array(features), np.array(thresholds), np.array(steps))
