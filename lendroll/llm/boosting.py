"""Gradient-boosted trees for a binary label, small enough to send to every task."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BINS = 32


@dataclass
class BoostedTrees:
    """Complete trees of one depth: split feature and cut of every inner node, value of every leaf."""

    start: float
    features: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(cls, rows: np.ndarray, labels: np.ndarray, trees: int = 60, depth: int = 4, rate: float = 0.2, least: float = 4.0) -> BoostedTrees:
        """Newton boosting of the logistic loss over ``BINS`` quantile bins a feature."""
        edges = [np.unique(np.quantile(rows[:, f], np.linspace(0, 1, BINS + 1)[1:-1])) for f in range(rows.shape[1])]
        binned = np.stack([np.searchsorted(e, rows[:, f], "left") for f, e in enumerate(edges)], axis=1)
        inner, share = 2**depth, labels.mean().clip(1e-3, 1 - 1e-3)
        model = cls(float(np.log(share / (1 - share))), np.zeros((trees, inner), int), np.full((trees, inner), np.inf), np.zeros((trees, inner)))
        score = np.full(len(rows), model.start)
        for t in range(trees):
            p = 1 / (1 + np.exp(-score))
            slope, curve, node = labels - p, p * (1 - p), np.ones(len(rows), int)
            for level in range(depth):
                width = 2**level
                gain, chosen = np.zeros(width), np.zeros((width, 2), int) - 1
                for f in range(rows.shape[1]):
                    code = (node - width) * BINS + binned[:, f]
                    g = np.bincount(code, slope, width * BINS).reshape(width, BINS).cumsum(axis=1)
                    h = np.bincount(code, curve, width * BINS).reshape(width, BINS).cumsum(axis=1)
                    total_g, total_h = g[:, -1:], h[:, -1:]
                    better = g**2 / (h + 1) + (total_g - g) ** 2 / (total_h - h + 1) - total_g**2 / (total_h + 1)
                    better[(h < least) | (total_h - h < least)] = 0
                    at = better[:, : len(edges[f])].argmax(axis=1) if len(edges[f]) else np.zeros(width, int)
                    found = better[np.arange(width), at]
                    chosen[found > gain + 1e-9] = np.stack([np.full(width, f), at], axis=1)[found > gain + 1e-9]
                    gain = np.maximum(gain, found)
                for i, (f, at) in enumerate(chosen):
                    if f >= 0:
                        model.features[t, width + i], model.cuts[t, width + i] = f, edges[f][at]
                node = 2 * node + (rows[np.arange(len(rows)), model.features[t, node]] > model.cuts[t, node])
            g, h = np.bincount(node - inner, slope, inner), np.bincount(node - inner, curve, inner)
            model.leaves[t] = rate * g / (h + 1)
            score += model.leaves[t, node - inner]
        return model

    def log_odds(self, rows: np.ndarray) -> np.ndarray:
        score, every, inner = np.full(len(rows), self.start), np.arange(len(rows)), self.leaves.shape[1]
        for t in range(len(self.leaves)):
            node = np.ones(len(rows), int)
            while len(node) and node[0] < inner:
                node = 2 * node + (rows[every, self.features[t, node]] > self.cuts[t, node])
            score += self.leaves[t, node - inner]
        return score
