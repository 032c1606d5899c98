"""Per-row feature attributions of tree ensembles (path-dependent Tree SHAP).

For a leaf L reached by a path whose distinct split features are U (d of
them), the tree's conditional expectation given a coalition S is
``v_L * prod_{j in U} (o_j if j in S else z_j)``, where ``o_j`` is 1 when
the row satisfies every split on feature j along the path and ``z_j`` is
the share of training rows that follow the path's splits on j (Lundberg,
Erion and Lee, 2018).  Shapley values are additive over leaves and trees,
and within a leaf they depend on the row only through the bit pattern of
``o``.  So, once per model, every leaf's contribution table (2^d patterns
x d features) is precomputed on the driver -- its size is fixed by the
number of trees and the depth, not by the data -- and inside each Spark
task a batch of rows only needs its pattern per leaf and a table lookup,
vectorised with NumPy over the rows of an Arrow batch.
"""

from __future__ import annotations

from math import factorial

import numpy as np

from lendroll.plans.trees import Forest


class TreeExplainer:
    """Shapley contributions to ``scale x sum_t weight_t x tree_t(x)`` (scale 2 gives GBT log-odds)."""

    def __init__(self, forest: Forest, scale: float = 2.0):
        self.scale = scale
        self.leaves: list[tuple[np.ndarray, list[list[tuple[int, float, bool]]], np.ndarray]] = []
        base = 0.0
        for t, root in enumerate(forest.roots):
            w = scale * forest.weights[t]
            stack = [(int(root), [])]
            while stack:
                node, path = stack.pop()
                f = int(forest.feature[node])
                if f < 0:
                    base += self._add_leaf(forest, node, path, w)
                    continue
                c = forest.count[node]
                for child, go_left in ((int(forest.left[node]), True), (int(forest.right[node]), False)):
                    ratio = forest.count[child] / c if c > 0 else 0.0
                    stack.append((child, path + [(f, float(forest.threshold[node]), go_left, ratio)]))
        self.base = base

    def _add_leaf(self, forest: Forest, node: int, path, w: float) -> float:
        value = w * forest.value[node]
        feats: list[int] = []
        conds: dict[int, list[tuple[int, float, bool]]] = {}
        zero: dict[int, float] = {}
        for f, thr, go_left, ratio in path:
            if f not in conds:
                feats.append(f)
                conds[f] = []
                zero[f] = 1.0
            conds[f].append((f, thr, go_left))
            zero[f] *= ratio
        d = len(feats)
        z = np.array([zero[f] for f in feats])
        expected = value * float(np.prod(z)) if d else value
        if d == 0:
            return expected
        pats = np.arange(2**d)
        o = ((pats[:, None] >> np.arange(d)[None, :]) & 1).astype(float)
        weights = np.array([factorial(k) * factorial(d - k - 1) / factorial(d) for k in range(d)])
        table = np.zeros((2**d, d))
        for i in range(d):
            poly = np.zeros((2**d, d))
            poly[:, 0] = 1.0
            for j in range(d):
                if j == i:
                    continue
                shifted = np.zeros_like(poly)
                shifted[:, 1:] = poly[:, :-1] * o[:, [j]]
                poly = poly * z[j] + shifted
            table[:, i] = value * (o[:, i] - z[i]) * (poly @ weights)
        self.leaves.append((np.array(feats), [conds[f] for f in feats], table))
        return expected

    def contributions(self, X: np.ndarray) -> np.ndarray:
        """(rows x features) Shapley contributions; each row sums to margin - base."""
        # One contiguous row per feature, as leaves test and add to single features.
        columns = np.ascontiguousarray(X.T)
        phi = np.zeros(columns.shape)
        for feats, conds, table in self.leaves:
            pattern = np.zeros(X.shape[0], dtype=np.int32)
            for j, cs in enumerate(conds):
                ok = None
                for f, thr, go_left in cs:
                    met = (columns[f] <= thr) if go_left else (columns[f] > thr)
                    ok = met if ok is None else ok & met
                pattern |= ok.astype(np.int32) << j
            for j, f in enumerate(feats):
                phi[f] += table[:, j].take(pattern)
        return phi.T
