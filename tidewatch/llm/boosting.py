"""Gradient-boosted trees with monotonic constraints, kept as flat node arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_SMOOTH = 1.0  # ridge penalty of a leaf


@dataclass(frozen=True)
class Forest:
    """Complete binary trees of one depth, each row of the arrays one tree.

    Node ``i`` sends a row with ``x[feature[i]] > threshold[i]`` to node
    ``2 i + 2`` and others to ``2 i + 1``; ``leaf`` has the values below the
    last level. A threshold of infinity sends everything left.
    """

    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray
    start: float

    def probability(self, x: np.ndarray) -> np.ndarray:
        """The chance of label 1 for each row of ``x``, all trees at once."""
        trees, inner = self.feature.shape
        at = np.zeros((len(x), trees), np.int64)
        tree, row = np.arange(trees)[None, :], np.arange(len(x))[:, None]
        for _ in range((inner + 1).bit_length() - 1):
            at = 2 * at + 1 + (x[row, self.feature[tree, at]] > self.threshold[tree, at])
        margin = self.start + self.leaf[tree, at - inner].sum(axis=1)
        return 1 / (1 + np.exp(-np.clip(margin, -40, 40)))


def _best_split(grad, hess, low, high, monotone):
    """The split of one node with the largest gain: (gain, feature, bin, left, right).

    ``grad`` and ``hess`` are histograms (feature, bin). A constrained feature
    may only split where its side values are in the asked order.
    """
    gl, hl = np.cumsum(grad, axis=1)[:, :-1], np.cumsum(hess, axis=1)[:, :-1]
    g, h = grad[0].sum(), hess[0].sum()
    left = np.clip(-gl / (hl + _SMOOTH), low, high)
    right = np.clip(-(g - gl) / (h - hl + _SMOOTH), low, high)
    gain = lambda gs, hs, v: -(gs * v + 0.5 * (hs + _SMOOTH) * v * v)
    whole = np.clip(-g / (h + _SMOOTH), low, high)
    won = gain(gl, hl, left) + gain(g - gl, h - hl, right) - gain(g, h, whole)
    won[(monotone[:, None] * (right - left) < 0) | (hl < 1) | (h - hl < 1)] = 0
    f, b = np.unravel_index(np.argmax(won), won.shape)
    return won[f, b], f, b, left[f, b], right[f, b]


def fit_forest(
    x: np.ndarray, y: np.ndarray, monotone: np.ndarray, trees: int = 60, depth: int = 3, rate: float = 0.2, bins: int = 64
) -> Forest:
    """Fit on logistic loss. ``monotone`` has 1, -1 or 0 for each feature.

    With no rows, or labels of one kind, the forest gives a constant.
    """
    share = (y.sum() + 0.5) / (len(y) + 1)
    start, inner = float(np.log(share / (1 - share))), 2**depth - 1
    if len(np.unique(y)) < 2:
        return Forest(np.zeros((0, inner), int), np.zeros((0, inner)), np.zeros((0, inner + 1)), start)
    cuts = np.quantile(x, np.linspace(0, 1, bins + 1)[1:-1], axis=0).T
    binned = np.stack([np.searchsorted(c, x[:, f], side="left") for f, c in enumerate(cuts)], axis=1)
    cells = binned + np.arange(x.shape[1]) * bins
    feature, threshold = np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf)
    leaf, margin = np.zeros((trees, inner + 1)), np.full(len(y), start)
    for t in range(trees):
        p = 1 / (1 + np.exp(-margin))
        grad, hess = p - y, p * (1 - p)
        at = np.zeros(len(y), np.int64)
        value, low, high = np.zeros(2 * inner + 1), np.full(2 * inner + 1, -4.0), np.full(2 * inner + 1, 4.0)
        for node in range(inner):
            own = np.flatnonzero(at == node)
            left = right = value[node]
            if len(own):
                flat = cells[own].ravel()
                hist = [
                    np.bincount(flat, np.repeat(v[own], x.shape[1]), x.shape[1] * bins).reshape(-1, bins) for v in (grad, hess)
                ]
                won, f, b, l, r = _best_split(*hist, low[node], high[node], monotone)
                if won > 1e-6:
                    feature[t, node], threshold[t, node], left, right = f, cuts[f, b], l, r
                at[own] = 2 * node + 1 + (x[own, feature[t, node]] > threshold[t, node])
            a, b = 2 * node + 1, 2 * node + 2
            value[a], value[b] = left, right
            low[[a, b]], high[[a, b]] = low[node], high[node]
            side = monotone[feature[t, node]] if np.isfinite(threshold[t, node]) else 0
            if side:  # no value below one child may pass one below the other
                middle = (left + right) / 2
                (high if side > 0 else low)[a] = middle
                (low if side > 0 else high)[b] = middle
        leaf[t] = rate * value[inner:]
        margin += leaf[t, at - inner]
    return Forest(feature, threshold, leaf, start)
