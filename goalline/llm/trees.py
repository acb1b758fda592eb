"""Histogram trees, grown level by level and kept as flat arrays.

A tree is a full binary heap: the children of node ``i`` are ``2i + 1`` and
``2i + 2``.  Scoring walks all trees of all rows at once with numpy, so a model
is a few small arrays that travel with the task.

Fitting takes a bounded table of labelled rows; callers document the bound.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BINS = 64


@dataclass(frozen=True)
class TreeModel:
    """``feature`` is -1 at leaves; rows with ``x <= threshold`` go left."""

    feature: np.ndarray  # trees x nodes
    threshold: np.ndarray
    value: np.ndarray
    base: float
    logistic: bool

    def raw(self, x: np.ndarray) -> np.ndarray:
        """The sum of the leaves that every row of ``x`` reaches."""
        total = np.full(len(x), self.base)
        rows = np.arange(len(x))
        depth = (self.feature.shape[1] + 1).bit_length() - 2
        for feature, threshold, value in zip(self.feature, self.threshold, self.value):
            node = np.zeros(len(x), dtype=np.int64)
            for _ in range(depth):
                f = feature[node]
                below = 2 * node + 1 + (x[rows, f] > threshold[node])
                node = np.where(f < 0, node, below)
            total += value[node]
        return total

    def predict(self, x: np.ndarray) -> np.ndarray:
        """A score from 0 to 1 for every row of ``x``."""
        total = self.raw(x)
        return 1 / (1 + np.exp(-total)) if self.logistic else np.clip(total, 0, 1)


def _grow(bins, edges, gradient, hessian, depth, l2, min_weight, features):
    """One tree on binned rows; a leaf holds the Newton step of its rows."""
    nodes = 2 ** (depth + 1) - 1
    feature, threshold, value = np.full(nodes, -1), np.zeros(nodes), np.zeros(nodes)
    at = np.zeros(len(bins), dtype=np.int64)
    value[0] = -gradient.sum() / (hessian.sum() + l2)
    for level in range(depth):
        first, width = 2**level - 1, 2**level
        active = np.flatnonzero(at >= first)
        if not len(active):
            break
        g, h, slot = gradient[active], hessian[active], (at[active] - first) * BINS
        best, choice = np.full(width, 1e-6), np.full((width, 2), -1)
        for f in features:
            key = slot + bins[active, f]
            left_g = np.bincount(key, g, width * BINS).reshape(width, BINS).cumsum(1)
            left_h = np.bincount(key, h, width * BINS).reshape(width, BINS).cumsum(1)
            all_g, all_h = left_g[:, -1:], left_h[:, -1:]
            right_g, right_h = all_g - left_g, all_h - left_h
            gain = left_g**2 / (left_h + l2) + right_g**2 / (right_h + l2) - all_g**2 / (all_h + l2)
            gain[(left_h < min_weight) | (right_h < min_weight)] = -np.inf
            cut = gain.argmax(1)
            top = gain[np.arange(width), cut]
            better = top > best
            best[better] = top[better]
            choice[better] = np.stack([np.full(width, f), cut], axis=1)[better]
        for k in np.flatnonzero(choice[:, 0] >= 0):
            f, cut = choice[k]
            feature[first + k], threshold[first + k] = f, edges[f][min(cut, len(edges[f]) - 1)]
        f, cut = choice[slot // BINS].T
        split = f >= 0
        rows = active[split]
        at[rows] = 2 * at[rows] + 1 + (bins[rows, f[split]] > cut[split])
        at[active[~split]] = -1
        sums = [np.bincount(at[rows], w[rows], nodes) for w in (gradient, hessian)]
        children = np.flatnonzero(sums[1])
        value[children] = -sums[0][children] / (sums[1][children] + l2)
    return feature, threshold, value


def _binned(x: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Quantile bins of every column; ``edges[f][b]`` is the upper edge of bin b."""
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, BINS)[1:-1])) for column in x.T]
    bins = np.stack([np.searchsorted(e, column, side="left") for e, column in zip(edges, x.T)], axis=1)
    return bins.astype(np.int64), edges


def boosted_trees(
    x: np.ndarray, y: np.ndarray, trees: int = 80, depth: int = 4, rate: float = 0.15, l2: float = 1.0
) -> TreeModel:
    """Gradient boosting with the logistic loss."""
    bins, edges = _binned(x)
    base = float(np.log((y.sum() + 1) / (len(y) - y.sum() + 1)))
    score, grown = np.full(len(y), base), []
    for _ in range(trees):
        p = 1 / (1 + np.exp(-score))
        f, t, v = _grow(bins, edges, p - y, p * (1 - p), depth, l2, 1.0, range(x.shape[1]))
        grown.append((f, t, v * rate))
        score += TreeModel(f[None], t[None], grown[-1][2][None], 0.0, False).raw(x)
    return TreeModel(*(np.stack(part) for part in zip(*grown)), base, True)


def random_forest(
    x: np.ndarray, y: np.ndarray, trees: int = 60, depth: int = 7, seed: int = 17
) -> TreeModel:
    """Bagged trees over random feature subsets; a leaf holds its share of positives."""
    bins, edges = _binned(x)
    rng, grown = np.random.default_rng(seed), []
    take = max(1, round(x.shape[1] ** 0.5) + 1)
    for _ in range(trees):
        rows = rng.integers(0, len(y), len(y))
        features = rng.permutation(x.shape[1])[:take]
        f, t, v = _grow(bins[rows], edges, -y[rows].astype(float), np.ones(len(y)), depth, 1e-9, 2.0, features)
        grown.append((f, t, v / trees))
    return TreeModel(*(np.stack(part) for part in zip(*grown)), 0.0, False)
