"""A generalised additive model with pairwise interactions, fitted by cyclic boosting.

In each cycle every feature in turn gets one shallow tree, fitted to what the
model still gets wrong and added with a small step.  A tree on one binned
feature is a lookup table by bin, so the sum of all its trees is one table per
feature.  Pairs of features that explain most of the rest get tables over two
coarser bins, fitted the same way.  Scoring adds up table entries.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import combinations

import numpy as np


@dataclass
class AdditiveModel:
    """``edges`` and ``tables`` by feature; ``pairs`` has (feature, feature, table) over coarse bins."""

    intercept: float
    edges: list[np.ndarray]
    coarse: list[np.ndarray]
    tables: list[np.ndarray]
    pairs: list[tuple[int, int, np.ndarray]] = field(default_factory=list)

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row."""
        total = np.full(len(features), self.intercept)
        for column, edges, table in zip(features.T, self.edges, self.tables):
            total += table[np.searchsorted(edges, column, side="right")]
        for i, j, table in self.pairs:
            total += table[_bins(features[:, i], self.coarse[i]), _bins(features[:, j], self.coarse[j])]
        return 1 / (1 + np.exp(-total))


def _bins(column: np.ndarray, edges: np.ndarray) -> np.ndarray:
    return np.searchsorted(edges, column, side="right")


def _quantile_edges(column: np.ndarray, bins: int) -> np.ndarray:
    return np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) if len(column) else np.empty(0)


def _step(gradient, weight, smoothing: float):
    return gradient / (weight + smoothing)


def _shallow_tree(gradient: np.ndarray, weight: np.ndarray, leaves: int, smoothing: float) -> np.ndarray:
    """Step for each bin from a tree with at most ``leaves`` leaves, grown by the best next cut."""
    g, w = np.r_[0, np.cumsum(gradient)], np.r_[0, np.cumsum(weight)]
    cuts = [0, len(gradient)]
    for _ in range(leaves - 1):
        best, where = 1e-9, None
        for a, b in zip(cuts, cuts[1:]):
            if b - a < 2:
                continue
            at = np.arange(a + 1, b)
            gain = (
                (g[at] - g[a]) ** 2 / (w[at] - w[a] + smoothing) + (g[b] - g[at]) ** 2 / (w[b] - w[at] + smoothing)
                - (g[b] - g[a]) ** 2 / (w[b] - w[a] + smoothing)
            )
            if gain.max() > best:
                best, where = gain.max(), int(at[gain.argmax()])
        if where is None:
            break
        cuts = sorted([*cuts, where])
    table = np.empty(len(gradient))
    for a, b in zip(cuts, cuts[1:]):
        table[a:b] = _step(g[b] - g[a], w[b] - w[a], smoothing)
    return table


def fit(
    features: np.ndarray, labels: np.ndarray, *, cycles: int = 150, pair_cycles: int = 50, pairs: int = 6,
    rate: float = 0.15, bins: int = 48, coarse_bins: int = 8, leaves: int = 3, smoothing: float = 5.0,
) -> AdditiveModel:
    """Fit the model to ``labels`` of 0 and 1; without rows it predicts one half."""
    n = len(labels)
    base = (labels.sum() + 1) / (n + 2)
    model = AdditiveModel(
        float(np.log(base / (1 - base))),
        [_quantile_edges(column, bins) for column in features.T],
        [_quantile_edges(column, coarse_bins) for column in features.T],
        [],
    )
    model.tables = [np.zeros(len(edges) + 1) for edges in model.edges]
    total = np.full(n, model.intercept)
    if not n:
        return model

    def rest() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return labels - p, p * (1 - p)

    fine = [_bins(column, edges) for column, edges in zip(features.T, model.edges)]
    for _ in range(cycles):
        for b, table in zip(fine, model.tables):
            gradient, weight = rest()
            step = rate * _shallow_tree(np.bincount(b, gradient, len(table)), np.bincount(b, weight, len(table)), leaves, smoothing)
            table += step
            total += step[b]

    rough = [_bins(column, edges) for column, edges in zip(features.T, model.coarse)]
    sizes = [len(edges) + 1 for edges in model.coarse]

    def grid(i: int, j: int) -> tuple[np.ndarray, np.ndarray]:
        gradient, weight = rest()
        cell = rough[i] * sizes[j] + rough[j]
        return tuple(np.bincount(cell, x, sizes[i] * sizes[j]).reshape(sizes[i], sizes[j]) for x in (gradient, weight))

    def strength(pair: tuple[int, int]) -> float:
        g, w = grid(*pair)
        return float((g**2 / (w + smoothing)).sum())

    chosen = sorted(combinations(range(len(sizes)), 2), key=strength, reverse=True)[:pairs]
    model.pairs = [(i, j, np.zeros((sizes[i], sizes[j]))) for i, j in chosen]
    for _ in range(pair_cycles):
        for i, j, table in model.pairs:
            g, w = grid(i, j)
            # one cut on the first feature, then a tree on the second on either side of it
            cut = np.flatnonzero(np.diff(_shallow_tree(g.sum(1), w.sum(1), 2, smoothing))) + 1
            step = np.concatenate([
                np.tile(_shallow_tree(gs.sum(0), ws.sum(0), 2, smoothing), (len(gs), 1))
                for gs, ws in zip(np.split(g, cut), np.split(w, cut))
            ])
            table += rate * step
            total += rate * step[rough[i], rough[j]]
    return model
