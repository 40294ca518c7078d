"""Gradient-boosted trees for two classes, with monotonic features."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

BINS = 64


class Trees(NamedTuple):
    """All trees in flat arrays: one row per tree, complete trees of equal depth.

    Node n has the children 2n+1 and 2n+2; a row goes right if its feature is above
    the node's threshold. ``leaf`` holds the scores of the last level."""

    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray
    base: float

    def probability(self, x: np.ndarray) -> np.ndarray:
        """Probability of class 1 for every row of ``x``, all rows and one tree at a time."""
        score, rows = np.full(len(x), self.base), np.arange(len(x))
        inner = self.feature.shape[1]
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf):
            node = np.zeros(len(x), np.int64)
            while len(node) and node[0] < inner:
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            score += leaf[node - inner]
        return 1 / (1 + np.exp(-score))


def fit_trees(
    x: np.ndarray, y: np.ndarray, monotonic: np.ndarray, trees: int = 60, depth: int = 3, rate: float = 0.2, ridge: float = 5.0
) -> Trees:
    """Boost ``trees`` trees on the logistic loss.

    ``monotonic`` has one entry per feature: with 1 the probability never falls as the
    feature rises, with -1 it never rises, 0 is free. A split whose two sides break its
    direction is not taken, and both sides stay on their side of the split's middle
    further down. One class or no rows give a constant model."""
    inner = 2**depth - 1
    share = (y.sum() + 1) / (len(y) + 2)
    base = float(np.log(share / (1 - share)))
    if not len(y) or y.min() == y.max():
        return Trees(np.zeros((0, inner), np.int64), np.zeros((0, inner)), np.zeros((0, inner + 1)), base)
    cuts = [np.unique(np.quantile(column, np.linspace(0, 1, BINS + 1)[1:-1], method="lower")) for column in x.T]
    binned = np.stack([np.searchsorted(c, column, side="left") for c, column in zip(cuts, x.T)], axis=1)
    score, made = np.full(len(y), base), []
    for _ in range(trees):
        p = 1 / (1 + np.exp(-score))
        feature, threshold, leaf = np.zeros(inner, np.int64), np.full(inner, np.inf), np.zeros(inner + 1)
        node, bounds = np.zeros(len(y), np.int64), {0: (-np.inf, np.inf)}
        for n in range(2 * inner + 1):
            low, high = bounds[n]
            here = np.flatnonzero(node == n)
            pull, weight = (y - p)[here], (p * (1 - p))[here]
            if n >= inner:
                leaf[n - inner] = rate * np.clip(pull.sum() / (weight.sum() + ridge), low, high)
                score[here] += leaf[n - inner]
                continue
            best = _best_split(binned[here], pull, weight, cuts, monotonic, ridge, low, high)
            bounds[2 * n + 1] = bounds[2 * n + 2] = (low, high)
            right = np.zeros(len(here), np.int64)
            if best:
                _, j, cut, middle = best
                feature[n], threshold[n] = j, cuts[j][cut]
                right = (binned[here, j] > cut).astype(np.int64)
                if monotonic[j]:
                    sides = (low, middle), (middle, high)
                    bounds[2 * n + 1], bounds[2 * n + 2] = sides if monotonic[j] > 0 else sides[::-1]
            node[here] = 2 * n + 1 + right
        made.append((feature, threshold, leaf))
    return Trees(*(np.stack(part) for part in zip(*made)), base)


def _best_split(binned, pull, weight, cuts, monotonic, ridge, low, high) -> tuple | None:
    """The split with the highest gain: (gain, feature, cut, middle of both sides' scores)."""
    best, total, heavy = None, pull.sum(), weight.sum()
    for j, column in enumerate(binned.T):
        size = len(cuts[j]) + 1
        left = np.cumsum(np.bincount(column, pull, size))[:-1]
        left_weight = np.cumsum(np.bincount(column, weight, size))[:-1]
        a = np.clip(left / (left_weight + ridge), low, high)
        b = np.clip((total - left) / (heavy - left_weight + ridge), low, high)
        gain = left**2 / (left_weight + ridge) + (total - left) ** 2 / (heavy - left_weight + ridge)
        gain = gain - total**2 / (heavy + ridge)
        gain[(b - a) * monotonic[j] < 0] = 0
        if len(gain) and gain.max() > max(1e-6, best[0] if best else 0):
            k = int(gain.argmax())
            best = float(gain[k]), j, k, float(a[k] + b[k]) / 2
    return best
