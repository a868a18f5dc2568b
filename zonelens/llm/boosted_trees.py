"""Gradient-boosted trees on histograms, kept as flat arrays.

Every tree is a complete binary tree of one depth. Node ``i`` has the children ``2i + 1``
and ``2i + 2``; a row goes right if its value lies above the node's threshold, so all
rows of a batch take each level in one vectorised step.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonelens.llm.words import sampled_rows

BINS = 64
LEAF_WEIGHT = 5.0  # least sum of second derivatives on either side of a split
RIDGE = 1.0


@dataclass
class Trees:
    """``feature`` and ``threshold``: a row for each tree, a column for each inner node; ``value``: its leaves."""

    base: float
    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row."""
        total, every = np.full(len(rows), self.base), np.arange(len(rows))
        inner = self.feature.shape[1]
        for feature, threshold, value in zip(self.feature, self.threshold, self.value):
            node = np.zeros(len(rows), np.int64)
            while node.size and node[0] < inner:
                node = 2 * node + 1 + (rows[every, feature[node]] > threshold[node])
            total += value[node - inner]
        return 1 / (1 + np.exp(-total))


def fit_trees(rows: np.ndarray, labels: np.ndarray, trees: int = 80, depth: int = 4, rate: float = 0.15, signs: dict[int, int] | None = None) -> Trees:
    """Fits the trees to labels 0 and 1 by logistic loss.

    ``signs`` constrains features by column: with 1 the score never falls as the value
    grows, with -1 it never rises. Splits that would break this are not taken, and the
    middle of a constrained split bounds all leaves below it. Without rows, or with one
    label only, every score is the share of label 1 (one half without rows).
    """
    n, width = rows.shape
    share = (labels.sum() + 0.5) / (n + 1)
    inner = 2 ** depth - 1
    out = Trees(float(np.log(share / (1 - share))), np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf), np.zeros((trees, inner + 1)))
    if n == 0 or labels.min() == labels.max():
        return out
    sign = np.zeros(width, np.int64)
    for column, direction in (signs or {}).items():
        sign[column] = direction
    cuts = [np.unique(np.quantile(rows[:, c], np.linspace(0, 1, BINS + 1)[1:-1], method="lower")) for c in range(width)]
    bins = np.stack([np.searchsorted(cuts[c], rows[:, c], side="left") for c in range(width)], axis=1)
    total = np.full(n, out.base)
    for t in range(trees):
        p = 1 / (1 + np.exp(-total))
        slope, bend = labels - p, p * (1 - p)
        node, low, high = np.zeros(n, np.int64), np.full(2 * inner + 1, -np.inf), np.full(2 * inner + 1, np.inf)
        for at in range(inner):
            own = np.flatnonzero(node == at)
            low[2 * at + 1:2 * at + 3], high[2 * at + 1:2 * at + 3] = low[at], high[at]
            split = _best_split(bins[own], slope[own], bend[own], cuts, sign, low[at], high[at])
            if split is None:
                node[own] = 2 * at + 1
                continue
            column, cut, middle = split
            out.feature[t, at], out.threshold[t, at] = column, cuts[column][cut]
            node[own] = 2 * at + 1 + (bins[own, column] > cut)
            if sign[column]:
                upper, lower = (2 * at + 2, 2 * at + 1)[::sign[column]]
                low[upper], high[lower] = middle, middle
        leaves = node - inner
        value = np.bincount(leaves, slope, inner + 1) / (np.bincount(leaves, bend, inner + 1) + RIDGE)
        out.value[t] = rate * np.clip(value, low[inner:], high[inner:])
        total += out.value[t][leaves]
    return out


def _best_split(bins: np.ndarray, slope: np.ndarray, bend: np.ndarray, cuts: list, sign: np.ndarray, low: float, high: float):
    """(column, bin, middle of the two values) of the split that gains most, or None."""
    width = bins.shape[1]
    flat = (bins + BINS * np.arange(width)).ravel()
    left_slope, left_bend = (np.bincount(flat, np.repeat(x, width), BINS * width).reshape(width, BINS).cumsum(axis=1) for x in (slope, bend))
    right_slope, right_bend = slope.sum() - left_slope, bend.sum() - left_bend
    left, right = (np.clip(a / (b + RIDGE), low, high) for a, b in ((left_slope, left_bend), (right_slope, right_bend)))
    worth = lambda value, a, b: value * a - (b + RIDGE) * value * value / 2
    gain = worth(left, left_slope, left_bend) + worth(right, right_slope, right_bend)
    fits = (left_bend >= LEAF_WEIGHT) & (right_bend >= LEAF_WEIGHT) & (sign[:, None] * (right - left) >= 0)
    fits &= np.arange(BINS) < np.array([len(c) for c in cuts])[:, None]
    whole = np.clip(slope.sum() / (bend.sum() + RIDGE), low, high)
    gain = np.where(fits, gain - worth(whole, slope.sum(), bend.sum()), 0)
    column, cut = np.unravel_index(gain.argmax(), gain.shape)
    return (column, cut, (left[column, cut] + right[column, cut]) / 2) if gain[column, cut] > 1e-9 else None


def sample_rows(labelled: DataFrame, features: str, label: str, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Features and labels of at most ``most`` rows for training, the same on every run; rows without a label are left out."""
    labelled = labelled.where(F.col(label).isin(0, 1)).select(features, label)
    chosen = sampled_rows(labelled, most, labelled.count(), features, label)
    return np.array([r[0] for r in chosen], float).reshape(len(chosen), len(chosen[0][0]) if chosen else 0), np.array([r[1] for r in chosen], float)


def score_column(trees: Trees, features: str) -> Column:
    """The trees' probability of label 1 for each array of features."""

    @F.arrow_udf("double")
    def scores(arrays: pa.Array) -> pa.Array:
        return pa.array(trees.scores(arrays.flatten().to_numpy(zero_copy_only=False).reshape(len(arrays), -1)))

    return scores(features)
