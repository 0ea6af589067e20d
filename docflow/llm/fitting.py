"""Model fitting routines for the classifiers: boosted trees, lasso logistic regression and isotonic regression.

All routines are deterministic and run on features that Spark has computed for a bounded sample.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

_CUTS_PER_SCALE = 32
_LEAF_PENALTY = 1.0
_MIN_LEAF_ROWS = 3
_MIN_GAIN = 1e-3


def sigmoid(margin: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return 0.5 * (1 + np.tanh(margin / 2))


def prior_margin(labels: np.ndarray) -> float:
    """Return the smoothed log-odds of label 1, or zero if there are no labels."""
    return float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)))


class Condition(NamedTuple):
    """A split condition on a decision path: whether or not a feature exceeds a threshold."""

    feature: int
    above: bool
    threshold: float


@dataclass(frozen=True)
class Tree:
    """A complete binary tree in heap order. A node that does not split has an infinite threshold."""

    features: np.ndarray
    thresholds: np.ndarray
    leaf_values: np.ndarray

    def predict(self, rows: np.ndarray) -> np.ndarray:
        node = np.zeros(len(rows), int)
        for _ in range(len(self.features).bit_length()):
            node = (
                2 * node
                + 1
                + (
                    rows[np.arange(len(rows)), self.features[node]]
                    > self.thresholds[node]
                )
            )
        return self.leaf_values[node - len(self.features)]

    def paths(
        self, node: int = 0, path: tuple[Condition, ...] = ()
    ) -> Iterator[tuple[Condition, ...]]:
        """Yield the decision path to every non-root node."""
        if node < len(self.features) and np.isfinite(self.thresholds[node]):
            for above in (False, True):
                child_path = (
                    *path,
                    Condition(
                        int(self.features[node]), above, float(self.thresholds[node])
                    ),
                )
                yield child_path
                yield from self.paths(2 * node + 1 + above, child_path)


@dataclass(frozen=True)
class BoostedTrees:
    """An additive tree ensemble that predicts the log-odds of label 1."""

    prior: float
    trees: tuple[Tree, ...]

    def margin(self, rows: np.ndarray) -> np.ndarray:
        return sum(
            (tree.predict(rows) for tree in self.trees), np.full(len(rows), self.prior)
        )


def fit_boosted_trees(
    rows: np.ndarray,
    labels: np.ndarray,
    n_trees: int,
    depth: int,
    learning_rate: float,
    feature_share: float = 1.0,
) -> BoostedTrees:
    """Fit histogram-based boosted trees on the logistic loss, with Newton steps and per-tree feature subsampling."""
    prior, trees = prior_margin(labels), []
    if len(np.unique(labels)) < 2:
        return BoostedTrees(prior, ())
    bin_edges = np.stack([_compute_bin_thresholds(column) for column in rows.T])
    bins = np.stack(
        [np.searchsorted(edges, column) for edges, column in zip(bin_edges, rows.T)],
        axis=1,
    )
    margin = np.full(len(rows), prior)
    rng = np.random.default_rng(0)
    for _ in range(n_trees):
        sampled_cols = np.sort(
            rng.permutation(len(bin_edges))[
                : max(1, round(feature_share * len(bin_edges)))
            ]
        )
        prob = sigmoid(margin)
        features, thresholds, steps = _grow_tree(
            bins[:, sampled_cols],
            bin_edges[sampled_cols],
            labels - prob,
            prob * (1 - prob),
            depth,
        )
        trees.append(Tree(sampled_cols[features], thresholds, learning_rate * steps))
        margin += trees[-1].predict(rows)
    return BoostedTrees(prior, tuple(trees))


def _compute_bin_thresholds(column: np.ndarray) -> np.ndarray:
    """Return split thresholds between adjacent values, padded with infinity.

    Half are quantiles of all rows and half are quantiles of the distinct values, so sparse tails also get bins.
    """
    values = np.unique(column)
    quantile_levels = np.linspace(0, 1, _CUTS_PER_SCALE, endpoint=False)
    quantiles = np.concatenate(
        [
            np.quantile(data, quantile_levels, method="lower")
            for data in (column, values)
        ]
    )
    indices = np.unique(np.searchsorted(values, quantiles))
    indices = indices[indices + 1 < len(values)]
    thresholds = (values[indices] + values[indices + 1]) / 2
    return np.pad(
        thresholds,
        (0, 2 * _CUTS_PER_SCALE + 1 - len(thresholds)),
        constant_values=np.inf,
    )


def _grow_tree(
    bins: np.ndarray,
    bin_edges: np.ndarray,
    residual: np.ndarray,
    hessian: np.ndarray,
    depth: int,
):
    """Grow one tree level by level and return its split features, thresholds and per-leaf Newton steps."""
    n_features, n_bins = bin_edges.shape
    node = np.zeros(len(bins), int)
    features = []
    thresholds = []
    for level in range(depth):
        flat_indices = (
            (node[:, None] * n_features + np.arange(n_features)) * n_bins + bins
        ).ravel()
        histograms = [
            np.bincount(flat_indices, weights, 2**level * n_features * n_bins)
            for weights in (
                residual.repeat(n_features),
                hessian.repeat(n_features),
                None,
            )
        ]
        left = np.reshape(histograms, (3, 2**level, n_features, n_bins)).cumsum(axis=-1)
        parent = left[..., -1:]
        right = parent - left
        gain = _loss_reduction(left) + _loss_reduction(right) - _loss_reduction(parent)
        gain = np.where(
            np.minimum(left[2], right[2]) >= _MIN_LEAF_ROWS, gain, 0
        ).reshape(2**level, -1)
        feature, split_bin = np.divmod(gain.argmax(axis=1), n_bins)
        split_bin[gain.max(axis=1) < _MIN_GAIN] = n_bins - 1
        features.append(feature)
        thresholds.append(bin_edges[feature, split_bin])
        node = 2 * node + (bins[np.arange(len(bins)), feature[node]] > split_bin[node])
    steps = np.bincount(node, residual, 2**depth) / (
        np.bincount(node, hessian, 2**depth) + _LEAF_PENALTY
    )
    return np.concatenate(features), np.concatenate(thresholds), steps


def _loss_reduction(sums: np.ndarray) -> np.ndarray:
    return sums[0] ** 2 / (sums[1] + _LEAF_PENALTY)


def fit_lasso_logistic(
    indicators: np.ndarray, labels: np.ndarray, penalty: float
) -> tuple[float, np.ndarray]:
    """Return the intercept and weights that minimise mean logistic loss plus ``penalty`` times the weights' L1 norm.

    ``indicators`` is a boolean feature matrix. Duplicate rows are aggregated, and coordinate descent runs on an
    active set of columns that grows until no inactive column would reduce the loss.
    """
    intercept = prior_margin(labels)
    weights = np.zeros(indicators.shape[1])
    if not indicators.size:
        return intercept, weights
    _, unique_indices, inverse = np.unique(
        np.packbits(indicators, axis=1), axis=0, return_index=True, return_inverse=True
    )
    row_share, positive_share = (
        np.bincount(inverse.ravel(), row_weights) / len(labels)
        for row_weights in (None, labels)
    )
    rows_by_column = [np.flatnonzero(column) for column in indicators[unique_indices].T]
    margin = np.full(len(unique_indices), intercept)

    def update_coordinate(
        rows: np.ndarray | slice, weight: float, shrinkage: float
    ) -> float:
        prob = sigmoid(margin[rows])
        neg_gradient = (positive_share[rows] - row_share[rows] * prob).sum()
        hessian = (row_share[rows] * prob * (1 - prob)).sum() + 1e-9
        target = weight * hessian + neg_gradient
        step = np.clip(
            np.sign(target) * max(abs(target) - shrinkage, 0) / hessian - weight, -1, 1
        )
        margin[rows] += step
        return float(step)

    active: list[int] = []
    while True:
        residual = positive_share - row_share * sigmoid(margin)
        abs_gradients = np.abs([residual[rows].sum() for rows in rows_by_column])
        abs_gradients[active] = 0
        if abs_gradients.max() <= penalty * 1.001:
            return intercept, weights
        active.append(int(abs_gradients.argmax()))
        max_step = np.inf
        while max_step > 1e-3:
            steps = [
                update_coordinate(rows_by_column[column], weights[column], penalty)
                for column in active
            ]
            weights[active] += steps
            intercept += update_coordinate(slice(None), intercept, 0.0)
            max_step = max(map(abs, steps))


def fit_isotonic(
    scores: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit a non-decreasing isotonic regression and return its knots for ``np.interp``; constant 0 for empty input."""
    if not len(scores):
        return np.zeros(1), np.zeros(1)
    values, inverse = np.unique(scores, return_inverse=True)
    blocks: list[tuple[float, float, float, float]] = []
    for value, positives, count in zip(
        values, np.bincount(inverse, labels), np.bincount(inverse)
    ):
        block_start = value
        while blocks and blocks[-1][2] * count >= positives * blocks[-1][3]:
            block_start, _, prev_positives, prev_count = blocks.pop()
            positives = positives + prev_positives
            count = count + prev_count
        blocks.append((block_start, value, positives, count))
    pooled = np.array(blocks)
    return pooled[:, :2].ravel(), (pooled[:, 2] / pooled[:, 3]).repeat(2)
