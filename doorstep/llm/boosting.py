"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostingParams:
    """Gradient boosting hyperparameters."""

    trees: int = 80
    depth: int = 4
    bins: int = 64
    learning_rate: float = 0.2
    l2: float = 1.0
    min_leaf_rows: int = 4
    feature_share: float = 0.3
    """Fraction of features sampled per tree, to avoid relying on one feature when labels are scarce."""
    seed: int = 0


@dataclass(frozen=True)
class Forest:
    """Complete binary trees in heap order: node ``i`` has children ``2i + 1`` and ``2i + 2``.

    A row goes right if its feature is above the threshold. A node that does not split has an
    infinite threshold, so all rows take the same number of steps.
    """

    bias: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        """Predict the probability of class 1. Traversal is level by level, vectorized over rows and trees."""
        num_trees, num_internal = self.features.shape
        tree_idx = np.arange(num_trees)
        row_idx = np.arange(len(rows))[:, None]
        nodes = np.zeros((len(rows), num_trees), np.int64)
        for _ in range(num_internal.bit_length()):
            nodes = (
                2 * nodes
                + 1
                + (
                    rows[row_idx, self.features[tree_idx, nodes]]
                    > self.thresholds[tree_idx, nodes]
                )
            )
        return _logistic(
            self.bias + self.leaves[tree_idx, nodes - num_internal].sum(axis=1)
        )


def _logistic(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


def _bin_edges(values: np.ndarray, bins: int) -> np.ndarray:
    """Compute ``bins`` upper bin edges, each midway between two observed values.

    Half are placed at quantiles and half in the widest gaps. Quantiles alone would bin the tail
    of the inliers with the first outliers, which are exactly the rows the model needs to separate.
    """
    edges = np.full(bins, np.inf)
    distinct = np.unique(values)
    lower_idx = np.arange(len(distinct) - 1)
    if len(distinct) > bins:
        half = bins // 2
        quantile_idx = np.searchsorted(
            distinct[:-2],
            np.quantile(values, np.arange(1, half) / half, method="lower"),
        )
        lower_idx = np.union1d(quantile_idx, np.argsort(np.diff(distinct))[-half:])
    edges[: len(lower_idx)] = (distinct[lower_idx] + distinct[lower_idx + 1]) / 2
    return edges


def _split_gains(
    hist_idx: np.ndarray,
    gradient: np.ndarray,
    hessian: np.ndarray,
    num_nodes: int,
    params: BoostingParams,
) -> np.ndarray:
    """Compute one feature's split gain per node and bin from gradient, hessian and row count histograms."""
    left_gradient, left_hessian, left_rows = left_sums = [
        np.bincount(hist_idx, weights, num_nodes * params.bins)
        .reshape(num_nodes, params.bins)
        .cumsum(axis=1)
        for weights in (gradient, hessian, None)
    ]
    right_gradient, right_hessian, right_rows = (
        left[:, -1:] - left for left in left_sums
    )
    scores = left_gradient**2 / (left_hessian + params.l2) + right_gradient**2 / (
        right_hessian + params.l2
    )
    return np.where(
        np.minimum(left_rows, right_rows) >= params.min_leaf_rows,
        scores - scores[:, -1:],
        0,
    )


def grow_forest(
    rows: np.ndarray, labels: np.ndarray, params: BoostingParams = BoostingParams()
) -> Forest:
    """Train a forest on logistic loss using Newton boosting. With no training rows, it always predicts 0.5."""
    num_features = rows.shape[1]
    num_internal = 2**params.depth - 1
    edges = np.stack([_bin_edges(column, params.bins) for column in rows.T])
    binned = np.stack(
        [
            np.searchsorted(column_edges, column)
            for column_edges, column in zip(edges, rows.T)
        ]
    )
    forest = Forest(
        bias=float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))),
        features=np.zeros((params.trees, num_internal), np.int64),
        thresholds=np.full((params.trees, num_internal), np.inf),
        leaves=np.zeros((params.trees, num_internal + 1)),
    )
    rng = np.random.default_rng(params.seed)
    margins = np.full(len(rows), forest.bias)
    row_idx = np.arange(len(rows))
    for tree_idx in range(params.trees):
        predicted = _logistic(margins)
        gradient, hessian = predicted - labels, predicted * (1 - predicted)
        sampled_features = rng.permutation(num_features)[
            : max(1, round(num_features * params.feature_share))
        ]
        node = np.zeros(len(rows), np.int64)
        for num_nodes in (2**level for level in range(params.depth)):
            gains = np.hstack(
                [
                    _split_gains(
                        node * params.bins + binned[f],
                        gradient,
                        hessian,
                        num_nodes,
                        params,
                    )
                    for f in sampled_features
                ]
            )
            best_idx, split_bin = np.divmod(gains.argmax(axis=1), params.bins)
            feature = sampled_features[best_idx]
            split_bin = np.where(gains.max(axis=1) > 0, split_bin, params.bins - 1)
            forest.features[tree_idx, num_nodes - 1 : 2 * num_nodes - 1] = feature
            forest.thresholds[tree_idx, num_nodes - 1 : 2 * num_nodes - 1] = edges[
                feature, split_bin
            ]
            node = 2 * node + (binned[feature[node], row_idx] > split_bin[node])
        gradient_sum, hessian_sum = (
            np.bincount(node, weights, num_internal + 1)
            for weights in (gradient, hessian)
        )
        forest.leaves[tree_idx] = (
            -params.learning_rate * gradient_sum / (hessian_sum + params.l2)
        )
        margins += forest.leaves[tree_idx, node]
    return forest
