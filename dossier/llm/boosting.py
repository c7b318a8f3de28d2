"""Histogram-based gradient boosting for binary classification, with trees stored as flat arrays."""

from typing import NamedTuple

import numpy as np

from dossier.llm.labels import sigmoid


class BoostingParams(NamedTuple):
    """Hyperparameters. ``ridge`` is the L2 penalty on leaves; ``min_weight`` is the minimum Hessian sum per child."""

    trees: int = 80
    depth: int = 4
    bins: int = 64
    learning_rate: float = 0.2
    ridge: float = 1.0
    min_weight: float = 0.5


class Forest(NamedTuple):
    """Complete binary trees, one per row, in heap order: node ``i`` has the children ``2i + 1`` and ``2i + 2``.

    A sample goes right if its feature value exceeds the threshold. Nodes that don't split have an infinite threshold.
    """

    base: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def predict(self, matrix: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each row, traversing all trees for all rows one level at a time."""
        num_trees, num_internal = self.features.shape
        tree = np.arange(num_trees)
        row = np.arange(len(matrix))[:, None]
        node = np.zeros((len(matrix), num_trees), np.int64)
        for _ in range(num_internal.bit_length()):
            node = (
                2 * node
                + 1
                + (matrix[row, self.features[tree, node]] > self.thresholds[tree, node])
            )
        return sigmoid(self.base + self.leaves[tree, node - num_internal].sum(axis=1))


def fit_forest(
    matrix: np.ndarray, labels: np.ndarray, params: BoostingParams = BoostingParams()
) -> Forest:
    """Fit a forest by minimizing logistic loss with Newton steps. With no training rows, it predicts 0.5."""
    num_trees = params.trees if len(labels) else 0
    num_internal = 2**params.depth - 1
    base = float(np.log((labels.sum() + 1) / ((1 - labels).sum() + 1)))
    forest = Forest(
        base,
        np.zeros((num_trees, num_internal), np.int64),
        np.zeros((num_trees, num_internal)),
        np.zeros((num_trees, num_internal + 1)),
    )
    if not num_trees:
        return forest
    edges = np.stack([_bin_edges(column, params.bins) for column in matrix.T])
    binned = np.stack(
        [np.searchsorted(bounds, column) for bounds, column in zip(edges, matrix.T)]
    )
    log_odds = np.full(len(labels), base)
    rows = np.arange(len(labels))
    for tree in range(num_trees):
        predicted = sigmoid(log_odds)
        gradients, hessians = predicted - labels, predicted * (1 - predicted)
        node = np.zeros(len(labels), np.int64)
        for width in 2 ** np.arange(params.depth):
            feature, split_bin = _find_best_splits(
                binned, node, width, gradients, hessians, params
            )
            level = slice(width - 1, 2 * width - 1)
            forest.features[tree, level], forest.thresholds[tree, level] = (
                feature,
                edges[feature, split_bin],
            )
            node = 2 * node + (binned[feature[node], rows] > split_bin[node])
        grad_sum, hess_sum = (
            np.bincount(node, values, num_internal + 1)
            for values in (gradients, hessians)
        )
        forest.leaves[tree] = (
            -params.learning_rate * grad_sum / (hess_sum + params.ridge)
        )
        log_odds += forest.leaves[tree, node]
    return forest


def _bin_edges(column: np.ndarray, num_bins: int) -> np.ndarray:
    """Return the upper edges of quantile bins, each midway to the next observed value. The last edge is infinite."""
    values = np.append(np.unique(column), np.inf)
    indices = np.searchsorted(
        values,
        np.quantile(column, np.arange(1, num_bins + 1) / num_bins, method="lower"),
    )
    return (values[indices] + values[indices + 1]) / 2


def _find_best_splits(
    binned: np.ndarray,
    node: np.ndarray,
    width: int,
    gradients: np.ndarray,
    hessians: np.ndarray,
    params: BoostingParams,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best split feature and last left-side bin for each node in a level. Ties go to the lowest index."""

    def compute_split_sums(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        histograms = [
            np.bincount(row, values, width * params.bins).reshape(width, -1)
            for row in histogram_indices
        ]
        left = np.stack(histograms, axis=1).cumsum(axis=2)
        return left, left[..., -1:] - left

    histogram_indices = node * params.bins + binned
    child_sums = list(zip(compute_split_sums(gradients), compute_split_sums(hessians)))
    scores = sum(
        grad_sum**2 / (hess_sum + params.ridge) for grad_sum, hess_sum in child_sums
    )
    is_valid = (
        np.minimum(*(hess_sum for _, hess_sum in child_sums)) >= params.min_weight
    )
    gains = np.where(is_valid, scores - scores[..., -1:], 0).reshape(width, -1)
    return np.divmod(
        np.where(gains.max(axis=1) > 0, gains.argmax(axis=1), params.bins - 1),
        params.bins,
    )
