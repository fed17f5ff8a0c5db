"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays."""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostingParams:
    trees: int = 80
    depth: int = 4
    bins: int = 64
    learning_rate: float = 0.2
    l2: float = 1.0
    min_leaf_weight: float = 1.0


@dataclass(frozen=True)
class Forest:
    """Complete binary trees, one per row, in heap order: the children of node `i` are `2i + 1` and `2i + 2`.

    A sample goes to the right child if its feature exceeds the threshold. Unsplit nodes have an infinite threshold.
    """

    bias: float
    feature: np.ndarray
    threshold: np.ndarray
    leaf_value: np.ndarray

    def probability(self, features: np.ndarray) -> np.ndarray:
        """Predict each row's probability of label 1. Traversal is level by level, vectorized over rows and trees."""
        n_trees, n_internal_nodes = self.feature.shape
        tree = np.arange(n_trees)
        row = np.arange(len(features))[:, None]
        node = np.zeros((len(features), n_trees), np.int64)
        for _ in range(n_internal_nodes.bit_length()):
            node = (
                2 * node
                + 1
                + (features[row, self.feature[tree, node]] > self.threshold[tree, node])
            )
        return _sigmoid(
            self.bias + self.leaf_value[tree, node - n_internal_nodes].sum(axis=1)
        )


def fit_forest(
    features: np.ndarray, labels: np.ndarray, params: BoostingParams = BoostingParams()
) -> Forest:
    """Fit trees by Newton boosting on log loss. Labels are in [0, 1]; with no training data, every row scores 0.5.

    Ties in split gain are broken by lowest feature index, then by lowest threshold.
    """
    bin_edges = _compute_bin_edges(features, params.bins)
    binned = np.array(
        [np.searchsorted(edges, values) for edges, values in zip(bin_edges, features.T)]
    )
    bias = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    n_leaves = 2**params.depth
    feature, split_bin = np.zeros((2, params.trees, n_leaves - 1), np.int64)
    leaf_value = np.zeros((params.trees, n_leaves))
    margin = np.full(len(labels), bias)
    row = np.arange(len(labels))

    for tree in range(params.trees):
        probability = _sigmoid(margin)
        residual = labels - probability
        hessian = probability * (1 - probability)
        node = np.zeros(len(labels), np.int64)
        for level in range(params.depth):
            level_nodes = slice(2**level - 1, 2 ** (level + 1) - 1)
            best_feature, best_bin = (
                feature[tree, level_nodes],
                split_bin[tree, level_nodes],
            ) = _find_best_splits(binned, node, 2**level, residual, hessian, params)
            node = 2 * node + (binned[best_feature[node], row] > best_bin[node])
        newton_step = np.bincount(node, residual, n_leaves) / (
            np.bincount(node, hessian, n_leaves) + params.l2
        )
        leaf_value[tree] = params.learning_rate * newton_step
        margin += leaf_value[tree, node]
    return Forest(bias, feature, bin_edges[feature, split_bin], leaf_value)


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margin / 2)) / 2


def _compute_bin_edges(features: np.ndarray, n_bins: int) -> np.ndarray:
    """Compute each feature's upper bin edges as the midpoints between each quantile and the next larger value."""
    bin_edges = np.full((features.shape[1], n_bins), np.inf)
    for edges, values in zip(bin_edges, np.sort(features.T)) if len(features) else ():
        quantiles = values[np.arange(1, n_bins) * len(values) // n_bins]
        edges[:-1] = (
            quantiles
            + np.append(values, np.inf)[np.searchsorted(values, quantiles, "right")]
        ) / 2
    return bin_edges


def _find_best_splits(
    binned: np.ndarray,
    node: np.ndarray,
    n_nodes: int,
    residual: np.ndarray,
    hessian: np.ndarray,
    params: BoostingParams,
) -> tuple[np.ndarray, np.ndarray]:
    """For each node in a level, return the best split feature and the last bin assigned to the left child."""
    flat_bins = binned + node * params.bins
    size = n_nodes * params.bins
    histograms = np.array(
        [
            [np.bincount(idx, stat, size) for idx in flat_bins]
            for stat in (residual, hessian)
        ],
        float,
    )
    left_sum, left_weight = (
        histograms.reshape(2, len(binned), n_nodes, -1)
        .transpose(0, 2, 1, 3)
        .cumsum(axis=3)
    )
    right_sum = left_sum[..., -1:] - left_sum
    right_weight = left_weight[..., -1:] - left_weight
    score = left_sum**2 / (left_weight + params.l2) + right_sum**2 / (
        right_weight + params.l2
    )
    gain = np.where(
        np.minimum(left_weight, right_weight) >= params.min_leaf_weight,
        score - score[..., -1:],
        0,
    )
    gain = gain.reshape(n_nodes, -1)
    return np.divmod(
        np.where(gain.max(axis=1) > 0, gain.argmax(axis=1), params.bins - 1),
        params.bins,
    )
