"""Histogram-based gradient-boosted trees for binary classification, stored in flat arrays."""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostingConfig:
    """Boosting hyperparameters. ``min_leaf_weight`` is the minimum Hessian sum per leaf."""

    trees: int = 60
    depth: int = 4
    bins: int = 64
    learning_rate: float = 0.2
    l2_penalty: float = 1.0
    min_leaf_weight: float = 0.25


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble of complete binary trees, one per array row. Node n has children 2n+1 and 2n+2.

    A sample goes right when its feature exceeds the threshold. Unsplit nodes have an infinite
    threshold, so every sample is traversed to the same depth.
    """

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray
    prior_log_odds: float

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Return class 1 probabilities, vectorizing each level across all samples and trees."""
        n_trees, n_internal = self.features.shape
        trees = np.arange(n_trees)
        nodes = np.zeros((len(x), n_trees), np.intp)
        for _ in range(n_internal.bit_length()):
            values = np.take_along_axis(x, self.features[trees, nodes], axis=1)
            nodes = 2 * nodes + 1 + (values > self.thresholds[trees, nodes])
        return _sigmoid(
            self.prior_log_odds + self.leaves[trees, nodes - n_internal].sum(axis=1)
        )


def fit_trees(
    x: np.ndarray, labels: np.ndarray, config: BoostingConfig
) -> BoostedTrees:
    """Fit trees by Newton boosting on logistic loss. An empty training set predicts 0.5."""
    edges = np.stack([_compute_bin_edges(column, config.bins) for column in x.T])
    binned = np.stack(
        [np.searchsorted(e, column) for e, column in zip(edges, x.T, strict=True)]
    )
    n_internal = 2**config.depth - 1
    features = np.zeros((config.trees, n_internal), np.intp)
    split_bins = np.zeros_like(features)
    leaves = np.zeros((config.trees, n_internal + 1))
    prior = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))

    log_odds = np.full(len(labels), prior)
    sample_indices = np.arange(len(labels))
    for tree in range(config.trees):
        probabilities = _sigmoid(log_odds)
        grad, hess = probabilities - labels, probabilities * (1 - probabilities)
        nodes = np.zeros(len(labels), np.intp)
        for n_nodes in 2 ** np.arange(config.depth):
            feature, split_bin = _find_best_splits(
                binned, nodes, n_nodes, grad, hess, config
            )
            level = slice(n_nodes - 1, 2 * n_nodes - 1)
            features[tree, level], split_bins[tree, level] = feature, split_bin
            nodes = 2 * nodes + (
                binned[feature[nodes], sample_indices] > split_bin[nodes]
            )
        grad_sum, hess_sum = (
            np.bincount(nodes, w, n_internal + 1) for w in (grad, hess)
        )
        leaves[tree] = -config.learning_rate * grad_sum / (hess_sum + config.l2_penalty)
        log_odds += leaves[tree, nodes]
    return BoostedTrees(features, edges[features, split_bins], leaves, prior)


def _compute_bin_edges(values: np.ndarray, bins: int) -> np.ndarray:
    """Return upper bin edges that split the distinct values about evenly. The last is infinite."""
    distinct = np.unique(values)
    midpoints = (distinct[:-1] + distinct[1:]) / 2
    if len(midpoints) >= bins:
        midpoints = midpoints[np.arange(1, bins) * len(midpoints) // bins]
    return np.pad(midpoints, (0, bins - len(midpoints)), constant_values=np.inf)


def _find_best_splits(
    binned: np.ndarray,
    nodes: np.ndarray,
    n_nodes: int,
    grad: np.ndarray,
    hess: np.ndarray,
    config: BoostingConfig,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best feature and split bin (the last to go left) for each node in a level."""
    bins = config.bins
    indices = binned + nodes * bins

    def compute_split_sums(weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hists = [
            np.bincount(i, weights, n_nodes * bins).reshape(n_nodes, bins)
            for i in indices
        ]
        left = np.stack(hists, axis=1).cumsum(axis=2)
        return left, left[:, :, -1:] - left

    def score_leaf(grad_sum: np.ndarray, hess_sum: np.ndarray) -> np.ndarray:
        return grad_sum**2 / (hess_sum + config.l2_penalty)

    (left_grad, right_grad), (left_hess, right_hess) = compute_split_sums(
        grad
    ), compute_split_sums(hess)
    gain = score_leaf(left_grad, left_hess) + score_leaf(right_grad, right_hess)
    gain -= score_leaf(left_grad + right_grad, left_hess + right_hess)
    gain[np.minimum(left_hess, right_hess) < config.min_leaf_weight] = 0
    gain = gain.reshape(n_nodes, -1)
    feature, split_bin = np.divmod(gain.argmax(axis=1), bins)
    return feature, np.where(gain.max(axis=1) > 0, split_bin, bins - 1)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)
