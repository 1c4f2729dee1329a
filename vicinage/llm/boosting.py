"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays."""

import math
from dataclasses import dataclass

import numpy as np

_NUM_BINS = 64
# L2 penalty added to each leaf's Hessian sum, which shrinks leaves with few samples.
_REGULARISATION = 1.0
# Fraction of features sampled per tree, so the model never depends on a single feature.
_FEATURE_FRACTION = 0.7


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees of equal depth, one per row. Node `n` has children `2n` and `2n + 1`.

    A sample goes right if its feature exceeds the threshold, which is infinite for unsplit nodes.
    """

    base: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def probability(self, samples: np.ndarray) -> np.ndarray:
        """Predict the probability of class 1, vectorised over samples and trees at each level."""
        n_trees, n_leaves = self.leaves.shape
        offsets = np.arange(n_trees) * n_leaves
        nodes = np.ones((len(samples), n_trees), np.int64)
        for _ in range(n_leaves.bit_length() - 1):
            values = np.take_along_axis(
                samples, self.features.take(offsets + nodes), axis=1
            )
            nodes = 2 * nodes + (values > self.thresholds.take(offsets + nodes))
        return _sigmoid(
            self.base + self.leaves.take(offsets + nodes - n_leaves).sum(axis=1)
        )


def fit_trees(
    samples: np.ndarray,
    labels: np.ndarray,
    n_trees: int = 60,
    depth: int = 4,
    learning_rate: float = 0.2,
) -> BoostedTrees:
    """Fit trees to logistic loss by Newton boosting. With no samples, the model predicts 0.5."""
    n_leaves = 1 << depth
    edges = np.array([_bin_edges(column) for column in samples.T])
    bins = np.stack(
        [np.searchsorted(cuts, column) for cuts, column in zip(edges, samples.T)]
    )
    base_margin = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    features = np.zeros((n_trees, n_leaves), np.int64)
    leaves = np.zeros((n_trees, n_leaves))
    thresholds = np.full((n_trees, n_leaves), np.inf)
    margins = np.full(len(samples), base_margin)
    rng = np.random.default_rng(0)
    for tree in range(n_trees):
        feature_subset = rng.permutation(len(bins))[
            : math.ceil(_FEATURE_FRACTION * len(bins))
        ]
        probs = _sigmoid(margins)
        residuals, hessians = labels - probs, probs * (1 - probs)
        nodes = np.zeros(len(samples), np.int64)
        for n_nodes in 1 << np.arange(depth):
            best, split_bin = _find_best_splits(
                bins[feature_subset], nodes, n_nodes, residuals, hessians
            )
            features[tree, n_nodes : 2 * n_nodes] = feature = feature_subset[best]
            thresholds[tree, n_nodes : 2 * n_nodes] = edges[feature, split_bin]
            nodes = 2 * nodes + (
                bins[feature[nodes], np.arange(len(samples))] > split_bin[nodes]
            )
        resid_sum, hess_sum = (
            np.bincount(nodes, w, n_leaves) for w in (residuals, hessians)
        )
        leaves[tree] = learning_rate * resid_sum / (hess_sum + _REGULARISATION)
        margins += leaves[tree, nodes]
    return BoostedTrees(base_margin, features, thresholds, leaves)


def _bin_edges(column: np.ndarray) -> np.ndarray:
    """Return upper bin edges midway between values: half at quantiles, half in the widest gaps."""
    values = np.unique(column)
    midpoints = (values[1:] + values[:-1]) / 2
    half = _NUM_BINS // 2 - 1
    ranks = np.arange(1, half + 1) * len(midpoints) // (half + 1)
    selected = np.union1d(
        ranks[ranks < len(midpoints)], np.argsort(-np.diff(values))[:half]
    )
    return np.pad(
        midpoints[selected], (0, _NUM_BINS - len(selected)), constant_values=np.inf
    )


def _find_best_splits(
    bins: np.ndarray,
    nodes: np.ndarray,
    n_nodes: int,
    residuals: np.ndarray,
    hessians: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's best split feature and the last bin assigned to its left child."""

    def cumulative_histograms(weights: np.ndarray) -> np.ndarray:
        histograms = [
            np.bincount(nodes * _NUM_BINS + b, weights, n_nodes * _NUM_BINS)
            for b in bins
        ]
        return (
            np.reshape(histograms, (len(bins), n_nodes, _NUM_BINS))
            .swapaxes(0, 1)
            .cumsum(axis=2)
        )

    resid_sum = cumulative_histograms(residuals)
    hess_sum = cumulative_histograms(hessians)
    left = resid_sum**2 / (hess_sum + _REGULARISATION)
    right = (resid_sum[..., -1:] - resid_sum) ** 2 / (
        hess_sum[..., -1:] - hess_sum + _REGULARISATION
    )
    gains = (left + right - left[..., -1:]).reshape(n_nodes, -1)
    feature, split_bin = np.divmod(gains.argmax(axis=1), _NUM_BINS)
    return feature, np.where(gains.max(axis=1) > 1e-6, split_bin, _NUM_BINS - 1)


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)
