"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays."""

from dataclasses import dataclass

import numpy as np

from meterlake.llm.training import sigmoid


@dataclass(frozen=True)
class BoostingConfig:
    """Training hyperparameters. ``feature_share`` is the fraction of features randomly sampled for each tree."""

    trees: int = 120
    depth: int = 4
    bins: int = 128
    learning_rate: float = 0.15
    l2: float = 1.0
    feature_share: float = 0.5
    seed: int = 0


@dataclass(frozen=True)
class Forest:
    """An ensemble of complete binary trees, one per row of each array.

    Node ``i`` branches to ``2i + 2`` if its feature is above its threshold, else to ``2i + 1``. A node that doesn't
    split has an infinite threshold.
    """

    base: float
    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Predict each row's probability of label 1. Traversal is level by level, vectorised over rows and trees."""
        num_trees, num_internal = self.feature.shape
        rows = np.arange(len(features))[:, None]
        tree = np.arange(num_trees)
        node = np.zeros((len(features), num_trees), np.intp)
        for _ in range(num_internal.bit_length()):
            node = (
                2 * node
                + 1
                + (
                    features[rows, self.feature[tree, node]]
                    > self.threshold[tree, node]
                )
            )
        return sigmoid(self.base + self.leaf[tree, node - num_internal].sum(axis=1))


def fit_forest(
    features: np.ndarray, labels: np.ndarray, config: BoostingConfig = BoostingConfig()
) -> Forest:
    """Fit a forest by Newton boosting on the logistic loss. With no training rows, it always predicts 0.5."""
    num_internal = 2**config.depth - 1
    forest = Forest(
        base=float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))),
        feature=np.zeros((config.trees, num_internal), np.intp),
        threshold=np.full((config.trees, num_internal), np.inf),
        leaf=np.zeros((config.trees, num_internal + 1)),
    )
    if not len(labels):
        return forest
    edges = np.stack([_bin_edges(column, config.bins) for column in features.T])
    binned = np.stack([np.searchsorted(*pair) for pair in zip(edges, features.T)])
    rng = np.random.default_rng(config.seed)
    rows = np.arange(len(labels))
    margin = np.full(len(labels), forest.base)
    for tree in range(config.trees):
        predicted = sigmoid(margin)
        gradient, hessian = predicted - labels, predicted * (1 - predicted)
        sampled_features = rng.permutation(len(edges))[
            : max(1, round(config.feature_share * len(edges)))
        ]
        node = np.zeros(len(labels), np.intp)
        for width in 2 ** np.arange(config.depth):
            best_index, last_left_bin = _best_splits(
                binned[sampled_features], node, width, gradient, hessian, config
            )
            feature = sampled_features[best_index]
            forest.feature[tree, width - 1 : 2 * width - 1] = feature
            forest.threshold[tree, width - 1 : 2 * width - 1] = edges[
                feature, last_left_bin
            ]
            node = 2 * node + (binned[feature[node], rows] > last_left_bin[node])
        grad_sum, hess_sum = (
            np.bincount(node, values, num_internal + 1)
            for values in (gradient, hessian)
        )
        forest.leaf[tree] = -config.learning_rate * grad_sum / (hess_sum + config.l2)
        margin += forest.leaf[tree, node]
    return forest


def _bin_edges(values: np.ndarray, bins: int) -> np.ndarray:
    """Return the upper edges of quantile bins, halfway between observed values. The last edge is infinite."""
    distinct = np.append(np.unique(values), np.inf)
    quantile_indices = np.searchsorted(
        distinct, np.quantile(values, np.arange(1, bins + 1) / bins, method="lower")
    )
    return (distinct[quantile_indices] + distinct[quantile_indices + 1]) / 2


def _best_splits(
    binned: np.ndarray,
    node: np.ndarray,
    width: int,
    gradient: np.ndarray,
    hessian: np.ndarray,
    config: BoostingConfig,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best split feature and the left child's last bin for each node in a level."""
    bins = config.bins
    flat_bins = node * config.bins + binned

    def cumulative_histograms(values: np.ndarray) -> np.ndarray:
        histograms = [
            np.bincount(indices, values, width * bins).reshape(width, bins)
            for indices in flat_bins
        ]
        return np.stack(histograms, axis=1).cumsum(axis=2)

    def score(grad_sum: np.ndarray, hess_sum: np.ndarray) -> np.ndarray:
        return grad_sum**2 / (hess_sum + config.l2)

    g_left = cumulative_histograms(gradient)
    h_left = cumulative_histograms(hessian)
    g_total = g_left[..., -1:]
    h_total = h_left[..., -1:]
    gain = (
        score(g_left, h_left)
        + score(g_total - g_left, h_total - h_left)
        - score(g_total, h_total)
    )
    gain = gain.reshape(width, -1)
    feature, last_left_bin = np.divmod(gain.argmax(axis=1), bins)
    return feature, np.where(gain.max(axis=1) > 1e-9, last_left_bin, bins - 1)
