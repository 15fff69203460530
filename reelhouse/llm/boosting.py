"""Gradient-boosted trees for binary classification on small integer features.

The trees are *oblivious*: all nodes at a given depth share the same split, so scoring takes a few vectorized
operations per tree and can run in the same task that parses the input.
"""

from typing import NamedTuple

import numpy as np

NUM_BINS = 32

_RIDGE = 1.0


class BoostedTrees(NamedTuple):
    """An ensemble of oblivious trees, each with one ``feature > threshold`` split per depth and one value per leaf."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def log_odds(self, feature_matrix: np.ndarray) -> np.ndarray:
        """Return the predicted log-odds of each example. ``feature_matrix`` has one row per feature."""
        logits = np.zeros(feature_matrix.shape[1], np.float32)
        for features, thresholds, leaves in zip(*self, strict=True):
            logits += leaves[_leaf_indices(feature_matrix, features, thresholds)]
        return logits


def fit_boosted_trees(
    feature_matrix: np.ndarray,
    labels: np.ndarray,
    trees: int = 80,
    depth: int = 6,
    learning_rate: float = 0.4,
    examples_per_tree: int = 4_000,
) -> BoostedTrees:
    """Minimize logistic loss with Newton boosting. ``feature_matrix`` has one row per feature, with values below 32.

    Each tree's splits are chosen on examples sampled in proportion to their absolute residual. Its leaf values
    are fitted on all examples.
    """
    rng = np.random.default_rng(0)
    logits = np.zeros(len(labels))
    ensemble = []
    for _ in range(trees):
        probs = (1 + np.tanh(logits / 2)) / 2
        residuals, hessians = labels - probs, probs * (1 - probs)
        sample_probs = np.minimum(
            1,
            np.abs(residuals) * examples_per_tree / max(np.abs(residuals).sum(), 1e-9),
        )
        sample = np.flatnonzero(rng.random(len(labels)) < sample_probs)
        splits = _choose_splits(
            feature_matrix[:, sample],
            *np.array([residuals, hessians])[:, sample] / sample_probs[sample],
            depth,
        )
        leaf_idx = _leaf_indices(feature_matrix, *splits)
        residual_sum, hessian_sum = (
            np.bincount(leaf_idx, terms, 2**depth) for terms in (residuals, hessians)
        )
        leaf_values = learning_rate * residual_sum / (hessian_sum + _RIDGE)
        ensemble.append((*splits, np.clip(leaf_values, -2, 2).astype(np.float32)))
        logits += ensemble[-1][2][leaf_idx]
    return BoostedTrees(*map(np.array, zip(*ensemble, strict=True)))


def _leaf_indices(
    feature_matrix: np.ndarray, features: np.ndarray, thresholds: np.ndarray
) -> np.ndarray:
    leaf_idx = np.zeros(feature_matrix.shape[1], np.uint16)
    for feature, threshold in zip(features, thresholds, strict=True):
        leaf_idx += leaf_idx + (feature_matrix[feature] > threshold)
    return leaf_idx


def _choose_splits(
    feature_matrix: np.ndarray, residuals: np.ndarray, hessians: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Use histograms to greedily choose the split with the highest total gain across all nodes at each depth."""
    num_features = len(feature_matrix)
    bin_idx = feature_matrix + NUM_BINS * np.arange(num_features)[:, None]
    weights = [np.tile(values, num_features) for values in (residuals, hessians)]
    node_idx = np.zeros(len(residuals), np.int64)
    splits = []
    for level in range(depth):
        flat_idx, size = (
            bin_idx + node_idx * num_features * NUM_BINS
        ).ravel(), 2**level * num_features * NUM_BINS
        cum_resid, cum_hess = (
            np.bincount(flat_idx, values, size)
            .reshape(-1, num_features, NUM_BINS)
            .cumsum(2)
            for values in weights
        )
        gains = cum_resid**2 / (cum_hess + _RIDGE) + (
            cum_resid[..., -1:] - cum_resid
        ) ** 2 / (cum_hess[..., -1:] - cum_hess + _RIDGE)
        feature, threshold = divmod(int(gains.sum(0).argmax()), NUM_BINS)
        node_idx = 2 * node_idx + (feature_matrix[feature] > threshold)
        splits.append((feature, threshold))
    features, thresholds = zip(*splits, strict=True)
    return np.array(features), np.array(thresholds, np.uint8)
