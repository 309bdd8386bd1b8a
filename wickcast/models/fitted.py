"""Fitted classifiers as plain arrays, small enough to store in a DataFrame column."""

from typing import NamedTuple

import numpy as np

_BATCH_SIZE = 512


def sigmoid(margin: np.ndarray) -> np.ndarray:
    """Compute the sigmoid in a form that keeps tiny probabilities distinct for ranking."""
    with np.errstate(over="ignore"):
        return 1 / (1 + np.exp(-margin))


class LinearModel(NamedTuple):
    """Models the log odds of an up move as ``intercept + sum(coefficient * (value - mean) / scale)``."""

    means: np.ndarray
    scales: np.ndarray
    coefficients: np.ndarray
    intercept: float

    def prob_up(self, x: np.ndarray) -> np.ndarray:
        terms = (x - self.means) / self.scales * self.coefficients
        return sigmoid(terms.sum(axis=1) + self.intercept)


class TreeModel(NamedTuple):
    """Complete binary trees of equal depth, stored one per row with nodes in level order.

    A sample goes right if its feature exceeds the threshold, so unsplit nodes have an infinite
    threshold. Boosted trees sum log odds; a forest averages probabilities.
    """

    split_features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray
    is_boosted: bool

    @classmethod
    def unsplit(cls, n_trees: int, depth: int, value: float = 0.0) -> "TreeModel":
        """Create a forest that predicts the constant probability ``value``."""
        split_shape = (n_trees, 2**depth - 1)
        leaves = np.full((n_trees, 2**depth), float(value))
        return cls(
            np.zeros(split_shape, np.int32), np.full(split_shape, np.inf), leaves, False
        )

    def prob_up(self, x: np.ndarray) -> np.ndarray:
        n_trees, n_internal = self.thresholds.shape
        tree_idx = np.arange(n_trees)
        leaf_sums = np.empty(len(x))
        for start in range(0, len(x), _BATCH_SIZE):
            batch = x[start : start + _BATCH_SIZE]
            node_idx = np.zeros((len(batch), n_trees), np.intp)
            for _ in range(n_internal.bit_length()):
                flat_idx = tree_idx * n_internal + node_idx
                value = np.take_along_axis(
                    batch, self.split_features.take(flat_idx), axis=1
                )
                node_idx = 2 * node_idx + 1 + (value > self.thresholds.take(flat_idx))
            leaf_sums[start : start + len(batch)] = self.leaves[
                tree_idx, node_idx - n_internal
            ].sum(axis=1)
        return sigmoid(leaf_sums) if self.is_boosted else leaf_sums / n_trees


Model = LinearModel | TreeModel


def single_class_model(label: int) -> Model:
    """Return a model that predicts ``label`` with probability 1, for single-class training data."""
    return TreeModel.unsplit(1, 1, label)
