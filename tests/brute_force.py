"""Brute-force reference implementations to test the library against."""

import numpy as np
import pandas as pd


def pairwise_roc_auc(labels: np.ndarray, scores: np.ndarray) -> float | None:
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    pos = scores[labels == 1, None]
    neg = scores[labels == 0]
    return (
        float(np.mean((pos > neg) + (pos == neg) / 2))
        if pos.size and neg.size
        else None
    )


def exponential_moving_average(values: np.ndarray, span: int) -> np.ndarray:
    alpha, averages = 2 / (span + 1), [values[0]]
    for value in values[1:]:
        averages.append((1 - alpha) * averages[-1] + alpha * value)
    return np.array(averages)


def reference_logistic_probabilities(
    x: pd.DataFrame, labels: pd.Series, x_test: pd.DataFrame, l2_penalty: float = 1.0
) -> np.ndarray:
    """Fit a class-balanced, standardised, L2-regularised logistic regression and score ``x_test``.

    Uses bound optimisation: the second derivative of the log loss is at most 1/4, so steps scaled
    by the resulting fixed Hessian bound always decrease the loss.
    """
    x = np.asarray(x, float)
    x_test = np.asarray(x_test, float)
    y = np.asarray(labels)
    scale = np.where(x.min(axis=0) == x.max(axis=0), 1, x.std(axis=0))
    z = np.c_[(x - x.mean(axis=0)) / scale, np.ones(len(x))]
    z_test = np.c_[(x_test - x.mean(axis=0)) / scale, np.ones(len(x_test))]
    weight = len(y) / (2 * np.bincount(y))[y]
    ridge = np.r_[np.full(x.shape[1], l2_penalty), 0]
    inv_hessian_bound = np.linalg.inv(z.T * weight / 4 @ z + np.diag(ridge))
    beta = np.zeros(z.shape[1])
    for _ in range(50_000):
        gradient = z.T @ (weight * (1 / (1 + np.exp(-z @ beta)) - y)) + ridge * beta
        beta -= inv_hessian_bound @ gradient
        if np.abs(gradient).max() < 1e-8:
            with np.errstate(over="ignore"):
                return 1 / (1 + np.exp(-z_test @ beta))
    raise AssertionError("the slow solver did not converge")


def reference_boosting_margins(
    x: np.ndarray,
    y: np.ndarray,
    thresholds: np.ndarray,
    num_trees: int,
    max_depth: int,
    learning_rate: float,
) -> np.ndarray:
    """Return gradient boosting margins with no subsampling, l2 = 1 and min child weight = 3."""
    weight = np.where(y == 1, (y == 0).sum() / (y == 1).sum(), 1)
    margin = np.zeros(len(y))

    def grow_tree(
        node_mask: np.ndarray, remaining_depth: int, g: np.ndarray, h: np.ndarray
    ) -> None:
        def score(mask: np.ndarray) -> float:
            return g[mask].sum() ** 2 / (h[mask].sum() + 1)

        best_split, best_score = None, score(node_mask)
        for feature, threshold in (
            np.ndindex(thresholds.shape) if remaining_depth else ()
        ):
            goes_left = x[:, feature] <= thresholds[feature, threshold]
            split = node_mask & goes_left, node_mask & ~goes_left
            if (
                min(h[mask].sum() for mask in split) >= 3
                and sum(map(score, split)) > best_score
            ):
                best_split = split
                best_score = sum(map(score, split))
        if best_split is None:
            margin[node_mask] -= (
                learning_rate * g[node_mask].sum() / (h[node_mask].sum() + 1)
            )
        for mask in best_split or ():
            grow_tree(mask, remaining_depth - 1, g, h)

    for _ in range(num_trees):
        p = 1 / (1 + np.exp(-margin))
        grow_tree(
            np.ones(len(y), bool), max_depth, weight * (p - y), weight * p * (1 - p)
        )
    return margin
