"""Brute-force NumPy reference implementations for verifying the distributed statistics."""

from __future__ import annotations

import math
from fractions import Fraction

import numpy as np


def fit_least_squares(features, labels) -> np.ndarray:
    """Return the intercept, then the minimum-norm least-squares coefficients, using exact arithmetic.

    The coefficients are the limit of ridge regression as the penalty approaches zero.
    """
    to_fractions = np.vectorize(Fraction, otypes=[object])
    rows = to_fractions(np.column_stack([features, labels]).astype(float))
    means = rows.sum(axis=0) / len(rows)
    augmented = (rows - means)[:, :-1].T @ (rows - means)
    augmented[np.diag_indices(len(augmented))] += Fraction(1, 10**40)
    for pivot in range(len(augmented)):
        pivot_row = augmented[pivot] / augmented[pivot, pivot]
        augmented -= np.outer(augmented[:, pivot], pivot_row)
        augmented[pivot] = pivot_row
    return np.array(
        [means[-1] - means[:-1] @ augmented[:, -1], *augmented[:, -1]], float
    )


def predict(parameters: np.ndarray, features) -> np.ndarray:
    """Compute predictions from the parameters returned by ``fit_least_squares``."""
    return parameters[0] + np.asarray(features, float) @ parameters[1:]


def r2(actual, predicted) -> float:
    """Return the coefficient of determination (R2)."""
    return float(1 - np.mean((predicted - actual) ** 2) / np.var(np.asarray(actual)))


def exam(actual, predicted) -> tuple[float, ...]:
    """Return the bias, mean absolute error, R2 and variance of the predictions."""
    errors = np.asarray(predicted - actual)
    return (
        errors.mean(),
        abs(errors).mean(),
        r2(actual, predicted),
        np.var(np.asarray(predicted)),
    )


def compute_vif(features, feature_index: int, centered: bool) -> float | None:
    """Compute a feature's variance inflation factor by regressing it on the other features."""
    x = np.asarray(features, float)
    if centered:
        x = (x - x.mean(axis=0)) * (np.ptp(x, axis=0) > 0)
    if not x[:, feature_index].any():
        return None
    x = x / np.where(x.any(axis=0), np.linalg.norm(x, axis=0), 1)
    target = x[:, feature_index]
    predictors = np.delete(x, feature_index, axis=1)
    rss = np.sum(
        (target - predictors @ np.linalg.lstsq(predictors, target, rcond=1e-12)[0]) ** 2
    )
    return float(1 / rss) if rss > 1e-10 else math.inf


def compute_tree_predictions(features, labels, weights, max_depth: int) -> np.ndarray:
    """Return each row's weighted leaf mean in a regression tree grown by exhaustive split search."""

    def weighted_sse(mask):
        return (
            weights[mask]
            @ (labels[mask] - np.average(labels[mask], weights=weights[mask])) ** 2
        )

    splits = [
        column <= threshold
        for column in features.T
        for threshold in np.unique(column)[:-1]
    ]
    predictions = np.full(len(labels), np.average(labels, weights=weights))
    if splits and max_depth and np.ptp(labels) > 0:
        best_split = min(
            splits,
            key=lambda left_mask: weighted_sse(left_mask) + weighted_sse(~left_mask),
        )
        for mask in (best_split, ~best_split):
            predictions[mask] = compute_tree_predictions(
                features[mask], labels[mask], weights[mask], max_depth - 1
            )
    return predictions
