"""L1-regularised logistic regression, fitted by coordinate descent on a bounded sample."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

# Row indices and values of a feature's non-zero entries.
SparseColumn = tuple[np.ndarray, np.ndarray | float]

# Number of passes over the features, and maximum refinement passes over the non-zero weights after each one.
_ROUNDS = 4
_REFINEMENTS = 25
_TOLERANCE = 0.01


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


def fit_logistic(
    columns: Sequence[SparseColumn],
    labels: np.ndarray,
    train_mask: np.ndarray,
    l1_penalty: float,
) -> tuple[float, np.ndarray, np.ndarray]:
    """Fit on the rows in ``train_mask`` and return the intercept, weights and predicted probabilities for all rows.

    A feature gets a non-zero weight only if it explains more than ``l1_penalty`` rows' worth of the residual left
    by earlier features, so order the columns from most to least informative.
    """
    columns = [(np.arange(len(labels)), 1.0), *columns]
    labels = np.where(train_mask, labels, 0.0)
    weights = np.zeros(len(columns))
    weights[0] = np.log((labels.sum() + 0.1) / (train_mask.sum() - labels.sum() + 1))
    margins = np.full(len(labels), weights[0])

    def update_weight(feature: int) -> float:
        """Take one soft-thresholded Newton step, clipped to [-1, 1] because the curvature is only valid locally."""
        rows, values = columns[feature]
        probabilities = sigmoid(margins[rows])
        values = train_mask[rows] * values
        curvature = (probabilities * (1 - probabilities)) @ values**2 + 1e-6
        numerator = (
            weights[feature] * curvature + (labels[rows] - probabilities) @ values
        )
        target_weight = (
            np.sign(numerator)
            * max(abs(numerator) - (l1_penalty if feature else 0), 0)
            / curvature
        )
        if step := min(max(target_weight - weights[feature], -1), 1):
            weights[feature] += step
            margins[rows] += step * columns[feature][1]
        return abs(step)

    for remaining_rounds in reversed(range(_ROUNDS)):
        for feature in range(1 + (len(columns) - 1 >> 2 * remaining_rounds)):
            update_weight(feature)
        for _ in range(_REFINEMENTS):
            if max(map(update_weight, np.flatnonzero(weights)), default=0) < _TOLERANCE:
                break
    return float(weights[0]), weights[1:], sigmoid(margins)
