"""Cumulative-link model for ordinal grades (McCullagh, "Regression Models for Ordinal Data", 1980).

P(grade > k) = sigmoid(score - thresholds[k]), with one linear score shared across the ascending thresholds.
"""

from dataclasses import dataclass

import numpy as np

from staycast.llm.arrays import lengths_to_offsets
from staycast.llm.calibration import sigmoid

_MAX_SWEEPS = 200
_TOLERANCE = 1e-3
# Trust-region limit for a Newton step, in log-odds.
_MAX_STEP = 1.0


@dataclass(frozen=True)
class SparseMatrix:
    """A sparse matrix in coordinate (COO) format, without duplicate entries."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product with ``weights``."""
        return np.bincount(
            self.rows, self.values * weights[self.columns], self.shape[0]
        )


def exceedance_probabilities(scores: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Return P(grade > k) for each row and threshold k."""
    return sigmoid(scores[:, None] - thresholds)


def loss_gradients(
    scores: np.ndarray, thresholds: np.ndarray, grades: np.ndarray
) -> np.ndarray:
    """Return the gradient of each row's loss with respect to its score."""
    return _loss_derivatives(
        np.concatenate([[-np.inf], thresholds, [np.inf]]), scores, grades
    )[0]


def fit_cumulative_link(
    features: SparseMatrix, grades: np.ndarray, l1: float, l2: float
) -> tuple[np.ndarray, np.ndarray]:
    """Fit maximum-likelihood weights and thresholds with an elastic-net penalty, using coordinate descent.

    ``grades`` must be zero-based, and every grade must occur at least once.
    """
    column_order = np.lexsort((features.rows, features.columns))
    rows = features.rows[column_order]
    values = features.values[column_order]
    offsets = lengths_to_offsets(
        np.bincount(features.columns, minlength=features.shape[1])
    )
    grade_cdf = np.cumsum(np.bincount(grades))[:-1] / max(len(grades), 1)
    cutpoints = np.concatenate(
        [[-np.inf], np.log(grade_cdf / (1 - grade_cdf)), [np.inf]]
    )
    weights = np.zeros(features.shape[1])
    scores = np.zeros(len(grades))

    for _ in range(_MAX_SWEEPS):
        max_change = _update_thresholds(cutpoints, scores, grades)
        gradients = np.bincount(
            features.columns,
            features.values
            * _loss_derivatives(cutpoints, scores, grades)[0][features.rows],
        )
        update_order = np.argsort(-np.abs(gradients), kind="stable")
        for column in update_order[
            (weights[update_order] != 0) | (np.abs(gradients[update_order]) > l1)
        ]:
            col_rows = rows[offsets[column] : offsets[column + 1]]
            col_values = values[offsets[column] : offsets[column + 1]]
            row_gradients, row_hessians = _loss_derivatives(
                cutpoints, scores[col_rows], grades[col_rows]
            )
            hessian = row_hessians @ col_values**2
            linear_term = hessian * weights[column] - row_gradients @ col_values
            new_weight = (
                np.sign(linear_term) * max(abs(linear_term) - l1, 0) / (hessian + l2)
            )
            step = np.clip(
                new_weight - weights[column],
                -_MAX_STEP / col_values.mean(),
                _MAX_STEP / col_values.mean(),
            )
            weights[column] += step
            scores[col_rows] += step * col_values
            max_change = max(max_change, abs(step))
        if max_change < _TOLERANCE:
            break
    return weights, cutpoints[1:-1]


def _loss_derivatives(
    cutpoints: np.ndarray, scores: np.ndarray, grades: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and second derivatives of each row's loss with respect to its score."""
    lower = sigmoid(cutpoints[grades] - scores)
    upper = sigmoid(cutpoints[grades + 1] - scores)
    return 1 - lower - upper, lower * (1 - lower) + upper * (1 - upper)


def _update_thresholds(
    cutpoints: np.ndarray, scores: np.ndarray, grades: np.ndarray
) -> float:
    """Apply an order-preserving Newton step to each threshold in place, and return the largest absolute step."""
    max_change = 0.0
    for k in range(1, len(cutpoints) - 1):
        below = sigmoid(cutpoints[k] - scores[grades == k - 1])
        above = sigmoid(cutpoints[k] - scores[grades == k])
        gaps = np.diff(cutpoints[k - 1 : k + 2])
        counts = np.array([len(below), len(above)])
        gap_terms = 1 / np.expm1(gaps)
        gradient = (below - 1).sum() + above.sum() + np.diff(counts * gap_terms)[0]
        hessian = (
            below @ (1 - below)
            + above @ (1 - above)
            + counts @ (gap_terms * (1 + gap_terms))
        )
        step_limits = np.minimum(gaps / 2, _MAX_STEP)
        step = np.clip(-gradient / (hessian + 1e-12), -step_limits[0], step_limits[1])
        cutpoints[k] += step
        max_change = max(max_change, abs(step))
    return max_change
