"""Probability calibration by Platt scaling or isotonic regression. Both are fitted on a histogram built in Spark."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_NEWTON_STEPS = 50


@dataclass(frozen=True)
class ScoreBins:
    """A histogram of scores in ascending order, with the row count and positive count of each bin."""

    scores: np.ndarray
    rows: np.ndarray
    positives: np.ndarray

    @classmethod
    def count(
        cls,
        df: DataFrame,
        score: Column,
        is_positive: Column,
        low: float,
        high: float,
        n: int,
    ) -> "ScoreBins":
        """Count all rows in bins of width ``(high - low) / n``, clipping scores to ``[low, high]``."""
        bin_width = (high - low) / n
        bin_index = F.rint(
            (F.least(F.greatest(score, F.lit(low)), F.lit(high)) - low) / bin_width
        )
        bins = (
            df.groupBy(bin_index).agg(F.count("*"), F.count_if(is_positive)).collect()
        )
        bin_indices, counts, positives = np.array(sorted(bins), float).reshape(-1, 3).T
        return cls(low + bin_width * bin_indices, counts, positives)


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function in a numerically stable way."""
    return np.exp(-np.logaddexp(0, -values))


def fit_sigmoid(bins: ScoreBins) -> tuple[float, float]:
    """Fit Platt scaling and return the slope and intercept of the log-odds. Smoothed targets keep both finite."""
    negatives = bins.rows - bins.positives
    targets = bins.positives * (1 - 1 / (bins.positives.sum() + 2)) + negatives / (
        negatives.sum() + 2
    )
    features = np.column_stack([bins.scores, np.ones(len(bins.scores))])
    coefficients = np.zeros(2)
    for _ in range(_NEWTON_STEPS):
        fitted = sigmoid(features @ coefficients)
        hessian = features.T * (
            bins.rows * fitted * (1 - fitted)
        ) @ features + 1e-9 * np.eye(2)
        step = np.linalg.solve(hessian, features.T @ (bins.rows * fitted - targets))
        coefficients -= step / max(np.abs(step).max(), 1)
    return float(coefficients[0]), float(coefficients[1])


def fit_isotonic(bins: ScoreBins) -> np.ndarray:
    """Fit non-decreasing probabilities to the bins' positive rates with the pool adjacent violators algorithm."""
    pools: list[np.ndarray] = []
    for pool in np.column_stack([bins.positives, bins.rows, np.ones(len(bins.rows))]):
        while pools and pools[-1][0] * pool[1] >= pool[0] * pools[-1][1]:
            pool = pool + pools.pop()
        pools.append(pool)
    positives, row_counts, bins_per_pool = np.array(pools).reshape(-1, 3).T
    return np.repeat(positives / row_counts, bins_per_pool.astype(int))
