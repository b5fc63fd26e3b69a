"""A quality classifier: kernel ridge regression over text statistics, calibrated to a probability.

Random Fourier features approximate the Gaussian kernel (Rahimi and Recht, "Random Features for Large-Scale Kernel
Machines", 2007), so training reduces to a fixed-size linear system summed over partitions. All labelled rows are used.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staycast.errors import OptionError
from staycast.llm.arrays import as_matrix
from staycast.llm.calibration import ScoreBins, fit_isotonic
from staycast.llm.statistics import METRIC_ARRAY_SQL, METRIC_EXPRESSIONS
from staycast.sources.workspace import scratch_tables, ship_package

_NUM_FOLDS = 3
_SCORE_RANGE, _SCORE_BINS = (-1.0, 2.0), 3000


@dataclass(frozen=True)
class FourierFeatures:
    """A feature map whose dot products approximate a Gaussian kernel over the standardised metrics."""

    centre: np.ndarray
    frequencies: np.ndarray

    @classmethod
    def draw(
        cls,
        centre: np.ndarray,
        scale: np.ndarray,
        width: int,
        bandwidth: float,
        seed: int,
    ) -> "FourierFeatures":
        """Sample ``width / 2`` random frequencies, each of which yields a cosine and a sine feature."""
        normal = np.random.default_rng(seed).normal(size=(len(centre), width // 2))
        return cls(centre, normal / (bandwidth * scale[:, None]))

    @property
    def width(self) -> int:
        """The number of features."""
        return 2 * self.frequencies.shape[1]

    def of(self, metrics: np.ndarray) -> np.ndarray:
        """Transform rows of metrics into Fourier features."""
        angles = (metrics - self.centre) @ self.frequencies
        return np.hstack([np.cos(angles), np.sin(angles)]) * np.sqrt(2 / self.width)


@dataclass(frozen=True)
class QualityClassifier:
    """A ridge model with intercept ``good_share``, and a calibration curve from ascending ``scores`` to ``rates``."""

    features: FourierFeatures
    good_share: float
    weights: np.ndarray
    scores: np.ndarray
    rates: np.ndarray

    @classmethod
    def fit(
        cls,
        labelled_df: DataFrame,
        width: int = 256,
        bandwidth: float = 4.0,
        penalty: float = 0.1,
        seed: int = 0,
    ) -> "QualityClassifier":
        """Train on all rows of ``with_text_statistics`` output that have a ``quality`` label of 1 (good) or 0.

        ``bandwidth`` is in standard deviations. Calibration uses out-of-fold scores. With no training rows, every text
        scores 0.5.
        """
        if width < 2 or bandwidth <= 0 or penalty <= 0:
            raise OptionError(
                "The classifier needs two or more features, and a positive bandwidth and penalty"
            )
        ship_package(labelled_df.sparkSession)
        valid_df = labelled_df.filter("quality IS NOT NULL")
        train_df = valid_df.selectExpr(
            f"{METRIC_ARRAY_SQL} AS measures", "double(quality > 0) AS good"
        )
        with scratch_tables(labelled_df.sparkSession, "quality") as materialiser:
            train_df = materialiser(
                train_df.withColumn(
                    "fold", F.pmod(F.hash("measures", F.lit(seed)), _NUM_FOLDS)
                )
            )
            positive_rate, centre, scale = _compute_moments(train_df)
            features = FourierFeatures.draw(centre, scale, width, bandwidth, seed)
            fold_equations = _build_normal_equations(train_df, features, positive_rate)
            cv_weights = np.array(
                [
                    _solve_ridge(fold_equations.sum(axis=0) - held_out, penalty)
                    for held_out in fold_equations
                ]
            )
            raw_score = (
                _ridge_score(features, cv_weights, F.col("measures"), F.col("fold"))
                + positive_rate
            )
            bins = ScoreBins.count(
                train_df, raw_score, F.col("good") > 0, *_SCORE_RANGE, _SCORE_BINS
            )
        curve = (
            (bins.scores, fit_isotonic(bins))
            if len(bins.scores)
            else (np.zeros(1), np.full(1, positive_rate))
        )
        return cls(
            features,
            positive_rate,
            _solve_ridge(fold_equations.sum(axis=0), penalty),
            *curve,
        )

    def score(self, statistics_df: DataFrame) -> DataFrame:
        """Add ``score``, the probability that the text is good, to ``with_text_statistics`` output.

        Empty texts are also scored.
        """

        @F.arrow_udf("DOUBLE")
        def predict_probability(metrics: pa.Array) -> pa.Array:
            raw_scores = (
                self.features.of(as_matrix(metrics, len(METRIC_EXPRESSIONS)))
                @ self.weights
                + self.good_share
            )
            return pa.array(np.interp(raw_scores, self.scores, self.rates))

        ship_package(statistics_df.sparkSession)
        return statistics_df.withColumn(
            "score", predict_probability(F.expr(METRIC_ARRAY_SQL))
        )


def _compute_moments(train_df: DataFrame) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the positive label rate, and each metric's mean and standard deviation (1 if it is constant)."""
    columns = [F.col("measures")[i] for i in range(len(METRIC_EXPRESSIONS))]
    stats = train_df.agg(
        F.avg("good"),
        F.array(*map(F.avg, columns)),
        F.array(*map(F.stddev_pop, columns)),
    ).first()
    centre, scale = np.nan_to_num(np.array(stats[1:], float))
    return (
        0.5 if stats[0] is None else stats[0],
        centre,
        np.where(scale > 1e-9, scale, 1.0),
    )


def _build_normal_equations(
    train_df: DataFrame, features: FourierFeatures, positive_rate: float
) -> np.ndarray:
    """Return the augmented matrix ``[X'X | X'y]`` for each fold, for features ``X`` and centred labels ``y``."""
    shape = _NUM_FOLDS, features.width, features.width + 1

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape)
        for batch in batches:
            design_matrix = features.of(
                as_matrix(batch["measures"], len(METRIC_EXPRESSIONS))
            )
            augmented = np.column_stack(
                [design_matrix, batch["good"].to_numpy() - positive_rate]
            )
            folds = batch["fold"].to_numpy()
            for fold in range(_NUM_FOLDS):
                sums[fold] += design_matrix[folds == fold].T @ augmented[folds == fold]
        if sums.any():
            yield pa.record_batch({"cell": np.arange(sums.size), "value": sums.ravel()})

    cells = (
        train_df.mapInArrow(aggregate_partition, "cell BIGINT, value DOUBLE")
        .groupBy("cell")
        .sum("value")
        .toArrow()
    )
    return np.bincount(
        cells[0].to_numpy(), cells[1].to_numpy(), np.prod(shape)
    ).reshape(shape)


def _solve_ridge(equations: np.ndarray, penalty: float) -> np.ndarray:
    return np.linalg.solve(
        equations[:, :-1] + penalty * np.eye(len(equations)), equations[:, -1]
    )


def _ridge_score(
    features: FourierFeatures,
    weights_by_fold: np.ndarray,
    metrics: Column,
    fold: Column,
) -> Column:
    @F.arrow_udf("DOUBLE")
    def score(metrics: pa.Array, folds: pa.Array) -> pa.Array:
        scores_by_fold = (
            features.of(as_matrix(metrics, len(METRIC_EXPRESSIONS))) @ weights_by_fold.T
        )
        return pa.array(scores_by_fold[np.arange(len(folds)), folds.to_numpy()])

    return score(metrics, fold)
