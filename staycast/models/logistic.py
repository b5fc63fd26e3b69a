"""Multinomial logistic regression with L2 (ridge) regularisation.

The count, mean, min and max of a measurement are nearly collinear, so MLlib's solver needs many hundreds of passes
over the data. Newton's method needs about ten. In each pass, Spark aggregates the gradient and Hessian over all rows,
and the final reduce task solves for the step. Only the step is collected to the driver.
"""

import logging
import math
from dataclasses import dataclass
from functools import reduce
from typing import ClassVar, Self

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staycast.cohort.splits import DEFAULT_SEED
from staycast.columns import LABEL
from staycast.errors import OptionError
from staycast.functions.sql import array_of, literal
from staycast.models.classifier import PROBABILITIES_COL, Classifier
from staycast.models.matrices import Batches, log_softmax, to_matrix
from staycast.models.training_set import TARGET, VECTOR, WEIGHT, TrainingSet
from staycast.sources import files
from staycast.sources.workspace import ship_package, create_small_dataframe

log = logging.getLogger(__name__)

# The fit has converged when a full Newton step would reduce the total loss by less than this.
LOSS_TOLERANCE = 1e-6
# Approximate maximum number of partial sums merged by one task in the tree reduction.
MAX_FAN_IN = 16

SOLVERS = ("newton", "lbfgs")


@dataclass(frozen=True)
class LogisticSettings:
    """Hyperparameters for minimising the total weighted log loss plus ``penalty / 2`` times the squared L2 norm.

    Both ``SOLVERS`` optimise the same objective. Newton's Hessian grows quadratically with the number of features
    (32 MB at 1,000), so use MLlib's ``lbfgs`` for many thousands of features.
    """

    penalty: float = 1.0
    max_iterations: int = 1000
    solver: str = "newton"

    def __post_init__(self) -> None:
        if self.penalty <= 0:
            raise OptionError(
                f"Without a positive penalty there is no unique optimum, but it is {self.penalty}"
            )
        if self.solver not in SOLVERS:
            raise OptionError(
                f"The solver must be one of {', '.join(SOLVERS)}, not {self.solver}"
            )


@dataclass(frozen=True)
class Logistic(Classifier):
    """Multinomial logistic regression model.

    ``weights`` has one row per class: a coefficient for each term, followed by the unpenalised intercept.
    """

    name: ClassVar[str] = "logistic_regression"

    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        training: TrainingSet,
        seed: int = DEFAULT_SEED,
        settings: LogisticSettings = LogisticSettings(),
    ) -> Self:
        """Fit the model to convergence. Training is deterministic, so ``seed`` is unused."""
        if len(training.classes) == 1:
            return cls(training.classes, np.zeros((1, training.width + 1)))
        solve = _solve_newton if settings.solver == "newton" else _solve_by_mllib
        return cls(training.classes, solve(training, settings))

    @classmethod
    def load(cls, spark: SparkSession, folder: str, classes: tuple[int, ...]) -> Self:
        return cls(
            classes,
            np.array(files.read_json(spark, files.child(folder, f"{cls.name}.json"))),
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        files.write_json(
            spark,
            files.child(folder, f"{self.name}.json"),
            self.weights.tolist(),
            indent=None,
        )

    def with_probabilities(self, encoded: DataFrame) -> DataFrame:
        def build_logit_sql(weights: list[float]) -> str:
            products = f"zip_with({VECTOR}, {array_of(map(literal, weights[:-1]), 'DOUBLE')}, (_x, _w) -> _x * _w)"
            return f"aggregate({products}, {literal(weights[-1])}, (_sum, _term) -> _sum + _term)"

        softmax_exprs = (
            array_of(map(build_logit_sql, self.weights.tolist()), "DOUBLE"),
            f"transform({PROBABILITIES_COL}, _score -> exp(_score - array_max({PROBABILITIES_COL})))",
            f"transform({PROBABILITIES_COL}, _odds -> _odds / aggregate({PROBABILITIES_COL}, 0D, (_sum, _term) -> _sum + _term))",
        )
        return reduce(
            lambda df, expr: df.withColumn(PROBABILITIES_COL, F.expr(expr)),
            softmax_exprs,
            encoded,
        )

    def coefficients(self, spark: SparkSession, terms: list[str]) -> DataFrame:
        """Return the coefficient for each class and feature vector term, excluding intercepts."""
        rows = [
            (label, term, coefficient)
            for label, class_coefficients in zip(
                self.classes, self.weights[:, :-1].tolist(), strict=True
            )
            for term, coefficient in zip(terms, class_coefficients, strict=True)
        ]
        return create_small_dataframe(
            spark, rows, f"{LABEL} BIGINT, term STRING, coefficient DOUBLE"
        )


def _solve_newton(training: TrainingSet, settings: LogisticSettings) -> np.ndarray:
    """Fit the weights with Newton's method, halving the step whenever the loss increases."""
    ship_package(training.rows.sparkSession)
    best_weights = weights = np.zeros((len(training.classes), training.width + 1))
    best_loss = math.inf
    for iteration in range(1, settings.max_iterations + 1):
        loss, step, expected_decrease = _compute_newton_step(
            training, weights, settings.penalty
        )
        if loss > best_loss and not math.isclose(loss, best_loss, rel_tol=1e-12):
            weights = (best_weights + weights) / 2
        elif expected_decrease < LOSS_TOLERANCE:
            log.info("The logistic model converged after %d passes", iteration)
            return weights + step
        else:
            best_weights = weights
            best_loss = loss
            weights = weights + step
    log.warning(
        "The logistic model has not converged after %d passes", settings.max_iterations
    )
    return best_weights


def _compute_newton_step(
    training: TrainingSet, weights: np.ndarray, penalty: float
) -> tuple[float, np.ndarray, float]:
    """Return the penalised loss at ``weights``, the Newton step, and the expected decrease in loss.

    Softmax is invariant to adding a constant to all logits, so the step is computed along orthonormal class contrasts.
    This keeps the Hessian non-singular and less than half the size.
    """
    contrasts = (
        np.linalg.eigh(np.eye(len(weights)) - 1 / len(weights)).eigenvectors[:, 1:].T
    )
    ridge = np.append(np.full(training.width, penalty), 0.0)

    def aggregate_partition(batches: Batches) -> Batches:
        totals = sum(
            _compute_loss_and_derivatives(batch, weights, contrasts)
            for batch in batches
        )
        if isinstance(totals, np.ndarray):
            yield pa.record_batch({"sums": [totals.tobytes()]})

    def solve_step(totals: np.ndarray) -> tuple[float, np.ndarray, float]:
        [loss], gradient, hessian = np.split(
            totals, [1, 1 + len(contrasts) * len(ridge)]
        )
        gradient = gradient + (contrasts @ weights * ridge).ravel()
        step = np.linalg.solve(
            hessian.reshape(len(gradient), -1)
            + np.diag(np.tile(ridge, len(contrasts))),
            -gradient,
        )
        step_by_class = contrasts.T @ step.reshape(len(contrasts), len(ridge))
        return (
            loss + (ridge * weights**2).sum() / 2,
            step_by_class,
            -gradient @ step / 2,
        )

    partition_sums = training.rows.mapInArrow(
        aggregate_partition, "sums BINARY"
    ).rdd.map(lambda row: np.frombuffer(row.sums))
    [result] = _sum_arrays(partition_sums).map(solve_step).collect()
    return result


def _sum_arrays(arrays: RDD[np.ndarray]) -> RDD[np.ndarray]:
    """Sum the arrays into a single-element RDD. ``treeReduce`` would run its final reduction on the driver."""
    n_partitions = arrays.getNumPartitions()
    sums = arrays.mapPartitionsWithIndex(
        lambda index, partition: ((index, array) for array in partition)
    )
    while True:
        n_partitions = math.ceil(n_partitions / MAX_FAN_IN)
        sums = sums.map(lambda kv: (kv[0] // MAX_FAN_IN, kv[1])).reduceByKey(
            np.add, n_partitions
        )
        if n_partitions == 1:
            return sums.values()


def _compute_loss_and_derivatives(
    batch: pa.RecordBatch, weights: np.ndarray, contrasts: np.ndarray
) -> np.ndarray:
    """Return a batch's weighted log loss, followed by its gradient and Hessian along the contrasts, as a flat array."""
    design_matrix = np.column_stack([to_matrix(batch[VECTOR]), np.ones(len(batch))])
    row_weights = batch[WEIGHT].to_numpy()
    is_target = batch[TARGET].to_numpy() == np.arange(len(weights))[:, None]
    log_p = log_softmax(weights @ design_matrix.T)
    p = np.exp(log_p)
    means = contrasts @ p
    gradient = (row_weights * (means - contrasts @ is_target)) @ design_matrix
    hessian = np.empty(2 * gradient.shape)
    for i, j in zip(*np.triu_indices(len(contrasts))):
        curvature = row_weights * (
            (contrasts[i] * contrasts[j]) @ p - means[i] * means[j]
        )
        hessian[i, :, j] = hessian[j, :, i] = (
            design_matrix.T * curvature
        ) @ design_matrix
    return np.concatenate(
        [[-(row_weights * is_target * log_p).sum()], gradient.ravel(), hessian.ravel()]
    )


def _solve_by_mllib(training: TrainingSet, settings: LogisticSettings) -> np.ndarray:
    """Fit the weights with MLlib's L-BFGS solver.

    MLlib minimises the mean loss, so the penalty and tolerance are divided by the total weight.
    """
    # Import lazily: every worker loads this module during training, and importing MLlib takes about a second.
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.functions import array_to_vector

    total_weight = training.rows.agg(F.sum(WEIGHT)).first()[0]
    estimator = LogisticRegression(
        featuresCol=VECTOR,
        labelCol=TARGET,
        weightCol=WEIGHT,
        family="multinomial",
        regParam=settings.penalty / total_weight,
        standardization=False,
        maxIter=settings.max_iterations,
        tol=LOSS_TOLERANCE / total_weight,
    )
    model = estimator.fit(training.rows.withColumn(VECTOR, array_to_vector(VECTOR)))
    return np.column_stack(
        [model.coefficientMatrix.toArray(), model.interceptVector.toArray()]
    )
