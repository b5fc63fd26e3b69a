"""Base class and scoring helpers for fitted classifiers."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import ClassVar, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staycast.cohort.splits import DEFAULT_SEED
from staycast.columns import CLASSES, PREDICTION, PROBABILITIES
from staycast.functions.sql import literals
from staycast.models.matrices import to_list_array, to_matrix
from staycast.models.training_set import VECTOR, TrainingSet
from staycast.sources.workspace import ship_package

PROBABILITIES_COL = "_probabilities"


@dataclass(frozen=True)
class Classifier(ABC):
    """A fitted model over the ``classes`` present in its training data."""

    name: ClassVar[str]

    classes: tuple[int, ...]

    @classmethod
    @abstractmethod
    def fit(cls, training_set: TrainingSet, seed: int = DEFAULT_SEED) -> Self:
        """Fit a model to the training set with default settings."""

    @classmethod
    @abstractmethod
    def load(cls, spark: SparkSession, folder: str, classes: tuple[int, ...]) -> Self:
        """Load a model written by ``save``."""

    @abstractmethod
    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the fitted parameters to ``folder``."""

    @abstractmethod
    def with_probabilities(self, encoded_df: DataFrame) -> DataFrame:
        """Add ``PROBABILITIES_COL``, an array of probabilities in the order of ``classes``."""

    def score(self, encoded_df: DataFrame) -> DataFrame:
        """Add the predicted class and a probability column for every class. Ties resolve to the lower label."""
        probability_exprs = {
            label: f"{PROBABILITIES_COL}[{position}]"
            for position, label in enumerate(self.classes)
        }
        score_exprs = [
            f"array({literals(self.classes)})[array_position({PROBABILITIES_COL}, array_max({PROBABILITIES_COL})) - 1] AS {PREDICTION}",
            *(
                f"{probability_exprs.get(label, '0D')} AS {name}"
                for label, name in zip(CLASSES, PROBABILITIES)
            ),
        ]
        return (
            self.with_probabilities(encoded_df)
            .selectExpr("*", *score_exprs)
            .drop(PROBABILITIES_COL)
        )


def apply_to_vectors(
    spark: SparkSession,
    model: Callable[..., np.ndarray],
    element_type: str = "double",
    more: Sequence[Column] = (),
) -> Column:
    """Apply ``model``, which maps a feature matrix to a result matrix, to batches of encoded rows with an Arrow UDF.

    ``more`` lists additional array columns, which are passed to the model as additional matrices.
    The model is broadcast, so each worker loads it once. Its size is bounded by its settings, not by the data.
    """
    ship_package(spark)
    broadcast_model = spark.sparkContext.broadcast(model)

    @F.arrow_udf(f"array<{element_type}>")
    def apply_model(*columns: pa.Array) -> pa.Array:
        return to_list_array(broadcast_model.value(*map(to_matrix, columns)))

    return apply_model(VECTOR, *more)
