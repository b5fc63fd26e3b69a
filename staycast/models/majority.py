"""Majority-class baseline that every other model should outperform."""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import ClassVar, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staycast.cohort.splits import DEFAULT_SEED
from staycast.errors import DataQualityError
from staycast.models.classifier import PROBABILITIES_COL, Classifier
from staycast.models.training_set import TrainingSet


@dataclass(frozen=True)
class MajorityClassifier(Classifier):
    """Predicts the most frequent training class for every row, with probability 1."""

    name: ClassVar[str] = "dummy_most_frequent"

    @classmethod
    def from_counts(cls, class_counts: Mapping[int, int]) -> Self:
        """Build the model from unweighted class counts, breaking ties by the lowest class label."""
        if not class_counts:
            raise DataQualityError("The training set is empty")
        return cls((max(sorted(class_counts), key=class_counts.get),))

    @classmethod
    def fit(cls, training: TrainingSet, seed: int = DEFAULT_SEED) -> Self:
        return cls.from_counts(training.class_counts)

    @classmethod
    def load(cls, spark: SparkSession, folder: str, classes: tuple[int, ...]) -> Self:
        return cls(classes)

    def save(self, spark: SparkSession, folder: str) -> None:
        """No-op: the model has no state other than ``classes``."""

    def with_probabilities(self, encoded: DataFrame) -> DataFrame:
        return encoded.withColumn(PROBABILITIES_COL, F.array(F.lit(1.0)))
