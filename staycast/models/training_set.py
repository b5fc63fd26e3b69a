"""The common training data format used by all classifiers."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staycast.cohort.weights import balanced_weight, count_classes
from staycast.columns import LABEL
from staycast.errors import DataQualityError
from staycast.features.leakage import require_no_leaks
from staycast.functions.sql import literals
from staycast.models.preprocessing import Preprocessor
from staycast.session import limit_codegen_method_size, run_concurrently
from staycast.sources.workspace import checkpoint

VECTOR = "_vector"
TARGET = "_target"
WEIGHT = "_weight"

MIN_PARTITION_ROWS = 5_000
# 128 MB of doubles.
MAX_PARTITION_VALUES = 16_000_000


def choose_num_partitions(
    spark: SparkSession,
    n_rows: int,
    n_features: int,
    min_rows: int = MIN_PARTITION_ROWS,
) -> int:
    """Use one partition per core, fewer if each would have under ``min_rows`` rows, or more if they'd be too large."""
    parallelism = min(spark.sparkContext.defaultParallelism, n_rows // min_rows)
    return max(parallelism, math.ceil(n_rows * n_features / MAX_PARTITION_VALUES))


@dataclass(frozen=True)
class TrainingSet:
    """Encoded, weighted training data, evenly partitioned and checkpointed because training scans it repeatedly.

    ``rows`` contains ``stay_id``, the feature array ``VECTOR``, the sample weight ``WEIGHT``, and ``TARGET``, the
    index of the row's label in ``classes``.
    """

    rows: DataFrame
    partitions: int
    preprocessor: Preprocessor
    class_counts: Mapping[int, int]

    @classmethod
    def prepare(
        cls, train_df: DataFrame, features: Sequence[str], weight: Column | None = None
    ) -> Self:
        """Fit the preprocessor on ``train_df`` and apply it. Uses balanced class weights by default."""
        require_no_leaks(features)
        spark = train_df.sparkSession
        limit_codegen_method_size(spark)
        preprocessor, class_counts = run_concurrently(
            spark,
            lambda: Preprocessor.fit(train_df, features),
            lambda: count_classes(train_df),
        )
        if not class_counts:
            raise DataQualityError("The training set is empty")
        if not preprocessor.terms:
            raise DataQualityError("No feature has a value in the training set")
        n_partitions = choose_num_partitions(
            spark, sum(class_counts.values()), len(preprocessor.terms)
        )
        encoded_df = train_df.repartition(n_partitions, "stay_id").select(
            "stay_id",
            preprocessor.vector().alias(VECTOR),
            F.expr(
                f"array_position(array({literals(class_counts)}), {LABEL}) - 1 AS {TARGET}"
            ),
            (balanced_weight(class_counts) if weight is None else weight).alias(WEIGHT),
        )
        return cls(checkpoint(encoded_df), n_partitions, preprocessor, class_counts)

    @property
    def classes(self) -> tuple[int, ...]:
        """The class labels present in the training data, in order."""
        return tuple(self.class_counts)

    @property
    def n_rows(self) -> int:
        """The number of rows."""
        return sum(self.class_counts.values())

    @property
    def width(self) -> int:
        """The length of the feature array."""
        return len(self.preprocessor.terms)
