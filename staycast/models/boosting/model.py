"""The gradient-boosted trees classifier: training, scoring and persistence."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import partial
from typing import ClassVar, Self

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession

from staycast.cohort.splits import DEFAULT_SEED
from staycast.models.boosting.binning import Binning
from staycast.models.boosting.settings import BoostingSettings
from staycast.models.boosting.training import FitResult, fit_boosted_trees
from staycast.models.boosting.trees import Trees
from staycast.models.classifier import PROBABILITIES_COL, Classifier, apply_to_vectors
from staycast.models.matrices import log_softmax
from staycast.models.training_set import TrainingSet
from staycast.sources import files
from staycast.sources.workspace import create_small_dataframe


@dataclass(frozen=True)
class BoostedTrees(Classifier):
    """Gradient-boosted trees trained on the multinomial log loss, with one tree per class in each boosting round."""

    name: ClassVar[str] = "boosted_trees"

    settings: BoostingSettings
    result: FitResult

    @classmethod
    def fit(
        cls,
        training: TrainingSet,
        seed: int = DEFAULT_SEED,
        settings: BoostingSettings = BoostingSettings(),
    ) -> Self:
        """Fit a single model. The seed determines which rows are held out for validation."""
        [[result]] = fit_boosted_trees([training], [settings], seed)
        return cls(training.classes, settings, result)

    @classmethod
    def load(cls, spark: SparkSession, folder: str, classes: tuple[int, ...]) -> Self:
        content = files.read_json(spark, files.child(folder, f"{cls.name}.json"))
        result = FitResult(
            Binning([np.array(edges) for edges in content["edges"]]),
            Trees.from_dict(content["trees"]),
            [tuple(losses) for losses in content["losses"]],
            content["seconds"],
        )
        return cls(classes, BoostingSettings(**content["settings"]), result)

    def save(self, spark: SparkSession, folder: str) -> None:
        content = {
            "settings": asdict(self.settings),
            "edges": [edges.tolist() for edges in self.result.binning.edges],
            "trees": self.result.trees.to_dict(),
            "losses": self.result.losses,
            "seconds": self.result.seconds,
        }
        files.write_json(
            spark, files.child(folder, f"{self.name}.json"), content, indent=None
        )

    def with_probabilities(self, encoded: DataFrame) -> DataFrame:
        return encoded.withColumn(
            PROBABILITIES_COL, apply_to_vectors(encoded.sparkSession, self._predict)
        )

    def loss_curve(self, spark: SparkSession) -> DataFrame:
        """Return the weighted mean log loss before boosting and after each round, and where training stopped."""
        last_round = len(self.result.trees)
        stopped_early = last_round < self.settings.max_rounds
        return create_small_dataframe(
            spark,
            [
                (step, *losses, last_round, stopped_early)
                for step, losses in enumerate(self.result.losses)
            ],
            "boosting_round BIGINT, train_loss DOUBLE, held_back_loss DOUBLE, last_round BIGINT, stopped_early BOOLEAN",
        )

    def _predict(self, vectors: np.ndarray) -> np.ndarray:
        return np.exp(
            log_softmax(self.result.trees.scores(self.result.binning.encode(vectors)))
        ).T


def predict_classes(
    spark: SparkSession, fits: Sequence[FitResult], classes: Sequence[int]
) -> Column:
    """Return an array column of each fit's predicted class for an encoded row. Shared binnings are applied once."""
    return apply_to_vectors(spark, partial(_predict_batch, fits, classes), "bigint")


def _predict_batch(
    fits: Sequence[FitResult], classes: Sequence[int], vectors: np.ndarray
) -> np.ndarray:
    binnings = {id(fit.binning): fit.binning for fit in fits}
    codes = {key: binning.encode(vectors) for key, binning in binnings.items()}
    return np.take(
        classes,
        [fit.trees.scores(codes[id(fit.binning)]).argmax(axis=0) for fit in fits],
    ).T
