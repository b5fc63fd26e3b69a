"""Evaluation and ranking of models on the held-out splits."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staycast.cohort.splits import SPLIT, TEST, VALIDATION
from staycast.columns import CLASSES, PROBABILITY
from staycast.evaluation.auc import AUC_METRICS, average_auc, class_auc
from staycast.evaluation.metrics import (
    CONFUSION_COLUMN_TEMPLATE,
    CLASS_METRICS,
    LIST_POSITION,
    SUMMARY_METRICS,
    classification_report,
    confusion_table,
    summary_metrics,
)
from staycast.functions.sql import display_name, quoted
from staycast.session import run_concurrently
from staycast.sources.workspace import checkpoint

MODEL = "model"
MODEL_AND_SPLIT = (MODEL, SPLIT)
METRICS = (*SUMMARY_METRICS, *AUC_METRICS)

# Names used for the held-out splits in reports.
REPORTED_SPLITS = {VALIDATION: "validation", TEST: "test"}

# Leaderboard metrics and their display names.
METRIC_LABELS = {
    "macro_f1": "Macro F1",
    "weighted_f1": "Weighted F1",
    "balanced_accuracy": "Balanced Accuracy",
    "roc_auc_ovr_macro": "ROC AUC Macro",
}


@dataclass(frozen=True)
class Evaluation:
    """Checkpointed confusion and AUC tables shared by all reports, with one row per model, split and class."""

    confusion: DataFrame
    auc: DataFrame
    classes: Sequence[int] = CLASSES

    @classmethod
    def of(cls, predictions: DataFrame, classes: Sequence[int] = CLASSES) -> Self:
        """Evaluate predictions by model and split. Models without probabilities get null AUCs.

        Reports list ``classes`` in the given order. Overall metrics include every labelled row, even if its class is
        not listed.
        """
        missing_cols = set(map(PROBABILITY.format, classes)).difference(
            predictions.columns
        )
        with_probabilities = predictions.withColumns(
            dict.fromkeys(missing_cols, F.expr("double(NULL)"))
        )
        confusion, auc = run_concurrently(
            predictions.sparkSession,
            lambda: checkpoint(confusion_table(predictions, MODEL_AND_SPLIT, classes)),
            lambda: checkpoint(class_auc(with_probabilities, MODEL_AND_SPLIT, classes)),
        )
        return cls(confusion.coalesce(1), auc.coalesce(1), classes)

    def listed_classes(self) -> DataFrame:
        """Return the confusion table rows for ``classes``, in the listed order."""
        return self.confusion.filter(F.isnotnull(LIST_POSITION)).sortWithinPartitions(
            *MODEL_AND_SPLIT, LIST_POSITION
        )

    def class_details(self) -> DataFrame:
        """Return ``listed_classes`` joined to ``metrics``, with the confusion counts in a ``confusion`` array."""
        count_cols = list(map(CONFUSION_COLUMN_TEMPLATE.format, self.classes))
        details = (
            self.listed_classes()
            .withColumn("confusion", F.array(*map(quoted, count_cols)))
            .drop(*count_cols)
        )
        return details.join(self.metrics(), list(MODEL_AND_SPLIT))

    def metrics(self) -> DataFrame:
        """Return ``n_rows`` and ``METRICS`` for each model and split."""
        mean_auc = average_auc(self.auc, MODEL_AND_SPLIT).drop("n_rows")
        joined = summary_metrics(self.confusion, MODEL_AND_SPLIT).join(
            mean_auc, list(MODEL_AND_SPLIT)
        )
        return joined.select(*MODEL_AND_SPLIT, "n_rows", *METRICS)

    def comparison(self) -> DataFrame:
        """Return ``metrics`` with a per-split ``model_rank``, ordered by descending macro F1 and then model name."""
        rank_window = Window.partitionBy(SPLIT).orderBy(F.desc("macro_f1"), MODEL)
        return self.metrics().withColumn(
            "model_rank", F.row_number().over(rank_window).cast("long")
        )

    def documents(self) -> DataFrame:
        """Return ``metrics`` with the full ``classification_report`` as a map column keyed by entry."""
        entry = F.struct("entry", F.struct(*CLASS_METRICS, "support"))
        reports = (
            classification_report(self.confusion, MODEL_AND_SPLIT, self.classes)
            .groupBy(*MODEL_AND_SPLIT)
            .agg(
                F.map_from_entries(F.sort_array(F.collect_list(entry))).alias(
                    "classification_report"
                )
            )
        )
        return self.metrics().join(reports, list(MODEL_AND_SPLIT))

    def document(self, model: str, split: str) -> dict:
        """Return the ``documents`` row for one model and split as a JSON-serialisable dict."""
        row = (
            self.documents()
            .filter((F.col(MODEL) == model) & (F.col(SPLIT) == split))
            .drop(*MODEL_AND_SPLIT)
            .first()
        )
        return row.asDict(recursive=True)


def leaderboard(comparison: DataFrame) -> DataFrame:
    """Unpivot a comparison's test results to one row per model and metric, flagging the top-ranked model."""
    test_results = comparison.filter(F.col(SPLIT) == REPORTED_SPLITS[TEST]).withColumn(
        "is_leader", F.col("model_rank") == 1
    )
    scores = test_results.unpivot(
        [MODEL, "is_leader"], list(METRIC_LABELS), "metric", "score"
    )
    label = display_name("metric", METRIC_LABELS).alias("metric_label")
    return scores.select(MODEL, "metric", label, "score", "is_leader")
