"""Summary tables for reviewing and plotting the results of a training run."""

from pyspark.sql import DataFrame, SparkSession

from staycast.cohort.splits import class_shares_by_split, summarise_splits
from staycast.columns import LABEL
from staycast.evaluation import metrics, reports
from staycast.evaluation.comparison import MODEL, leaderboard
from staycast.functions.sql import display_name
from staycast.sources import files

# Display names for the models in a training run.
MODEL_LABELS = {
    "boosted_trees": "Boosted Trees",
    "random_forest": "Random Forest",
    "logistic_regression": "Logistic Regression",
    "dummy_most_frequent": "Dummy Majority",
}


def load_run_overview(
    spark: SparkSession, reports_dir: files.Location
) -> dict[str, DataFrame]:
    """Return the leaderboard, the selected model's test results and the split summaries, keyed by title."""
    saved_reports = reports.SavedReports(spark, reports_dir)
    assignment = saved_reports.read(reports.ASSIGNMENT_TABLE)
    predictions = saved_reports.read(reports.PREDICTIONS_TABLE)
    ranking = leaderboard(saved_reports.read(reports.COMPARISON_TABLE))
    confusion = metrics.confusion_table(predictions, [MODEL])
    return {
        "Leaderboard": ranking.withColumn(
            "model_label", display_name(MODEL, MODEL_LABELS)
        ),
        "Scores by class": metrics.class_scores(confusion, [MODEL]),
        "Confusion": confusion.select(MODEL, LABEL, *metrics.CONFUSION_COLUMNS),
        "Actual and predicted classes": metrics.class_distribution(confusion, [MODEL]),
        "Errors first": metrics.sample_for_error_analysis(predictions, [MODEL]),
        "Splits": summarise_splits(assignment),
        "Classes by split": class_shares_by_split(assignment),
    }
