"""Validate a batch of predictions against the scoring input."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staycast.columns import CLASSES, PREDICTION, PROBABILITIES, SCORES, require_columns
from staycast.functions.sql import literals

ERROR_COUNT_COLUMNS = (
    "n_missing",
    "n_repeated",
    "n_unexpected",
    "n_bad_class",
    "n_bad_probabilities",
)

VALID_CLASS_SQL = f"({PREDICTION} IN ({literals(CLASSES)})) IS TRUE"
VALID_PROBABILITIES_SQL = (
    "("
    + " AND ".join(f"{name} BETWEEN 0 AND 1" for name in PROBABILITIES)
    + ") IS TRUE"
)


def check_predictions(
    inputs: DataFrame, predictions: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the ``ERROR_COUNT_COLUMNS`` for each group of predictions, and whether they are all 0.

    ``inputs`` has one row per stay. A stay is missing if it has no prediction, repeated if it has several, and
    unexpected if it is not in ``inputs``. Rows with a null ``stay_id`` are only placeholders for their group.
    """
    require_columns(
        predictions.columns, [*group_cols, "stay_id", *SCORES], "The prediction table"
    )
    stay_counts_df = predictions.groupBy(*group_cols, "stay_id").agg(
        F.count("stay_id").alias("n"),
        F.expr(f"count(stay_id) FILTER (WHERE NOT {VALID_CLASS_SQL}) AS bad_class"),
        F.expr(
            f"count(stay_id) FILTER (WHERE NOT {VALID_PROBABILITIES_SQL}) AS bad_probabilities"
        ),
    )
    joined_df = stay_counts_df.join(
        inputs.selectExpr("stay_id", "true AS expected"), "stay_id", "left"
    )
    n_input = inputs.count()
    count_exprs = (
        f"{n_input}L AS n_input",
        "coalesce(sum(n), 0) AS n_predictions",
        f"{n_input}L - count(expected) AS n_missing",
        "count_if(n > 1) AS n_repeated",
        "count_if(n > 0 AND expected IS NULL) AS n_unexpected",
        "coalesce(sum(bad_class), 0) AS n_bad_class",
        "coalesce(sum(bad_probabilities), 0) AS n_bad_probabilities",
    )
    return (
        joined_df.groupBy(*group_cols)
        .agg(*map(F.expr, count_exprs))
        .withColumn("passed", F.expr(" + ".join(ERROR_COUNT_COLUMNS)) == 0)
    )


def count_changed_predictions(before_df: DataFrame, after_df: DataFrame) -> int:
    """Count stays whose class or probabilities differ between two prediction tables, or that appear in only one."""
    old_df = before_df.select("stay_id", F.struct(*SCORES).alias("old"))
    new_df = after_df.select("stay_id", F.struct(*SCORES).alias("new"))
    return old_df.join(new_df, "stay_id", "full").filter("NOT old <=> new").count()
