"""Classification metrics derived from the confusion table.

Only ``confusion_table`` aggregates raw predictions. It reduces each group to one count per class pair before the
shuffle, and the other metric functions take its output.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staycast.cohort.labels import CURRENT_SCHEME
from staycast.columns import CLASSES, LABEL, PREDICTION, require_columns
from staycast.errors import OptionError
from staycast.functions.sql import explode_rows, display_name, literal, literals, quoted
from staycast.operators.ranking import top_n_per_group

CONFUSION_COLUMN_TEMPLATE = "predicted_{}"
CONFUSION_COLUMNS = tuple(map(CONFUSION_COLUMN_TEMPLATE.format, CLASSES))
LIST_POSITION = "list_position"
CLASS_METRICS = ("precision", "recall", "f1")
SUMMARY_METRICS = ("macro_f1", "weighted_f1", "balanced_accuracy")

_TOTAL_ROWS_SQL = "sum(support)"
_ACCURACY_SQL = f"try_divide(sum(hits), {_TOTAL_ROWS_SQL})"


def including(predictions: DataFrame, groups: DataFrame) -> DataFrame:
    """Append an unlabelled placeholder row for each of ``groups`` so that empty groups still appear in the output."""
    return predictions.unionByName(groups, allowMissingColumns=True)


def confusion_table(
    predictions: DataFrame,
    by: Sequence[str] = (),
    classes: Sequence[int] = CLASSES,
    times: str | None = None,
) -> DataFrame:
    """Build a confusion matrix with one row per group and class, covering both listed and observed classes.

    Each row has a count column per predicted class in ``classes`` (named by ``CONFUSION_COLUMN_TEMPLATE``), plus
    ``LIST_POSITION``, ``support`` (actual rows), ``n_predicted``, ``hits`` (true positives) and ``CLASS_METRICS``,
    which are 0 when the denominator is zero. Null or unlisted predictions have no count column but still contribute
    to ``support``. Unlabelled rows are not counted. ``times`` optionally names a column of frequency weights.
    """
    if not classes or len(set(classes)) < len(classes):
        raise OptionError(
            f"A class list needs one or more different classes: {list(classes)}"
        )
    require_columns(
        predictions.columns, [*by, LABEL, PREDICTION], "The prediction table"
    )
    pair_cols = (
        F.col(name).cast("long").alias(alias)
        for name, alias in ((LABEL, "_actual"), (PREDICTION, "_predicted"))
    )
    pair_counts = predictions.groupBy(*by, *pair_cols).agg(
        (F.sum(times) if times else F.count("*")).alias("_n")
    )
    relevant_classes = f"array_distinct(array({literals(classes)}, _actual, IF(_actual IS NULL, NULL, _predicted)))"
    by_class = pair_counts.selectExpr(
        "*", f"explode({relevant_classes}) AS {LABEL}"
    ).filter(f"{LABEL} IS NOT NULL")

    is_actual = f"_actual = {LABEL}"
    is_predicted = f"_predicted = {LABEL} AND _actual IS NOT NULL"
    conditions = {
        CONFUSION_COLUMN_TEMPLATE.format(label): f"{is_actual} AND _predicted = {label}"
        for label in classes
    }
    conditions |= {
        "support": is_actual,
        "n_predicted": is_predicted,
        "hits": f"{is_actual} AND {is_predicted}",
    }
    class_counts = by_class.groupBy(*by, LABEL).agg(
        F.expr(
            f"map_from_arrays(array({literals(classes)}), sequence(1, {len(classes)}))[{LABEL}] AS {LIST_POSITION}"
        ),
        *(
            F.expr(f"sum(IF({condition}, _n, 0)) AS {quoted(name)}")
            for name, condition in conditions.items()
        ),
    )
    return class_counts.selectExpr(
        "*",
        "coalesce(try_divide(hits, n_predicted), 0D) AS precision",
        "coalesce(try_divide(hits, support), 0D) AS recall",
        "coalesce(try_divide(2 * hits, support + n_predicted), 0D) AS f1",
    )


def summary_metrics(confusion: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ``n_rows``, ``accuracy`` and ``SUMMARY_METRICS`` for each non-empty group.

    Macro F1 averages over classes present in the labels or predictions. Balanced accuracy averages only over classes
    present in the labels.
    """
    metric_exprs = (
        f"{_TOTAL_ROWS_SQL} AS n_rows",
        f"{_ACCURACY_SQL} AS accuracy",
        "avg(f1) FILTER (WHERE support + n_predicted > 0) AS macro_f1",
        f"try_divide(sum(f1 * support), {_TOTAL_ROWS_SQL}) AS weighted_f1",
        "avg(recall) FILTER (WHERE support > 0) AS balanced_accuracy",
    )
    return confusion.groupBy(*by).agg(*map(F.expr, metric_exprs)).filter("n_rows > 0")


def classification_report(
    confusion: DataFrame, by: Sequence[str] = (), classes: Sequence[int] = CLASSES
) -> DataFrame:
    """Return a report for each non-empty group, with one row per ``entry``.

    The entries are the listed classes, their macro and weighted averages, and the overall accuracy.
    """
    listed_filter = f"FILTER (WHERE {LIST_POSITION} IS NOT NULL)"
    listed_support = f"{_TOTAL_ROWS_SQL} {listed_filter}"

    def build_entry(
        name: str, agg_template: str, support: str = _TOTAL_ROWS_SQL
    ) -> dict[str, str]:
        metric_exprs = {metric: agg_template.format(metric) for metric in CLASS_METRICS}
        return {"entry": literal(name), **metric_exprs, "support": support}

    def build_class_entry(label: int) -> dict[str, str]:
        agg_template = f"max({{}}) FILTER (WHERE {LABEL} = {label})"
        return build_entry(str(label), agg_template, agg_template.format("support"))

    entries = [
        *map(build_class_entry, classes),
        build_entry("accuracy", _ACCURACY_SQL),
        build_entry("macro avg", f"avg({{}}) {listed_filter}", listed_support),
        build_entry(
            "weighted avg",
            f"try_divide(sum({{}} * support) {listed_filter}, {listed_support})",
            listed_support,
        ),
    ]
    report = confusion.groupBy(*by).agg(
        explode_rows(entry | {"n_rows": _TOTAL_ROWS_SQL} for entry in entries)
    )
    return report.filter("n_rows > 0").drop("n_rows")


def class_distribution(confusion: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the actual and predicted class distributions, as counts and as shares of each group."""
    total = F.sum("support").over(Window.partitionBy(*by))
    return confusion.select(
        *by,
        LABEL,
        display_name(LABEL, CURRENT_SCHEME.class_names).alias("label"),
        F.col("support").alias("n_actual"),
        "n_predicted",
        F.try_divide("support", total).alias("actual_share"),
        F.try_divide("n_predicted", total).alias("predicted_share"),
    )


def class_scores(confusion: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Unpivot per-class precision, recall and F1 into ``(metric, score)`` rows with a display label for plotting."""
    with_labels = confusion.withColumn(
        "label", display_name(LABEL, CURRENT_SCHEME.class_names)
    )
    return with_labels.unpivot(
        [*by, LABEL, "label", "support"], list(CLASS_METRICS), "metric", "score"
    )


def with_correctness(predictions: DataFrame) -> DataFrame:
    """Add a ``correct`` column indicating whether the prediction matches the label."""
    return predictions.withColumn("correct", F.expr(f"{PREDICTION} = {LABEL}"))


def sample_for_error_analysis(
    predictions: DataFrame, by: Sequence[str] = (), limit: int = 10
) -> DataFrame:
    """Return up to ``limit`` predictions per group for review, misclassified first, numbered by ``position``."""
    return top_n_per_group(
        with_correctness(predictions),
        by,
        [F.asc_nulls_last("correct"), "stay_id"],
        limit,
        "position",
    )
