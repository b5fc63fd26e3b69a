"""One-vs-rest ROC AUC for each class.

The AUC is the fraction of positive-negative pairs that the predicted probability ranks correctly, with ties counting
as half. Pairs are never materialised: each positive row contributes the cumulative count of lower-scoring negatives.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staycast.columns import CLASSES, LABEL, PROBABILITY, require_columns
from staycast.functions.sql import explode_rows, literal, quoted
from staycast.operators.running_totals import quantile_ranges
from staycast.sources.workspace import checkpoint

AUC_METRICS = ("roc_auc_ovr_macro", "roc_auc_ovr_weighted")

# The approximate AUC bins scores by log odds, which keeps bins narrow near 0 and 1 where scores cluster.
BINS_PER_LOG_ODDS = 256
MAX_LOG_ODDS = 40

_CLASS_COUNT_EXPRS = (
    "count_if(positive) AS n_positive",
    "count_if(NOT positive) AS n_negative",
)


def class_auc(
    predictions: DataFrame, by: Sequence[str] = (), classes: Sequence[int] = CLASSES
) -> DataFrame:
    """Return ``n_positive``, ``n_negative`` and the exact ``auc`` (null if either count is 0) per group and class.

    Tied scores are aggregated first. The distinct scores are range-partitioned at fixed quantiles so that no task
    sorts an entire class, then merged within and across ranges using the same aggregation. Computing the quantiles
    takes an extra pass over the predictions, so persist them first if they are expensive to recompute.
    """
    keys = [*by, LABEL]
    one_vs_rest = explode_one_vs_rest(predictions, by, classes)
    score_counts = one_vs_rest.groupBy(*keys, "score").agg(
        *map(F.expr, _CLASS_COUNT_EXPRS)
    )
    bucketed = score_counts.withColumn(
        "score_range", quantile_ranges(one_vs_rest, "score")
    )
    range_totals = _merge_score_ranges(
        bucketed.withColumn("wins", _half_pair_count()), [*keys, "score_range"]
    )
    return auc_from_score_ranges(range_totals, keys)


def auc_from_score_ranges(score_ranges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the ``class_auc`` result from partial aggregates over non-overlapping score ranges.

    Each row holds a range's minimum ``score``, ``n_positive``, ``n_negative`` and ``wins`` (the number of concordant
    pairs within the range, with ties counting as half).
    """
    return _with_auc(_merge_score_ranges(score_ranges, keys), keys)


def approx_class_auc(
    predictions: DataFrame, by: Sequence[str] = (), tolerance: float = 0.005
) -> DataFrame:
    """Approximate ``class_auc`` to within ``tolerance`` using a fixed-size score histogram per class.

    Only pairs with different scores in the same bin can be misranked, which bounds the error. Falls back to the exact
    computation if the scores are so concentrated that the bound exceeds the tolerance.
    """
    keys = [*by, LABEL]
    log_odds = (
        f"coalesce(ln(score) - ln(1 - score), sign(score - 0.5) * {MAX_LOG_ODDS})"
    )
    bin_index = F.expr(
        f"rint(greatest({log_odds}, -{MAX_LOG_ODDS}) * {BINS_PER_LOG_ODDS})"
    )
    bins = (
        explode_one_vs_rest(predictions, by, CLASSES)
        .groupBy(*keys, bin_index)
        .agg(
            *map(
                F.expr,
                (
                    *_CLASS_COUNT_EXPRS,
                    "min(score) AS score",
                    "min(score) < max(score) AS mixed",
                ),
            )
        )
    )
    error_bound = F.sum(F.when(F.col("mixed"), _half_pair_count())).alias("guessed")
    estimate = checkpoint(
        _merge_score_ranges(
            bins.withColumn("wins", _half_pair_count()), keys, error_bound
        )
    )
    if estimate.filter(
        f"guessed > double(n_positive) * n_negative * {tolerance}"
    ).isEmpty():
        return _with_auc(estimate, keys)
    return class_auc(predictions, by)


def average_auc(per_class: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ``n_rows`` and the macro and support-weighted mean AUC. Both means are null if any class AUC is null."""
    all_defined = "count(auc) = count(1)"
    mean_exprs = ("avg(auc)", "sum(auc * n_positive) / sum(n_positive)")
    return per_class.groupBy(*by).agg(
        F.sum("n_positive").alias("n_rows"),
        *(
            F.expr(f"IF({all_defined}, {mean}, NULL) AS {name}")
            for name, mean in zip(AUC_METRICS, mean_exprs)
        ),
    )


def explode_one_vs_rest(
    predictions: DataFrame, by: Sequence[str], classes: Sequence[int]
) -> DataFrame:
    """Explode each prediction into one row per class, with that class's ``score`` and a ``positive`` flag.

    ``positive`` is null if the score or label is missing.
    """
    probability_cols = list(map(PROBABILITY.format, classes))
    require_columns(
        predictions.columns, [*by, LABEL, *probability_cols], "The prediction table"
    )
    per_class = explode_rows(
        {
            "judged": literal(label),
            "score": f"nanvl(double({quoted(name)}), NULL)",
            "positive": f"{LABEL} = {label}",
        }
        for label, name in zip(classes, probability_cols)
    )
    one_vs_rest = predictions.select(*by, per_class).withColumnRenamed("judged", LABEL)
    return one_vs_rest.withColumn(
        "positive", F.expr("IF(score IS NULL, NULL, positive)")
    )


def _half_pair_count() -> Column:
    return F.expr("double(n_positive) * n_negative / 2")


def _merge_score_ranges(
    score_ranges: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Merge non-overlapping score ranges by ``keys``. ``wins`` counts the concordant pairs within a range."""
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("score")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        score_ranges.withColumn(
            "negatives_below", F.sum("n_negative").over(preceding_window)
        )
        .groupBy(*keys)
        .agg(
            F.min("score").alias("score"),
            F.sum("n_positive").alias("n_positive"),
            F.sum("n_negative").alias("n_negative"),
            F.expr(
                "sum(wins + double(n_positive) * coalesce(negatives_below, 0)) AS wins"
            ),
            *extra_aggs,
        )
    )


def _with_auc(totals: DataFrame, keys: Sequence[str]) -> DataFrame:
    auc = F.expr("try_divide(wins, double(n_positive) * n_negative)")
    return totals.select(*keys, "n_positive", "n_negative", auc.alias("auc"))
