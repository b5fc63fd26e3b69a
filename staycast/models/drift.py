"""Measure feature drift between the training period and later years."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staycast.cohort.splits import DEFAULT_TEMPORAL_SPLIT, TemporalSplit
from staycast.errors import DataQualityError
from staycast.functions.sql import array_of, explode_rows, literal, quoted
from staycast.models.preprocessing import FeatureKinds, number_sql
from staycast.operators.order_statistics import order_statistics
from staycast.sources.workspace import checkpoint

NUM_BINS = 10
# Lower bound on bin fractions, to avoid log(0) for empty bins.
MIN_BIN_FRACTION = 1e-4


def compute_feature_drift(
    df: DataFrame,
    features: Sequence[str],
    temporal_split: TemporalSplit = DEFAULT_TEMPORAL_SPLIT,
) -> DataFrame:
    """Compute the population stability index (``psi``) of each feature for each year after the training period.

    Numeric features are binned at their training deciles, and categorical features get one bin per training category.
    Missing values and values that match no training bin each get their own bin, counted in ``n_missing`` and
    ``n_unseen``.
    """
    year_col = F.when(temporal_split.is_later(), F.year("intime").cast("long")).alias(
        "intime_year"
    )
    dated_df = df.filter("intime IS NOT NULL")
    row_counts_by_year = dict(dated_df.groupBy(year_col).count().collect())
    if not (n_training := row_counts_by_year.pop(None, 0)):
        raise DataQualityError("The training period has no rows")
    binned_df = dated_df.select(
        year_col, _bin_features(df.filter(temporal_split.is_training()), features)
    )
    counts_df = checkpoint(binned_df.groupBy(binned_df.columns).count())

    explode_years_expr = f"explode({array_of(map(literal, row_counts_by_year), 'BIGINT')}) AS intime_year"
    baseline_df = counts_df.filter("intime_year IS NULL").selectExpr(
        explode_years_expr, *binned_df.columns[1:], "0L n", "count trained"
    )
    observed_df = counts_df.filter("intime_year IS NOT NULL").selectExpr(
        *binned_df.columns, "count n", "0L trained"
    )
    sum_exprs = F.sum("n").alias("n"), F.sum("trained").alias("trained")
    combined_df = (
        baseline_df.union(observed_df).groupBy(binned_df.columns).agg(*sum_exprs)
    )
    flagged_df = combined_df.withColumn(
        "unseen", F.expr("bin IS NOT NULL AND trained = 0 AND NOT has_deciles")
    )
    merged_bins_df = flagged_df.groupBy(
        "intime_year", "feature", "unseen", F.expr("IF(unseen, NULL, bin) AS bin")
    ).agg(*sum_exprs)

    fractions_df = merged_bins_df.selectExpr(
        "*",
        f"greatest(n / sum(n) OVER (PARTITION BY intime_year, feature), {MIN_BIN_FRACTION}D) AS share",
        f"greatest(trained / {n_training}, {MIN_BIN_FRACTION}D) AS usual",
    )
    metric_exprs = (
        "sum(n) AS n_rows",
        "sum(IF(bin IS NULL AND NOT unseen, n, 0)) AS n_missing",
        "sum(IF(unseen, n, 0)) AS n_unseen",
        "sum((share - usual) * ln(share / usual)) AS psi",
    )
    return fractions_df.groupBy("intime_year", "feature").agg(
        *map(F.expr, metric_exprs)
    )


def _bin_features(train_df: DataFrame, features: Sequence[str]) -> Column:
    """Explode into one row per ``feature``, with its ``bin`` as a string (null if missing) and ``has_deciles``."""
    numeric_features = FeatureKinds.of(train_df.schema, features).numeric

    def decile_ranks(n: Column) -> list[Column]:
        return [F.ceil(n * i / NUM_BINS) for i in range(1, NUM_BINS)]

    deciles_by_position = order_statistics(
        train_df, list(map(number_sql, numeric_features)), "DOUBLE", decile_ranks
    )
    deciles = {
        numeric_features[position]: values
        for position, values in deciles_by_position.items()
    }

    def bin_sql(name: str) -> str:
        if name in deciles:
            return " + ".join(
                f"int({literal(decile)} < {number_sql(name)})"
                for decile in deciles[name]
            )
        return (
            f"nvl2({number_sql(name)}, 0, NULL)"
            if name in numeric_features
            else quoted(name)
        )

    return explode_rows(
        {
            "feature": literal(name),
            "bin": f"string({bin_sql(name)})",
            "has_deciles": literal(name in deciles),
        }
        for name in features
    )
