"""Exact order statistics (k-th smallest values) and medians, without sorting or collecting the values.

Spark's exact ``median`` moves all distinct values into a single task. This module uses iterative histogram refinement
instead: each pass counts values in narrow buckets to find the one containing the target rank, and the next pass
subdivides only that bucket. Each pass is a scan with partial aggregation that shuffles a bounded number of counters
and reads only the unresolved columns. One to three passes are typical, and 64-bit values never need more than six.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from staycast.functions.sql import literals
from staycast.operators.reshape import stack_values

RANGES_PER_REFINEMENT = 4096
# First-pass buckets per power of two: the total shared across all columns, and the minimum per column.
RANGES_PER_DOUBLING = 8192
MIN_RANGES_PER_DOUBLING = 64


def order_statistics(
    df: DataFrame,
    columns: Sequence[str],
    value_type: str,
    ranks_fn: Callable[[Column], Sequence[Column]],
) -> dict[int, list]:
    """Return each column's values at the requested ranks, keyed by column index. Columns with no values are omitted.

    ``columns`` are SQL expressions of ``value_type`` (BIGINT or DOUBLE) and must never be NaN. Nulls are ignored.
    ``ranks_fn`` maps a column's non-null count to the 1-based ranks to select.
    """
    results: dict[int, dict[int, int | float]] = {}
    buckets = (
        _find_initial_ranges(
            stack_values(df, columns, value_type), len(columns), ranks_fn
        )
        if columns
        else {}
    )
    while buckets:
        unresolved = {}
        for (col_index, target), bucket in buckets.items():
            if bucket.low == bucket.high or bucket.rank in (1, bucket.n):
                results.setdefault(col_index, {})[target] = (
                    bucket.low if bucket.rank == 1 else bucket.high
                )
            else:
                unresolved[col_index, target] = bucket
        if not unresolved:
            break
        values_df = stack_values(
            df, [columns[col_index] for col_index, _ in unresolved], value_type
        )
        buckets = dict(
            zip(
                unresolved,
                _refine_ranges(values_df, list(unresolved.values())),
                strict=True,
            )
        )
    return {
        col_index: [by_target[target] for target in sorted(by_target)]
        for col_index, by_target in results.items()
    }


def exact_medians(df: DataFrame, columns: Sequence[str]) -> dict[int, float]:
    """Return the exact median of each DOUBLE expression by index, averaging the two middle values for even counts."""
    middle_values = order_statistics(
        df,
        columns,
        "DOUBLE",
        lambda n: [F.shiftright(n + 1, 1), F.shiftright(n, 1) + 1],
    )
    return {
        col_index: low if low == high else low / 2 + high / 2
        for col_index, (low, high) in middle_values.items()
    }


def _find_initial_ranges(
    values_df: DataFrame, n_series: int, ranks_fn: Callable[[Column], Sequence[Column]]
) -> dict[tuple[int, int], Row]:
    """Find the bucket containing each target rank, using log-scale buckets to handle values of any magnitude."""
    buckets_per_doubling = max(RANGES_PER_DOUBLING // n_series, MIN_RANGES_PER_DOUBLING)
    histogram_df = _count_by_range(
        values_df,
        "value < 0",
        f"rint(log2(abs(double(value))) * {buckets_per_doubling})",
    )
    target_ranks = F.posexplode(F.array(*ranks_fn(F.col("size")))).alias(
        "target", "rank"
    )
    return {
        (bucket.series, bucket.target): bucket
        for bucket in _find_ranges_containing_rank(
            histogram_df.select("*", target_ranks)
        )
    }


def _refine_ranges(values_df: DataFrame, buckets: Sequence[Row]) -> list[Row]:
    """Split each series' current bucket into equal-width buckets and return the one containing the target rank."""
    low, high, rank = (
        f"array({literals(bucket[name] for bucket in buckets)})[series]"
        for name in ("low", "high", "rank")
    )
    in_range_df = values_df.filter(f"value >= {low} AND value <= {high}")
    histogram_df = _count_by_range(
        in_range_df,
        f"floor((value - {low}) / ({high} - {low}) * {RANGES_PER_REFINEMENT})",
    )
    return sorted(
        _find_ranges_containing_rank(histogram_df.selectExpr("*", f"{rank} AS rank")),
        key=lambda bucket: bucket.series,
    )


def _count_by_range(values_df: DataFrame, *bucket_exprs: str) -> DataFrame:
    """Build a histogram for each series.

    Each bucket has its count ``n``, its minimum ``low`` and maximum ``high``, the number of values ``below`` it, and
    the total ``size`` of its series.
    """
    grouped = values_df.groupBy("series", *map(F.expr, bucket_exprs))
    return grouped.agg(
        F.count("*").alias("n"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    ).selectExpr(
        *("series", "n", "low", "high"),
        "sum(n) OVER (PARTITION BY series ORDER BY low) - n AS below",
        "sum(n) OVER (PARTITION BY series) AS size",
    )


def _find_ranges_containing_rank(histogram_df: DataFrame) -> list[Row]:
    """Collect the buckets that contain their target ``rank``, with the rank made relative to the bucket."""
    return (
        histogram_df.withColumn("rank", F.expr("rank - below"))
        .filter("rank BETWEEN 1 AND n")
        .collect()
    )
