"""Distributed prefix sums over data that is too large to sort in a single task.

The sort order is split into ranges at fixed boundaries. A window sum runs within each range and is offset by the totals
of the preceding ranges, so rows are shuffled once and no window partition spans more than one range.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staycast.functions.sql import literals, quoted
from staycast.operators.sizing import get_shuffle_partitions

# Ranges are hash-partitioned, so each partition needs several of them to avoid skew.
RANGES_PER_PARTITION = 8
# The quantile sketch's error is at most 1 / _RANGE_PRECISION of a range.
_RANGE_PRECISION = 4

_RANGE, _EARLIER = "_range", "_earlier"


def quantile_ranges(df: DataFrame, column: str) -> Column:
    """Return an ascending range ID that splits a numeric column into ranges with roughly equal row counts.

    Nulls go to the first range. Computing the boundaries scans the column once.
    """
    n_ranges = RANGES_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
    probabilities = literals(i / n_ranges for i in range(1, n_ranges))
    quantiles_expr = f"percentile_approx({quoted(column)}, array({probabilities}), {_RANGE_PRECISION * n_ranges})"
    return bucketize(
        column, sorted(set(df.selectExpr(quantiles_expr).first()[0] or [0]))
    )


def hash_ranges(spark: SparkSession, column: str) -> Column:
    """Return range IDs like ``quantile_ranges`` for 64-bit hashes, whose quantiles are known without a scan."""
    return F.shiftright(
        quoted(column),
        64 - (RANGES_PER_PARTITION * get_shuffle_partitions(spark)).bit_length(),
    )


def bucketize(column: str, boundaries: Sequence[int | float]) -> Column:
    """Return the bucket index: the number of ascending ``boundaries`` at or below the value, found by binary search."""
    steps = ", ".join(
        str(1 << power) for power in reversed(range(len(boundaries).bit_length()))
    )
    condition = (
        f"{quoted(column)} >= get(array({literals(boundaries)}), _found + _step - 1)"
    )
    return F.expr(
        f"aggregate(array({steps}), 0, (_found, _step) -> IF({condition}, _found + _step, _found))"
    )


def with_prefix_sum(
    df: DataFrame,
    value: Column,
    order_by: Sequence[Column | str],
    range_id: Column,
    output_col: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add ``output_col`` with the sum of ``value`` over the preceding rows of each group (an exclusive prefix sum).

    ``range_id`` must have bounded cardinality and be non-decreasing along ``order_by``. The ``by`` columns must be non-null.
    ``df`` is read twice, so materialise it first if it is expensive to compute.
    """
    bucketed_df = df.withColumn(_RANGE, range_id)
    range_totals_df = bucketed_df.groupBy(*by, _RANGE).agg(F.sum(value).alias(_EARLIER))
    offsets_df = range_totals_df.withColumn(
        _EARLIER, _exclusive_prefix_sum(F.col(_EARLIER), by, [_RANGE])
    )
    joined_df = bucketed_df.join(offsets_df, [*by, _RANGE])
    return joined_df.withColumn(
        output_col,
        F.col(_EARLIER) + _exclusive_prefix_sum(value, [*by, _RANGE], order_by),
    ).drop(_RANGE, _EARLIER)


def _exclusive_prefix_sum(
    value: Column, by: Sequence[str], order_by: Sequence[Column | str]
) -> Column:
    window = (
        Window.partitionBy(*by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.sum(value).over(window) - value
