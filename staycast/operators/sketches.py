"""Single-pass, bounded-memory approximate aggregations for previewing data when exact results are too expensive."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staycast.functions.sql import quoted
from staycast.operators.ranking import top_n_per_group

# 2**14 retained hashes: exact up to that many distinct values, and about 0.8% standard error beyond.
DISTINCT_SKETCH_LOG_SIZE = 14
# With this many tracked values, the error in a count is at most 0.03% of the total row count.
MAX_TRACKED_VALUES = 10_000


def approx_distinct_counts(
    df: DataFrame, by: Sequence[str], columns_by_alias: Mapping[str, str]
) -> DataFrame:
    """Return the exact ``n_rows`` per group and an approximate distinct count for each entry in ``columns_by_alias``.

    A theta sketch depends only on the set of values, so duplicates, row order and partitioning do not affect estimates.
    """
    estimates = [
        F.theta_sketch_estimate(
            F.theta_sketch_agg(column, DISTINCT_SKETCH_LOG_SIZE)
        ).alias(alias)
        for alias, column in columns_by_alias.items()
    ]
    return df.groupBy(*by).agg(F.count("*").alias("n_rows"), *estimates)


def approx_top_values(
    df: DataFrame, by: Sequence[str], column: str, limit: int, rank_col: str
) -> DataFrame:
    """Return the ``limit`` most frequent values per group, with their ``approx_rows`` and the exact ``total_rows``."""
    top_k_df = df.groupBy(*by).agg(
        F.expr(
            f"approx_top_k({quoted(column)}, {limit:d}, {MAX_TRACKED_VALUES}) AS frequent"
        ),
        F.count("*").alias("total_rows"),
    )
    exploded_df = top_k_df.select(
        *by, F.inline("frequent").alias(column, "approx_rows"), "total_rows"
    )
    return top_n_per_group(
        exploded_df, by, [F.desc("approx_rows"), column], limit, rank_col
    )
