"""Ranking and row indexing without an unpartitioned window."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staycast.sources.workspace import checkpoint, create_small_dataframe


def top_n_per_group(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with a 1-based row number in ``rank_col``.

    Spark applies a constant row-number limit before the shuffle, so a large group is never shuffled in full.
    """
    ranked_df = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    )
    return ranked_df.filter(F.col(rank_col) <= limit).withColumn(
        rank_col, F.col(rank_col).cast("long")
    )


def with_row_index(
    df: DataFrame, order_by: Sequence[Column | str], index_col: str
) -> tuple[DataFrame, int]:
    """Return ``df`` with a 0-based row index, along with the row count. ``order_by`` must define a total order.

    Rows are numbered within range partitions, then offset by the row counts of the preceding partitions.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    indexed_df = checkpoint(
        sorted_df.withColumns(
            {
                "_range": F.spark_partition_id(),
                index_col: F.monotonically_increasing_id(),
            }
        )
    )
    partition_stats = (
        indexed_df.groupBy("_range").agg(F.min(index_col), F.count("*")).collect()
    )
    offsets, total_rows = [], 0
    for partition_id, min_id, row_count in sorted(partition_stats):
        offsets.append((partition_id, total_rows - min_id))
        total_rows += row_count
    offsets_df = create_small_dataframe(
        df.sparkSession, offsets, "_range INT, _shift BIGINT"
    )
    result_df = indexed_df.join(F.broadcast(offsets_df), "_range").withColumn(
        index_col, F.col(index_col) + F.col("_shift")
    )
    return result_df.drop("_range", "_shift"), total_rows
