"""Broadcast and partitioning decisions based on Spark's size estimates."""

import math

from pyspark.sql import DataFrame, SparkSession

# On-disk sizes, so usually compressed.
MIN_TASK_BYTES = 500_000
MAX_TASK_BYTES = 64_000_000


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimiser's size estimate for ``df``, which is derived from the input files."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(df: DataFrame) -> bool:
    """Whether ``rows`` is within ``spark.sql.autoBroadcastJoinThreshold``."""
    return (
        estimate_size_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def repartition_small_scan(scan_df: DataFrame) -> DataFrame:
    """Repartition a file scan if it has too few input partitions to use the available cores."""
    size_bytes = estimate_size_bytes(scan_df)
    n_cores = scan_df.sparkSession.sparkContext.defaultParallelism
    target_parallelism = min(n_cores, size_bytes // MIN_TASK_BYTES)
    if (
        target_parallelism <= 2
        or target_parallelism <= 2 * scan_df.rdd.getNumPartitions()
    ):
        return scan_df
    return scan_df.repartition(
        max(target_parallelism, math.ceil(size_bytes / MAX_TASK_BYTES))
    )
