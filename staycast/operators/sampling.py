"""Deterministic sampling with a hard size limit, for models that do not need every labelled row."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staycast.errors import OptionError
from staycast.functions.sql import quoted

# Each log-scale hash band holds about 1% as many rows as all lower bands, so a sample may be about 1% under its limit.
BANDS_PER_DOUBLING = 64


def bounded_sample(
    df: DataFrame,
    limit: int,
    key_cols: Sequence[Column | str],
    seed: int,
    row_size: Column | None = None,
    by: str | None = None,
    distinct: bool = False,
    rarity: Column | None = None,
) -> DataFrame:
    """Sample the rows with the smallest seeded hashes of ``key_cols``, up to ``limit``. Return all rows if they fit.

    Each row counts ``row_size`` (default 1) towards the limit. With ``by``, a non-null, low-cardinality column, the limit
    applies per group. The sample is a filter that depends only on the data, not on row order or partitioning.

    Rows that share a key are sampled together, so a hot key can dominate the sample or leave it undersized. With
    ``distinct``, duplicate rows are counted and returned once; for unsampled rows, only the hashes are shuffled.

    A row that is large relative to the limit acts like a hot key, and one above it is never sampled, so split such rows
    into chunks. A row's sampling probability is divided by its ``rarity``, which must be positive. This keeps the many
    chunks of one row from crowding out other rows.
    """
    if limit < 1:
        raise OptionError(f"A sample needs a limit of at least 1, not {limit}")
    row_size = F.lit(1) if row_size is None else row_size
    group = F.col(by) if by else F.lit("")
    key_hash = F.shiftrightunsigned(F.xxhash64(*key_cols, F.lit(seed)), 11) + 1
    band = F.floor(
        F.log2(key_hash if rarity is None else key_hash * rarity.cast("double"))
        * BANDS_PER_DOUBLING
    )

    eligible_df = df.filter(row_size <= limit)
    row_hash = F.xxhash64(*map(quoted, df.columns)).alias("identity")
    hashed_df = eligible_df.select(
        group.alias("group"), band.alias("band"), row_size.alias("size"), row_hash
    )
    band_sizes_df = (
        (hashed_df.distinct() if distinct else hashed_df)
        .groupBy("group", "band")
        .agg(F.sum("size").alias("size"))
    )
    cumulative_df = band_sizes_df.withColumn(
        "so_far", F.sum("size").over(Window.partitionBy("group").orderBy("band"))
    )
    band_cutoffs = (
        cumulative_df.filter(F.col("so_far") <= limit)
        .groupBy("group")
        .agg(F.max("band"))
        .collect()
    )
    if not band_cutoffs:
        return df.limit(0)
    sampled_df = eligible_df.filter(
        band
        <= F.create_map(*(F.lit(value) for pair in band_cutoffs for value in pair))[
            group
        ]
    )
    return sampled_df.distinct() if distinct else sampled_df
