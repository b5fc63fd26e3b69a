"""Skew-tolerant equi-join of a large fact table to a smaller lookup table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staycast.errors import OptionError
from staycast.operators.sizing import fits_broadcast
from staycast.session import SPLIT_SKEW_SETTING

MAX_BROADCAST_KEYS = 100_000


def lookup_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Inner or left join ``fact_df`` to ``lookup_df``, handling skewed join keys in ``fact_df``.

    A lookup table below the session's broadcast threshold is broadcast, which avoids shuffling the fact table.
    Otherwise both sides are shuffled, and adaptive query execution splits skewed partitions into multiple tasks. The
    fact table is never broadcast: monitor data compresses so well that its size on disk does not reflect its row count.
    """
    if how not in ("inner", "left"):
        raise OptionError(f"A lookup is an inner or a left join, not {how!r}")
    if fits_broadcast(lookup_df):
        return fact_df.join(F.broadcast(lookup_df), list(join_keys), how)
    conf = fact_df.sparkSession.conf
    conf.set(SPLIT_SKEW_SETTING, conf.get(SPLIT_SKEW_SETTING, "true"))
    filtered_lookup_df = (
        _prefilter_lookup(lookup_df, fact_df, join_keys)
        if fits_broadcast(fact_df)
        else lookup_df
    )
    return fact_df.join(filtered_lookup_df.hint("merge"), list(join_keys), how)


def _prefilter_lookup(
    lookup_df: DataFrame, fact_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Semi-join the lookup to a small fact table's keys to shuffle less data, if they are few enough to broadcast."""
    keys_df = fact_df.select(*join_keys).distinct()
    return (
        lookup_df.join(F.broadcast(keys_df), list(join_keys), "semi")
        if keys_df.count() <= MAX_BROADCAST_KEYS
        else lookup_df
    )
