"""Interval joins that match events to the observation window at the start of a stay."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staycast.columns import require_columns
from staycast.errors import OptionError
from staycast.functions.clock import add_hours, time_slot
from staycast.functions.sql import quoted
from staycast.operators.joins import lookup_join

FIRST_DAY_HOURS = 24
# Maximum number of stays per join key before time bucketing is needed to limit the join's fan-out.
MAX_STAYS_WITHOUT_BUCKETING = 32

TIME_BUCKET_COL = "_slot"
WINDOW_END_COL = "_window_end"


def with_window_end(
    stays_df: DataFrame, hours: int, start: str = "intime"
) -> DataFrame:
    """Add the inclusive window end to each stay, so it is computed once per stay rather than once per event."""
    if hours < 1:
        raise OptionError(f"A window lasts at least one hour, not {hours}")
    return stays_df.withColumn(WINDOW_END_COL, add_hours(start, hours))


def with_time_bucket(events_df: DataFrame, time_col: str, hours: int) -> DataFrame:
    """Add the start of each event's time bucket. The bucket width equals the window length."""
    return events_df.withColumn(TIME_BUCKET_COL, time_slot(time_col, hours)["start"])


def explode_window_buckets(
    stays_df: DataFrame, hours: int, start: str = "intime"
) -> DataFrame:
    """Explode each stay into two rows, one for each time bucket that its window overlaps."""
    bucketed_df = stays_df.withColumn(TIME_BUCKET_COL, time_slot(start, hours))
    return bucketed_df.withColumn(
        TIME_BUCKET_COL,
        F.expr(f"explode(array({TIME_BUCKET_COL}.start, {TIME_BUCKET_COL}.end))"),
    )


def needs_time_buckets(stays_df: DataFrame, join_keys: Sequence[str]) -> bool:
    """Return whether any join key has too many stays to compare each event against all of them."""
    key_counts_df = _drop_nulls(stays_df, join_keys).groupBy(*join_keys).count()
    return (
        key_counts_df.filter(F.col("count") > MAX_STAYS_WITHOUT_BUCKETING).count() > 0
    )


def window_join(
    events_df: DataFrame,
    stays_df: DataFrame,
    join_keys: Sequence[str],
    time_col: str,
    hours: int = FIRST_DAY_HOURS,
    stay_id: str = "stay_id",
    start: str = "intime",
    slotted: bool = True,
) -> DataFrame:
    """Join each event on ``join_keys`` to every stay whose window contains it, adding ``stay_id`` and ``start``.

    A window covers 0 to ``hours`` hours after ``start``, inclusive. Null keys and timestamps never match.
    If the keys do not uniquely identify a stay, the time bucket is added as a join key, so an event is compared only with
    stays that start near it rather than all stays of its admission. ``slotted=False`` returns the same rows and
    shuffles each stay once instead of twice; use ``needs_time_buckets`` to check whether that would be too expensive.
    """
    stay_columns = list(dict.fromkeys([*join_keys, stay_id, start]))
    require_columns(events_df.columns, [*join_keys, time_col], "The event table")
    require_columns(stays_df.columns, stay_columns, "The stay table")
    events_df = _drop_nulls(events_df, [*join_keys, time_col])
    stays_df = with_window_end(
        _drop_nulls(
            stays_df.selectExpr(*map(quoted, stay_columns)), [*join_keys, start]
        ),
        hours,
        start,
    )
    if stay_id not in join_keys:
        events_df = events_df.drop(stay_id)
        if slotted:
            events_df = with_time_bucket(events_df, time_col, hours)
            stays_df = explode_window_buckets(stays_df, hours, start)
            join_keys = [*join_keys, TIME_BUCKET_COL]
    in_window = f"{quoted(time_col)} >= {quoted(start)} AND {quoted(time_col)} <= {WINDOW_END_COL}"
    return (
        lookup_join(events_df, stays_df, join_keys)
        .filter(in_window)
        .drop(TIME_BUCKET_COL, WINDOW_END_COL)
    )


def mark_in_window(
    events_df: DataFrame,
    stays_df: DataFrame,
    join_keys: Sequence[str],
    time_col: str,
    hours: int = FIRST_DAY_HOURS,
) -> DataFrame:
    """Return each event exactly once, with an ``in_window`` flag for whether ``window_join`` would keep it.

    The bucket width equals the window length. Within a bucket, a key's windows therefore cover everything from the
    earliest window start onwards and everything up to the latest window end, so two bounds summarise any number of stays.
    """
    windows_df = with_window_end(
        _drop_nulls(stays_df, ["intime"]).select(*join_keys, "intime"), hours
    )
    if "stay_id" in join_keys:
        joined_df = lookup_join(
            events_df,
            windows_df.withColumnRenamed("intime", "_opens"),
            join_keys,
            "left",
        )
        in_window = (
            f"{quoted(time_col)} >= _opens AND {quoted(time_col)} <= {WINDOW_END_COL}"
        )
    else:
        grouped_by_bucket = explode_window_buckets(windows_df, hours).groupBy(
            *join_keys, TIME_BUCKET_COL
        )
        bounds_df = grouped_by_bucket.agg(
            F.expr(f"min(intime) FILTER (WHERE intime >= {TIME_BUCKET_COL}) AS _opens"),
            F.expr(
                f"max({WINDOW_END_COL}) FILTER (WHERE intime < {TIME_BUCKET_COL}) AS {WINDOW_END_COL}"
            ),
        )
        joined_df = lookup_join(
            with_time_bucket(events_df, time_col, hours),
            bounds_df,
            [*join_keys, TIME_BUCKET_COL],
            "left",
        )
        in_window = (
            f"{quoted(time_col)} >= _opens OR {quoted(time_col)} <= {WINDOW_END_COL}"
        )
    return joined_df.withColumn("in_window", F.expr(f"({in_window}) IS TRUE")).drop(
        TIME_BUCKET_COL, "_opens", WINDOW_END_COL
    )


def _drop_nulls(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.filter(
        " AND ".join(f"{quoted(column)} IS NOT NULL" for column in columns)
    )
