"""Arithmetic on TIMESTAMP_NTZ columns, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from staycast.functions.sql import quoted

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def hours_between(start: str, end: str) -> Column:
    """Return the fractional hours from ``start`` to ``end``, with microsecond precision."""
    return F.expr(
        f"CAST(CAST({quoted(end)} - {quoted(start)} AS DECIMAL(18, 6)) AS DOUBLE) / 3600"
    )


def add_hours(column: str, hours: int) -> Column:
    """Add a whole number of hours to a timestamp."""
    return F.expr(f"{quoted(column)} + INTERVAL '{hours:d}' HOUR")


def time_slot(column: str, hours: int) -> Column:
    """Return the ``start`` and ``end`` of the tumbling window of length ``hours`` that contains the timestamp.

    Null timestamps are assigned to the window at the epoch, because Spark would otherwise drop their rows.
    """
    return F.expr(f"window(coalesce({quoted(column)}, {_EPOCH}), '{hours:d} hours')")


def as_event_time(column: str) -> Column:
    """Interpret the timestamp as UTC, since watermarks accept only time-zone-aware timestamps."""
    epoch_seconds = f"CAST({quoted(column)} - {_EPOCH} AS DECIMAL(18, 6))"
    return F.expr(f"timestamp_seconds({epoch_seconds})")
