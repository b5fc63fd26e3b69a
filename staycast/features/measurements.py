"""Numeric measurement summaries per stay and item, by cut-off or as an incremental table for late-arriving data."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staycast.features.events import EarlyEvents
from staycast.functions.numbers import has_number
from staycast.functions.sql import explode_rows, literal
from staycast.operators.ranking import top_n_per_group
from staycast.sources import files
from staycast.sources.raw import RawTables
from staycast.sources.schemas import CHART_EVENTS, EventTable
from staycast.sources.summary_table import SummaryTable
from staycast.sources.workspace import materialise

_KEYS = ("stay_id", "itemid")
_AGGREGATES = {
    "n_rows": "count(1)",
    "total": "sum(valuenum)",
    "low": "min(valuenum)",
    "high": "max(valuenum)",
}
_SUMMARY_EXPRS = (
    "n_rows AS n_values",
    "total / n_rows AS mean_value",
    "low AS min_value",
    "high AS max_value",
)


class MeasurementTable:
    """Persisted summaries per stay and item. Stores sums rather than means, so batches merge exactly in any order."""

    def __init__(self, spark: SparkSession, folder: files.Location) -> None:
        self._table = SummaryTable(
            spark,
            folder,
            _KEYS,
            {"n_rows": "sum", "total": "sum", "low": "min", "high": "max"},
        )

    def add(self, linked_events: DataFrame, delivery: str) -> bool:
        """Aggregate and upsert a batch of numeric events already joined to stays. Idempotent per ``delivery`` name."""
        per_item = linked_events.filter(has_number("valuenum")).groupBy(*_KEYS)
        summaries = per_item.agg(
            *(F.expr(aggregate).alias(name) for name, aggregate in _AGGREGATES.items())
        )
        return self._table.upsert(summaries, delivery)

    def read(self, with_action: bool = False) -> DataFrame:
        """Return the current count, mean, min and max. ``with_action`` adds the latest batch's ``merge_action``."""
        action_columns = ["merge_action"] if with_action else []
        return self._table.read(with_action).selectExpr(
            *_KEYS, *_SUMMARY_EXPRS, *action_columns
        )


def summaries_by_cutoff(
    raw: RawTables,
    stays: DataFrame,
    cutoffs: Collection[int],
    limit: int,
    table: EventTable = CHART_EVENTS,
) -> DataFrame:
    """Return summaries for several window lengths, keeping the ``limit`` most frequent items in each window.

    Events are joined once, for the longest window, and each stay-item pair is shuffled as one row for all windows.
    """
    events = (
        EarlyEvents(raw, stays, max(cutoffs))
        .numbers(table)
        .withColumn("age", F.col(table.time) - F.col("intime"))
    )
    aggregates = [
        F.expr(
            f"{aggregate} FILTER (WHERE age <= INTERVAL '{hours:d}' HOUR) AS {name}_{hours}"
        )
        for hours in cutoffs
        for name, aggregate in _AGGREGATES.items()
    ]
    wide_summaries = materialise(
        events.groupBy(*_KEYS).agg(*aggregates), f"{table.name}-cutoffs"
    )
    per_window = explode_rows(
        {
            "window_hours": literal(hours),
            **{name: f"{name}_{hours}" for name in _AGGREGATES},
        }
        for hours in cutoffs
    )
    summaries = wide_summaries.select(*_KEYS, per_window).filter("n_rows > 0")
    item_counts = summaries.groupBy("window_hours", "itemid").agg(
        F.sum("n_rows").alias("n_rows")
    )
    top_items = top_n_per_group(
        item_counts, ["window_hours"], [F.desc("n_rows"), "itemid"], limit, "item_rank"
    )
    top_summaries = summaries.join(
        F.broadcast(top_items), ["window_hours", "itemid"], "semi"
    )
    return top_summaries.selectExpr("window_hours", *_KEYS, *_SUMMARY_EXPRS)
