"""Per-stay aggregation of streaming events.

Events can arrive weeks late and must still be counted, so no watermark could safely evict a stay's state. These jobs
are therefore stateless: each micro-batch is aggregated independently and upserted into the output table.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from staycast.features.events import join_events_to_stays, join_notes_to_stays
from staycast.features.measurements import MeasurementTable
from staycast.features.tagging import NOTE_FLAGS
from staycast.sources.schemas import CHART_EVENTS, EventTable
from staycast.sources.summary_table import SummaryTable
from staycast.streaming.job import StreamJob


class MeasurementSummaries(StreamJob):
    """Maintains the count, mean, minimum and maximum of first-day measurements per stay and item."""

    def start(
        self,
        events_df: DataFrame,
        stays_df: DataFrame,
        table: EventTable = CHART_EVENTS,
    ) -> StreamingQuery:
        """Start aggregating a stream of chart or lab events for the given stays."""
        return self._for_each_batch(
            events_df.select(*table.keys, table.time, "itemid", "valuenum"),
            lambda batch_df, batch_name: self._table.add(
                join_events_to_stays(batch_df, stays_df, table), batch_name
            ),
        )

    def read(self) -> DataFrame:
        """Read the current summaries."""
        return self._table.read()

    @property
    def _table(self) -> MeasurementTable:
        return MeasurementTable(self.spark, self._path("summaries"))


class ImagingFlags(StreamJob):
    """Maintains each stay's first-day imaging note count and the keyword flags set by any of those notes."""

    def start(self, notes_df: DataFrame, stays_df: DataFrame) -> StreamingQuery:
        """Start aggregating a stream of notes for the given stays."""

        def upsert_batch(batch_df: DataFrame, batch_name: str) -> None:
            flag_exprs = (F.max(flag).alias(flag) for flag in NOTE_FLAGS)
            per_stay_df = (
                join_notes_to_stays(batch_df, stays_df)
                .groupBy("stay_id")
                .agg(F.count("*").alias("note_count"), *flag_exprs)
            )
            self._table.upsert(per_stay_df, batch_name)

        return self._for_each_batch(
            notes_df.select("subject_id", "hadm_id", "charttime", "text"), upsert_batch
        )

    def read(self) -> DataFrame:
        """Read the current note counts and flags."""
        return self._table.read()

    @property
    def _table(self) -> SummaryTable:
        merge_rules = {"note_count": "sum"} | dict.fromkeys(NOTE_FLAGS, "max")
        return SummaryTable(self.spark, self._path("flags"), ["stay_id"], merge_rules)
