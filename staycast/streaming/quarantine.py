"""Validate streaming events against stays."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from staycast.audits.events import ACCEPTED, classify_event_outcomes
from staycast.sources.schemas import INPUT_EVENTS, EventTable
from staycast.streaming.job import StreamJob


class EventQuarantine(StreamJob):
    """Routes first-day events to the ``accepted`` table and all other events to ``quarantine``.

    Writes are idempotent: each micro-batch has its own partition in both tables, which is overwritten on replay.
    """

    def start(
        self,
        events_df: DataFrame,
        stays_df: DataFrame,
        table: EventTable = INPUT_EVENTS,
    ) -> StreamingQuery:
        """Start validating and routing a stream of events with subject, admission and stay ID columns."""

        def route_batch(batch_df: DataFrame, batch_name: str) -> None:
            classified_df = classify_event_outcomes(
                batch_df, stays_df, table.time
            ).persist()
            is_accepted = F.col("outcome") == ACCEPTED
            try:
                classified_df.filter(is_accepted).write.parquet(
                    self._path("accepted", batch_name), mode="overwrite"
                )
                classified_df.filter(~is_accepted).write.parquet(
                    self._path("quarantine", batch_name), mode="overwrite"
                )
            finally:
                classified_df.unpersist()

        return self._for_each_batch(events_df, route_batch)

    def accepted(self) -> DataFrame:
        """Read the events that passed validation."""
        return self.spark.read.parquet(self._path("accepted")).drop("batch")

    def quarantined(self) -> DataFrame:
        """Read the events that failed validation, with the reason in the ``outcome`` column."""
        return self.spark.read.parquet(self._path("quarantine")).drop("batch")
