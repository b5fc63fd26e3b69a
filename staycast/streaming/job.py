"""Base class for streaming jobs."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from staycast.sources import files


@dataclass(frozen=True)
class StreamJob:
    """A streaming job that stores its output and checkpoint in ``folder``.

    Set ``every`` to an interval such as ``"1 minute"`` to keep the job running on a processing-time trigger.
    Otherwise it processes all available data and stops, which suits scheduled runs.
    """

    spark: SparkSession
    folder: files.Location
    every: str | None = None

    def _path(self, *segments: str) -> str:
        return files.child(self.folder, *segments)

    def _start(self, writer: DataStreamWriter) -> StreamingQuery:
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        return (
            writer.option("checkpointLocation", self._path("progress"))
            .trigger(**trigger)
            .start()
        )

    def _append(self, df: DataFrame, table: str) -> StreamingQuery:
        """Append ``df`` to a Parquet table. The file sink's metadata log exposes only completed batches to readers."""
        return self._start(
            df.writeStream.format("parquet").option("path", self._path(table))
        )

    def _for_each_batch(
        self, df: DataFrame, write_batch: Callable[[DataFrame, str], object]
    ) -> StreamingQuery:
        """Call ``write_batch`` with each batch's new or updated rows and name. A restart may replay the last batch."""
        writer = df.writeStream.outputMode("update")
        return self._start(
            writer.foreachBatch(
                lambda batch_df, batch_id: write_batch(batch_df, f"batch={batch_id}")
            )
        )
