"""Score streaming feature rows and track predictions against actual labels."""

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from staycast.columns import LABEL, PREDICTION
from staycast.evaluation.comparison import MODEL
from staycast.models.bundle import ModelBundle
from staycast.models.scoring import SCORING_ID_COLUMNS
from staycast.sources import files
from staycast.sources.summary_table import SummaryTable
from staycast.streaming.job import StreamJob


class StreamingPredictions(StreamJob):
    """Appends a prediction for every incoming feature row, labelled or not."""

    def start(
        self, features_df: DataFrame, bundle_dir: files.Location
    ) -> StreamingQuery:
        """Start scoring with a saved model bundle. A feature schema mismatch fails before the query starts."""
        return self._append(
            ModelBundle.load(self.spark, bundle_dir).score(
                features_df, SCORING_ID_COLUMNS
            ),
            "predictions",
        )

    def read(self) -> DataFrame:
        """Read the predictions written so far."""
        return self.spark.read.parquet(self._path("predictions"))


@dataclass(frozen=True)
class ConfusionByYear(StreamJob):
    """Maintains confusion matrix counts of labelled predictions per group and stay year.

    The state is only nine counters per group and year, so it is retained indefinitely and no late rows are dropped.
    """

    by: Sequence[str] = field(default=(MODEL,), kw_only=True)

    def start(self, predictions_df: DataFrame) -> StreamingQuery:
        """Start counting a stream of predictions, excluding rows with a null ``intime``."""
        with_year_df = predictions_df.filter("intime IS NOT NULL").withColumn(
            "intime_year", F.year("intime").cast("long")
        )
        counts_df = with_year_df.groupBy(*self._table.keys).agg(
            F.count("*").alias("n_rows")
        )

        def upsert_batch(batch_df: DataFrame, batch_name: str) -> None:
            if not self._table.upsert(batch_df, batch_name):
                # Spark only commits state if the batch is consumed, so write a replayed batch to the noop sink.
                batch_df.write.format("noop").mode("append").save()

        return self._for_each_batch(counts_df, upsert_batch)

    def read(self) -> DataFrame:
        """Read the current confusion matrix counts."""
        return self._table.read()

    @property
    def _table(self) -> SummaryTable:
        keys = (*self.by, "intime_year", LABEL, PREDICTION)
        return SummaryTable(
            self.spark, self._path("counts"), keys, {"n_rows": "replace"}
        )
