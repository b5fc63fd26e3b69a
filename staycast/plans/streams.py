"""Streaming jobs that process all available Parquet files. Rerunning with the same ``output_dir`` resumes a job."""

from pyspark.sql import DataFrame, SparkSession

from staycast.cohort.labels import label_stays
from staycast.columns import STAY_IDS
from staycast.plans.inputs import read_cohort, read_table
from staycast.sources.raw import RawTables
from staycast.sources.schemas import (
    CHART_EVENTS,
    INPUT_EVENTS,
    PRESCRIPTIONS,
    RADIOLOGY_NOTES,
    STAYS,
    Table,
)
from staycast.sources.workspace import new_scratch_path
from staycast.streaming.arrivals import read_parquet_stream
from staycast.streaming.features import ImagingFlags, MeasurementSummaries
from staycast.streaming.orders import OrderStayJoin
from staycast.streaming.quarantine import EventQuarantine


def stream_chart_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update first-day aggregates per stay and measurement from the chart event stream."""
    job = MeasurementSummaries(
        spark, output_dir or new_scratch_path(spark, "chart-stream")
    )
    job.start(
        _read_table_stream(spark, data_dir, CHART_EVENTS), read_cohort(spark, data_dir)
    ).awaitTermination()
    return job.read()


def stream_radiology_flags(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update each stay's first-day imaging flags from the radiology note stream."""
    job = ImagingFlags(spark, output_dir or new_scratch_path(spark, "imaging-stream"))
    job.start(
        _read_table_stream(spark, data_dir, RADIOLOGY_NOTES),
        read_cohort(spark, data_dir),
    ).awaitTermination()
    return job.read()


def stream_input_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate the input event stream and return the outcome of every event, whether accepted or quarantined."""
    job = EventQuarantine(spark, output_dir or new_scratch_path(spark, "input-stream"))
    job.start(
        _read_table_stream(spark, data_dir, INPUT_EVENTS),
        read_table(spark, data_dir, STAYS),
    ).awaitTermination()
    return (
        job.accepted()
        .unionByName(job.quarantined())
        .select(*STAY_IDS, "starttime", "itemid", "outcome")
    )


def stream_order_stay_join(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Match first-day medication orders to stays with a stream-stream join, and add each order's drug class."""
    job = OrderStayJoin(spark, output_dir or new_scratch_path(spark, "order-stream"))
    job.start(
        _read_table_stream(spark, data_dir, PRESCRIPTIONS),
        label_stays(_read_table_stream(spark, data_dir, STAYS)),
    ).awaitTermination()
    return job.read()


def _read_table_stream(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    return read_parquet_stream(
        spark, RawTables(spark, data_dir).candidates(table)["parquet"], table.schema
    )
