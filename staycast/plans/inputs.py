"""Input readers shared by several jobs."""

from pyspark.sql import DataFrame, SparkSession

from staycast.cohort.labels import label_stays
from staycast.features.events import EarlyEvents
from staycast.features.frame import ModelingFrame, frame_from_extract
from staycast.sources.raw import RawTables, read_processed
from staycast.sources.schemas import STAYS, Table


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a raw table."""
    return RawTables(spark, data_dir).read(table)


def read_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and label the stays that have a valid length of stay."""
    return label_stays(read_table(spark, data_dir, STAYS))


def read_first_day_events(spark: SparkSession, data_dir: str) -> EarlyEvents:
    """Read the cohort's first-day events."""
    return EarlyEvents(RawTables(spark, data_dir), read_cohort(spark, data_dir))


def read_processed_frame(spark: SparkSession, data_dir: str) -> ModelingFrame:
    """Read the processed extract and prepare it for modelling."""
    return frame_from_extract(read_processed(spark, data_dir))
