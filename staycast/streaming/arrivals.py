"""Streaming file sources."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from staycast.sources import files


def read_parquet_stream(
    spark: SparkSession,
    path: files.Location,
    schema: StructType,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read the Parquet directory or single file at ``path`` as a stream with the given schema."""
    parent_dir, _, name = files.qualify_path(
        spark, files.require(spark, path, "Stream source")
    ).rpartition("/")
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # The streaming file source accepts a single file only if its path is a glob pattern.
    return reader.parquet(f"{parent_dir}/{{{name}}}")
