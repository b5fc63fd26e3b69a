"""Read raw tables stored as CSV, gzipped CSV or Parquet."""

import logging
from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from staycast.columns import require_columns
from staycast.errors import MissingInputError
from staycast.functions.parsing import parse_field
from staycast.functions.sql import quoted
from staycast.operators.sizing import repartition_small_scan
from staycast.sources import files
from staycast.sources.delimited import read_csv_as_strings
from staycast.sources.schemas import PROCESSED_TABLE, RAW_TABLES, Table

log = logging.getLogger(__name__)

# File extensions by format, in order of preference.
FORMAT_EXTENSIONS = {"csv": ".csv", "gzip": ".csv.gz", "parquet": ".parquet"}


def is_parquet(path: str) -> bool:
    """Return whether a file or directory has the Parquet extension. Anything else is treated as CSV."""
    return path.rstrip("/").endswith(FORMAT_EXTENSIONS["parquet"])


def conform_to_schema(
    df: DataFrame, schema: StructType, from_text: bool = False
) -> DataFrame:
    """Select the ``schema`` columns present in ``df`` by name and cast them to their declared types.

    Set ``from_text`` for text exports, where tokens such as ``NA`` mean null even in string columns.
    """
    source_types = {field.name: field.dataType for field in df.schema}

    def cast_field(field: StructField) -> Column | str:
        if source_types[field.name] == field.dataType and not from_text:
            return quoted(field.name)
        if isinstance(source_types[field.name], StringType):
            return parse_field(field.name, field.dataType).alias(field.name)
        return F.col(quoted(field.name)).try_cast(field.dataType).alias(field.name)

    return df.select(
        [cast_field(field) for field in schema if field.name in source_types]
    )


@dataclass(frozen=True)
class RawTables:
    """Reader for the raw tables in ``folder``, each stored as a file or directory named after the table.

    Tables not listed in ``only`` are treated as missing. For a large non-splittable CSV file, the single read task
    only tokenises the records; type conversion and all downstream work are distributed across the cluster.
    """

    spark: SparkSession
    folder: files.Location
    only: Collection[Table] = RAW_TABLES

    def candidates(self, table: Table) -> dict[str, str]:
        """Return the candidate paths for ``table``, keyed by format."""
        return {
            file_format: files.child(self.folder, table.name + extension)
            for file_format, extension in FORMAT_EXTENSIONS.items()
        }

    def locate(self, table: Table) -> str | None:
        """Return the first candidate path that exists, or ``None`` if the table is missing."""
        if table not in self.only:
            return None
        return next(
            (
                path
                for path in self.candidates(table).values()
                if files.exists(self.spark, path)
            ),
            None,
        )

    def offers(self, table: Table) -> bool:
        """Return whether an optional table is available, logging a warning if it is not."""
        if self.locate(table) is None:
            log.warning("Skipping %s: not delivered in %s", table.name, self.folder)
            return False
        return True

    def require(self, table: Table) -> str:
        """Return the path of a required table, or raise ``MissingInputError`` if it is missing."""
        path = self.locate(table)
        if path is None:
            raise MissingInputError(
                f"Table {table.name} not found; tried {', '.join(self.candidates(table).values())}"
            )
        return path

    def read(self, table: Table, columns: Sequence[str] | None = None) -> DataFrame:
        """Read the given ``columns`` of a table, defaulting to all declared columns present in the source."""
        path = self.require(table)
        is_csv = not is_parquet(path)
        df = (
            repartition_small_scan(
                read_csv_as_strings(self.spark, path, table.multiline)
            )
            if is_csv
            else self.spark.read.parquet(path)
        )
        required_columns = columns or [
            name for name in table.schema.names if name not in table.optional
        ]
        require_columns(df.columns, required_columns, path)
        schema = (
            StructType([table.schema[name] for name in columns])
            if columns
            else table.schema
        )
        return conform_to_schema(df, schema, from_text=is_csv)


def processed_path(folder: files.Location) -> str:
    """Return the path of the processed table (one row per stay) in ``folder``."""
    return files.child(folder, PROCESSED_TABLE + FORMAT_EXTENSIONS["parquet"])


def read_processed(spark: SparkSession, folder: files.Location) -> DataFrame:
    """Read the processed table as stored. Its feature columns can vary, so it has no declared schema."""
    return spark.read.parquet(
        files.require(spark, processed_path(folder), "Processed table")
    )
