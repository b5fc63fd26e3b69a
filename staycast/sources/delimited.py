"""Lossless reading and writing of CSV files with a header row and double-quote escaping."""

import csv
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from staycast.errors import SchemaError
from staycast.sources import files

CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    # With the default setting, a NUL character inside quotes is treated as an escape and dropped.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def read_csv_as_strings(
    spark: SparkSession, path: str, multiline: bool = False
) -> DataFrame:
    """Read a plain or compressed CSV file, or a directory of them, as string columns named by the header.

    The line separator is detected from the header line, because Spark's auto-detection would rewrite CRLF inside
    quoted fields. A record with more or fewer fields than the header fails the job.

    Large uncompressed files are split across tasks unless a field contains a line break. Set ``multiline`` when
    fields are known to contain line breaks, to skip the scan that checks for them.
    """
    lines_df = spark.read.text(path, lineSep="\n")
    header = lines_df.first()
    if header is None:
        raise SchemaError(f"{path} has no header line")
    line_sep = "\r\n" if header.value.endswith("\r") else "\n"
    column_names = next(csv.reader([header.value.removeprefix("\N{BYTE ORDER MARK}")]))
    reader = spark.read.options(
        **CSV_OPTIONS,
        lineSep=line_sep,
        enforceSchema=False,
        mode="FAILFAST",
        columnPruning=False,
    )
    schema = StructType([StructField(name, StringType()) for name in column_names])
    return reader.csv(path, schema, multiLine=multiline or not _is_splittable(lines_df))


def _is_splittable(lines_df: DataFrame) -> bool:
    """Return whether Spark would split a file and no line ends inside a quoted field (has an odd quote count)."""
    quote_count_sql = """(octet_length(value) - octet_length(replace(value, '"')))"""
    return (
        lines_df.rdd.getNumPartitions() > len(lines_df.inputFiles())
        and lines_df.filter(f"{quote_count_sql} % 2 = 1").isEmpty()
    )


def write_csv_table(
    df: DataFrame, folder: files.Location, name: str, partition_by: Sequence[str] = ()
) -> str:
    """Write ``df`` as the CSV table ``name`` in ``folder``, overwriting any existing data, and return its path."""
    path = files.child(folder, name)
    compression = "gzip" if name.endswith(".gz") else "none"
    writer = df.write.options(
        **CSV_OPTIONS, timestampNTZFormat=TIMESTAMP_FORMAT, compression=compression
    )
    writer.partitionBy(*partition_by).csv(path, mode="overwrite")
    return path


def read_csv_table(
    spark: SparkSession, folder: files.Location, name: str, schema: str
) -> DataFrame:
    """Read a table written by ``write_csv_table``. A header mismatch or a malformed row fails the job."""
    path = files.require(spark, files.child(folder, name), f"Table {name}")
    return spark.read.options(**CSV_OPTIONS, enforceSchema=False, mode="FAILFAST").csv(
        path, schema
    )
