"""Ingest text exports into typed Parquet tables.

Compressed and multiline CSV files support neither splitting nor pruning, so they are converted once and all
downstream jobs read the Parquet copy.
"""

from collections.abc import Collection, Iterator, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    NumericType,
    StringType,
    StructField,
    TimestampNTZType,
)

from staycast.errors import OptionError
from staycast.functions.sql import literal, quoted, array_of_structs
from staycast.operators.reshape import union_all
from staycast.session import map_concurrently
from staycast.sources import files
from staycast.sources.raw import FORMAT_EXTENSIONS, RawTables
from staycast.sources.schemas import RAW_TABLES, STAY_TABLES, Table
from staycast.sources.workspace import create_small_dataframe

# The latest timestamp is collected as a string, because Python's datetime only supports years 1 to 9999.
_COLUMN_TOTALS_TYPE = (
    "STRUCT<column_name: STRING, n_filled: BIGINT, total: DOUBLE, latest: STRING>"
)
_TABLE_TOTALS_SCHEMA = (
    f"table_name STRING, n_rows BIGINT, columns ARRAY<{_COLUMN_TOTALS_TYPE}>"
)


@dataclass(frozen=True)
class IngestResult(Mapping[str, DataFrame]):
    """Ingested tables keyed by name, with one row of control totals per table collected during the write."""

    spark: SparkSession
    tables: Mapping[str, DataFrame]
    totals: Sequence[tuple]

    def __getitem__(self, name: str) -> DataFrame:
        return self.tables[name]

    def __iter__(self) -> Iterator[str]:
        return iter(self.tables)

    def __len__(self) -> int:
        return len(self.tables)


def ingest(
    raw_tables: RawTables,
    folder: files.Location,
    tables: Sequence[Table] = RAW_TABLES,
    required: Collection[Table] = STAY_TABLES,
) -> IngestResult:
    """Write each available table to ``folder/NAME.parquet``, overwriting existing data, and return them by name."""
    spark = raw_tables.spark
    tables_to_ingest = [
        table for table in tables if table in required or raw_tables.offers(table)
    ]
    target_paths = {
        table.name: files.child(folder, table.name + FORMAT_EXTENSIONS["parquet"])
        for table in tables_to_ingest
    }
    for table in tables_to_ingest:
        if files.qualify_path(spark, raw_tables.require(table)) == files.qualify_path(
            spark, target_paths[table.name]
        ):
            raise OptionError(
                f"Cannot load {table.name} onto itself: {target_paths[table.name]}"
            )
    typed_dfs = dict(
        zip(target_paths, map_concurrently(spark, raw_tables.read, tables_to_ingest))
    )

    def write_table(name: str) -> tuple:
        observation = Observation()
        typed_dfs[name].observe(
            observation, *_table_totals_exprs(typed_dfs[name])
        ).write.parquet(target_paths[name], mode="overwrite")
        return name, observation.get["n_rows"], observation.get["columns"]

    totals = map_concurrently(spark, write_table, target_paths)
    parquet_dfs = {
        name: spark.read.schema(typed_dfs[name].schema).parquet(path)
        for name, path in target_paths.items()
    }
    return IngestResult(spark, parquet_dfs, totals)


def compute_control_totals(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute per-column control totals for reconciling ingested data with the source system.

    ``total`` is the sum of a numeric column or the total length of a string column, and ``latest`` is the maximum of
    a timestamp or date column. The totals of an ``IngestResult`` are reused; otherwise each table is scanned once.
    """
    if isinstance(tables, IngestResult):
        totals_df = create_small_dataframe(
            tables.spark, tables.totals, _TABLE_TOTALS_SCHEMA
        )
    else:
        totals_df = union_all(
            df.agg(F.lit(name).alias("table_name"), *_table_totals_exprs(df))
            for name, df in tables.items()
        )
    return totals_df.selectExpr("table_name", "n_rows", "inline(columns)").selectExpr(
        *("table_name", "column_name", "n_rows"),
        "n_rows - n_filled AS n_null",
        "total",
        "CAST(latest AS TIMESTAMP_NTZ) AS latest",
    )


def _table_totals_exprs(df: DataFrame) -> list[Column]:
    return [
        F.count("*").alias("n_rows"),
        F.expr(array_of_structs(map(_column_totals_exprs, df.schema))).alias("columns"),
    ]


def _column_totals_exprs(field: StructField) -> dict[str, str]:
    column = quoted(field.name)
    total_sql = latest_sql = "NULL"
    if isinstance(field.dataType, NumericType):
        total_sql = f"sum(CAST({column} AS DOUBLE))"
    elif isinstance(field.dataType, StringType):
        total_sql = f"sum(length({column}))"
    elif isinstance(field.dataType, TimestampNTZType | DateType):
        latest_sql = f"max({column})"
    return {
        "column_name": literal(field.name),
        "n_filled": f"count({column})",
        "total": f"CAST({total_sql} AS DOUBLE)",
        "latest": f"CAST({latest_sql} AS STRING)",
    }
