"""Data quality checks for stay-level tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from staycast.cohort.splits import MAX_EXAMPLES
from staycast.columns import require_columns
from staycast.errors import DataQualityError
from staycast.features.leakage import DROPPED_NAME_RULE, FORBIDDEN_NAME_RULE
from staycast.functions.numbers import value_or_null_sql
from staycast.functions.sql import explode_rows, literal
from staycast.operators.ranking import top_n_per_group
from staycast.operators.reshape import union_all
from staycast.sources.workspace import create_small_dataframe


def find_duplicate_stays(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the duplicated stay ids in each table and list the smallest as examples. Null counts as an id."""
    for name, df in tables.items():
        require_columns(df.columns, ["stay_id"], f"Table {name}")
    ids_df = union_all(
        df.selectExpr(f"{index} AS table_index", "stay_id")
        for index, df in enumerate(tables.values())
    )
    id_counts_df = ids_df.groupBy("table_index", "stay_id").count()
    is_duplicate = F.col("count") > 1
    totals_df = id_counts_df.groupBy("table_index").agg(
        F.sum("count").alias("n_rows"),
        F.count("*").alias("n_stays"),
        F.count_if(is_duplicate).alias("n_repeated"),
    )
    duplicates_df = id_counts_df.filter(is_duplicate)
    smallest_ids_df = top_n_per_group(
        duplicates_df,
        ["table_index"],
        [F.asc_nulls_last("stay_id")],
        MAX_EXAMPLES,
        "rank",
    )
    examples_df = smallest_ids_df.groupBy("table_index").agg(
        F.sort_array(F.collect_list("stay_id")).alias("examples")
    )
    table_names_df = create_small_dataframe(
        ids_df.sparkSession, enumerate(tables), "table_index INT, table_name STRING"
    )
    summary_df = (
        table_names_df.join(totals_df, "table_index", "left")
        .join(examples_df, "table_index", "left")
        .fillna(0)
    )
    result_columns = {
        "examples": F.coalesce("examples", F.array()),
        "passed": F.col("n_repeated") == 0,
    }
    return summary_df.drop("table_index").withColumns(result_columns)


def require_one_row_per_stay(tables: Mapping[str, DataFrame]) -> None:
    """Raise ``DataQualityError`` if any table has duplicate stay ids, which would cause join fan-out."""
    if failed := sorted(find_duplicate_stays(tables).filter("NOT passed").collect()):
        messages = (
            f"{row.table_name} repeats {row.n_repeated} stay ids, such as {row.examples}"
            for row in failed
        )
        raise DataQualityError("; ".join(messages))


def audit_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each column's count of non-missing values and whether the leakage rules would reject or drop it."""

    def build_audit_exprs(table_name: str, field: StructField) -> dict[str, str]:
        return {
            "table_name": literal(table_name),
            "column_name": literal(field.name),
            "n_filled": f"count({value_or_null_sql(field)})",
            "refused": literal(FORBIDDEN_NAME_RULE.matches(field.name)),
            "dropped": literal(DROPPED_NAME_RULE.matches(field.name)),
        }

    return union_all(
        df.agg(explode_rows(build_audit_exprs(name, field) for field in df.schema))
        for name, df in tables.items()
    )
