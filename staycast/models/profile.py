"""Profiling statistics for features before preprocessing."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from staycast.functions.sql import quoted, array_of_structs
from staycast.models.preprocessing import FeatureKinds, number_sql, stack_numeric_values
from staycast.sources.workspace import create_small_dataframe

# Maximum rank error of an approximate median, as a fraction of the value count.
MEDIAN_RANK_ERROR = 1e-4


def profile_features(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return each feature's position, kind, missing count and exact count of distinct non-missing values."""
    kinds = FeatureKinds.of(df.schema, features)

    def build_struct_fields(name: str) -> dict[str, str]:
        if isinstance(df.schema[name].dataType, DoubleType | FloatType):
            return {"number": number_sql(name), "text": "string(NULL)"}
        return {"number": "double(NULL)", "text": f"string({quoted(name)})"}

    unpivoted_df = df.selectExpr(
        f"posexplode({array_of_structs(map(build_struct_fields, features))}) AS (position, cell)"
    )
    value_counts_df = unpivoted_df.groupBy(
        "position", "cell.number", "cell.text"
    ).count()
    stats_df = value_counts_df.groupBy("position").agg(
        F.expr(
            "sum(count) FILTER (WHERE number IS NULL AND text IS NULL) AS n_missing"
        ),
        F.expr("count(number) + count(text) AS n_distinct"),
    )
    metadata = [
        (name, position, kinds.kind(name)) for position, name in enumerate(features)
    ]
    metadata_df = create_small_dataframe(
        df.sparkSession, metadata, "feature STRING, position BIGINT, kind STRING"
    )
    return (
        metadata_df.join(stats_df, "position", "left")
        .select(*metadata_df.columns, "n_missing", "n_distinct")
        .fillna(0)
    )


def approx_medians(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute the exact ``n_values`` and approximate median of each numeric feature in a single pass."""
    numeric_cols = FeatureKinds.of(df.schema, features).numeric
    medians_df = (
        stack_numeric_values(df, numeric_cols)
        .groupBy("series")
        .agg(
            F.count("*").alias("n_values"),
            F.percentile_approx("value", 0.5, round(1 / MEDIAN_RANK_ERROR)).alias(
                "approx_median"
            ),
        )
    )
    names_df = create_small_dataframe(
        df.sparkSession, enumerate(numeric_cols), "series INT, feature STRING"
    )
    return (
        names_df.join(medians_df, "series", "left").drop("series").fillna(0, "n_values")
    )
