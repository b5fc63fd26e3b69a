"""Helpers for unioning DataFrames and unpivoting from wide to long format."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame

from staycast.functions.sql import array_of, literal


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same column names, keeping duplicates."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def stack_values(df: DataFrame, exprs: Iterable[str], value_type: str) -> DataFrame:
    """Unpivot SQL expressions into non-null ``(series, value)`` rows, where ``series`` is the expression's index."""
    # Build the array in its own projection: inside the generator, a wide array is interpreted per row with no codegen.
    array_df = df.selectExpr(f"{array_of(exprs, value_type)} AS packed")
    return array_df.selectExpr("posexplode_outer(packed) AS (series, value)").filter(
        "value IS NOT NULL"
    )


def melt(
    df: DataFrame,
    id_cols: Sequence[str],
    feature_exprs: Mapping[str, str],
    value_type: str,
) -> DataFrame:
    """Unpivot named SQL expressions into ``(*id_cols, feature, value)`` rows. Unlike ``unpivot``, allows an empty mapping."""
    exploded_df = df.selectExpr(
        *id_cols,
        f"posexplode({array_of(feature_exprs.values(), value_type)}) AS (position, value)",
    )
    return exploded_df.selectExpr(
        *id_cols,
        f"{array_of(map(literal, feature_exprs), 'STRING')}[position] AS feature",
        "value",
    )
