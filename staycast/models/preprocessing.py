"""Impute, scale and one-hot encode features into a numeric vector, using parameters fitted on training data only."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType, StructType

from staycast.columns import MISSING_LEVEL, require_columns
from staycast.errors import DataQualityError
from staycast.functions.sql import array_of, literal, quoted
from staycast.operators.order_statistics import exact_medians
from staycast.operators.reshape import stack_values
from staycast.session import run_concurrently

NUMERIC, CATEGORICAL = "numeric", "categorical"


@dataclass(frozen=True)
class FeatureKinds:
    """An ordered feature list, split into numeric and categorical features by column type."""

    names: tuple[str, ...]
    numeric: tuple[str, ...]
    categorical: tuple[str, ...]

    @classmethod
    def of(cls, schema: StructType, features: Sequence[str]) -> Self:
        """Infer feature kinds from the schema: numbers and booleans are numeric, all other types are categorical."""
        require_columns(schema.names, features, "The feature table")
        numeric_cols = {
            field.name
            for field in schema
            if isinstance(field.dataType, NumericType | BooleanType)
        }
        return cls(
            tuple(features),
            tuple(name for name in features if name in numeric_cols),
            tuple(name for name in features if name not in numeric_cols),
        )

    def kind(self, name: str) -> str:
        """Return the feature's kind, ``numeric`` or ``categorical``."""
        return NUMERIC if name in self.numeric else CATEGORICAL


def number_sql(name: str) -> str:
    """Return SQL that casts a numeric feature to double and converts NaN to null."""
    return f"nanvl(double({quoted(name)}), NULL)"


def level_sql(name: str) -> str:
    """Return SQL that casts a categorical feature to string and replaces nulls with ``MISSING_LEVEL``."""
    return f"coalesce(string({quoted(name)}), {literal(MISSING_LEVEL)})"


def stack_numeric_values(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Unpivot non-missing values into ``(series, value)`` rows, where ``series`` is the index in ``features``."""
    return stack_values(df, map(number_sql, features), "DOUBLE")


def fit_medians(train_df: DataFrame, features: Sequence[str]) -> dict[str, float]:
    """Compute the exact median of each feature, in ``features`` order, skipping features with no values."""
    medians = exact_medians(train_df, [number_sql(name) for name in features])
    return {features[series]: medians[series] for series in sorted(medians)}


def imputed_sql(name: str, fill_value: float) -> str:
    """Return SQL that imputes a numeric feature's missing values with ``fill_value``."""
    return f"coalesce({number_sql(name)}, {literal(fill_value)})"


@dataclass(frozen=True)
class ScalingParams:
    """The median used to impute a numeric feature, and the feature's mean and standard deviation after imputation."""

    fill: float
    mean: float
    scale: float

    def sql(self, name: str) -> str:
        """Return SQL that imputes and standardises the feature."""
        return f"({imputed_sql(name, self.fill)} - {literal(self.mean)}) / {literal(self.scale)}"


def fit_scaling_params(
    train_df: DataFrame, features: Sequence[str]
) -> dict[str, ScalingParams]:
    """Fit scaling parameters for each feature with at least one value. Constant features are only centred.

    The post-imputation moments are derived from the observed ones, so moments and medians are computed concurrently.
    """
    grouped = stack_numeric_values(train_df, features).groupBy("series")
    agg_exprs = ("count(1)", "avg(value)", "var_pop(value)", "min(value) = max(value)")
    medians, moments, n_rows = run_concurrently(
        train_df.sparkSession,
        lambda: fit_medians(train_df, features),
        grouped.agg(*map(F.expr, agg_exprs)).collect,
        train_df.count,
    )
    scalings = {}
    for series, n_observed, mean, variance, is_constant in sorted(moments):
        name = features[series]
        if not math.isfinite(variance):
            raise DataQualityError(f"Feature {name} has values too large to scale")
        missing_fraction = 1 - n_observed / n_rows
        median_offset = medians[name] - mean
        stddev = math.sqrt(
            (1 - missing_fraction) * (variance + missing_fraction * median_offset**2)
        )
        if is_constant or stddev == 0:
            scalings[name] = ScalingParams(medians[name], medians[name], 1.0)
        else:
            scalings[name] = ScalingParams(
                medians[name], mean + missing_fraction * median_offset, stddev
            )
    return scalings


def fit_category_levels(
    train_df: DataFrame, features: Sequence[str], max_levels: int | None = None
) -> dict[str, list[str]]:
    """Collect the distinct training levels of each categorical feature, sorted by code point.

    Each level adds a dimension to the feature vector. Set ``max_levels`` to reject high-cardinality features such as
    IDs and free text.
    """
    distinct_df = stack_values(train_df, map(level_sql, features), "STRING").distinct()
    if max_levels and (
        over_limit := distinct_df.groupBy("series")
        .count()
        .filter(F.col("count") > max_levels)
        .first()
    ):
        raise DataQualityError(
            f"Feature {features[over_limit.series]} has over {max_levels} levels, too many to encode"
        )
    levels: dict[str, list[str]] = {name: [] for name in features}
    for series, level in sorted(distinct_df.collect()):
        levels[features[series]].append(level)
    return levels


def one_hot_sql(name: str, levels: Sequence[str]) -> str:
    """Return SQL that one-hot encodes a feature as an array. Values not in ``levels`` encode as all zeros.

    The level is looked up only once: its position selects a slice of a constant array with a single 1 in the middle.
    """
    position = (
        f"array_position({array_of(map(literal, levels), 'STRING')}, {level_sql(name)})"
    )
    zeros = f"array_repeat(0D, {len(levels)})"
    return f"slice(concat({zeros}, array(1D), {zeros}), int({len(levels) + 2} - {position}), {len(levels)})"


@dataclass(frozen=True)
class Preprocessor:
    """A fitted preprocessor, applied as a single projection to either a batch or a streaming DataFrame."""

    kinds: FeatureKinds
    scalings: Mapping[str, ScalingParams]
    levels: Mapping[str, Sequence[str]]

    @classmethod
    def fit(
        cls, train_df: DataFrame, features: Sequence[str], max_levels: int | None = None
    ) -> Self:
        """Fit imputation values, scaling and category levels. Numeric features with no training values are dropped."""
        kinds = FeatureKinds.of(train_df.schema, features)
        scalings, levels = run_concurrently(
            train_df.sparkSession,
            lambda: fit_scaling_params(train_df, kinds.numeric),
            lambda: fit_category_levels(train_df, kinds.categorical, max_levels),
        )
        return cls(kinds, scalings, levels)

    @classmethod
    def from_dict(cls, kinds: FeatureKinds, params: Mapping) -> Self:
        """Restore a preprocessor from the output of ``to_dict``."""
        return cls(
            kinds,
            {
                name: ScalingParams(**scaling)
                for name, scaling in params["scalings"].items()
            },
            params["levels"],
        )

    def to_dict(self) -> dict:
        """Return the fitted parameters as a JSON-serialisable dict."""
        return {
            "scalings": {
                name: asdict(scaling) for name, scaling in self.scalings.items()
            },
            "levels": self.levels,
        }

    @property
    def terms(self) -> list[str]:
        """The name of each vector element: the feature name if numeric, or ``feature=level`` if categorical."""
        return [
            *self.scalings,
            *(
                f"{name}={level}"
                for name, levels in self.levels.items()
                for level in levels
            ),
        ]

    def vector(self) -> Column:
        """Return a null-free array column of scaled numeric features followed by one-hot encoded categorical ones."""
        numeric_sql = array_of(
            (scaling.sql(name) for name, scaling in self.scalings.items()), "DOUBLE"
        )
        one_hot_exprs = [
            one_hot_sql(name, levels) for name, levels in self.levels.items()
        ]
        return F.expr(f"concat({', '.join([numeric_sql, *one_hot_exprs])})")
