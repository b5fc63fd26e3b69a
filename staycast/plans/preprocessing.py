"""Jobs that profile and preprocess the features of the processed extract, fitting on the training period only."""

from pyspark.sql import DataFrame, SparkSession

from staycast.cohort.splits import DEFAULT_TEMPORAL_SPLIT, TemporalSplit
from staycast.features.frame import get_extract_feature_names
from staycast.models import preprocessing
from staycast.models.preprocessing import FeatureKinds, Preprocessor
from staycast.models.profile import approx_medians, profile_features
from staycast.operators.reshape import melt
from staycast.sources.raw import read_processed


def feature_type_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each feature's type, missing value count and cardinality."""
    df, feature_kinds = _read_extract(spark, data_dir)
    return profile_features(df, feature_kinds.names)


def approx_feature_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate medians of the numeric features in a single pass."""
    df, feature_kinds = _read_extract(spark, data_dir)
    return approx_medians(df, feature_kinds.numeric)


def impute_median(
    spark: SparkSession, data_dir: str, periods: TemporalSplit = DEFAULT_TEMPORAL_SPLIT
) -> DataFrame:
    """Impute missing numeric values with the exact training median and flag them as ``imputed``."""
    df, feature_kinds = _read_extract(spark, data_dir)
    feature_exprs = {
        name: f"struct({preprocessing.imputed_sql(name, median)}, {preprocessing.number_sql(name)} IS NULL)"
        for name, median in preprocessing.fit_medians(
            df.filter(periods.is_training()), feature_kinds.numeric
        ).items()
    }
    return _to_long_format(df, feature_exprs, "value: DOUBLE, imputed: BOOLEAN")


def standardize_numeric(
    spark: SparkSession, data_dir: str, periods: TemporalSplit = DEFAULT_TEMPORAL_SPLIT
) -> DataFrame:
    """Impute, centre and scale the numeric features using training statistics."""
    df, feature_kinds = _read_extract(spark, data_dir)
    scaling_params = preprocessing.fit_scaling_params(
        df.filter(periods.is_training()), feature_kinds.numeric
    )
    return melt(
        df,
        ["stay_id"],
        {name: params.sql(name) for name, params in scaling_params.items()},
        "DOUBLE",
    )


def one_hot_categories(
    spark: SparkSession, data_dir: str, periods: TemporalSplit = DEFAULT_TEMPORAL_SPLIT
) -> DataFrame:
    """One-hot encode the categorical features using the levels seen in training."""
    df, feature_kinds = _read_extract(spark, data_dir)
    feature_exprs = {
        name: f"struct({preprocessing.level_sql(name)}, {preprocessing.one_hot_sql(name, levels)})"
        for name, levels in preprocessing.fit_category_levels(
            df.filter(periods.is_training()), feature_kinds.categorical
        ).items()
    }
    return _to_long_format(df, feature_exprs, "level: STRING, encoded: ARRAY<BIGINT>")


def preprocess_matrix(
    spark: SparkSession, data_dir: str, periods: TemporalSplit = DEFAULT_TEMPORAL_SPLIT
) -> DataFrame:
    """Build one numeric feature vector per stay, with element names in the column metadata under ``terms``."""
    df, feature_kinds = _read_extract(spark, data_dir)
    preprocessor = Preprocessor.fit(
        df.filter(periods.is_training()), feature_kinds.names
    )
    features_col = preprocessor.vector().alias(
        "features", metadata={"terms": preprocessor.terms}
    )
    return df.select(
        "stay_id", periods.is_training().alias("is_training"), features_col
    )


def _read_extract(spark: SparkSession, data_dir: str) -> tuple[DataFrame, FeatureKinds]:
    df = read_processed(spark, data_dir)
    return df, FeatureKinds.of(df.schema, get_extract_feature_names(df))


def _to_long_format(
    rows: DataFrame, feature_exprs: dict[str, str], struct_fields: str
) -> DataFrame:
    return melt(rows, ["stay_id"], feature_exprs, f"STRUCT<{struct_fields}>").select(
        "stay_id", "feature", "value.*"
    )
