"""Batch scoring with a saved model, from either precomputed features or the raw tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from staycast.cohort.labels import CURRENT_SCHEME, label_stays
from staycast.cohort.splits import SPLIT
from staycast.columns import LABEL, require_columns
from staycast.errors import SchemaError
from staycast.evaluation.comparison import MODEL, Evaluation
from staycast.evaluation.metrics import with_correctness
from staycast.evaluation.reports import write_reports
from staycast.features.catalog import SOURCES
from staycast.features.events import EarlyEvents
from staycast.features.frame import featurise
from staycast.features.leakage import require_same_features
from staycast.functions.parsing import parse_field, parse_number_or_flag
from staycast.models.bundle import ModelBundle
from staycast.operators.sizing import repartition_small_scan
from staycast.sources import files
from staycast.sources.delimited import read_csv_as_strings
from staycast.sources.raw import RawTables, is_parquet
from staycast.sources.schemas import DOUBLE, LONG, TEXT

SCORING_ID_COLUMNS = ("subject_id", "stay_id")
PREDICTIONS_TABLE = "predictions.parquet"


def score_file(
    spark: SparkSession,
    bundle_dir: files.Location,
    input_path: files.Location,
    output_dir: files.Location,
) -> DataFrame:
    """Score labelled feature rows with a saved bundle, then write the predictions and evaluation reports."""
    bundle = ModelBundle.load(spark, bundle_dir)
    scored_df = bundle.score(
        read_scoring_input(spark, input_path, bundle), (*SCORING_ID_COLUMNS, LABEL)
    )
    predictions_df = write_predictions(with_correctness(scored_df), output_dir)
    evaluation_df = predictions_df.withColumns(
        {MODEL: F.lit(bundle.classifier.name), SPLIT: F.lit("scored")}
    )
    write_reports(Evaluation.of(evaluation_df), output_dir)
    return predictions_df


def read_scoring_input(
    spark: SparkSession, path: files.Location, bundle: ModelBundle
) -> DataFrame:
    """Read IDs, labels and the bundle's features from Parquet or CSV. CSV columns are parsed by feature kind.

    If the input has ``los`` but no label, the label is derived from it and stays without a valid ``los`` are dropped.
    """
    path = files.require(spark, path, "Input to score")
    df = repartition_small_scan(
        spark.read.parquet(path)
        if is_parquet(path)
        else read_csv_as_strings(spark, path)
    )
    needs_label = LABEL not in df.columns and "los" in df.columns
    non_feature_types = dict.fromkeys(SCORING_ID_COLUMNS, LONG) | (
        {"los": DOUBLE} if needs_label else {LABEL: LONG}
    )
    require_columns(df.columns, [*non_feature_types, *bundle.features.names], path)
    df = df if is_parquet(path) else _parse_fields(df, non_feature_types, bundle)
    return label_stays(df) if needs_label else df


def score_from_raw(
    raw: RawTables, stays_df: DataFrame, bundle: ModelBundle
) -> DataFrame:
    """Build features from raw tables with the bundle's recipe and score the stays. Ongoing stays get a null label."""
    if bundle.recipe is None:
        raise SchemaError(
            "The model was not trained on features from raw tables, so it cannot rebuild them"
        )
    early_events = EarlyEvents(
        raw, stays_df.withColumn(LABEL, CURRENT_SCHEME.category()), bundle.recipe.hours
    ).with_span()
    sources = [source for source in SOURCES if source.name in bundle.recipe.sources]
    feature_frame = featurise(early_events, sources, bundle.recipe.vocabulary)
    require_same_features(bundle.features.names, feature_frame.features)
    return bundle.score(feature_frame.rows, (*SCORING_ID_COLUMNS, LABEL))


def write_predictions(
    predictions_df: DataFrame, output_dir: files.Location
) -> DataFrame:
    """Overwrite the predictions table in ``output_dir`` and return a DataFrame that reads it back."""
    path = files.child(output_dir, PREDICTIONS_TABLE)
    predictions_df.write.parquet(path, mode="overwrite")
    return predictions_df.sparkSession.read.schema(predictions_df.schema).parquet(path)


def _parse_fields(
    df: DataFrame, non_feature_types: Mapping[str, DataType], bundle: ModelBundle
) -> DataFrame:
    column_types = {
        **non_feature_types,
        **dict.fromkeys(bundle.features.categorical, TEXT),
    }
    return df.select(
        *(
            parse_field(name, data_type).alias(name)
            for name, data_type in column_types.items()
        ),
        *(parse_number_or_flag(name).alias(name) for name in bundle.features.numeric),
    )
