"""Backtests of saved models: fit on the training period, save the bundle, and score using only the saved artifacts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staycast.audits.predictions import count_changed_predictions
from staycast.cohort.labels import label_stays
from staycast.cohort.splits import DEFAULT_TEMPORAL_SPLIT, TemporalSplit
from staycast.features.events import EarlyEvents
from staycast.features.frame import ModelingFrame, get_extract_feature_names, featurise
from staycast.models.boosting.model import BoostedTrees
from staycast.models.bundle import ModelBundle
from staycast.models.drift import compute_feature_drift
from staycast.models.importance import permutation_importance
from staycast.models.logistic import Logistic
from staycast.models.scoring import score_file, score_from_raw, write_predictions
from staycast.plans.inputs import read_processed_frame
from staycast.sources import files
from staycast.sources.raw import RawTables, processed_path, read_processed
from staycast.sources.schemas import STAYS
from staycast.sources.workspace import new_scratch_path
from staycast.streaming.arrivals import read_parquet_stream
from staycast.streaming.scoring import StreamingPredictions

BUNDLE_FOLDER = "bundle"


def model_bundle_roundtrip(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model: str = Logistic.name,
    periods: TemporalSplit = DEFAULT_TEMPORAL_SPLIT,
) -> DataFrame:
    """Save and reload a bundle, then report its features and how many predictions the round trip changed."""
    frame = read_processed_frame(spark, data_dir)
    fitted, bundle_dir = _fit_and_save(
        frame, model, periods, output_dir or new_scratch_path(spark, "backtest")
    )
    loaded = ModelBundle.load(spark, bundle_dir)
    n_changed = count_changed_predictions(
        *(bundle.score(frame.rows, ["stay_id"]) for bundle in (fitted, loaded))
    )
    return loaded.describe(spark).withColumn(
        "changed_predictions", F.lit(n_changed).cast("long")
    )


def score_with_saved_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model: str = Logistic.name,
    periods: TemporalSplit = DEFAULT_TEMPORAL_SPLIT,
) -> DataFrame:
    """Batch score every labelled stay in the processed extract, and write metrics and classification reports."""
    backtest_dir = output_dir or new_scratch_path(spark, "backtest")
    _, bundle_dir = _fit_and_save(
        read_processed_frame(spark, data_dir), model, periods, backtest_dir
    )
    return score_file(spark, bundle_dir, processed_path(data_dir), backtest_dir)


def score_new_stays_from_raw(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model: str = Logistic.name,
    periods: TemporalSplit = DEFAULT_TEMPORAL_SPLIT,
) -> DataFrame:
    """Score the stays after the training period, including ongoing stays, directly from the raw tables."""
    raw_tables = RawTables(spark, data_dir)
    backtest_dir = output_dir or new_scratch_path(spark, "backtest")
    stays_df = raw_tables.read(STAYS)
    train_frame = featurise(
        EarlyEvents(
            raw_tables, label_stays(stays_df).filter(periods.is_training())
        ).with_span()
    )
    _, bundle_dir = _fit_and_save(
        train_frame.write(files.child(backtest_dir, "training")),
        model,
        periods,
        backtest_dir,
    )
    predictions_df = score_from_raw(
        raw_tables,
        stays_df.filter(periods.is_later()),
        ModelBundle.load(spark, bundle_dir),
    )
    return write_predictions(predictions_df, backtest_dir)


def feature_importance(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model: str = BoostedTrees.name,
    periods: TemporalSplit = DEFAULT_TEMPORAL_SPLIT,
) -> DataFrame:
    """Compute permutation importance: the drop in AUC on post-training stays when each feature is shuffled."""
    frame = read_processed_frame(spark, data_dir)
    _, bundle_dir = _fit_and_save(
        frame, model, periods, output_dir or new_scratch_path(spark, "backtest")
    )
    return permutation_importance(
        ModelBundle.load(spark, bundle_dir), frame.rows.filter(periods.is_later())
    )


def feature_drift_report(
    spark: SparkSession, data_dir: str, periods: TemporalSplit = DEFAULT_TEMPORAL_SPLIT
) -> DataFrame:
    """Measure feature drift between the training period and each later year, to help decide when to retrain."""
    extract_df = read_processed(spark, data_dir)
    return compute_feature_drift(
        extract_df, get_extract_feature_names(extract_df), periods
    )


def stream_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model: str = Logistic.name,
    periods: TemporalSplit = DEFAULT_TEMPORAL_SPLIT,
) -> DataFrame:
    """Score the processed extract as a stream, including unlabelled rows. A resumed stream reuses its saved model."""
    job = StreamingPredictions(spark, output_dir or new_scratch_path(spark, "backtest"))
    bundle_dir = files.child(job.folder, BUNDLE_FOLDER)
    if not ModelBundle.is_saved(spark, bundle_dir):
        _fit_and_save(read_processed_frame(spark, data_dir), model, periods, job.folder)
    stream_df = read_parquet_stream(
        spark, processed_path(data_dir), read_processed(spark, data_dir).schema
    )
    job.start(stream_df, bundle_dir).awaitTermination()
    return job.read()


def _fit_and_save(
    frame: ModelingFrame, model: str, periods: TemporalSplit, output_dir: str
) -> tuple[ModelBundle, str]:
    bundle = ModelBundle.fit(
        frame.rows.filter(periods.is_training()), frame.features, model, frame.recipe
    )
    bundle_dir = files.child(output_dir, BUNDLE_FOLDER)
    bundle.save(frame.rows.sparkSession, bundle_dir)
    return bundle, bundle_dir
