"""Tests for the model jobs with their full default settings, evaluated on held-out stays."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from staycast.columns import LABEL
from staycast.models.bundle import ModelBundle
from staycast.models.scoring import SCORING_ID_COLUMNS, score_from_raw
from staycast.plans import scoring
from staycast.sources.raw import RawTables, processed_path, read_processed
from staycast.sources.schemas import STAYS
from tests.support.brute_force import has_valid_predictions, macro_auc
from tests.support.comparison import assert_same_rows


@pytest.fixture(scope="module")
def extract(data_dir) -> pd.DataFrame:
    return pd.read_parquet(f"{data_dir}/modeling_dataset.parquet").query("los >= 0")


def test_saved_model_scores_held_out_stays(spark, data_dir, extract):
    predictions_pdf = scoring.score_with_saved_model(spark, data_dir).toPandas()
    assert sorted(predictions_pdf.stay_id) == sorted(extract.stay_id)
    assert predictions_pdf.correct.equals(
        predictions_pdf.predicted_los_category == predictions_pdf[LABEL]
    )
    assert (
        macro_auc(
            predictions_pdf[
                predictions_pdf.stay_id.isin(extract.query("intime >= '2164'").stay_id)
            ]
        )
        > 0.65
    )


def test_stream_scoring_matches_batch_scoring(spark, data_dir, tmp_path):
    streamed_df = scoring.stream_scoring(spark, data_dir, str(tmp_path))
    bundle = ModelBundle.load(spark, tmp_path / scoring.BUNDLE_FOLDER)
    assert_same_rows(
        streamed_df, bundle.score(read_processed(spark, data_dir), SCORING_ID_COLUMNS)
    )


def test_resumed_stream_reuses_saved_model(spark, data_dir, tmp_path):
    features_df = read_processed(spark, data_dir)
    output_dir = tmp_path / "scores"
    for batch_index in range(2):
        features_df.where(f"stay_id % 2 = {batch_index}").write.parquet(
            processed_path(tmp_path), mode="append"
        )
        streamed_df = scoring.stream_scoring(spark, str(tmp_path), str(output_dir))
    assert_same_rows(
        streamed_df,
        ModelBundle.load(spark, output_dir / scoring.BUNDLE_FOLDER).score(
            features_df, SCORING_ID_COLUMNS
        ),
    )


def test_scoring_new_stays_from_raw_ignores_outcome_columns(spark, data_dir, tmp_path):
    predictions_df = scoring.score_new_stays_from_raw(spark, data_dir, str(tmp_path))
    assert has_valid_predictions(predictions_df.toPandas())
    assert macro_auc(predictions_df.dropna().toPandas()) > 0.58

    raw = RawTables(spark, data_dir)
    ongoing_stays_df = (
        raw.read(STAYS)
        .where("year(intime) >= 2164")
        .withColumn("los", F.expr("double(NULL)"))
        .drop("outtime")
    )
    unlabelled_predictions_df = score_from_raw(
        raw, ongoing_stays_df, ModelBundle.load(spark, tmp_path / scoring.BUNDLE_FOLDER)
    )
    assert_same_rows(unlabelled_predictions_df.drop(LABEL), predictions_df.drop(LABEL))
