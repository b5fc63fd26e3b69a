"""Tests for text statistics, learned quality rules and the kernel classifier."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from staycast.llm import jobs, jobs_sql
from staycast.llm.calibration import ScoreBins, fit_isotonic
from staycast.llm.quality_rules import DecisionList
from staycast.llm.quality_score import FourierFeatures, QualityClassifier
from staycast.llm.statistics import COUNT_DESCRIPTIONS, with_text_statistics
from tests.llm.brute_force import compute_base_counts
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    create_edge_case_documents,
    generate_text,
)
from tests.support.comparison import assert_same_rows, collect_sorted, run_duckdb_sql

pytestmark = pytest.mark.usefixtures("spark")

BASE_COUNT_COLUMNS = list(COUNT_DESCRIPTIONS)[:5]


def generate_labelled_counts(spark, n_rows: int, seed: int, label_fn):
    """Generate synthetic counts for 100-word texts, labelled by ``label_fn(counts, random_values)``."""
    rng = np.random.default_rng(seed)
    counts = pd.DataFrame(
        {
            name: rng.integers(0, 40, n_rows)
            for name in ("n_symbols", "n_digits", "n_top_word")
        }
    )
    fixed_counts = dict.fromkeys(COUNT_DESCRIPTIONS.keys() - set(counts), 0) | {
        "n_words": 100,
        "word_chars": 500,
    }
    quality = label_fn(counts, rng.random(n_rows)).astype(int)
    return spark.createDataFrame(
        counts.assign(**fixed_counts, quality=quality, doc_id=np.arange(n_rows))
    )


def test_base_counts_match_brute_force():
    rng = np.random.default_rng(0)
    texts = [
        "".join(rng.choice([*"ab é#\n\r\t\x0b\x1c\x85"], rng.integers(0, 60)))
        for _ in range(300)
    ]
    rows = with_text_statistics(
        documents(texts).unionByName(
            create_edge_case_documents(), allowMissingColumns=True
        )
    ).collect()
    assert [tuple(row[name] for name in BASE_COUNT_COLUMNS) for row in rows] == [
        compute_base_counts(row.text) for row in rows
    ]


def test_recovers_ground_truth_conjunctions_from_noisy_labels(spark):
    def is_good(counts, random_values):
        return ~(
            (counts.n_symbols > 30)
            | ((counts.n_digits > 20) & (counts.n_top_word <= 10))
        ) ^ (random_values < noise_rate)

    noise_rate = 0.02
    train_df = generate_labelled_counts(spark, 3000, 0, is_good)
    rules = DecisionList.fit(train_df)
    noise_rate = 0
    predictions = rules.apply(
        generate_labelled_counts(spark, 2000, 1, is_good)
    ).toPandas()
    assert (predictions.kept == predictions.quality).mean() > 0.99
    assert len(rules.rules) <= 4
    assert "drop if symbols_per_word > 0.305" in set(predictions.rule)
    assert DecisionList.fit(train_df.repartition(3)) == rules


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(0).normal(size=(30, 4))
    features = FourierFeatures.draw(np.zeros(4), np.ones(4), 20_000, 2.0, seed=1).of(
        points
    )
    kernel = np.exp(-((points[:, None] - points) ** 2).sum(axis=2) / 8)
    np.testing.assert_allclose(features @ features.T, kernel, atol=0.03)


def test_isotonic_regression_pools_adjacent_violators():
    bins = ScoreBins(
        np.arange(4.0),
        rows=np.array([10.0, 10, 30, 10]),
        positives=np.array([1.0, 8, 12, 9]),
    )
    assert fit_isotonic(bins).tolist() == [0.1, 0.5, 0.5, 0.9]


def test_classifier_learns_nonlinear_boundary_and_is_calibrated(spark):
    def is_good(counts, random_values):
        return random_values < np.where(
            np.hypot(counts.n_symbols - 20, counts.n_digits - 20) < 15, 0.9, 0.2
        )

    classifier = QualityClassifier.fit(
        generate_labelled_counts(spark, 6000, 0, is_good).repartition(3)
    )
    scored = classifier.score(
        generate_labelled_counts(spark, 4000, 1, is_good)
    ).toPandas()
    bin_means = scored.groupby(scored.score > 0.5)[["score", "quality"]].mean()
    assert ((scored.score > 0.5) == scored.quality).mean() > 0.8
    np.testing.assert_allclose(bin_means.score, bin_means.quality, atol=0.04)


def test_models_fit_and_score_all_edge_case_rows():
    statistics = with_text_statistics(create_edge_case_documents()).withColumn(
        "quality", F.expr("int(doc_id > 3)")
    )
    predictions = (
        DecisionList.fit(statistics)
        .apply(QualityClassifier.fit(statistics).score(statistics))
        .toPandas()
    )
    assert len(predictions) == len(EDGE_CASE_ROWS)
    assert predictions.score.between(0, 1).all()
    assert (
        predictions.base_failed[predictions.text.isna()].all()
        and not predictions.kept[predictions.base_failed].any()
    )


def test_empty_training_set_falls_back_to_base_rule_and_neutral_scores():
    empty_df = with_text_statistics(documents([])).withColumn("quality", F.lit(1))
    rules = DecisionList.fit(empty_df)
    classifier = QualityClassifier.fit(empty_df)
    predictions = rules.apply(
        classifier.score(
            with_text_statistics(
                documents([generate_text(49, 0), generate_text(50, 0)])
            )
        )
    )
    assert collect_sorted(predictions.select("doc_id", "kept", "score")) == [
        (0, False, 0.5),
        (1, True, 0.5),
    ]
    assert rules.apply(classifier.score(empty_df)).collect() == []


def test_rules_match_sql_counts_and_drop_low_quality_sample_documents(spark, data_dir):
    actual = jobs.apply_quality_rules(spark, data_dir)
    expected = run_duckdb_sql(data_dir, jobs_sql.BASE_QUALITY_COUNTS)
    assert_same_rows(actual.select(expected.column_names), expected)
    labelled = (
        actual.where("NOT base_failed")
        .toPandas()
        .merge(pd.read_parquet(f"{data_dir}/labels.parquet"))
    )
    assert (labelled.kept == labelled.quality).mean() > 0.98


def test_classifier_is_accurate_on_held_out_sample_documents(spark, data_dir):
    scored = jobs.score_quality(spark, data_dir).where("held_out").toPandas()
    labelled = scored.merge(pd.read_parquet(f"{data_dir}/labels.parquet"))
    assert (labelled.predicted == labelled.quality).groupby(
        labelled.quality
    ).mean().min() > 0.85
