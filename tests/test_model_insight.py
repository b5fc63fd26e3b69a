"""Tests for feature importance, drift and confidence intervals."""

import math
from datetime import datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from staycast.columns import LABEL, PREDICTION, PROBABILITIES
from staycast.errors import DataQualityError
from staycast.evaluation import intervals
from staycast.evaluation.auc import average_auc, class_auc
from staycast.evaluation.intervals import metric_intervals
from staycast.evaluation.metrics import confusion_table, summary_metrics
from staycast.functions.numbers import seeded_hash
from staycast.models.bundle import ModelBundle
from staycast.models.drift import compute_feature_drift
from staycast.models.importance import permutation_importance
from staycast.models.logistic import Logistic
from tests.support.brute_force import macro_auc, softmax
from tests.support.comparison import assert_same_rows, collect_sorted
from tests.support.tables import generate_synthetic_features, table

pytestmark = pytest.mark.usefixtures("spark")


def test_permutation_importance_reflects_feature_signal():
    train_df, test_df = (
        generate_synthetic_features(600, seed=seed).selectExpr("*", "1D AS constant")
        for seed in (0, 1)
    )
    bundle = ModelBundle.fit(
        train_df, ["unit", "severity", "noise_0", "constant"], Logistic.name
    )
    importance_df = permutation_importance(bundle, test_df, shuffles=2)
    importance_pdf = importance_df.toPandas().set_index("feature")
    assert importance_pdf.baseline_auc.tolist() == pytest.approx(
        [macro_auc(bundle.score(test_df, [LABEL]).toPandas())] * 4
    )
    assert importance_pdf.importance_rank[["severity", "unit"]].tolist() == [1, 2]
    assert (
        abs(importance_pdf.importance["noise_0"])
        < 0.01
        < 0.2
        < importance_pdf.importance["severity"]
    )
    assert importance_pdf.drops["constant"] == pytest.approx([0, 0], abs=1e-9)
    assert (
        importance_pdf.importance_std["severity"]
        == pytest.approx(np.std(importance_pdf.drops["severity"]))
        != 0
    )
    assert_same_rows(
        permutation_importance(bundle, test_df.repartition(3), shuffles=2),
        importance_df,
    )
    absent_class_importance_df = permutation_importance(
        bundle, test_df.where(f"{LABEL} < 2"), shuffles=1
    )
    assert set(collect_sorted(absent_class_importance_df.drop("feature"))) == {
        (None,) * 5
    }


def test_drift_is_zero_for_identical_distribution_and_counts_unseen_values():
    values_by_year = {
        2160: [("a", 1.0), ("b", 2.0)],
        2165: [("b", 1.0), ("a", 2.0)],
        2166: [("c", math.nan), ("d", 2.0)],
    }
    records = [
        (datetime(year, 6, 1), *row)
        for year, rows in values_by_year.items()
        for row in rows
    ]
    features_df = table("intime TIMESTAMP_NTZ, ward STRING, dose DOUBLE", records)
    half_shift_psi, full_shift_psi = (
        (fraction - 1e-4) * math.log(fraction / 1e-4) for fraction in (0.5, 1)
    )
    assert collect_sorted(compute_feature_drift(features_df, ["ward", "dose"])) == [
        (2165, "dose", 2, 0, 0, 0.0),
        (2165, "ward", 2, 0, 0, 0.0),
        (2166, "dose", 2, 1, 0, pytest.approx(2 * half_shift_psi)),
        (2166, "ward", 2, 0, 2, pytest.approx(2 * half_shift_psi + full_shift_psi)),
    ]
    with pytest.raises(DataQualityError, match="no rows"):
        compute_feature_drift(features_df.where("year(intime) > 2164"), ["ward"])


def test_intervals_match_patient_level_bootstrap(spark):
    rng = np.random.default_rng(0)
    labels = rng.integers(0, 3, 60).repeat(2)
    probabilities = softmax(
        np.eye(3)[labels] + rng.normal(size=(60, 3)).repeat(2, axis=0)
    )
    columns = {
        LABEL: labels,
        PREDICTION: probabilities.argmax(axis=1),
        "subject_id": np.arange(120) // 2,
        "model": "fair",
    }
    predictions_pdf = pd.DataFrame(probabilities, columns=PROBABILITIES).assign(
        **columns
    )
    baseline_pdf = predictions_pdf.assign(
        model="blind", **{PREDICTION: 0}, **dict.fromkeys(PROBABILITIES, 1 / 3)
    )
    intervals_pdf = (
        metric_intervals(
            spark.createDataFrame(pd.concat([predictions_pdf, baseline_pdf]))
        )
        .toPandas()
        .set_index(["model", "metric"])
    )

    bootstrap_aucs = [
        macro_auc(predictions_pdf.iloc[2 * rng.integers(0, 60, 60)])
        for _ in range(2000)
    ]
    low, high = np.percentile(bootstrap_aucs, [2.5, 97.5])
    auc_row = intervals_pdf.loc["fair", "roc_auc_ovr_macro"]
    assert (len(intervals_pdf), auc_row.n_patients, auc_row.estimate) == (
        10,
        60,
        pytest.approx(macro_auc(predictions_pdf)),
    )
    assert (auc_row.ci_low, auc_row.ci_high) == pytest.approx(
        (low, high), abs=0.1 * (high - low)
    )
    assert (auc_row.share_best, *intervals_pdf.loc["blind", "roc_auc_ovr_macro"]) == (
        1,
        60,
        0.5,
        0.5,
        0.5,
        0,
    )


@pytest.mark.usefixtures("without_coalescing")
def test_intervals_match_naive_bootstrap_without_materialising_resampled_rows(
    spark, monkeypatch
):
    def confusion_table_spy(df, *args, **kwargs):
        row_counts.append(df.count())
        return confusion_table(df, *args, **kwargs)

    rng = np.random.default_rng(0)
    n_patients = 400
    group_keys = ["model", "resample"]
    row_counts = []
    scores = rng.choice([math.nan, *[0.5] * 30, *rng.random(60)], (3000, 3)).tolist()
    classes = rng.choice([0, 1, 2, None], (3000, 2)).tolist()
    columns = [
        "model STRING",
        *(f"{name} BIGINT" for name in ("subject_id", LABEL, PREDICTION)),
    ]
    schema = ", ".join([*columns, *(f"{name} DOUBLE" for name in PROBABILITIES)])
    predictions_df = table(
        schema,
        [("aab"[i % 3], i % n_patients, *classes[i], *scores[i]) for i in range(3000)],
    )
    monkeypatch.setattr(intervals, "confusion_table", confusion_table_spy)
    monkeypatch.setattr(intervals, "DRAWS_PER_BLOCK", 1000)
    interval_rows = metric_intervals(predictions_df, resamples=20, seed=7).collect()
    assert len(interval_rows) == 10
    assert max(row_counts) < 3000 * 20 / 5

    sampled_subject_id = F.pmod(seeded_hash("id", 7, "resample"), n_patients).alias(
        "subject_id"
    )
    resampled_df = (
        spark.range(n_patients, 21 * n_patients)
        .select(F.expr(f"id DIV {n_patients} AS resample"), sampled_subject_id)
        .join(predictions_df, "subject_id")
    )
    auc_df = average_auc(class_auc(resampled_df, group_keys), group_keys).drop("n_rows")
    expected_pdf = (
        summary_metrics(confusion_table(resampled_df, group_keys), group_keys)
        .join(auc_df, group_keys)
        .toPandas()
    )
    for row in interval_rows:
        expected_bounds = np.percentile(
            expected_pdf[expected_pdf.model == row.model][row.metric], [2.5, 97.5]
        )
        assert [row.ci_low, row.ci_high] == pytest.approx(expected_bounds, abs=1e-12)
    assert metric_intervals(predictions_df.where("subject_id < 0")).isEmpty()
