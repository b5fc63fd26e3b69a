"""Tests for evaluation metrics and reports."""

import numpy as np
import pandas as pd
import pytest

from staycast.columns import CLASSES, LABEL, PREDICTION, PROBABILITIES
from staycast.evaluation import auc, metrics
from staycast.evaluation.comparison import Evaluation, leaderboard
from staycast.operators.reshape import union_all
from tests.support.brute_force import pairwise_auc
from tests.support.comparison import collect_sorted
from tests.support.tables import table

pytestmark = pytest.mark.usefixtures("spark")

FAIR_CONFUSION_MATRIX = [[6, 2, 0], [3, 3, 0], [1, 1, 4]]
POOR_CONFUSION_MATRIX = [[8, 0, 0], [6, 0, 0], [6, 0, 0]]


def predictions_with(confusion: list[list[int]], model: str = "fair"):
    pairs = [pair for pair, count in np.ndenumerate(confusion) for _ in range(count)]
    schema = f"model STRING, split STRING, stay_id BIGINT, {LABEL} BIGINT, {PREDICTION} BIGINT"
    return table(
        schema, [(model, "test", stay_id, *pair) for stay_id, pair in enumerate(pairs)]
    )


def create_predictions(spark, labels: np.ndarray, scores: np.ndarray):
    return spark.createDataFrame(
        pd.DataFrame(scores, columns=PROBABILITIES).assign(**{LABEL: labels})
    )


def test_metrics_match_hand_computed_values():
    confusion_df = metrics.confusion_table(predictions_with(FAIR_CONFUSION_MATRIX))
    assert collect_sorted(confusion_df.select(LABEL, *metrics.CONFUSION_COLUMNS)) == [
        (label, *row) for label, row in enumerate(FAIR_CONFUSION_MATRIX)
    ]
    macro_f1 = (2 / 3 + 1 / 2 + 4 / 5) / 3
    weighted_f1 = (8 * 2 / 3 + 6 / 2 + 6 * 4 / 5) / 20
    assert metrics.summary_metrics(confusion_df).first() == pytest.approx(
        (20, 0.65, macro_f1, weighted_f1, 23 / 36)
    )
    expected = {
        "0": (0.6, 0.75, 2 / 3, 8),
        "1": (0.5, 0.5, 0.5, 6),
        "2": (1.0, 2 / 3, 0.8, 6),
        "accuracy": (0.65, 0.65, 0.65, 20),
        "macro avg": (0.7, 23 / 36, macro_f1, 20),
        "weighted avg": (0.69, 0.65, weighted_f1, 20),
    }
    report = {
        row.entry: row[1:]
        for row in metrics.classification_report(confusion_df).collect()
    }
    assert report == {
        entry: pytest.approx(values) for entry, values in expected.items()
    }


def test_averaged_metrics_handle_absent_classes_differently():
    confusion_df = metrics.confusion_table(predictions_with([[3, 1, 0]]))
    summary = metrics.summary_metrics(confusion_df).first()
    all_classes_macro_f1 = (
        metrics.classification_report(confusion_df)
        .where("entry = 'macro avg'")
        .first()
        .f1
    )
    assert (
        summary.balanced_accuracy,
        summary.macro_f1,
        all_classes_macro_f1,
    ) == pytest.approx((3 / 4, 3 / 7, 2 / 7))


def test_null_and_unknown_predictions_count_as_misclassified():
    predictions_df = table(
        f"{LABEL} BIGINT, {PREDICTION} BIGINT",
        [(0, 0), (1, 1), (1, 3), (2, None), (None, 1)],
    )
    summary = metrics.summary_metrics(metrics.confusion_table(predictions_df)).first()
    assert summary == pytest.approx((4, 0.5, (1 + 2 / 3) / 4, (1 + 4 / 3) / 4, 0.5))


def test_class_scores_use_long_format_with_display_labels():
    scores_df = metrics.class_scores(
        metrics.confusion_table(predictions_with(FAIR_CONFUSION_MATRIX))
    ).where(f"{LABEL} = 2")
    expected = {"f1": 0.8, "precision": 1.0, "recall": 2 / 3}
    assert collect_sorted(scores_df) == [
        (2, "Class 2: >7 days", 6, *entry) for entry in expected.items()
    ]


def test_class_distribution_includes_classes_with_no_predictions():
    distribution_df = metrics.class_distribution(
        metrics.confusion_table(predictions_with(POOR_CONFUSION_MATRIX))
    ).drop("label")
    assert collect_sorted(distribution_df) == [
        (0, 8, 20, 0.4, 1.0),
        (1, 6, 0, 0.3, 0.0),
        (2, 6, 0, 0.3, 0.0),
    ]


def test_error_analysis_sample_lists_misclassified_rows_first():
    sample_df = metrics.sample_for_error_analysis(
        predictions_with([[3, 2, 0]]), ["model"], limit=3
    )
    assert collect_sorted(sample_df.select("position", "stay_id", "correct")) == [
        (1, 3, False),
        (2, 4, False),
        (3, 0, True),
    ]


@pytest.mark.usefixtures("without_coalescing")
@pytest.mark.parametrize("shape", ["smooth", "tied", "constant", "crowded"])
def test_auc_matches_pairwise_reference(spark, shape):
    rng = np.random.default_rng(0)
    labels = rng.integers(0, 3, 900)
    base_scores = (rng.random((900, 3)) + 0.5 * np.eye(3)[labels]) / 1.5
    scores = {
        "smooth": base_scores,
        "tied": base_scores.round(1),
        "constant": 0 * base_scores,
        "crowded": 0.5 + base_scores * 1e-9,
    }[shape]
    expected = [pairwise_auc(scores[:, label], labels == label) for label in CLASSES]
    predictions_df = create_predictions(spark, labels, scores)
    exact_rows = collect_sorted(auc.class_auc(predictions_df))
    approx_rows = collect_sorted(auc.approx_class_auc(predictions_df))
    assert [row[-1] for row in exact_rows] == pytest.approx(expected, abs=1e-12)
    assert [row[-1] for row in approx_rows] == pytest.approx(expected, abs=0.005)


def test_absent_class_yields_null_class_and_average_auc(spark):
    class_auc_df = auc.class_auc(
        create_predictions(spark, np.array([0, 1]), np.eye(3)[:2])
    )
    assert collect_sorted(class_auc_df) == [
        (0, 1, 1, 1.0),
        (1, 1, 1, 1.0),
        (2, 0, 2, None),
    ]
    assert auc.average_auc(class_auc_df).first() == (2, None, None)


@pytest.fixture(scope="module")
def evaluation(spark) -> Evaluation:
    return Evaluation.of(
        union_all(
            map(
                predictions_with,
                (POOR_CONFUSION_MATRIX, FAIR_CONFUSION_MATRIX, FAIR_CONFUSION_MATRIX),
                ("poor", "fair", "equal"),
            )
        )
    )


def test_ranks_models_by_macro_f1_then_name_without_probabilities(evaluation):
    ranks_df = evaluation.comparison().select(
        "model_rank", "model", "roc_auc_ovr_macro"
    )
    assert collect_sorted(ranks_df) == [
        (1, "equal", None),
        (2, "fair", None),
        (3, "poor", None),
    ]
    assert collect_sorted(
        leaderboard(evaluation.comparison()).where("is_leader").groupBy("model").count()
    ) == [("equal", 4)]
