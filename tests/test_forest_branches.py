"""Tests for random forests whose trees are too large to store as objects on the driver."""

from dataclasses import replace

import numpy as np
import pytest

from staycast.columns import LABEL, PROBABILITIES
from staycast.models import branches
from staycast.models.boosting.binning import Binning
from staycast.models.bundle import ModelBundle
from staycast.models.forest import ForestSettings, RandomForest
from staycast.models.training_set import TrainingSet
from tests.support.brute_force import has_valid_predictions, macro_auc
from tests.support.comparison import collect_sorted
from tests.support.tables import generate_synthetic_features

SETTINGS = ForestSettings(trees=12)


@pytest.fixture(scope="module")
def training(spark) -> TrainingSet:
    return TrainingSet.prepare(
        generate_synthetic_features(3000),
        ["unit", "severity", "swing", "noise_0", "noise_1"],
    )


@pytest.fixture(scope="module")
def bundle(training) -> ModelBundle:
    return ModelBundle(
        training.preprocessor, RandomForest.fit(training, settings=SETTINGS)
    )


def test_large_trees_are_fully_grown_with_only_top_levels_stored_as_objects(bundle):
    forest = bundle.classifier
    assert sum(model.totalNumNodes for model in forest.groves) <= 15 * SETTINGS.trees
    assert (
        sum(np.count_nonzero(subtrees.child < 0) for subtrees in forest.branches)
        > 200 * SETTINGS.trees
    )
    predictions_pdf = bundle.score(
        generate_synthetic_features(500, seed=1), [LABEL]
    ).toPandas()
    assert has_valid_predictions(predictions_pdf)
    assert macro_auc(predictions_pdf) > 0.8


def test_save_and_load_preserves_subtrees(spark, bundle, tmp_path):
    features_df = generate_synthetic_features(100, seed=2)
    bundle.save(spark, tmp_path)
    loaded_bundle = ModelBundle.load(spark, tmp_path)
    assert collect_sorted(
        loaded_bundle.score(features_df.repartition(3), ["stay_id"])
    ) == collect_sorted(bundle.score(features_df, ["stay_id"]))


def test_subtrees_are_independent_of_partitioning_and_shuffle_size(
    training, bundle, monkeypatch
):
    monkeypatch.setattr(branches, "SHUFFLE_BYTES", 200_000)
    repartitioned_forest = RandomForest.fit(
        replace(training, rows=training.rows.repartition(3)), settings=SETTINGS
    )
    assert len(repartitioned_forest.branches) > len(bundle.classifier.branches)
    prediction_pdfs = (
        forest.score(training.rows).toPandas().sort_values("stay_id")
        for forest in (repartitioned_forest, bundle.classifier)
    )
    np.testing.assert_allclose(
        *(pdf[list(PROBABILITIES)] for pdf in prediction_pdfs), atol=1e-12
    )


def test_each_node_uses_valid_split_with_lowest_gini_impurity():
    def weighted_gini(mask: np.ndarray) -> float:
        class_totals = np.bincount(targets[mask], weights[mask])
        return class_totals.sum() * (
            1 - ((class_totals / class_totals.sum()) ** 2).sum()
        )

    def split_gain(node: int, feature: int, threshold: int) -> float:
        node_mask = nodes == node
        left_mask = bins[:, feature] <= threshold
        if (
            min(
                sample_counts[node_mask & left_mask].sum(),
                sample_counts[node_mask & ~left_mask].sum(),
            )
            < 5
        ):
            return 0
        return (
            weighted_gini(node_mask)
            - weighted_gini(node_mask & left_mask)
            - weighted_gini(node_mask & ~left_mask)
        ) / weights[node_mask].sum()

    rng = np.random.default_rng(0)
    nodes = np.repeat(np.arange(5), [2, 9, 150, 3, 36])
    bins = rng.integers(0, 8, (200, 3), np.uint8)
    targets = rng.integers(0, 3, 200)
    sample_counts = rng.integers(1, 4, 200)
    weights = sample_counts * np.array([0.5, 1.1, 4.0])[targets]
    grower = branches.SubtreeGrower(
        Binning([]), n_classes=3, min_leaf_rows=5, levels=1, seed=0
    )
    for node, (feature, threshold, actual_gain) in enumerate(
        zip(*grower._best_cuts(bins, nodes, targets, weights, sample_counts))
    ):
        best_gain = max(split_gain(node, *candidate) for candidate in np.ndindex(3, 8))
        assert (
            max(actual_gain, 0),
            split_gain(node, feature, threshold),
        ) == pytest.approx((best_gain, best_gain))
