"""Tests for gradient-boosted trees and their hyperparameter search."""

from dataclasses import replace

import numpy as np
import pytest

from staycast.columns import LABEL
from staycast.models.boosting import tiles as tiling
from staycast.models.boosting import training as boosting
from staycast.models.boosting.binning import Binning, feature_quantiles
from staycast.models.boosting.model import BoostedTrees
from staycast.models.boosting.settings import BoostingSettings
from staycast.models.boosting.training import fit_boosted_trees
from staycast.models.boosting.trees import NO_SPLIT
from staycast.models.bundle import ModelBundle
from staycast.models.training_set import TARGET, VECTOR, WEIGHT, TrainingSet
from tests.support.brute_force import reference_boosting_scores, macro_auc, softmax
from tests.support.tables import generate_synthetic_features, table

FAST_SETTINGS = BoostingSettings(
    learning_rate=0.1, max_rounds=10, max_leaves=7, max_bins=16
)


@pytest.fixture(scope="module")
def training(spark) -> TrainingSet:
    df = generate_synthetic_features(800, n_noise=28)
    return TrainingSet.prepare(df, df.columns[4:])


@pytest.fixture(scope="module")
def matrices(training) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    pdf = training.rows.toPandas()
    return np.stack(pdf[VECTOR]), pdf[TARGET].to_numpy(), pdf[WEIGHT].to_numpy()


def test_trees_match_reference_implementation(training, matrices):
    vectors, targets, weights = matrices
    no_holdout_settings = replace(
        FAST_SETTINGS, held_back_share=0, l2=3.0, max_rounds=12
    )
    candidates = [
        replace(no_holdout_settings, max_leaves=leaves) for leaves in (2, 8, 16)
    ]
    for settings, fit in zip(
        candidates, *fit_boosted_trees([training], candidates, seed=0)
    ):
        codes = fit.binning.encode(vectors)
        expected = reference_boosting_scores(codes, targets, weights, settings)
        np.testing.assert_allclose(fit.trees.scores(codes).T, expected, atol=1e-5)
        loss = np.average(
            -np.log(softmax(expected)[np.arange(len(targets)), targets]),
            weights=weights,
        )
        assert fit.losses[-1] == (pytest.approx(loss, abs=1e-5), None)


def test_learns_signal_despite_many_noise_features(training):
    bundle = ModelBundle(
        training.preprocessor,
        BoostedTrees.fit(training, settings=replace(FAST_SETTINGS, max_rounds=32)),
    )
    assert (
        macro_auc(
            bundle.score(
                generate_synthetic_features(2000, n_noise=28, seed=1), [LABEL]
            ).toPandas()
        )
        > 0.81
    )


def test_trees_respect_configured_limits(training, matrices):
    settings = replace(FAST_SETTINGS, max_leaves=5, min_leaf_rows=70, held_back_share=0)
    [[fit]] = fit_boosted_trees([training], [settings], seed=0)
    codes = fit.binning.encode(matrices[0])
    assert len(fit.trees) == settings.max_rounds == len(fit.losses) - 1
    assert (fit.trees.cut != NO_SPLIT).sum(axis=2).max() == settings.max_leaves - 1
    assert codes.max() == settings.max_bins - 1
    for step in range(len(fit.trees)):
        for leaves in fit.trees.descend(step, codes, settings.depth):
            assert np.unique_counts(leaves).counts.min() >= settings.min_leaf_rows


def test_stops_early_when_validation_loss_stops_improving(spark, training):
    settings = replace(
        FAST_SETTINGS,
        learning_rate=0.4,
        max_rounds=100,
        max_leaves=16,
        min_leaf_rows=2,
        patience=3,
    )
    curve = BoostedTrees.fit(training, settings=settings).loss_curve(spark).toPandas()
    assert curve.stopped_early.all()
    assert (
        set(curve.last_round)
        == {curve.held_back_loss.idxmin() + 3}
        == {curve.boosting_round.max()}
    )
    assert curve.train_loss[0] == pytest.approx(np.log(3))
    assert curve.train_loss.is_monotonic_decreasing


def test_trees_are_unaffected_by_partitioning_sharding_and_cache_eviction(
    training, monkeypatch
):
    def evict_cache_and_run_pass(tiles, *args):
        return run_pass(tiles.unpersist(blocking=True).cache(), *args)

    settings = replace(FAST_SETTINGS, max_rounds=5)
    [[baseline_fit]] = fit_boosted_trees([training], [settings], 0)
    run_pass = boosting._run_pass
    monkeypatch.setattr(boosting, "_run_pass", evict_cache_and_run_pass)
    monkeypatch.setattr(boosting, "ROUNDS_PER_CHECKPOINT", 2)
    monkeypatch.setattr(boosting, "MIN_TASK_VALUES", 1)
    [[sharded_fit]] = fit_boosted_trees(
        [replace(training, rows=training.rows.repartition(5))],
        [settings],
        0,
        shard_rows=300,
    )
    assert sharded_fit.trees.to_dict() == baseline_fit.trees.to_dict()


def test_non_root_levels_aggregate_at_most_half_the_rows_for_any_tile_size(
    training, monkeypatch
):
    def record_row_counts(aggregates, shard_aggregates):
        row_counts.append(
            shard_aggregates.values()
            .flatMap(dict.values)
            .map(lambda agg: agg.histogram[0, :, 0].sum())
            .sum()
        )
        return original_including(aggregates, shard_aggregates)

    settings = replace(FAST_SETTINGS, max_rounds=1, max_leaves=16, held_back_share=0)
    [[baseline_fit]] = fit_boosted_trees([training], [settings], 0)
    row_counts = []
    original_including = boosting._RoundAggregates.including
    monkeypatch.setattr(boosting._RoundAggregates, "including", record_row_counts)
    monkeypatch.setattr(tiling, "TILE_ROWS", 3)
    [[tiled_fit]] = fit_boosted_trees([training], [settings], 0)
    assert (
        row_counts[0] == 3 * training.n_rows >= 2 * max(row_counts[1 : settings.depth])
    )
    assert tiled_fit.trees.to_dict() == baseline_fit.trees.to_dict()


def test_small_training_set_is_partitioned_without_duplicating_rows(
    training, monkeypatch
):
    def record_partition_sizes(tiles, *args):
        sizes_by_pass.append(
            tiles.glom()
            .map(lambda partition: sum(len(tile.targets) for tile in partition))
            .collect()
        )
        return run_pass(tiles, *args)

    sizes_by_pass, run_pass = [], boosting._run_pass
    monkeypatch.setattr(boosting, "_run_pass", record_partition_sizes)
    fit_boosted_trees([training], [replace(FAST_SETTINGS, max_rounds=1)], 0)
    assert sizes_by_pass and all(
        max(sizes) < sum(sizes) == training.n_rows for sizes in sizes_by_pass
    )


def test_quantiles_are_accurate_and_independent_of_partitioning(spark):
    large_training = TrainingSet.prepare(
        generate_synthetic_features(30_000), ["severity", "swing", "noise_0"]
    )
    quantiles = feature_quantiles(large_training)
    assert (
        feature_quantiles(
            replace(large_training, rows=large_training.rows.repartition(7))
        )
        == quantiles
    ).all()
    swings = np.sort(np.stack(large_training.rows.toPandas()[VECTOR])[:, 1])
    np.testing.assert_allclose(
        swings.searchsorted(quantiles[1]) / 30_000, np.linspace(0, 1, 1025), atol=0.003
    )


@pytest.mark.parametrize("n_rows", [10**6, 10**10])
def test_shard_size_is_bounded_for_any_row_count(training, n_rows):
    n_shards = boosting.choose_num_shards(
        replace(training, class_counts={0: n_rows}), n_fits=100
    )
    assert n_rows / n_shards <= boosting.SHARD_ROWS
    assert n_rows * (training.width + 800) / n_shards <= boosting.MAX_SHARD_BYTES


def test_low_cardinality_features_get_one_bin_per_value():
    binning = Binning.from_quantiles(
        np.array([[0.0, 0, 0, 1, 5], [2, 2, 2, 2, 2]]), max_bins=4
    )
    assert [edges.tolist() for edges in binning.edges] == [[0.5, 3.0], []]
    assert binning.encode(np.array([[-9.0, 0], [1, 2], [99, 9]])).tolist() == [
        [0, 1, 2],
        [0, 0, 0],
    ]
