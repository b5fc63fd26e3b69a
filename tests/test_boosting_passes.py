"""Tests for histogram aggregation, shuffle size and cleanup in boosting passes."""

import pickle
import tracemalloc
from dataclasses import replace

import numpy as np
import pytest

from staycast.models.boosting import histograms
from staycast.models.boosting import training as boosting
from staycast.models.boosting.cuts import find_best_splits
from staycast.models.boosting.settings import BoostingSettings
from staycast.models.boosting.trees import Trees
from staycast.models.training_set import TrainingSet
from tests.support.tables import generate_synthetic_features

SINGLE_ROUND_SETTINGS = BoostingSettings(max_rounds=1, max_leaves=4)


@pytest.fixture(scope="module")
def training(spark) -> TrainingSet:
    df = generate_synthetic_features(800, n_noise=8)
    return TrainingSet.prepare(df, df.columns[4:])


def test_shuffle_bytes_per_nonempty_bin_are_bounded(training, monkeypatch):
    def record_shuffled_aggregates(aggregates, shard_aggregates):
        shuffled.extend(shard_aggregates.values().flatMap(dict.values).collect())
        return original_including(aggregates, shard_aggregates)

    shuffled = []
    original_including = boosting._RoundAggregates.including
    monkeypatch.setattr(
        boosting._RoundAggregates, "including", record_shuffled_aggregates
    )
    boosting.fit_boosted_trees([training], [SINGLE_ROUND_SETTINGS], 0)
    n_nonempty_bins = sum(np.count_nonzero(agg.histogram[0]) for agg in shuffled)
    assert 0 < sum(len(pickle.dumps(agg)) for agg in shuffled) < 12 * n_nonempty_bins


@pytest.mark.parametrize("largest", [0, 127, 128, 2**15, 2**31, 2**53 - 1, 2**70])
def test_shuffled_sums_are_exact_at_any_magnitude(largest):
    step = histograms.GRADIENT_STEP
    histogram = np.array(
        [
            [[1.0 + largest, 0, 1]],
            [[largest * step, 0, -largest * step]],
            [[largest * step, 0, 0]],
        ]
    )
    sparse_histogram = histograms.SparseHistogram.of(
        histogram[0] > 0, histogram[:, histogram[0] > 0]
    )
    assert (sparse_histogram.add_to(histogram.copy()) == 2 * histogram).all()


def test_search_cleans_up_old_shuffles_and_preserves_trees_across_checkpoints(
    spark, training, monkeypatch
):
    def record_shuffle_count(tiles, fit_states, aggregates, step, level):
        if level == 0:
            shuffle_counts.append(
                spark.sparkContext._jsc.sc()
                .env()
                .mapOutputTracker()
                .shuffleStatuses()
                .size()
            )
        return run_pass(
            tiles.unpersist(blocking=True).cache(), fit_states, aggregates, step, level
        )

    candidates = [
        replace(SINGLE_ROUND_SETTINGS, max_rounds=3, max_leaves=leaves)
        for leaves in (2, 4)
    ]
    [[baseline_fit]] = boosting.fit_boosted_trees([training], candidates[:1], 0)
    shuffle_counts, run_pass = [], boosting._run_pass
    monkeypatch.setattr(boosting, "_run_pass", record_shuffle_count)
    monkeypatch.setattr(boosting, "ROUNDS_PER_CHECKPOINT", 2)
    [[search_fit, _]] = boosting.fit_boosted_trees([training], candidates, 0)
    assert len(shuffle_counts) == 4 and shuffle_counts == sorted(
        shuffle_counts, reverse=True
    )
    assert search_fit.trees.to_dict() == baseline_fit.trees.to_dict()


def test_split_search_over_many_nodes_has_low_peak_memory():
    group = histograms.FeatureGroup(
        np.arange(16), np.full(16, 255), np.zeros(16, np.uint8)
    )
    histogram = (
        np.random.default_rng(0).integers(1, 9, (3, 96, group.n_columns)).astype(float)
    )
    histogram[:, :, 0] = 3000
    tracemalloc.start()
    splits = find_best_splits(histogram, group, SINGLE_ROUND_SETTINGS)
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak < histogram.nbytes / 4
    assert (
        splits
        == np.hstack(
            [
                find_best_splits(histogram[:, [node]], group, SINGLE_ROUND_SETTINGS)
                for node in range(96)
            ]
        )
    ).all()


def test_shard_count_above_core_count_rounds_up_to_multiple_of_cores(
    spark, training, monkeypatch
):
    def record_shard_count(tiles, *args):
        shard_counts.add(tiles.getNumPartitions())
        return run_pass(tiles, *args)

    shard_counts = set()
    run_pass = boosting._run_pass
    n_cores = spark.sparkContext.defaultParallelism
    monkeypatch.setattr(boosting, "_run_pass", record_shard_count)
    monkeypatch.setattr(boosting, "MIN_SHARDS", n_cores + 1)
    boosting.fit_boosted_trees([training], [SINGLE_ROUND_SETTINGS], 0)
    assert shard_counts == {2 * n_cores}


def test_sparse_values_are_stored_once_and_aggregated_like_dense_values():
    rng, n_rows = np.random.default_rng(0), 500
    is_non_default = rng.random((6, n_rows)) < np.array(
        [[1], [0.3], [0], [0.02], [0.9], [0.2]]
    )
    codes = np.where(is_non_default, rng.choice([0, 1, 3, 254], (6, n_rows)), 2).astype(
        np.uint8
    )
    groups = [
        histograms.FeatureGroup(
            np.arange(n, 6, 2), np.full(3, 255), np.full(3, 2, np.uint8)
        )
        for n in (1, 0)
    ]
    packed, order = histograms.PackedBins.of(codes, groups)
    assert (packed.dense.tolist(), len(packed.entries)) == (
        [0, 4],
        is_non_default[[1, 2, 3, 5]].sum(),
    )

    codes = codes[:, order]
    trees = Trees.blank(1, 2, 2)
    is_train = rng.random(n_rows) < 0.9
    trees.feature[0, :, 0], trees.cut[0, :, 0] = (5, 0), (2, 1)
    targets = rng.integers(2, size=n_rows)
    log_p = np.full((2, n_rows), np.log(0.5))
    block = histograms.RowBlock(
        packed.unpack([trees]), targets, np.ones(n_rows), log_p, is_train
    )
    builder = histograms.NodeHistogramBuilder(
        block, trees, np.array([[False, True], [True, False]])
    )
    for group, sparse_histogram in zip(
        groups, builder.histograms(packed, groups), strict=True
    ):
        expected = np.zeros(sparse_histogram.shape)
        for node, row in np.argwhere(
            np.array([codes[5] > 2, codes[0] <= 1]) & is_train
        ):
            bins = codes[group.features, row]
            for column in (
                0,
                *(group.starts + bins)[(bins != 2) | np.isin(group.features, (0, 4))],
            ):
                expected[:, node, column] += 1, 0.5 - (targets[row] == node), 0.25
        assert (
            sparse_histogram.add_to(np.zeros(sparse_histogram.shape)) == expected
        ).all()
