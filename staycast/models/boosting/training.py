"""Train gradient-boosted trees as a series of Spark jobs, one per tree level of each boosting round.

In each pass, tasks compute gradient histograms from their tiles, ``reduceByKey`` sums them across shards, and only the
best splits are collected. Any number of fits share the passes, so a hyperparameter search takes as many jobs as its
longest fit. The tiles are an RDD, as in MLlib's own trees: they carry state through thousands of short jobs, which
should not each incur query planning.

Histograms are computed only for the smaller of two sibling nodes. The other is derived by subtraction from the earlier
levels of the boosting round, whose shuffle outputs are co-partitioned and reused.

Scores are updated once per boosting round and cached. Checkpointing every few rounds truncates the lineage, so losing
an executor only requires reapplying those few trees to its tiles.
"""

import gc
import itertools
import math
import operator
import time
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from functools import cache, reduce

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.sql import SparkSession

from staycast.models.boosting.binning import Binning, feature_quantiles
from staycast.models.boosting.cuts import find_best_splits, better_cuts
from staycast.models.boosting.growth import TreeGrower
from staycast.models.boosting.settings import BoostingSettings
from staycast.models.boosting.tiles import (
    FitId,
    PartialAggregate,
    Tile,
    build_tiles,
    partition_features,
)
from staycast.models.boosting.trees import Trees
from staycast.models.training_set import TrainingSet
from staycast.session import map_concurrently
from staycast.sources.workspace import scratch_folder, ship_package

MIN_SHARDS = 2
SHARD_ROWS = 250_000
MAX_SHARD_BYTES = 128_000_000
# Launching a task and merging its histograms takes about as long as aggregating this many binned values, so a pass is
# fastest when the number of shards is the square root of its workload in these units.
MIN_TASK_VALUES = 1_000_000
# Maximum number of histograms, one per fit and feature group, that a task merges and searches for splits.
MAX_TASK_SLOTS = 12
ROUNDS_PER_CHECKPOINT = 20

AggregatesByLevel = dict[int, PartialAggregate]


@dataclass(frozen=True)
class FitResult:
    """The result of one fit. ``losses`` holds the mean training and validation log loss after 0, 1, ... rounds.

    ``seconds`` is the fit's share of the elapsed time of the passes it took part in.
    """

    binning: Binning
    trees: Trees
    losses: Sequence[tuple[float | None, float | None]]
    seconds: float


def fit_boosted_trees(
    training_sets: Sequence[TrainingSet],
    settings: Sequence[BoostingSettings],
    seed: int,
    shard_rows: int = SHARD_ROWS,
) -> list[list[FitResult]]:
    """Fit each training set with each of the settings. Every pass uses all rows and features."""
    spark = training_sets[0].rows.sparkSession
    ship_package(spark)
    # Tiles with more bins take longer, so their tasks should start first.
    bin_limits = sorted({config.max_bins for config in settings}, reverse=True)
    cores_per_binning = spark.sparkContext.defaultParallelism // (
        len(training_sets) * len(bin_limits)
    )

    growers, binnings, n_feature_groups, tiles = {}, {}, {}, []
    for set_index, quantiles in enumerate(
        map_concurrently(spark, feature_quantiles, training_sets)
    ):
        training_set = training_sets[set_index]
        for max_bins in bin_limits:
            binning = Binning.from_quantiles(quantiles, max_bins)
            fits = {
                FitId(set_index, index): config
                for index, config in enumerate(settings)
                if config.max_bins == max_bins
            }
            optimal_shards = math.isqrt(
                training_set.n_rows * training_set.width * len(fits) // MIN_TASK_VALUES
            )
            n_shards = max(
                choose_num_shards(training_set, len(settings), shard_rows),
                min(cores_per_binning, optimal_shards),
            )
            if n_shards > cores_per_binning > 0:
                # Round up to a multiple of the core count so the last wave of tasks does not leave cores idle.
                n_shards += -n_shards % cores_per_binning
            feature_groups = partition_features(binning, np.median(quantiles, axis=1))
            tiles.append(
                build_tiles(training_set, binning, n_shards, feature_groups, fits, seed)
            )
            growers |= {
                fit: TreeGrower(config, len(training_set.classes))
                for fit, config in fits.items()
            }
            binnings |= dict.fromkeys(fits, binning)
            n_feature_groups |= dict.fromkeys(fits, len(feature_groups))

    _run_boosting_rounds(
        spark, spark.sparkContext.union(tiles), growers, n_feature_groups
    )
    results = [
        FitResult(binnings[fit], grower.finished, grower.losses, grower.seconds)
        for fit, grower in sorted(growers.items())
    ]
    return [
        results[start : start + len(settings)]
        for start in range(0, len(results), len(settings))
    ]


def choose_num_shards(
    training_set: TrainingSet, n_fits: int, shard_rows: int = SHARD_ROWS
) -> int:
    """Return at least ``MIN_SHARDS``, and enough to bound each shard's row count and bytes of bins and scores."""
    n_bytes = training_set.n_rows * (
        training_set.width + 8 * len(training_set.classes) * n_fits
    )
    return max(
        MIN_SHARDS,
        math.ceil(training_set.n_rows / shard_rows),
        math.ceil(n_bytes / MAX_SHARD_BYTES),
    )


class _RoundAggregates:
    """Per-level aggregates of one boosting round. Each (fit, feature group) has a slot, used as its partition key."""

    def __init__(self, n_shares: Mapping[FitId, int], n_cores: int) -> None:
        self.keys = [
            (fit, group_index)
            for fit, n in n_shares.items()
            for group_index in range(n)
        ]
        self._n_tasks = max(
            min(len(self.keys), n_cores), math.ceil(len(self.keys) / MAX_TASK_SLOTS)
        )
        self._shuffled: RDD[tuple[int, AggregatesByLevel]] | None = None

    def including(
        self, shard_aggregates: RDD[tuple[int, AggregatesByLevel]]
    ) -> RDD[tuple[int, AggregatesByLevel]]:
        """Add one level's aggregates and return the totals per slot. Only the new level is shuffled."""
        shuffled = shard_aggregates.partitionBy(self._n_tasks)
        self._shuffled = (
            shuffled if self._shuffled is None else self._shuffled.union(shuffled)
        )
        return self._shuffled.reduceByKey(
            lambda acc, other: _merge_aggregates(acc, other.items()), self._n_tasks
        )

    def release(self) -> None:
        """Delete the shuffle files, which would otherwise accumulate until Spark's next garbage collection."""
        self._shuffled.cleanShuffleDependencies()


def _merge_aggregates(
    totals: dict[int, PartialAggregate], more: Iterable[tuple[int, PartialAggregate]]
) -> dict[int, PartialAggregate]:
    for key, aggregate in more:
        totals[key] = totals[key].add(aggregate) if key in totals else aggregate
    return totals


def _run_boosting_rounds(
    spark: SparkSession,
    tiles: RDD[Tile],
    active: dict[FitId, TreeGrower],
    n_shares: Mapping[FitId, int],
) -> None:
    """Run boosting rounds until every fit is done."""
    cached_rdds, cleanup_stack = [], ExitStack()
    n_cores = min(tiles.getNumPartitions(), spark.sparkContext.defaultParallelism)
    try:
        for step in itertools.count():
            if step % ROUNDS_PER_CHECKPOINT == 0:
                tiles = _checkpoint(spark, tiles, cleanup_stack)
            # With a serialised storage level, Spark would decompress every tile in every pass.
            cached_rdds.append(tiles.persist(StorageLevel.MEMORY_AND_DISK_DESER))
            for grower in active.values():
                grower.plant()
            aggregates = _RoundAggregates(
                {fit: n_shares[fit] for fit in active}, n_cores
            )
            for level in range(
                max(grower.settings.depth for grower in active.values())
            ):
                if pending := {
                    fit: grower
                    for fit, grower in active.items()
                    if grower.is_open.any() and not grower.done
                }:
                    _run_pass(tiles, pending, aggregates, step, level)
            aggregates.release()
            if not (
                active := {
                    fit: grower for fit, grower in active.items() if not grower.done
                }
            ):
                return
            while len(cached_rdds) > 1:
                cached_rdds.pop(0).unpersist()
            tiles = _update_scores(
                tiles,
                {fit: grower.at(step) for fit, grower in active.items()},
                cleanup_stack,
            )
    finally:
        for rdd in cached_rdds:
            rdd.unpersist()
        cleanup_stack.close()


def _update_scores(
    tiles: RDD[Tile], trees: Mapping[FitId, Trees], stored: ExitStack
) -> RDD[Tile]:
    """Add the predictions of ``trees`` to each tile's scores.

    Closures are sent with every task until the next checkpoint, so the trees are broadcast if there are multiple fits.
    """
    if len(trees) == 1:
        scored_tiles = tiles.map(operator.methodcaller("after", trees))
    else:
        broadcast_trees = tiles.context.broadcast(trees)
        stored.callback(broadcast_trees.destroy)
        scored_tiles = tiles.map(lambda tile: tile.after(broadcast_trees.value))
    return scored_tiles.filter(operator.attrgetter("scores"))


def _run_pass(
    tiles: RDD[Tile],
    growths: Mapping[FitId, TreeGrower],
    sums: _RoundAggregates,
    step: int,
    level: int,
) -> None:
    """Grow one tree level for each of the given fits."""

    def aggregate_partition(
        partition: Iterator[Tile],
    ) -> list[tuple[int, AggregatesByLevel]]:
        _freeze_gc()
        slot_by_key = {key: slot for slot, key in enumerate(keys)}
        partials = (
            (slot_by_key[key], aggregate)
            for tile in partition
            for key, aggregate in tile.count(fit_states, with_loss=level == 0)
        )
        return [
            (slot, {level: total})
            for slot, total in _merge_aggregates({}, partials).items()
        ]

    def find_slot_splits(
        slot_totals: tuple[int, AggregatesByLevel],
    ) -> Iterator[tuple[FitId, np.ndarray, np.ndarray]]:
        _freeze_gc()
        slot, totals = slot_totals
        if level in totals:
            (fit, _), histogram = keys[slot], totals[0].histogram
            for depth, (parent_level, child_level) in enumerate(
                itertools.pairwise(levels_by_fit[fit]), 1
            ):
                histogram = child_level.of_open_nodes(
                    totals[depth].histogram, parent_level, histogram
                )
            yield fit, totals[0].loss, find_best_splits(
                histogram, totals[0].share, settings_by_fit[fit]
            )

    start_time, keys = time.perf_counter(), sums.keys
    fit_states = {
        fit: (grower.at(step), grower.levels[level].is_counted)
        for fit, grower in growths.items()
    }
    levels_by_fit = {fit: grower.levels for fit, grower in growths.items()}
    settings_by_fit = {fit: grower.settings for fit, grower in growths.items()}
    losses, candidate_splits = {}, defaultdict(list)
    for fit, loss, group_splits in (
        sums.including(tiles.mapPartitions(aggregate_partition))
        .flatMap(find_slot_splits)
        .collect()
    ):
        losses[fit] = loss
        candidate_splits[fit].append(group_splits)

    seconds_per_fit = (time.perf_counter() - start_time) / len(growths)
    for fit, grower in growths.items():
        grower.seconds += seconds_per_fit
        if level == 0:
            grower.record(losses[fit])
        if not grower.done:
            grower.split(level, reduce(better_cuts, candidate_splits[fit]))


@cache
def _freeze_gc() -> None:
    """Exclude existing objects from garbage collection, once per process.

    Python workers collect garbage after every task, and scanning all loaded modules takes longer than a short task.
    """
    gc.collect()
    gc.freeze()


def _checkpoint(spark: SparkSession, tiles: RDD[Tile], stored: ExitStack) -> RDD[Tile]:
    """Write the tiles to a new scratch folder and read them back, replacing the previous checkpoint in ``stored``.

    With ``RDD.checkpoint``, Python's references to an RDD's ancestors would keep every earlier copy on disk.
    """
    with stored.pop_all():
        folder = stored.enter_context(scratch_folder(spark, "boosting"))
        tiles.saveAsPickleFile(folder, batchSize=1)
    return spark.sparkContext.pickleFile(folder, minPartitions=1)
