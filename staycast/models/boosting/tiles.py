"""Training data layout for boosting tasks: binned rows, with one shard per partition, split into tiles.

Rows are assigned to shards by a hash of ``stay_id``, and each shard holds all features of its rows. Histograms are
split by feature group so that several tasks can aggregate them. None of this partitioning affects the fitted trees.
"""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import Row
from pyspark.sql import functions as F

from staycast.functions.numbers import seeded_hash
from staycast.models.boosting.binning import Binning
from staycast.models.boosting.histograms import (
    RowBlock,
    NodeHistogramBuilder,
    FeatureGroup,
    SparseHistogram,
    PackedBins,
)
from staycast.models.boosting.settings import BoostingSettings
from staycast.models.boosting.trees import Trees
from staycast.models.matrices import Batches, log_softmax, to_matrix
from staycast.models.training_set import TARGET, VECTOR, WEIGHT, TrainingSet

# Target number of bins per feature group, which keeps each histogram near 10 MB.
BINS_PER_SHARE = 4096
# Small enough for a tile to fit in the CPU cache and for its sums to be exact.
TILE_ROWS = 16_384


class FitId(NamedTuple):
    """Identifies a fit by the indices of its training set and its candidate settings."""

    training: int
    candidate: int


@dataclass
class PartialAggregate:
    """Partial sums of a fit's loss and of its histogram for one feature group (``share``).

    Only an accumulator stores ``cells`` densely. The cost of merging into it depends only on the non-empty cells.
    """

    share: FeatureGroup
    loss: np.ndarray
    cells: SparseHistogram | np.ndarray

    @property
    def histogram(self) -> np.ndarray:
        """The dense histogram of row counts, gradients and hessians, indexed ``[statistic, counted node, column]``."""
        return (
            self.cells.add_to(np.zeros(self.cells.shape))
            if isinstance(self.cells, SparseHistogram)
            else self.cells
        )

    @property
    def filled(self) -> SparseHistogram:
        """The sparse histogram of the non-empty cells."""
        if isinstance(self.cells, SparseHistogram):
            return self.cells
        is_nonempty = self.cells[0] > 0
        flat_indices = np.flatnonzero(is_nonempty)
        return SparseHistogram.of(
            is_nonempty, (statistic.take(flat_indices) for statistic in self.cells)
        )

    def add(self, other: Self) -> Self:
        """Merge ``other`` into this aggregate, in place."""
        self.loss, self.cells = self.loss + other.loss, other.filled.add_to(
            self.histogram
        )
        return self

    def __reduce__(self) -> tuple[Callable, tuple]:
        return type(self), (self.share, self.loss, self.filled)


@dataclass(frozen=True)
class Tile:
    """A block of binned rows with the feature groups (``shares``), and each fit's ``scores`` and training row mask."""

    codes: PackedBins
    targets: np.ndarray
    weights: np.ndarray
    shares: Sequence[FeatureGroup]
    is_fitted: Mapping[FitId, np.ndarray]
    scores: Mapping[FitId, np.ndarray]

    def count(
        self, growing_trees: Mapping[FitId, tuple[Trees, np.ndarray]], with_loss: bool
    ) -> Iterator[tuple[tuple[FitId, int], PartialAggregate]]:
        """Yield partial aggregates for the counted nodes of the growing trees, keyed by fit and feature group index."""
        active_fits = self.scores.keys() & growing_trees.keys()
        codes = self.codes.unpack(growing_trees[fit][0] for fit in active_fits)
        for fit in active_fits:
            block = RowBlock(
                codes,
                self.targets,
                self.weights,
                log_softmax(self.scores[fit]),
                self.is_fitted[fit],
            )
            builder = NodeHistogramBuilder(block, *growing_trees[fit])
            loss = block.loss() if with_loss else np.zeros(0)
            for group_idx, histogram in enumerate(
                builder.histograms(self.codes, self.shares)
            ):
                yield (fit, group_idx), PartialAggregate(
                    self.shares[group_idx], loss, histogram
                )

    def after(self, trees: Mapping[FitId, Trees]) -> Self:
        """Return a copy with ``trees`` added to the scores. Fits without new trees have finished and are dropped."""
        active_fits = self.scores.keys() & trees.keys()
        codes = self.codes.unpack(trees[fit] for fit in active_fits)
        return replace(
            self,
            scores={
                fit: trees[fit].scores(codes, self.scores[fit]) for fit in active_fits
            },
        )


def partition_features(binning: Binning, medians: np.ndarray) -> list[FeatureGroup]:
    """Partition the features into groups of at most about ``BINS_PER_SHARE`` bins. Each feature is in exactly one."""
    sizes = binning.sizes
    default_bins = binning.encode(medians[None])[:, 0]
    n_groups = min(math.ceil(sizes.sum() / BINS_PER_SHARE), len(sizes))
    assignments = [
        np.sort(np.argsort(sizes, kind="stable")[group_idx::n_groups])
        for group_idx in range(n_groups)
    ]
    return [
        FeatureGroup(features, sizes[features], default_bins[features])
        for features in assignments
    ]


def build_tiles(
    training: TrainingSet,
    binning: Binning,
    n_shards: int,
    shares: Sequence[FeatureGroup],
    fits: Mapping[FitId, BoostingSettings],
    seed: int,
) -> RDD[Tile]:
    """Bin and shard the training rows into tiles, which are shared by all ``fits`` that use this binning."""
    n_features = training.width
    n_classes = len(training.classes)
    tile_rows = TILE_ROWS

    @F.arrow_udf("BINARY")
    def encode_bins(vectors: pa.Array) -> pa.Array:
        return pa.array(
            [row.tobytes() for row in binning.encode(to_matrix(vectors)).T], pa.binary()
        )

    def serialize_tiles(batches: Batches) -> Batches:
        if shard_batches := list(batches):
            rows = pa.Table.from_batches(shard_batches).sort_by(
                [("draw", "descending")]
            )
            size = math.ceil(len(rows) / math.ceil(len(rows) / tile_rows))
            for tile in (
                rows.slice(start, size) for start in range(0, len(rows), size)
            ):
                row_major = np.frombuffer(
                    b"".join(tile["codes"].to_numpy()), np.uint8
                ).reshape(-1, n_features)
                columns = {
                    name: [tile[name].to_numpy().tobytes()]
                    for name in ("target", "weight", "draw")
                }
                yield pa.record_batch({"codes": [row_major.T.tobytes()], **columns})

    def deserialize_tile(row: Row) -> Tile:
        codes, order = PackedBins.of(
            np.frombuffer(row.codes, np.uint8).reshape(n_features, -1), shares
        )
        targets = np.frombuffer(row.target, np.int64)[order].astype(
            np.min_scalar_type(n_classes)
        )
        draws = np.frombuffer(row.draw)[order]
        train_masks = {
            settings.held_back_share: draws >= settings.held_back_share
            for settings in fits.values()
        }
        is_fitted = {
            fit: train_masks[settings.held_back_share] for fit, settings in fits.items()
        }
        scores = {fit: np.zeros((n_classes, len(targets))) for fit in fits}
        return Tile(
            codes, targets, np.frombuffer(row.weight)[order], shares, is_fitted, scores
        )

    binned = training.rows.select(
        F.pmod(seeded_hash("stay_id", seed, "shard"), n_shards)
        .cast("int")
        .alias("shard"),
        encode_bins(VECTOR).alias("codes"),
        F.col(TARGET).alias("target"),
        F.col(WEIGHT).cast("double").alias("weight"),
        (seeded_hash("stay_id", seed, "held back") / 2.0**64 + 0.5).alias("draw"),
    )
    sharded = binned.repartitionById(n_shards, F.col("shard"))
    return sharded.mapInArrow(
        serialize_tiles, "codes BINARY, target BINARY, weight BINARY, draw BINARY"
    ).rdd.map(deserialize_tile)
