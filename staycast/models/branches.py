"""Train the lower levels of a random forest's trees locally within Spark tasks.

A tree's upper levels (its trunk) partition the rows by leaf. Spark shuffles the tree's bootstrap sample by that leaf,
and a task grows the subtree below it from those rows alone. Histograms of deep nodes are never shuffled, and each node
takes only a few bytes.
"""

import io
import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Row

from staycast.models.boosting.binning import Binning
from staycast.models.matrices import Batches, to_matrix
from staycast.models.training_set import TARGET, VECTOR, WEIGHT
from staycast.sources.workspace import checkpoint, ship_package

# Target bytes of binned rows per shuffle and per task. Each shuffle's files are deleted before the next one starts.
SHUFFLE_BYTES = 600_000_000
TASK_BYTES = 32_000_000
# Gains below this fraction of a node's weight are treated as rounding error.
MIN_GAIN = 1e-9

_BLOCKS = "place BIGINT, rows BINARY, leaves BINARY, times BINARY"
_PIECES = "tree BIGINT, leaf BIGINT, place BIGINT, rows BINARY, totals ARRAY<DOUBLE>"
_GROWN = (
    "tree BIGINT, leaf BIGINT, feature BINARY, cut BINARY, child BINARY, shares BINARY"
)


@dataclass(frozen=True)
class Subtrees:
    """Flat node arrays for a set of subtrees. ``roots[tree, leaf]`` is the node that replaces a trunk leaf.

    A row goes to node ``child``, or to ``child + 1`` if its bin of ``feature`` exceeds ``cut``. In a leaf, ``child``
    is negative and ``~child`` indexes its class probabilities in ``shares``.
    """

    roots: np.ndarray
    feature: np.ndarray
    cut: np.ndarray
    child: np.ndarray
    shares: np.ndarray

    @classmethod
    def from_bytes(cls, data: bytes) -> Self:
        """Deserialise subtrees from the output of ``to_bytes``."""
        return cls(**np.load(io.BytesIO(data)))

    def to_bytes(self) -> bytes:
        """Serialise the subtrees in compressed ``.npz`` format."""
        buffer = io.BytesIO()
        np.savez_compressed(buffer, **vars(self))
        return buffer.getvalue()

    def votes(self, codes: np.ndarray, leaves: np.ndarray) -> np.ndarray:
        """Sum the class probabilities over trees, given bins ``codes[row, feature]`` and trunk ``leaves[row, tree]``."""
        votes = np.zeros((len(codes), self.shares.shape[1]))
        flat_codes = codes.ravel()
        leaf_pointers = np.empty(len(codes), self.child.dtype)
        for roots, trunk_leaves in zip(self.roots, leaves.T, strict=True):
            rows = np.arange(len(codes))
            nodes = roots.take(trunk_leaves)
            while len(rows):
                leaf_pointers[rows] = child = self.child.take(nodes)
                non_leaf = np.flatnonzero(child >= 0)
                rows = rows.take(non_leaf)
                nodes = nodes.take(non_leaf)
                goes_right = flat_codes.take(
                    rows * codes.shape[1] + self.feature.take(nodes)
                ) > self.cut.take(nodes)
                nodes = np.add(child.take(non_leaf), goes_right, dtype=np.intp)
            votes += self.shares.take(~leaf_pointers, axis=0)
        return votes


@dataclass(frozen=True)
class SubtreeGrower:
    """Grows subtrees up to ``levels`` deep by weighted Gini impurity, sampling sqrt(n_features) features per node."""

    binning: Binning
    n_classes: int
    min_leaf_rows: int
    levels: int
    seed: int

    def grow(
        self, rows: DataFrame, leaves: Column, n_rows: int, n_trees: int
    ) -> tuple[Subtrees, ...]:
        """Grow all subtrees in tree order, one entry per batch of trees. ``leaves`` lists a row's leaf in each trunk.

        The bootstrap sample is determined by the seed, each row's partition and its position in that partition.
        """
        spark = rows.sparkSession
        ship_package(spark)
        blocks = checkpoint(
            rows.select(VECTOR, TARGET, WEIGHT, leaves.alias("leaves")).mapInArrow(
                self._pack, _BLOCKS
            )
        )
        bytes_per_tree = n_rows * (1 - 1 / math.e) * self._row_type.itemsize
        subtrees = []
        for trees in np.array_split(
            np.arange(n_trees),
            min(math.ceil(n_trees * bytes_per_tree / SHUFFLE_BYTES), n_trees),
        ):
            n_tasks = max(
                spark.sparkContext.defaultParallelism,
                math.ceil(len(trees) * bytes_per_tree / TASK_BYTES),
            )
            subtrees.append(self._grow_trees(blocks, trees.tolist(), n_tasks))
        return tuple(subtrees)

    @property
    def _width(self) -> int:
        return len(self.binning.edges)

    @property
    def _row_type(self) -> np.dtype:
        return np.dtype(
            [
                ("codes", "u1", (self._width,)),
                ("times", "u1"),
                ("target", "u1"),
                ("weight", "f8"),
            ]
        )

    def _grow_trees(
        self, blocks: DataFrame, trees: Sequence[int], n_tasks: int
    ) -> Subtrees:
        def split_by_leaf(batches: Batches) -> Batches:
            return (
                self._pieces(block, tree)
                for batch in batches
                for block in batch.to_pylist()
                for tree in trees
            )

        def fit_subtree(chunks: pa.Table) -> pa.Table:
            return self._finish(chunks.sort_by("place"))

        chunks_df = blocks.mapInArrow(split_by_leaf, _PIECES).repartition(
            n_tasks, "tree", "leaf"
        )
        subtrees_rdd = (
            chunks_df.groupBy("tree", "leaf").applyInArrow(fit_subtree, _GROWN).rdd
        )
        subtrees = self._join(sorted(subtrees_rdd.collect()), trees)
        subtrees_rdd.cleanShuffleDependencies()
        return subtrees

    def _pack(self, batches: Batches) -> Batches:
        """Pack each batch into one block of binned rows, with each row's bootstrap count for every tree."""
        partition_id = TaskContext.get().partitionId()
        rng = np.random.default_rng([abs(self.seed), 1, partition_id])
        for batch_index, batch in enumerate(batches):
            rows = np.zeros(len(batch), self._row_type)
            leaves = to_matrix(batch["leaves"])
            rows["codes"] = self.binning.encode(to_matrix(batch[VECTOR])).T
            rows["target"], rows["weight"] = (
                batch[TARGET].to_numpy(),
                batch[WEIGHT].cast(pa.float64()).to_numpy(),
            )
            arrays = {
                "rows": rows,
                "leaves": np.uint8(leaves).T,
                "times": np.uint8(rng.poisson(1, leaves.shape)).T,
            }
            packed = {name: [array.tobytes()] for name, array in arrays.items()}
            yield pa.record_batch(
                {"place": [(partition_id << 32) + batch_index], **packed}
            )

    def _pieces(self, block: dict, tree: int) -> pa.RecordBatch:
        """Split a block by trunk leaf. Each chunk holds the sampled rows and the class weights before sampling."""
        rows = np.frombuffer(block["rows"], self._row_type)
        leaves, sample_counts = (
            np.frombuffer(block[name], "u1").reshape(-1, len(rows))[tree]
            for name in ("leaves", "times")
        )
        chunks = []
        for leaf in np.unique(leaves).tolist():
            row_indices = np.flatnonzero(leaves == leaf)
            class_totals = np.bincount(
                rows["target"][row_indices], rows["weight"][row_indices], self.n_classes
            )
            row_indices = row_indices[sample_counts[row_indices] > 0]
            sampled_rows = rows.take(row_indices)
            sampled_rows["times"] = sample_counts[row_indices]
            chunks.append(
                dict(
                    tree=tree,
                    leaf=leaf,
                    place=block["place"],
                    rows=sampled_rows.tobytes(),
                    totals=class_totals,
                )
            )
        return pa.RecordBatch.from_pylist(chunks)

    def _finish(self, chunks: pa.Table) -> pa.Table:
        """Fit and serialise one subtree. If too few rows were sampled, keep the trunk leaf and use all its rows."""
        rows = np.frombuffer(b"".join(chunks["rows"].to_pylist()), self._row_type)
        if rows["times"].sum() >= self.min_leaf_rows:
            tree = chunks["tree"][0].as_py()
            leaf = chunks["leaf"][0].as_py()
            feature, cut, is_split, class_totals = self._grow_branch(rows, tree, leaf)
        else:
            feature = cut = is_split = np.zeros(1, bool)
            class_totals = np.sum(chunks["totals"].to_pylist(), axis=0, keepdims=True)
        leaf_totals = class_totals[~is_split]
        child = 2 * is_split.cumsum(dtype=np.int32) - 1
        probabilities, probability_indices = np.unique(
            leaf_totals / leaf_totals.sum(axis=1, keepdims=True),
            axis=0,
            return_inverse=True,
        )
        child[~is_split] = ~probability_indices.ravel()
        feature = feature.astype(np.min_scalar_type(self._width))
        arrays = {
            "feature": feature,
            "cut": np.uint8(cut),
            "child": child,
            "shares": probabilities,
        }
        packed = {name: [array.tobytes()] for name, array in arrays.items()}
        return pa.table(
            {"tree": chunks["tree"][:1], "leaf": chunks["leaf"][:1], **packed}
        )

    def _grow_branch(self, rows: np.ndarray, tree: int, leaf: int) -> list[np.ndarray]:
        """Grow a subtree breadth-first and return each node's feature, threshold, split flag and class weights."""
        rng = np.random.default_rng([abs(self.seed), 2, tree, leaf])
        n_features = self._width
        max_features = math.ceil(math.sqrt(self._width))
        codes = rows["codes"].ravel()
        targets = rows["target"].astype(np.intp)
        sample_counts = rows["times"].astype(float)
        weights = rows["weight"] * sample_counts
        row_indices = np.arange(len(rows))
        nodes = np.zeros(len(rows), np.intp)
        n_nodes = 1
        levels = []
        while n_nodes:
            flat_indices = nodes * self.n_classes + targets[row_indices]
            class_totals = np.bincount(
                flat_indices, weights[row_indices], n_nodes * self.n_classes
            ).reshape(n_nodes, -1)
            is_split = (
                np.bincount(nodes, sample_counts[row_indices]) >= 2 * self.min_leaf_rows
            )
            is_split &= ((class_totals > 0).sum(axis=1) > 1) & (
                len(levels) < self.levels
            )
            feature, cut = np.zeros((2, n_nodes), np.intp)
            if len(candidates := np.flatnonzero(is_split)):
                active_rows, active_nodes = _filter_node_members(
                    is_split, row_indices, nodes
                )
                sampled_features = rng.random(
                    (len(candidates), n_features), np.float32
                ).argpartition(max_features - 1)[:, :max_features]
                bins = codes.take(
                    (active_rows * n_features)[:, None]
                    + sampled_features.take(active_nodes, axis=0)
                )
                best, cut[candidates], gains = self._best_cuts(
                    bins,
                    active_nodes,
                    targets[active_rows],
                    weights[active_rows],
                    sample_counts[active_rows],
                )
                feature[candidates], is_split[candidates] = (
                    sampled_features[np.arange(len(best)), best],
                    gains > MIN_GAIN,
                )
            levels.append((feature, cut, is_split, class_totals))
            row_indices, nodes = _filter_node_members(is_split, row_indices, nodes)
            nodes = 2 * nodes + (
                codes.take(row_indices * n_features + feature[is_split][nodes])
                > cut[is_split][nodes]
            )
            n_nodes = 2 * np.count_nonzero(is_split)
        return [np.concatenate(column) for column in zip(*levels)]

    def _best_cuts(
        self,
        bins: np.ndarray,
        nodes: np.ndarray,
        targets: np.ndarray,
        weights: np.ndarray,
        times: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each node's best column of ``bins[row, sampled feature]``, its threshold and its Gini gain."""
        n_nodes = nodes.max() + 1
        n_features = bins.shape[1]
        n_bins = int(bins.max()) + 1
        flat_indices = (
            (nodes * n_features * n_bins)[:, None]
            + np.arange(n_features) * n_bins
            + bins
        ).ravel()
        counts = np.bincount(
            flat_indices, times.repeat(n_features), n_nodes * n_features * n_bins
        ).reshape(-1, n_bins)
        n_left = counts.cumsum(axis=1)
        is_valid = (
            (counts > 0)
            & (n_left >= self.min_leaf_rows)
            & (n_left <= n_left[:, -1:] - self.min_leaf_rows)
        )

        # Small nodes have few valid splits, so sum the weights per segment between valid splits instead of per bin.
        valid_splits = np.flatnonzero(is_valid)
        segment_ids = np.repeat(
            np.arange(len(valid_splits) + 1),
            np.diff(valid_splits, prepend=-1, append=counts.size - 1),
        )
        segment_ids = (
            segment_ids.reshape(counts.shape) + np.arange(len(counts))[:, None] + 1
        )
        n_segments = segment_ids[-1, -1] + 1
        class_segment_ids = segment_ids.take(flat_indices) + (
            targets * n_segments
        ).repeat(n_features)
        cum_weights = (
            np.bincount(
                class_segment_ids,
                weights.repeat(n_features),
                self.n_classes * n_segments,
            )
            .reshape(-1, n_segments)
            .cumsum(axis=1)
        )
        cum_start = cum_weights.take(segment_ids[:, 0] - 1, axis=1)
        cum_end = cum_weights.take(segment_ids[:, -1], axis=1)
        cum_at_split = cum_weights.take(segment_ids.take(valid_splits), axis=1)
        histogram_ids = valid_splits // n_bins

        purity = np.zeros((n_nodes, n_features * n_bins))
        left = cum_at_split - cum_start.take(histogram_ids, axis=1)
        right = cum_end.take(histogram_ids, axis=1) - cum_at_split
        purity.put(
            valid_splits, _weighted_gini_purity(left) + _weighted_gini_purity(right)
        )
        best = purity.argmax(axis=1)
        parent = (cum_end - cum_start)[:, ::n_features]
        return *np.divmod(best, n_bins), (
            purity[np.arange(n_nodes), best] - _weighted_gini_purity(parent)
        ) / parent.sum(axis=0)

    def _join(self, branches: Sequence[Row], trees: Sequence[int]) -> Subtrees:
        def concat_field(name: str, dtype: np.dtype | type) -> np.ndarray:
            return np.frombuffer(b"".join(branch[name] for branch in branches), dtype)

        roots = np.zeros(
            (len(trees), max(branch.leaf for branch in branches) + 1), np.int64
        )
        children, n_nodes, n_distributions = [], 0, 0
        for branch in branches:
            child = np.frombuffer(branch.child, np.int32)
            roots[branch.tree - trees[0], branch.leaf] = n_nodes
            children.append(
                np.where(child < 0, child - n_distributions, child + n_nodes)
            )
            n_nodes = n_nodes + len(child)
            n_distributions = n_distributions - int(child.min())
        feature = concat_field("feature", np.min_scalar_type(self._width))
        probabilities = concat_field("shares", float)
        return Subtrees(
            roots,
            feature,
            concat_field("cut", np.uint8),
            np.hstack(children),
            probabilities.reshape(n_distributions, -1),
        )


def _filter_node_members(
    node_mask: np.ndarray, row_indices: np.ndarray, nodes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices in the nodes selected by ``node_mask``, and each row's node index among those nodes."""
    selected = np.flatnonzero(node_mask[nodes])
    return row_indices[selected], (node_mask.cumsum() - 1)[nodes[selected]]


def _weighted_gini_purity(weights: np.ndarray) -> np.ndarray:
    """Return (1 - Gini impurity) * total weight for each node in ``weights[class, node]``."""
    return (weights**2).sum(axis=0) / np.maximum(
        weights.sum(axis=0), np.finfo(float).tiny
    )
