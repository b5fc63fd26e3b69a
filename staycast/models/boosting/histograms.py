"""The map side of a boosting pass: compute gradients for a block of rows and sum them by tree node and feature bin."""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np

from staycast.models.boosting.trees import NO_SPLIT, Trees
from staycast.models.matrices import log_softmax

# Gradients and block losses are quantized to multiples of this, so their sums do not depend on summation order.
GRADIENT_STEP = 2.0**-20
# A feature is stored sparsely if at most this fraction of its values fall outside its default (median) bin.
SPARSE_THRESHOLD = 0.5

_QUANTIZATION_STEPS = (1.0, GRADIENT_STEP, GRADIENT_STEP)


@dataclass(frozen=True)
class FeatureGroup:
    """A subset of ``features``, with each one's bin count (``sizes``) and default, or median, bin (``usual``).

    In a histogram, column 0 holds the node totals, followed by the bins of each feature in order.
    """

    features: np.ndarray
    sizes: np.ndarray
    usual: np.ndarray

    @property
    def starts(self) -> np.ndarray:
        """The histogram column of each feature's first bin."""
        return 1 + self.sizes.cumsum() - self.sizes

    @property
    def n_columns(self) -> int:
        """The number of histogram columns."""
        return 1 + int(self.sizes.sum())


@dataclass(frozen=True)
class SparseHistogram:
    """A histogram compressed for the shuffle. Many bins of a deep node are empty, so a bitmap marks the non-empty ones.

    Their row counts, gradients and hessians are stored as whole quantization steps, each in the smallest lossless dtype.
    """

    shape: tuple[int, ...]
    marks: np.ndarray
    steps: tuple[np.ndarray, ...]

    @classmethod
    def of(cls, is_nonempty: np.ndarray, statistics: Iterable[np.ndarray]) -> Self:
        """Build from the ``is_nonempty[node, column]`` mask and the three statistics of the non-empty cells."""
        steps = (
            values * (1 / unit) for values, unit in zip(statistics, _QUANTIZATION_STEPS)
        )
        return cls(
            (len(_QUANTIZATION_STEPS), *is_nonempty.shape),
            np.packbits(is_nonempty),
            tuple(map(_narrowed, steps)),
        )

    def add_to(self, histogram: np.ndarray) -> np.ndarray:
        """Add this histogram to a dense one, in place."""
        flat_indices = np.flatnonzero(np.unpackbits(self.marks).view(bool))
        for statistic, steps, unit in zip(histogram, self.steps, _QUANTIZATION_STEPS):
            np.add.at(statistic.reshape(-1), flat_indices, steps * unit)
        return histogram


def _narrowed(whole_numbers: np.ndarray) -> np.ndarray:
    max_abs = np.abs(whole_numbers).max(initial=0)
    return (
        whole_numbers.astype(np.min_scalar_type(-1 - int(max_abs)))
        if max_abs < 2**63
        else whole_numbers
    )


@dataclass(frozen=True)
class PackedBins:
    """Bin indices for a block of rows, packed once and reused across histogram passes.

    The ``dense`` features use one byte per row in ``bins``. Sparse features store only non-default values, each as a
    column index into the concatenated histograms of all feature groups, where ``starts`` gives each feature's offset.
    Entries use a jagged diagonal layout: rows are sorted by descending entry count, and ``entries`` holds the first
    entry of ``lengths[0]`` rows, then the second entry of ``lengths[1]`` rows, and so on.
    """

    starts: np.ndarray
    usual: np.ndarray
    dense: np.ndarray
    bins: np.ndarray
    entries: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(
        cls, codes: np.ndarray, groups: Sequence[FeatureGroup]
    ) -> tuple[Self, np.ndarray]:
        """Pack ``codes[feature, row]`` and return the result with the row permutation that was applied."""
        starts = np.zeros(len(codes), np.intp)
        default_bins = np.zeros(len(codes), np.uint8)
        n_columns = 0
        for group in groups:
            starts[group.features], default_bins[group.features] = (
                n_columns + group.starts,
                group.usual,
            )
            n_columns += group.n_columns
        has_entry = codes != default_bins[:, None]
        dense = np.flatnonzero(has_entry.mean(axis=1) > SPARSE_THRESHOLD)
        has_entry[dense] = False
        entries_per_row = has_entry.sum(axis=0)
        order = np.argsort(-entries_per_row, kind="stable")
        feature_order = np.argsort(starts)
        lengths = len(order) - np.bincount(entries_per_row).cumsum()[:-1]
        entries = np.empty(lengths.sum(), np.min_scalar_type(n_columns))
        layer_offsets = lengths.cumsum() - lengths
        next_layer = np.zeros(len(order), np.intp)
        for feature in feature_order[has_entry.any(axis=1)[feature_order]]:
            rows = np.flatnonzero(has_entry[feature].take(order))
            entries[layer_offsets[next_layer[rows]] + rows] = (
                starts[feature] + codes[feature, order[rows]]
            )
            next_layer[rows] += 1
        return (
            cls(
                starts,
                default_bins,
                dense,
                codes[dense].take(order, axis=1),
                entries,
                lengths,
            ),
            order,
        )

    def unpack(self, trees: Iterable[Trees]) -> np.ndarray:
        """Return bins indexed ``[feature, row]``, populated only for the features that ``trees`` split on."""
        is_used = np.zeros(len(self.starts), bool)
        for ensemble in trees:
            is_used[ensemble.feature[ensemble.cut != NO_SPLIT]] = True
        codes = np.zeros((len(is_used), self.bins.shape[1]), np.uint8)
        codes[self.dense[is_used[self.dense]]] = self.bins[is_used[self.dense]]
        is_used[self.dense] = False
        if is_used.any():
            codes[is_used] = self.usual[is_used, None]
            feature_order = np.argsort(self.starts)
            columns = np.arange(int(self.entries.max(initial=0)) + 1)
            column_to_feature = feature_order[
                self.starts[feature_order].searchsorted(columns, side="right") - 1
            ]
            is_used_column = is_used[column_to_feature]
            for entries in self.layers():
                rows = np.flatnonzero(is_used_column.take(entries))
                used_entries = entries.take(rows)
                features = column_to_feature.take(used_entries)
                codes[features, rows] = used_entries - self.starts.take(features)
        return codes

    def layers(self) -> list[np.ndarray]:
        """Split ``entries`` into layers, where layer ``i`` holds the ``i``-th entry of every row that has one."""
        return np.split(self.entries, self.lengths.cumsum())[:-1]


@dataclass(frozen=True)
class RowBlock:
    """A block of rows with one fit's ``log_p[class, row]``. Rows where ``is_fitted`` is false are validation rows."""

    codes: np.ndarray
    targets: np.ndarray
    weights: np.ndarray
    log_p: np.ndarray
    is_fitted: np.ndarray

    def loss(self) -> np.ndarray:
        """Return the summed weighted log loss and total weight, for the training and the validation rows."""
        row_loss = (
            -self.weights * self.log_p[self.targets, np.arange(len(self.targets))]
        )
        subsets = np.flatnonzero(self.is_fitted), np.flatnonzero(~self.is_fitted)
        sums = np.array(
            [
                (row_loss.take(subset).sum(), self.weights.take(subset).sum())
                for subset in subsets
            ]
        )
        return np.rint(sums / GRADIENT_STEP) * GRADIENT_STEP

    def derivatives(self, classes: np.ndarray, rows: np.ndarray) -> list[np.ndarray]:
        """Return the gradient and hessian of the weighted log loss for each (class, row) pair."""
        p = np.exp(self.log_p.take(classes * len(self.targets) + rows))
        is_target = self.targets.take(rows) == classes
        scaled_weights = self.weights.take(rows) / GRADIENT_STEP
        return [
            np.rint(scaled_weights * derivative) * GRADIENT_STEP
            for derivative in (p - is_target, p * (1 - p))
        ]


class NodeHistogramBuilder:
    """Builds histograms from a block's training rows for the counted nodes in one level of the ``growing_trees``.

    Scanning the rows dominates the cost, so all three statistics are accumulated in one complex sum. The real part is
    the gradient. The imaginary part is the hessian plus a per-row constant that exceeds any node's hessian sum, which
    lets the row count be recovered.
    """

    def __init__(
        self, block: RowBlock, growing_trees: Trees, is_counted: np.ndarray
    ) -> None:
        n_classes, n_positions = is_counted.shape
        row_positions = growing_trees.descend(
            0, block.codes, n_positions.bit_length() - 1
        )
        in_counted_node = np.zeros(row_positions.shape, bool)
        for class_idx, position in np.argwhere(is_counted).tolist():
            in_counted_node[class_idx] |= row_positions[class_idx] == position
        pairs = np.flatnonzero(np.stack(in_counted_node & block.is_fitted, axis=1))
        self._rows = pairs // n_classes
        self._n_nodes = np.count_nonzero(is_counted)
        classes = pairs - self._rows * n_classes
        positions = row_positions.take(classes * row_positions.shape[1] + self._rows)
        self._nodes = (is_counted.cumsum() - 1).take(classes * n_positions + positions)
        gradient, hessian = block.derivatives(classes, self._rows)
        self._one_row = 2.0 ** math.ceil(
            math.log2(1 + 4 * np.bincount(self._nodes, hessian).max(initial=0))
        )
        self._summands = np.empty(len(pairs), complex)
        self._summands.real, self._summands.imag = gradient, hessian + self._one_row

    def histograms(
        self, codes: PackedBins, groups: Sequence[FeatureGroup]
    ) -> Iterator[SparseHistogram]:
        """Yield the counted nodes' histogram for each feature group. Default bins may be left empty."""
        ends = np.cumsum([group.n_columns for group in groups])
        sums = np.zeros(self._n_nodes * ends[-1], complex)
        rows = self._rows
        summands = self._summands
        node_offsets = self._nodes * ends[-1]
        np.add.at(sums, node_offsets, summands)
        for start, bins in zip(codes.starts[codes.dense], codes.bins):
            np.add.at(sums[start:], node_offsets + bins.take(rows), summands)
        for n, entries in zip(rows.searchsorted(codes.lengths), codes.layers()):
            np.add.at(sums, node_offsets[:n] + entries.take(rows[:n]), summands[:n])

        sums = sums.reshape(self._n_nodes, ends[-1])
        sums[:, ends[:-1]] = sums[:, :1]
        for group_sums in np.split(sums, ends[:-1], axis=1):
            is_nonempty = group_sums.imag > 0
            nonempty = group_sums.take(np.flatnonzero(is_nonempty))
            n_rows = np.rint(nonempty.imag / self._one_row)
            yield SparseHistogram.of(
                is_nonempty,
                (n_rows, nonempty.real, nonempty.imag - n_rows * self._one_row),
            )
