"""Decision trees over binned features, stored as arrays for vectorised traversal."""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np

NO_SPLIT = 255


@dataclass(frozen=True)
class Trees:
    """One tree per boosting round and class, indexed ``[step, class, node]``.

    Each is stored as a complete binary tree of the same depth, with level ``d`` starting at index ``2**d - 1``. A row
    goes right if its bin of ``feature`` exceeds ``cut``, so an unsplit node sends all its rows to the left.
    """

    feature: np.ndarray
    cut: np.ndarray
    leaf_value: np.ndarray

    @classmethod
    def blank(cls, n_steps: int, n_classes: int, depth: int) -> Self:
        """Create trees with no splits and all leaf values set to zero."""
        shape = (n_steps, n_classes, 2**depth - 1)
        return cls(
            np.zeros(shape, np.int32),
            np.full(shape, NO_SPLIT, np.uint8),
            np.zeros((n_steps, n_classes, 2**depth)),
        )

    @classmethod
    def from_dict(cls, data: dict) -> Self:
        """Deserialise trees from the output of ``to_dict``."""
        return cls(
            np.int32(data["feature"]),
            np.uint8(data["cut"]),
            np.float64(data["leaf_value"]),
        )

    def to_dict(self) -> dict:
        """Return the trees as a JSON-serialisable dict."""
        return {name: array.tolist() for name, array in vars(self).items()}

    def __len__(self) -> int:
        return len(self.cut)

    def __getitem__(self, steps: slice) -> "Trees":
        return Trees(self.feature[steps], self.cut[steps], self.leaf_value[steps])

    @property
    def classes(self) -> int:
        """The number of trees per boosting round, one for each class."""
        return self.cut.shape[1]

    @property
    def depth(self) -> int:
        """The number of levels of internal nodes."""
        return self.cut.shape[2].bit_length()

    def descend(self, step: int, codes: np.ndarray, n_levels: int) -> np.ndarray:
        """Return, per class and row, the position within its level of the node reached after ``n_levels`` splits."""
        position = np.zeros((self.classes, codes.shape[1]), np.uint8)
        for level in range(n_levels):
            nodes = level_slice(level)
            # Comparing whole byte columns for every node is faster than looking up each row's own node.
            goes_right = (
                codes[self.feature[step, :, nodes]] > self.cut[step, :, nodes, None]
            )
            goes_right &= (
                position[:, None, :] == np.arange(2**level, dtype=np.uint8)[:, None]
            )
            position += position + goes_right.any(axis=1)
        return position

    def scores(
        self, codes: np.ndarray, initial_scores: np.ndarray | float = 0.0
    ) -> np.ndarray:
        """Return ``initial_scores`` plus the leaf values of all trees, indexed ``[class, row]``."""
        scores = np.zeros((self.classes, codes.shape[1])) + initial_scores
        for leaf_values, leaf_indices in zip(self.leaf_value, self._leaves(codes)):
            for class_scores, values, leaves in zip(scores, leaf_values, leaf_indices):
                class_scores += values.take(leaves, mode="wrap")
        return scores

    def _leaves(self, codes: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the leaf indices for each round, evaluating each distinct split once and routing rows with bitmasks."""
        unique_splits, split_indices = np.unique(
            self.feature * (NO_SPLIT + 1) + self.cut, return_inverse=True
        )
        feature_cut_pairs = (
            divmod(split, NO_SPLIT + 1) for split in unique_splits.tolist()
        )
        split_masks = np.array(
            [np.packbits(codes[feature] > cut) for feature, cut in feature_cut_pairs]
        )
        for step_splits in split_indices.reshape(self.cut.shape):
            position = np.zeros((self.classes, codes.shape[1]), np.uint8)
            node_masks = np.full(
                (self.classes, 1, split_masks.shape[1]), 0xFF, np.uint8
            )
            for level in range(self.depth):
                right_masks = (
                    split_masks.take(step_splits[:, level_slice(level)], axis=0)
                    & node_masks
                )
                position += position
                position += np.unpackbits(
                    np.bitwise_or.reduce(right_masks, axis=1),
                    axis=1,
                    count=codes.shape[1],
                )
                if level + 1 < self.depth:
                    node_masks = np.concatenate(
                        [node_masks ^ right_masks, right_masks], axis=2
                    ).reshape(self.classes, 2 << level, -1)
            yield position


def level_slice(level: int) -> slice:
    """Return the slice of a tree's node arrays that holds the given level."""
    return slice(2**level - 1, 2 ** (level + 1) - 1)
