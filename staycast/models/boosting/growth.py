"""Training state of one fit between passes: its trees, loss history and stopping status."""

import math
from typing import NamedTuple

import numpy as np

from staycast.models.boosting.cuts import SPLIT_DTYPE
from staycast.models.boosting.settings import BoostingSettings
from staycast.models.boosting.trees import NO_SPLIT, Trees, level_slice

# Early stopping tolerance: a smaller decrease in validation loss does not count as an improvement.
MIN_IMPROVEMENT = 1e-7


class Level(NamedTuple):
    """Node masks for one tree level, indexed ``[class, position]``.

    Open nodes may be split, and counted nodes have their histogram built from the rows. Only the smaller of two
    siblings is counted, because the other's histogram can be obtained by subtraction from their parent's.
    """

    is_open: np.ndarray
    is_counted: np.ndarray

    def of_open_nodes(
        self, counted_hist: np.ndarray, parent_level: "Level", parent_hist: np.ndarray
    ) -> np.ndarray:
        """Derive the open nodes' histogram from those of the counted nodes and the open nodes of ``parent_level``."""
        sibling_pairs = np.flatnonzero(self.is_open) // 2
        histogram = counted_hist.take(
            np.searchsorted(np.flatnonzero(self.is_counted) // 2, sibling_pairs), axis=1
        )
        parent_idx = np.searchsorted(
            np.flatnonzero(parent_level.is_open), sibling_pairs
        )
        for node in np.flatnonzero(~self.is_counted[self.is_open]):
            np.subtract(
                parent_hist[:, parent_idx[node]],
                histogram[:, node],
                out=histogram[:, node],
            )
        return histogram


class TreeGrower:
    """Grows the trees of one fit level by level.

    Each boosting round calls ``plant`` and ``record``, then ``split`` once per level while any node ``is_open``.
    """

    def __init__(self, settings: BoostingSettings, classes: int) -> None:
        self.settings = settings
        self.losses: list[tuple[float | None, float | None]] = []
        self.seconds = 0.0
        self.done = False
        self.is_open = np.zeros((classes, 0), bool)
        self.levels: list[Level] = []
        self._trees = Trees.blank(settings.max_rounds + 1, classes, settings.depth)
        self._best_loss, self._best_step = math.inf, 0

    @property
    def finished(self) -> Trees:
        """The completed trees whose loss has been recorded."""
        return self._trees[: max(0, len(self.losses) - 1)]

    def at(self, step: int) -> Trees:
        """Return a view of one boosting round's trees, which may be partially grown."""
        return self._trees[step : step + 1]

    def plant(self) -> None:
        """Start the next round's trees by opening their root nodes."""
        self.is_open = np.ones((self._trees.classes, 1), bool)
        self.levels = [Level(self.is_open, self.is_open)]

    def record(self, loss: np.ndarray) -> None:
        """Record the current training and validation loss from their (loss, weight) sums, and update ``done``."""
        n_rounds = len(self.losses)
        train_loss, val_loss = (
            float(total / weight) if weight else None for total, weight in loss
        )
        self.losses.append((train_loss, val_loss))
        if val_loss is None or val_loss < self._best_loss - MIN_IMPROVEMENT:
            self._best_loss, self._best_step = val_loss, n_rounds
        self.done = (
            n_rounds == self.settings.max_rounds
            or n_rounds - self._best_step >= self.settings.patience
        )

    def split(self, level: int, best_splits: np.ndarray) -> None:
        """Split open nodes with positive gain. On the last level, the leaf limit may allow only the largest gains."""
        trees = self._trees
        step = len(self.finished)
        levels_left = self.settings.depth - level - 1
        splits = np.zeros(self.is_open.shape, SPLIT_DTYPE)
        splits[self.is_open] = best_splits
        should_split = splits["gain"] > 0
        if not levels_left:
            leaf_budget = (
                self.settings.max_leaves
                - 1
                - (trees.cut[step] != NO_SPLIT).sum(axis=1, keepdims=True)
            )
            should_split &= (-splits["gain"]).argsort(axis=1, kind="stable").argsort(
                axis=1
            ) < leaf_budget
        trees.feature[step, :, level_slice(level)] = np.where(
            should_split, splits["feature"], 0
        )
        trees.cut[step, :, level_slice(level)] = np.where(
            should_split, splits["cut"], NO_SPLIT
        )

        # Rows in an unsplit node are routed to its leftmost leaf.
        child_values = trees.leaf_value[step].reshape(*should_split.shape, 2, -1)[
            ..., 0
        ]
        child_values[self.is_open, 0] = best_splits["whole"]
        child_values[should_split] = splits["sides"][should_split]
        has_enough_rows = splits["side_rows"] >= 2 * self.settings.min_leaf_rows
        is_open = should_split[..., None] & has_enough_rows & (levels_left > 0)
        is_smaller = splits["side_rows"].argmin(axis=2, keepdims=True) == np.arange(2)
        is_counted = is_smaller & is_open.any(axis=2, keepdims=True)
        self.is_open = is_open.reshape(trees.classes, -1)
        self.levels.append(Level(self.is_open, is_counted.reshape(trees.classes, -1)))
