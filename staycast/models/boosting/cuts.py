"""The reduce side of a boosting pass: find the best split of each open node from the aggregated histogram."""

import numpy as np

from staycast.models.boosting.histograms import FeatureGroup
from staycast.models.boosting.settings import BoostingSettings

# Minimum hessian sum per leaf. Below this the Newton step is unstable.
MIN_LEAF_HESSIAN = 1e-3
# Histogram cells searched per batch, small enough for all working arrays to fit in the CPU cache.
SEARCH_CELLS = 12_288

# A node's best split, with the leaf values and row counts of its two children, and its leaf value if left unsplit.
SPLIT_DTYPE = np.dtype(
    [
        ("gain", "f8"),
        ("feature", "i4"),
        ("cut", "u1"),
        ("sides", "f8", 2),
        ("side_rows", "f8", 2),
        ("whole", "f8"),
    ]
)


def find_best_splits(
    histogram: np.ndarray, group: FeatureGroup, settings: BoostingSettings
) -> np.ndarray:
    """Return the split that minimises the regularised second-order loss for each open node, as ``SPLIT_DTYPE``."""
    n_nodes = histogram.shape[1]
    batch_size = max(1, SEARCH_CELLS // histogram.shape[2])
    totals, starts = histogram[:, :, 0], group.starts
    loss = np.empty(n_nodes)
    column = np.empty(n_nodes, int)
    left = np.empty(totals.shape)
    for batch_start in range(0, n_nodes, batch_size):
        nodes = slice(batch_start, batch_start + batch_size)
        loss[nodes], column[nodes], left[:, nodes] = _search_splits(
            histogram[:, nodes], starts, group.usual, settings
        )
    feature_idx = np.searchsorted(starts, column, side="right") - 1
    child_sums = np.stack([left, totals - left], axis=2)

    best = np.zeros(n_nodes, SPLIT_DTYPE)
    best["gain"] = totals[1] * _newton_step(totals, settings) - loss
    best["feature"], best["cut"] = (
        group.features[feature_idx],
        column - starts[feature_idx],
    )
    best["sides"], best["side_rows"] = (
        settings.learning_rate * _newton_step(child_sums, settings),
        child_sums[0],
    )
    best["whole"] = settings.learning_rate * _newton_step(totals, settings)
    return best


def _search_splits(
    histogram: np.ndarray,
    starts: np.ndarray,
    default_bins: np.ndarray,
    settings: BoostingSettings,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the loss, histogram column and left-child sums of each node's best split."""
    left = histogram.copy()
    totals = histogram[:, :, :1]
    left[:, :, starts + default_bins] += totals - np.add.reduceat(left, starts, axis=2)
    # Each feature's bins sum to the node totals, so subtracting those resets the cumulative sum between features.
    left[:, :, starts] -= totals
    right = totals - left.cumsum(axis=2, out=left)

    loss = left[1] * _newton_step(left, settings) + right[1] * _newton_step(
        right, settings
    )
    too_few_rows = np.minimum(left[0], right[0]) < settings.min_leaf_rows
    np.putmask(
        loss, too_few_rows | (np.minimum(left[2], right[2]) < MIN_LEAF_HESSIAN), np.inf
    )
    nodes = np.arange(len(loss))
    column = loss.argmin(axis=1)
    return loss[nodes, column], column, left[:, nodes, column]


def _newton_step(sums: np.ndarray, settings: BoostingSettings) -> np.ndarray:
    return sums[1] / np.minimum(-settings.l2 - sums[2], -MIN_LEAF_HESSIAN)


def better_cuts(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Return the split with the higher gain for each node, breaking ties by the lower feature index."""
    other_wins_tie = (other["gain"] == one["gain"]) & (
        other["feature"] < one["feature"]
    )
    return np.where((other["gain"] > one["gain"]) | other_wins_tie, other, one)
