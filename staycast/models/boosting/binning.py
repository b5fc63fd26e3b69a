"""Quantile binning: encode each feature value as a one-byte bin index."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.sql import functions as F

from staycast.functions.sql import array_of, literal
from staycast.models.training_set import VECTOR, TrainingSet

NUM_QUANTILES = 1024
# For a bell-shaped feature, each bucket near the median then holds at most 0.15% of the rows.
CELLS_PER_DOUBLING = 128


def feature_quantiles(training: TrainingSet) -> np.ndarray:
    """Compute evenly spaced quantiles, up to the maximum, for each position in the feature vector.

    All values are counted in fixed log-scale buckets that narrow towards the feature's median, and each quantile is the
    largest value in its bucket. Unlike a quantile sketch, this is independent of row order and partitioning. Positions
    after the numeric features are known to be 0 or 1.
    """
    scalings = training.preprocessor.scalings.values()
    medians = array_of(
        (
            literal((scaling.fill - scaling.mean) / scaling.scale)
            for scaling in scalings
        ),
        "DOUBLE",
    )
    values = training.rows.selectExpr(
        f"posexplode(slice({VECTOR}, 1, {len(scalings)})) AS (position, value)"
    )
    offsets = values.selectExpr("*", f"value - {medians}[position] AS offset")
    bucket_keys = F.expr("sign(offset)"), F.expr(
        f"rint(log2(abs(offset)) * {CELLS_PER_DOUBLING})"
    )
    buckets = offsets.groupBy("position", *bucket_keys).agg(
        F.count("*").alias("n"), F.max("value").alias("value")
    )
    cumulative = "sum(n) OVER (PARTITION BY position ORDER BY value)"
    total = "sum(n) OVER (PARTITION BY position)"
    ranked = buckets.selectExpr(
        "position", "value", f"{cumulative} * {NUM_QUANTILES} DIV {total} AS step"
    )
    step_minimums = ranked.groupBy("position", "step").min("value").toArrow()
    positions, steps, quantile_values = (
        column.to_numpy() for column in step_minimums.columns
    )

    quantiles = np.zeros((training.width, NUM_QUANTILES + 1))
    quantiles[:, -1] = 1
    quantiles[: len(scalings)] = np.inf
    quantiles[positions, steps] = quantile_values
    return np.minimum.accumulate(quantiles[:, ::-1], axis=1)[:, ::-1]


@dataclass(frozen=True)
class Binning:
    """Ascending bin edges for each feature. A value's bin index is the number of edges below it."""

    edges: Sequence[np.ndarray]

    @classmethod
    def from_quantiles(cls, quantiles: np.ndarray, max_bins: int) -> Self:
        """Place edges at midpoints between adjacent values. Low-cardinality features get one bin per value."""
        edge_idx = (
            np.linspace(0, quantiles.shape[1] - 1, max_bins + 1)[1:-1]
            .round()
            .astype(int)
        )
        edges = []
        for row in quantiles:
            values = np.unique(row)
            midpoints = values[:-1] / 2 + values[1:] / 2
            edges.append(
                midpoints
                if len(values) <= max_bins
                else midpoints[np.isin(values[:-1], row[edge_idx])]
            )
        return cls(edges)

    @property
    def sizes(self) -> np.ndarray:
        """The number of bins per feature."""
        return np.array([len(edges) + 1 for edges in self.edges])

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        """Encode a matrix of feature vectors as bin indices, indexed ``[feature, row]``."""
        return np.array(
            [
                np.searchsorted(*pair)
                for pair in zip(self.edges, vectors.T, strict=True)
            ],
            np.uint8,
        )
