"""Exact AUC for many sets of scores on the same rows, shuffling packed arrays instead of one row per score."""

import itertools
import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from staycast.columns import CLASSES, LABEL, PROBABILITIES
from staycast.evaluation.auc import auc_from_score_ranges
from staycast.functions.sql import quoted
from staycast.models.matrices import Batches
from staycast.sources.workspace import ship_package

# Rows a task buffers before packing, and approximate rows per score range for one group and class.
ROWS_PER_PACK, ROWS_PER_RANGE = 500_000, 250_000
# Maximum error of the approximate quantiles, as a fraction of one range.
_RANGE_ERROR = 0.25

_SCORE_COUNTS_DTYPE = np.dtype(
    [("score", "f8"), ("n_positive", "u4"), ("n_negative", "u4")]
)
_KEY_SCHEMA = f"_group BIGINT, {LABEL} BIGINT"


def compute_score_boundaries(predictions: DataFrame) -> list[list[float]]:
    """Return per-class score boundaries that split the predictions into ranges of up to about ``ROWS_PER_RANGE``."""
    n_ranges = max(math.ceil(predictions.count() / ROWS_PER_RANGE), 2)
    quantiles = [i / n_ranges for i in range(1, n_ranges)]
    return predictions.approxQuantile(
        list(PROBABILITIES), quantiles, _RANGE_ERROR / n_ranges
    )


def packed_class_auc(
    predictions: DataFrame, group_col: str, boundaries: Sequence[Sequence[float]]
) -> DataFrame:
    """Compute ``class_auc`` grouped by a non-null integer column, in a single pass over the predictions.

    ``boundaries`` should come from ``compute_score_boundaries`` on similar predictions. They only control how the
    work is partitioned and do not affect the result.
    """

    def pack_score_counts(batches: Batches) -> Batches:
        for table in _coalesce_batches(batches):
            groups, labels, *scores_by_class = (
                column.to_numpy() for column in table.sort_by("_group").columns
            )
            for start, stop in itertools.pairwise(
                [0, *(1 + np.flatnonzero(np.diff(groups))), len(groups)]
            ):
                packed = [
                    {
                        "_group": groups[start],
                        LABEL: label,
                        "score_range": range_id,
                        "tallies": counts.tobytes(),
                    }
                    for label, scores, class_boundaries in zip(
                        CLASSES, scores_by_class, boundaries, strict=True
                    )
                    for range_id, counts in enumerate(
                        _count_scores_by_range(
                            scores[start:stop],
                            labels[start:stop],
                            label,
                            class_boundaries,
                        )
                    )
                    if len(counts) or range_id == 0
                ]
                yield pa.RecordBatch.from_pylist(packed)

    def aggregate_range(packed: pa.Table) -> pa.Table:
        counts = np.frombuffer(
            b"".join(packed["tallies"].to_pylist()), _SCORE_COUNTS_DTYPE
        )
        scores, positives, negatives = _merged(
            *(counts[name] for name in _SCORE_COUNTS_DTYPE.names)
        )
        totals = {
            "score": [scores[0] if len(scores) else math.nan],
            "n_positive": [int(positives.sum())],
            "n_negative": [int(negatives.sum())],
            "wins": [float((positives * (negatives.cumsum() - negatives / 2)).sum())],
        }
        return pa.table(
            {"_group": packed["_group"][:1], LABEL: packed[LABEL][:1], **totals}
        )

    ship_package(predictions.sparkSession)
    cast_exprs = (f"double({name}) AS {name}" for name in (LABEL, *PROBABILITIES))
    projected = predictions.selectExpr(
        f"bigint({quoted(group_col)}) AS _group", *cast_exprs
    )
    packed_ranges = projected.mapInArrow(
        pack_score_counts, f"{_KEY_SCHEMA}, score_range BIGINT, tallies BINARY"
    )
    range_totals = packed_ranges.groupBy("_group", LABEL, "score_range").applyInArrow(
        aggregate_range,
        f"{_KEY_SCHEMA}, score DOUBLE, n_positive BIGINT, n_negative BIGINT, wins DOUBLE",
    )
    return auc_from_score_ranges(
        range_totals.withColumnRenamed("_group", group_col), [group_col, LABEL]
    )


def _coalesce_batches(batches: Batches) -> Iterator[pa.Table]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= ROWS_PER_PACK:
            yield pa.Table.from_batches(buffer)
            buffer = []
    if buffer:
        yield pa.Table.from_batches(buffer)


def _count_scores_by_range(
    scores: np.ndarray, labels: np.ndarray, label: int, boundaries: Sequence[float]
) -> list[np.ndarray]:
    """Return one ``_SCORE_COUNTS_DTYPE`` array per range, with positive and negative counts per distinct score.

    Pre-aggregating ties prevents a very frequent score from skewing the size of its range.
    """
    is_valid = ~(np.isnan(scores) | np.isnan(labels))
    counts = np.rec.fromarrays(
        _merged(scores[is_valid], labels[is_valid] == label, labels[is_valid] != label),
        _SCORE_COUNTS_DTYPE,
    )
    return np.split(np.asarray(counts), counts["score"].searchsorted(boundaries))


def _merged(scores: np.ndarray, *counts: np.ndarray) -> list[np.ndarray]:
    unique_scores, inverse = np.unique(scores, return_inverse=True)
    return [
        unique_scores,
        *(np.bincount(inverse, weights, len(unique_scores)) for weights in counts),
    ]
