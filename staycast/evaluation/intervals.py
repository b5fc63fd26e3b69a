"""Confidence intervals for evaluation metrics, using a patient-level cluster bootstrap.

Stays from the same patient are correlated, so patients are resampled rather than stays. All models are evaluated on
the same resamples, which also shows how often each one performs best.

Rows are not duplicated per draw. Instead, each row carries a one-byte weight per resample (the number of times its
patient was drawn), so the scores are sorted only once for all resamples.
"""

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staycast.cohort.splits import DEFAULT_SEED
from staycast.columns import CLASSES, LABEL, PREDICTION, SCORES, require_columns
from staycast.errors import OptionError
from staycast.evaluation.auc import (
    auc_from_score_ranges,
    average_auc,
    explode_one_vs_rest,
)
from staycast.evaluation.comparison import METRICS, MODEL
from staycast.evaluation.metrics import confusion_table, summary_metrics
from staycast.functions.numbers import seeded_hash
from staycast.models.matrices import Batches
from staycast.operators.joins import lookup_join
from staycast.operators.ranking import with_row_index
from staycast.operators.sizing import get_shuffle_partitions
from staycast.sources.workspace import materialise, ship_package

# Resample index reserved for the original sample, in which every patient appears exactly once.
_AS_OBSERVED = 0
# Maximum draws generated per task, and approximate draws aggregated per block of patients.
DRAWS_PER_TASK = 4_000_000
DRAWS_PER_BLOCK = 2_000_000
# Maximum size (rows x resamples) of an in-memory weight matrix.
MAX_CELLS = 4_000_000


def metric_intervals(
    predictions: DataFrame,
    resamples: int = 1000,
    confidence: float = 0.95,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return the point ``estimate``, percentile interval and ``share_best`` for each model and metric.

    ``share_best`` is the fraction of resamples in which the model scores highest. Predictions with a null patient ID
    are dropped. A resample in which a metric is undefined is excluded from that metric's interval and has no best
    model. Sampling depends only on the patient IDs and the seed.
    """
    if resamples < 1 or not 0 < confidence < 1:
        raise OptionError(
            "Intervals need at least one resample and a confidence between 0 and 1"
        )
    spark = predictions.sparkSession
    columns = (MODEL, "subject_id", LABEL, *SCORES)
    require_columns(predictions.columns, columns, "The prediction table")
    valid_predictions = predictions.where("subject_id IS NOT NULL").select(*columns)
    patients, n = with_row_index(
        valid_predictions.select("subject_id").distinct(), ["subject_id"], "patient"
    )

    ship_package(spark)
    indexed = lookup_join(valid_predictions, patients, ["subject_id"])
    rows = materialise(
        lookup_join(
            indexed, _draw_bootstrap_counts(spark, n, resamples + 1, seed), ["patient"]
        ),
        "resampled",
    )
    by = [MODEL, "resample"]
    mean_auc = average_auc(_bootstrap_auc(rows), by).drop("n_rows")
    metrics = summary_metrics(
        confusion_table(_bootstrap_confusion_counts(rows), by, times="n"), by
    ).join(mean_auc, by)

    metric_values = metrics.unpivot(by, list(METRICS), "metric", "value")
    flagged = metric_values.withColumn(
        "is_best", F.expr("value = max(value) OVER (PARTITION BY resample, metric)")
    )
    bootstrap_filter = f"FILTER (WHERE resample != {_AS_OBSERVED})"
    agg_exprs = (
        f"{n}L AS n_patients",
        f"max(value) FILTER (WHERE resample = {_AS_OBSERVED}) AS estimate",
        f"percentile(value, {(1 - confidence) / 2}) {bootstrap_filter} AS ci_low",
        f"percentile(value, {(1 + confidence) / 2}) {bootstrap_filter} AS ci_high",
        f"count_if(is_best) {bootstrap_filter} / {resamples} AS share_best",
    )
    return flagged.groupBy(MODEL, "metric").agg(*map(F.expr, agg_exprs))


def _draw_bootstrap_counts(
    spark: SparkSession, n: int, n_samples: int, seed: int
) -> DataFrame:
    """Return ``times``, the draw count per resample as uint8 bytes, for each of ``n`` indexed patients.

    The probability that a given count overflows is below 1 / factorial(256).
    """
    block_size = max(DRAWS_PER_BLOCK // n_samples, 1)
    n_cells = block_size * n_samples

    def encode_draws(batches: Batches) -> Batches:
        """Group a partition's draws by block and delta-encode their cell indices so that they compress well."""
        if cell_arrays := [batch["cell"].to_numpy() for batch in batches]:
            cells = np.sort(np.hstack(cell_arrays))
            for block_cells in np.split(
                cells, 1 + np.flatnonzero(np.diff(cells // n_cells))
            ):
                block = block_cells[0] // n_cells
                deltas = np.diff(block_cells, prepend=block * n_cells).astype(np.uint32)
                yield pa.record_batch({"block": [block], "gaps": [deltas.tobytes()]})

    def count_draws(encoded: pa.Table) -> pa.Table:
        offset = encoded["block"][0].as_py() * block_size
        cells = np.hstack(
            [
                np.frombuffer(deltas, np.uint32).cumsum(dtype=np.intp)
                for deltas in encoded["gaps"].to_pylist()
            ]
        )
        times = (
            np.bincount(cells, minlength=n_cells)
            .astype(np.uint8)
            .reshape(n_samples, -1)
            .T[: n - offset]
        )
        return pa.table(
            {
                "patient": offset + np.arange(len(times)),
                "times": [counts.tobytes() for counts in times],
            }
        )

    n_tasks = max(
        get_shuffle_partitions(spark), math.ceil(n * n_samples / DRAWS_PER_TASK)
    )
    draws = spark.range(0, n * n_samples, numPartitions=n_tasks).select(
        F.expr(f"id DIV {max(n, 1)} AS resample"),
        F.when(F.col("id") < n, F.col("id"))
        .otherwise(F.pmod(seeded_hash("id", seed, "resample"), n))
        .alias("patient"),
    )
    cell_expr = f"patient DIV {block_size} * {n_cells} + resample * {block_size} + patient % {block_size} AS cell"
    blocks = (
        draws.selectExpr(cell_expr)
        .mapInArrow(encode_draws, "block BIGINT, gaps BINARY")
        .groupBy("block")
    )
    return blocks.applyInArrow(count_draws, "patient BIGINT, times BINARY")


def _bootstrap_confusion_counts(rows: DataFrame) -> DataFrame:
    """Return partial weighted row counts ``n`` per model, resample and observed (actual, predicted) class pair."""
    keys = [MODEL, LABEL, PREDICTION]

    def sum_weights(batches: Batches) -> Batches:
        for batch, times in _iter_batches_with_weights(batches):
            indexed = pa.table(batch.select(keys)).append_column(
                "place", pa.array(np.arange(len(batch)))
            )
            groups = indexed.group_by(keys, use_threads=False).aggregate(
                [("place", "list")]
            )
            sums = [
                times[indices].sum(axis=0, dtype=np.int64)
                for indices in groups["place_list"].to_numpy()
            ]
            yield from groups.select(keys).append_column(
                "n", pa.array(sums)
            ).to_batches()

    pairs = rows.select(*keys, "times")
    schema = ", ".join(
        f"{name} {data_type}"
        for name, data_type in [*pairs.dtypes[:-1], ("n", "ARRAY<BIGINT>")]
    )
    return (
        pairs.mapInArrow(sum_weights, schema)
        .selectExpr(*keys, "posexplode(n) AS (resample, n)")
        .where("n > 0")
    )


def _bootstrap_auc(rows: DataFrame) -> DataFrame:
    """Compute ``class_auc`` for each model and resample.

    Sorted scores are processed in chunks. Ties at either end of a chunk may continue in another chunk or partition,
    so they form a separate score range whose pairs are counted after its partial counts are merged.
    """

    def aggregate_ranges(batches: Batches) -> Batches:
        for batch, times in _iter_batches_with_weights(batches):
            pdf = batch.select([MODEL, LABEL, "score", "side"]).to_pandas()
            scores = pdf.score.to_numpy()
            signs = pdf.side.to_numpy()
            for indices in pdf.groupby([MODEL, LABEL]).indices.values():
                tie_bounds = scores[indices].searchsorted(
                    scores[indices[0]], "right"
                ), scores[indices].searchsorted(scores[indices[-1]])
                for start, stop in itertools.pairwise(
                    indices[0] + np.unique([0, *tie_bounds, len(indices)])
                ):
                    stats = _count_pairs(
                        scores[start:stop], signs[start:stop], times[start:stop]
                    )
                    first_row = batch.select([MODEL, LABEL, "score"]).slice(start, 1)
                    names = [*first_row.column_names, *stat_cols]
                    yield pa.record_batch(
                        [*first_row.columns, *(pa.array([stat]) for stat in stats)],
                        names,
                    )

    stat_cols = ("n_positive", "n_negative", "lead")
    keys = [MODEL, "resample", LABEL]
    one_vs_rest = explode_one_vs_rest(
        rows, [MODEL, "patient", "times"], CLASSES
    ).selectExpr(
        *(MODEL, LABEL, "patient", "times"),
        "coalesce(score, 0D) AS score",
        "CASE WHEN positive THEN 1 WHEN NOT positive THEN -1 ELSE 0 END AS side",
    )
    sort_keys = (MODEL, LABEL, "score", "patient")
    array_fields = ", ".join(f"{name} ARRAY<BIGINT>" for name in stat_cols)
    schema = f"{MODEL} {dict(rows.dtypes)[MODEL]}, {LABEL} {dict(one_vs_rest.dtypes)[LABEL]}, score DOUBLE, {array_fields}"
    packed = (
        one_vs_rest.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(aggregate_ranges, schema)
    )
    exploded = packed.selectExpr(
        MODEL,
        LABEL,
        "score",
        f"posexplode(arrays_zip({', '.join(stat_cols)})) AS (resample, own)",
    )
    range_totals = exploded.groupBy(*keys, "score").agg(
        *(F.sum(f"own.{name}").alias(name) for name in stat_cols)
    )
    return auc_from_score_ranges(
        range_totals.withColumn(
            "wins", F.expr("(double(n_positive) * n_negative + lead) / 2")
        ),
        keys,
    )


def _count_pairs(
    scores: np.ndarray, signs: np.ndarray, times: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return per-resample counts of positives, negatives, and concordant minus discordant pairs.

    Rows must be sorted by score.
    """
    positives = times[signs > 0]
    negatives = times[signs < 0]
    cum_negatives = np.zeros((len(negatives) + 1, times.shape[1]), np.int32)
    np.cumsum(negatives, axis=0, dtype=np.int32, out=cum_negatives[1:])
    left, right = (
        scores[signs < 0].searchsorted(scores[signs > 0], side)
        for side in ("left", "right")
    )
    net_concordant = np.einsum(
        "ij,ij->j",
        positives,
        cum_negatives[left] + cum_negatives[right] - cum_negatives[-1],
        dtype=np.int64,
    )
    return (
        positives.sum(axis=0, dtype=np.int64),
        cum_negatives[-1].astype(np.int64),
        net_concordant,
    )


def _iter_batches_with_weights(
    batches: Batches,
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield size-limited batch slices, each with its ``times`` decoded into a ``[row, resample]`` weight matrix."""
    for batch in batches:
        chunk_size = max(MAX_CELLS // len(batch["times"][0].as_py()), 1)
        for chunk in (
            batch.slice(start, chunk_size) for start in range(0, len(batch), chunk_size)
        ):
            yield chunk, np.frombuffer(
                b"".join(chunk["times"].to_pylist()), np.uint8
            ).reshape(len(chunk), -1)
