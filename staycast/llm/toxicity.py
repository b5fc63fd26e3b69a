"""Score toxicity as an expected severity grade, using ordinal regression on bag-of-words features.

Terms are hashed words and word prefixes, so inflected forms share features. There is no built-in word list: Spark
counts every term in the labelled texts, and those associated with higher grades are selected as model features.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staycast.llm.arrays import (
    GOLDEN_RATIO_64,
    as_lists,
    batch_segments,
    lengths_to_offsets,
    mix64,
)
from staycast.llm.ordinal import (
    SparseMatrix,
    exceedance_probabilities,
    fit_cumulative_link,
    loss_gradients,
)
from staycast.llm.texts import (
    SPACE_BYTE,
    Texts,
    to_struct_array,
    map_texts,
    to_utf8_bytes,
    with_struct_fields,
)
from staycast.operators.sampling import bounded_sample
from staycast.sources.workspace import scratch_tables, ship_package

STEM_LENGTHS = (4, 5, 6)

_GOLDEN_INVERSE = np.uint64(pow(int(GOLDEN_RATIO_64), -1, 2**64))
# Length normalisation: counts are divided by sqrt(1 + words / this), so an insult in a long text is down-weighted but
# still detected.
_DILUTING_WORDS = 100
# Term selection thresholds. Among texts containing a term, the fraction at or above some grade must exceed the base
# rate by _MIN_SIGNIFICANCE standard errors and by _MIN_LIFT * (1 - base rate).
_MIN_SIGNIFICANCE, _MIN_LIFT = 3.0, 1 / 3
# Approximate number of design matrix entries added to the active set per solver iteration.
_CELLS_PER_FETCH = 2_000_000


@dataclass(frozen=True)
class SeverityModel:
    """An ordinal model with one weight per hashed term and a threshold between adjacent ``grades`` (ascending)."""

    terms: np.ndarray
    weights: np.ndarray
    grades: np.ndarray
    thresholds: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_rows: int = 50_000,
        l1: float = 1.0,
        l2: float = 0.05,
        seed: int = 0,
    ) -> "SeverityModel":
        """Fit on ``labels`` with a ``doc_id`` and an integer ``grade``, where 0 is harmless and higher is more severe.

        Training uses a seeded sample of at most ``max_rows`` labelled texts, and the ``l1`` penalty selects among all
        of their predictive terms. Duplicate texts count once, with their highest grade. Labels containing a null are
        dropped; if no labels remain, the model scores every text as harmless.
        """
        ship_package(docs.sparkSession)
        valid_labels = (
            labels.select("doc_id", F.col("grade").cast("int")).dropna().distinct()
        )
        sampled = F.broadcast(bounded_sample(valid_labels, max_rows, ["doc_id"], seed))
        texts = (
            docs.select("doc_id", "text")
            .join(sampled, "doc_id")
            .groupBy("text")
            .agg(F.max("grade").alias("grade"))
        )
        with scratch_tables(docs.sparkSession, "toxicity") as store:
            # A doc_id can match any number of texts, so apply the row limit again after the join.
            sample = bounded_sample(store(texts), max_rows, ["text"], seed)
            terms, doc_freqs = _select_predictive_terms(sample)
            weights, grades, thresholds = _fit_weights(
                store(_build_design_matrix(sample, terms)), doc_freqs, l1, l2
            )
        return cls(
            terms[weights != 0],
            weights[weights != 0],
            grades if len(grades) else np.zeros(1),
            thresholds,
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``expected_severity``, the median ``grade``, and a ``toxic`` flag (``grade > 0``) to ``docs``.

        A null or empty text gets the same score as any text with no predictive terms.
        """
        return with_struct_fields(
            docs,
            map_texts(
                self._grade,
                "text",
                "expected_severity DOUBLE, grade INT, toxic BOOLEAN",
            ),
        )

    def _grade(self, texts: Texts) -> pa.Array:
        exceedance = exceedance_probabilities(
            _inputs(texts, self.terms).times(self.weights), self.thresholds
        )
        median = self.grades[(exceedance > 0.5).sum(axis=1)].astype(np.int32)
        expected = self.grades[0] + exceedance @ np.diff(self.grades)
        return to_struct_array(
            {"expected_severity": expected, "grade": median, "toxic": median > 0}
        )


def _hash_terms(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the hash and text index of every term occurrence, and the word count of each text."""
    codes, offsets = texts.letters()
    stops = np.flatnonzero(codes == SPACE_BYTE) + 1
    starts = np.append(0, stops)[:-1]
    n_words = np.diff(np.searchsorted(starts, offsets))
    text_idx = np.repeat(np.arange(len(texts)), n_words)
    # Two prefix sums give the polynomial hash of any substring. Whole-word hashes include the trailing space.
    sums = np.append(
        np.uint64(0),
        np.cumsum(codes * np.cumprod(np.full(len(codes), GOLDEN_RATIO_64))),
    )
    inv_powers = np.cumprod(np.full(len(codes), _GOLDEN_INVERSE))[starts]
    hashes = [(sums[stops] - sums[starts]) * inv_powers]
    text_indices = [text_idx]
    for length in STEM_LENGTHS:
        long_enough = np.flatnonzero(stops - starts > length)
        hashes.append(
            (sums[starts[long_enough] + length] - sums[starts[long_enough]])
            * inv_powers[long_enough]
        )
        text_indices.append(text_idx[long_enough])
    return (
        mix64(np.concatenate(hashes)).view(np.int64),
        np.concatenate(text_indices),
        n_words,
    )


def _inputs(texts: Texts, terms: np.ndarray) -> SparseMatrix:
    n_words, hits = np.zeros(len(texts), np.int64), []
    for rows, part in texts.parts():
        hashes, text_idx, part_word_counts = _hash_terms(part)
        n_words[rows] += part_word_counts
        columns = pc.index_in(hashes, pa.array(terms)).fill_null(-1).to_numpy()
        hits.append(
            (rows.start + text_idx[columns >= 0]) * len(terms) + columns[columns >= 0]
        )
    flat_indices, counts = np.unique(np.concatenate(hits), return_counts=True)
    rows, columns = np.divmod(flat_indices, max(len(terms), 1))
    return SparseMatrix(
        rows,
        columns,
        counts / np.sqrt(1 + n_words[rows] / _DILUTING_WORDS),
        (len(texts), len(terms)),
    )


def _distinct_terms_per_text(texts: Texts) -> pa.Table:
    """Return the distinct (``term``, ``text``) pairs."""

    def deduplicate(pairs: pa.Table) -> pa.Table:
        return pairs.group_by(pairs.column_names, use_threads=False).aggregate([])

    part_pairs = (
        deduplicate(pa.table(_hash_terms(part)[:2], ["term", "text"]))
        for _, part in texts.parts()
    )
    return reduce(
        lambda acc, pairs: deduplicate(pa.concat_tables([acc, pairs])), part_pairs
    )


def _select_predictive_terms(sample: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return all terms associated with higher grades, by descending z-score, and their document frequencies."""

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in Texts.of(batch["text"]).slices():
                pairs = _distinct_terms_per_text(texts)
                graded = pairs.append_column(
                    "grade", batch["grade"][rows].take(pairs["text"])
                )
                counts = graded.group_by(
                    ["term", "grade"], use_threads=False
                ).aggregate([("text", "count")])
                yield from counts.select(["term", "grade", "text_count"]).to_batches()

    def z_score(grade: int) -> Column:
        prior = sum(n for label, n in grade_counts.items() if label >= grade) / sum(
            grade_counts.values()
        )
        excess = (
            F.expr(f"sum(IF(grade >= {grade}, text_count, 0)) / sum(text_count)")
            - prior
        )
        return F.when(
            excess >= _MIN_LIFT * (1 - prior),
            excess * F.sqrt(F.sum("text_count") / (prior * (1 - prior))),
        )

    grade_counts = dict(sample.groupBy("grade").count().collect())
    if len(grade_counts) < 2:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    partial_counts = sample.withColumn("text", to_utf8_bytes("text")).mapInArrow(
        count_terms, "term BIGINT, grade INT, text_count BIGINT"
    )
    max_z_score = F.array_max(F.array(*map(z_score, sorted(grade_counts)[1:])))
    term_stats = partial_counts.groupBy("term").agg(
        max_z_score.alias("surest"), F.sum("text_count").alias("n_texts")
    )
    selected = term_stats.filter(F.col("surest") >= _MIN_SIGNIFICANCE).toArrow()
    selected = selected.sort_by([("surest", "descending"), ("term", "ascending")])
    return selected["term"].to_numpy(), selected["n_texts"].to_numpy()


def _build_design_matrix(sample: DataFrame, terms: np.ndarray) -> DataFrame:
    """Return one row per sampled text with its hash (``key``), ``grade`` and non-zero features (``cells``)."""

    def featurize(texts: Texts) -> pa.Array:
        matrix = _inputs(texts, terms)
        entries = to_struct_array(
            {
                "column": matrix.columns.astype(np.int32),
                "value": matrix.values.astype(np.float32),
            }
        )
        return as_lists(
            entries, lengths_to_offsets(np.bincount(matrix.rows, minlength=len(texts)))
        )

    features = map_texts(featurize, "text", "ARRAY<STRUCT<column: INT, value: FLOAT>>")
    return sample.select(
        F.xxhash64("text").alias("key"), "grade", features.alias("cells")
    )


def _fit_weights(
    design: DataFrame, doc_freqs: np.ndarray, l1: float, l2: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fit all columns of ``design`` with an active-set method, and return the weights, grades and thresholds.

    ``doc_freqs`` is the number of non-zero entries per column. A column's optimal weight is 0 unless its absolute
    gradient exceeds ``l1``, so the design matrix can stay in Spark. After each fit Spark aggregates the gradients, and
    the columns with the largest ones are collected, until no inactive column violates the KKT conditions.
    """
    labels = design.select("key", "grade").toArrow().sort_by("key")
    keys = labels["key"].to_numpy()
    grades, ranks = np.unique(labels["grade"].to_numpy(), return_inverse=True)
    entries = design.select("key", F.inline("cells"))
    active = np.zeros(len(doc_freqs), bool)
    pending = np.arange(len(doc_freqs))
    while True:
        active[
            pending[
                next(
                    batch_segments(
                        lengths_to_offsets(doc_freqs[pending]), _CELLS_PER_FETCH
                    ),
                    slice(0),
                )
            ]
        ] = True
        matrix = _collect_columns(entries, keys, active)
        weights, thresholds = fit_cumulative_link(matrix, ranks, l1, l2)
        if active.all():
            break
        violations = _find_kkt_violations(
            entries, keys, loss_gradients(matrix.times(weights), thresholds, ranks), l1
        )
        if not len(pending := violations[~active[violations]]):
            break
    return weights, grades, thresholds


def _collect_columns(
    entries: DataFrame, keys: np.ndarray, column_mask: np.ndarray
) -> SparseMatrix:
    """Collect the columns in ``column_mask`` into a sparse matrix with one row per key. ``keys`` must be ascending."""
    columns = entries.sparkSession.createDataFrame(
        pa.table({"column": np.flatnonzero(column_mask).astype(np.int32)})
    )
    collected = entries.join(F.broadcast(columns), "column").toArrow()
    collected = collected.sort_by([("key", "ascending"), ("column", "ascending")])
    key, column, value = (
        collected[name].to_numpy() for name in ("key", "column", "value")
    )
    return SparseMatrix(
        np.searchsorted(keys, key), column, value, (len(keys), len(column_mask))
    )


def _find_kkt_violations(
    entries: DataFrame, keys: np.ndarray, row_gradients: np.ndarray, l1: float
) -> np.ndarray:
    """Return the columns whose absolute gradient exceeds ``l1``, largest first, given the per-row loss gradients."""
    gradients_df = entries.sparkSession.createDataFrame(
        pa.table({"key": keys, "slope": row_gradients})
    )
    # Sum as decimals so that the result does not depend on row order.
    abs_gradient = F.expr(
        "abs(sum(CAST(value * slope AS DECIMAL(18, 9)))) AS steepness"
    )
    column_gradients = (
        entries.join(F.broadcast(gradients_df), "key")
        .groupBy("column")
        .agg(abs_gradient)
    )
    violations = column_gradients.filter(F.col("steepness") > l1).toArrow()
    return violations.sort_by([("steepness", "descending"), ("column", "ascending")])[
        "column"
    ].to_numpy()
