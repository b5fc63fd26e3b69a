"""Language identification: predict the language whose character n-gram model has the lowest cross-entropy.

Texts are normalised to lower-case letters, so digits, markup and punctuation have no effect. A text in an unseen
language still gets a prediction, but with far more bits per character than usual. Rejection of such texts is calibrated
on held-out texts, each scored once under its own language and once as if that language were unknown.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staycast.errors import OptionError
from staycast.llm.arrays import (
    as_lists,
    factorize,
    examples,
    lengths_to_offsets,
    concat_ranges,
    segment_sums,
)
from staycast.llm.calibration import ScoreBins, fit_sigmoid, sigmoid
from staycast.llm.kneser_ney import CharacterModel, hash_ngrams, ngram_probabilities
from staycast.llm.texts import (
    Texts,
    to_struct_array,
    map_texts,
    to_utf8_bytes,
    with_struct_fields,
)
from staycast.operators.sampling import bounded_sample
from staycast.sources.workspace import Materialiser, scratch_tables, ship_package

UNDETERMINED = "und"

_CALIBRATION_ONE_IN = 5
# Labelled texts are sampled in chunks of at most this size, about a thousandth of a typical sample.
_PART_BYTES = 4096
# Excess bits are weighted by 0.5 at this text length, since a few unusual words are weak evidence.
_HALF_EVIDENCE_LETTERS = 50
_MAX_EXCESS_BITS, _EXCESS_BINS = 32.0, 2048


@dataclass(frozen=True)
class RejectionModel:
    """Logistic model of whether a text's language is known, given its excess bits per character over ``usual_bits``."""

    usual_bits: np.ndarray
    slope: float
    intercept: float


@dataclass(frozen=True)
class LanguageIdentifier:
    """One character model per language. Without a ``rejection`` model, every text containing a letter is accepted."""

    languages: list[str]
    models: list[CharacterModel]
    order: int
    alphabet: int
    rejection: RejectionModel | None = None

    @classmethod
    def fit(
        cls,
        labelled_df: DataFrame,
        order: int = 4,
        max_bytes_per_language: int = 4_000_000,
        seed: int = 0,
    ) -> "LanguageIdentifier":
        """Train on the ``text`` column, using ``lang`` as the label.

        Each language is trained on a seeded sample of at most ``max_bytes_per_language``, which also bounds its model
        size. Long texts are sampled in chunks that share the sampling weight of one text, so they can neither dominate
        the sample nor truncate it early. Rows with a null or empty text or a null language are ignored, and texts are
        deduplicated.
        """
        if order < 2:
            raise OptionError(
                f"Character models need an order of at least 2, not {order}"
            )
        valid_df = labelled_df.select("lang", "text").filter(
            "lang IS NOT NULL AND text != ''"
        )
        sample = _sample_text_chunks(valid_df, max_bytes_per_language, seed)
        with scratch_tables(labelled_df.sparkSession, "language") as materialiser:
            sample = materialiser(
                sample.withColumn(
                    "held_back", F.crc32("text") % _CALIBRATION_ONE_IN == 0
                )
            )
            counts = _count_grams(sample, order)
            calibration_model = cls._estimate(
                counts.filter(~counts["held_back"].to_numpy()), order
            )
            model = cls._estimate(counts, order)
            return replace(
                model,
                rejection=calibration_model._calibrate(
                    sample.filter("held_back"), model.languages, materialiser
                ),
            )

    def identify(self, docs: DataFrame, min_confidence: float = 0.2) -> DataFrame:
        """Add ``lang_pred``, its probability ``score``, its ``bits`` per character and a ``rejected`` flag to ``docs``.

        A text is rejected if the probability that its language is known is below ``min_confidence``. Texts that are
        null or contain no letters are labelled ``und``, score 0 and are rejected, as are all texts if no language was
        trained. Ties are broken by language name.
        """
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)
        schema = "lang_pred STRING, score DOUBLE, bits DOUBLE, rejected BOOLEAN"
        prediction = map_texts(
            lambda texts: broadcast_model.value._decide(texts, min_confidence),
            "text",
            schema,
        )
        return with_struct_fields(docs, prediction)

    def cross_entropies(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return the bits per character for each text and language, and the character count of each text.

        Very long texts are processed in full, in chunks; the n-gram context resets at the start of each chunk.
        """
        total_bits = np.zeros((len(self.models), len(texts)))
        letters = np.zeros(len(texts), np.int64)
        for rows, chunk in texts.parts():
            ngrams, ngram_ids, offsets = _extract_ngrams(chunk, self.order)
            letters[rows] += np.diff(offsets)
            for lang_bits, ngram_bits in zip(
                total_bits,
                -np.log2(ngram_probabilities(self.models, ngrams, self.alphabet)),
            ):
                lang_bits[rows] += segment_sums(ngram_bits[ngram_ids], offsets)
        return (total_bits / np.maximum(letters, 1)).T, letters

    @classmethod
    def _estimate(cls, counts: pa.Table, order: int) -> "LanguageIdentifier":
        ngrams = (
            Texts.of(counts["gram"].combine_chunks())
            .data.view("<u4")
            .reshape(-1, order)
            .astype(np.uint64)
        )
        languages, lang_ids = np.unique(counts["lang"].to_numpy(), return_inverse=True)
        freqs = counts["n"].to_numpy()
        models = [
            CharacterModel.estimate(ngrams[lang_ids == k], freqs[lang_ids == k])
            for k in range(len(languages))
        ]
        return cls(
            languages.tolist(),
            models,
            order,
            alphabet=len(np.unique(ngrams[:, -1])) + 1,
        )

    def _calibrate(
        self, held_back: DataFrame, languages: list[str], materialiser: Materialiser
    ) -> RejectionModel | None:
        """Fit the rejection model for ``languages`` on held-out texts, or return None if they are insufficient."""
        if not self.languages:
            return None
        trials_df = materialiser(
            self._trials(held_back.filter(F.col("lang").isin(self.languages)))
        )
        mean_bits = dict(
            trials_df.filter("known")
            .groupBy("lang")
            .agg(F.expr("sum(bits * letters) / sum(letters)"))
            .collect()
        )
        if not mean_bits:
            return None
        baseline_bits = [
            round(mean_bits.get(language, max(mean_bits.values())), 6)
            for language in languages
        ]
        expected_bits = F.map_from_arrays(F.lit(languages), F.lit(baseline_bits))[
            F.col("lang")
        ]
        excess = _excess_bits(F.col("bits"), expected_bits, F.col("letters"))
        bins = ScoreBins.count(
            trials_df,
            excess,
            F.col("known"),
            -_MAX_EXCESS_BITS,
            _MAX_EXCESS_BITS,
            _EXCESS_BINS,
        )
        slope, intercept = fit_sigmoid(bins)
        return (
            RejectionModel(np.array(baseline_bits), slope, intercept)
            if slope < 0
            else None
        )

    def _trials(self, labelled_df: DataFrame) -> DataFrame:
        """Return two rows per text: its cross-entropy under its own language and under the best other language.

        A uniform model is the fallback if there is no other language. Texts that fit another language better than
        their own are mixed or mislabelled, and are dropped.
        """
        broadcast_model = labelled_df.sparkSession.sparkContext.broadcast(self)

        def score_texts(texts: Texts) -> pa.Array:
            bits, letters = broadcast_model.value.cross_entropies(texts)
            bits_by_language = as_lists(
                bits.ravel(), np.arange(len(texts) + 1) * bits.shape[1]
            )
            return to_struct_array({"bits": bits_by_language, "letters": letters})

        scored_df = with_struct_fields(
            labelled_df,
            map_texts(score_texts, "text", "bits ARRAY<DOUBLE>, letters BIGINT"),
        )
        entries = F.zip_with(
            "bits",
            F.lit(self.languages),
            lambda bits, lang: F.struct(
                bits.alias("bits"),
                lang.alias("lang"),
                (lang == F.col("lang")).alias("known"),
            ),
        )
        true_lang = F.filter(entries, lambda entry: entry["known"])[0]
        best_other = F.array_min(F.filter(entries, lambda entry: ~entry["known"]))
        uniform_fallback = true_lang.withField(
            "bits", F.log2(F.lit(self.alphabet))
        ).withField("known", F.lit(False))
        pair = F.array(true_lang, F.coalesce(best_other, uniform_fallback))
        return scored_df.select(
            "letters",
            F.inline(F.when((F.col("letters") > 0) & F.array_min(pair)["known"], pair)),
        )

    def _decide(self, texts: Texts, min_confidence: float) -> pa.Array:
        bits, letters = self.cross_entropies(texts)
        has_prediction = (letters > 0) & bool(self.languages)
        bits = bits if self.languages else np.zeros((len(texts), 1))
        best_idx = bits.argmin(axis=1)
        min_bits = bits.min(axis=1)
        confidence = has_prediction.astype(float)
        if self.rejection:
            excess = _excess_bits(
                min_bits, self.rejection.usual_bits[best_idx], letters
            )
            confidence *= sigmoid(
                self.rejection.slope * excess + self.rejection.intercept
            )
        posterior = 1 / np.exp2((min_bits[:, None] - bits) * letters[:, None]).sum(
            axis=1
        )
        return to_struct_array(
            {
                "lang_pred": pa.array([UNDETERMINED, *self.languages]).take(
                    np.where(has_prediction, best_idx + 1, 0)
                ),
                "score": confidence * posterior,
                "bits": pa.array(min_bits, mask=~has_prediction),
                "rejected": ~has_prediction | (confidence < min_confidence),
            }
        )


def _sample_text_chunks(labelled_df: DataFrame, limit: int, seed: int) -> DataFrame:
    """Sample at most ``limit`` bytes of ``text`` per ``lang``, splitting long texts into chunks at word boundaries."""
    size = F.octet_length("text")
    chunk_bytes = min(_PART_BYTES, max(limit, 4))
    # A UTF-8 character is at most 4 bytes. Chunks end before whitespace, or at a character boundary if there is none.
    chunk_pattern = f".{{1,{chunk_bytes // 4}}}"
    split_text = F.regexp_extract_all(
        "text", F.lit(rf"(?s){chunk_pattern}(?=\s|\z)|{chunk_pattern}"), 0
    )
    chunks = F.when(size <= chunk_bytes, F.array("text")).otherwise(split_text)
    texts_df = labelled_df.select(
        "lang", chunks.alias("parts"), F.ceil(size / chunk_bytes).alias("rarity")
    )
    chunks_df = texts_df.select(
        "lang", F.explode_outer("parts").alias("text"), "rarity"
    )
    sampled_df = bounded_sample(
        chunks_df,
        limit,
        ["text"],
        seed,
        size,
        by="lang",
        distinct=True,
        rarity=F.col("rarity"),
    )
    return sampled_df.drop("rarity")


def _excess_bits(
    bits: Column | np.ndarray,
    baseline: Column | np.ndarray,
    letters: Column | np.ndarray,
) -> Column | np.ndarray:
    return (bits - baseline) * letters / (letters + _HALF_EVIDENCE_LETTERS)


def _extract_ngrams(
    texts: Texts, order: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct n-grams, the index of the n-gram ending at each character, and per-text character offsets."""
    codes, offsets = texts.letters(margin=order - 1)
    lengths = np.diff(offsets) - (order - 1)
    windows = sliding_window_view(np.append(codes, np.uint64(0)), order)
    starts = concat_ranges(offsets[:-1], lengths)
    ngram_ids, n_distinct = factorize(hash_ngrams(windows).take(starts))
    return (
        windows[starts[examples(ngram_ids, n_distinct)]],
        ngram_ids,
        lengths_to_offsets(lengths),
    )


def _count_grams(sample: DataFrame, order: int) -> pa.Table:
    """Count n-grams per language, separately for training and held-out texts."""

    def count_ngrams(texts: Texts) -> pa.Array:
        ngrams, ngram_ids, _ = _extract_ngrams(texts, order)
        packed = Texts(
            ngrams.astype("<u4").ravel().view(np.uint8),
            np.arange(len(ngrams) + 1) * 4 * order,
        )
        return to_struct_array(
            {"gram": packed.to_arrow().cast(pa.binary()), "n": np.bincount(ngram_ids)}
        )

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = (
                pa.table(batch)
                .group_by(["lang", "held_back"], use_threads=False)
                .aggregate([("text", "list")])
            )
            for lang, held_back, group_texts in zip(
                groups["lang"], groups["held_back"], groups["text_list"]
            ):
                for _, texts in Texts.of(group_texts.values).parts():
                    ngram_counts = count_ngrams(texts)
                    counts = as_lists(ngram_counts, np.array([0, len(ngram_counts)]))
                    yield pa.record_batch(
                        {"lang": [lang], "held_back": [held_back], "counts": counts}
                    )

    ship_package(sample.sparkSession)
    schema = (
        "lang STRING, held_back BOOLEAN, counts ARRAY<STRUCT<gram: BINARY, n: BIGINT>>"
    )
    partial_counts_df = sample.withColumn("text", to_utf8_bytes("text")).mapInArrow(
        count_batches, schema
    )
    grouped = partial_counts_df.select("lang", "held_back", F.inline("counts")).groupBy(
        "lang", "held_back", "gram"
    )
    return grouped.agg(F.sum("n").alias("n")).toArrow()
