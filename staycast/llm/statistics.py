"""Text statistics (counts and ratios) used by the quality rules and the quality classifier.

Words are delimited by ASCII whitespace, and lines by line feeds.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from staycast.llm.arrays import (
    factorize,
    examples,
    owners,
    reduce_segments,
    segment_sums,
)
from staycast.llm.texts import Texts, to_struct_array, map_texts, with_struct_fields

SYMBOLS = b"#*$%&|<>"
EXCLAMATIONS = b"!?"
PUNCTUATION = b".,;:"
MAX_SHORT_WORD_BYTES = 3

COUNT_DESCRIPTIONS = {
    "n_words": "words",
    "word_chars": "code points in words",
    "n_symbols": "characters among SYMBOLS",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words in a sequence of three that occurs twice or more, the first time included",
    "n_lines": "lines with a word",
    "n_distinct_words": "different words",
    "n_top_word": "occurrences of the most frequent word",
    "n_short_words": "words of at most MAX_SHORT_WORD_BYTES",
    "n_capitals": "letters from A to Z",
    "n_digits": "digits from 0 to 9",
    "n_exclamations": "characters among EXCLAMATIONS",
    "n_punctuation": "characters among PUNCTUATION",
}

# Model features, as SQL expressions over the count columns. All are 0 for a text with no words.
METRIC_EXPRESSIONS = {
    "log_words": "ln(1 + n_words)",
    "mean_word_length": "word_chars / greatest(n_words, 1)",
    "log_words_per_line": "ln(1 + n_words / greatest(n_lines, 1))",
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "duplicate_line_share": "n_dup_lines / greatest(n_lines, 1)",
    "repeated_word_share": "n_repeat_words / greatest(n_words, 1)",
    "distinct_word_share": "n_distinct_words / greatest(n_words, 1)",
    "top_word_share": "n_top_word / greatest(n_words, 1)",
    "short_word_share": "n_short_words / greatest(n_words, 1)",
    "capital_share": "n_capitals / greatest(word_chars, 1)",
    "digit_share": "n_digits / greatest(word_chars, 1)",
    "exclamations_per_word": "n_exclamations / greatest(n_words, 1)",
    "punctuation_per_word": "n_punctuation / greatest(n_words, 1)",
}
METRIC_ARRAY_SQL = f"array({', '.join(METRIC_EXPRESSIONS.values())})"


def with_text_statistics(docs: DataFrame) -> DataFrame:
    """Add a BIGINT column for each key of ``COUNT_DESCRIPTIONS``. All counts are 0 for a null or blank text."""
    return with_struct_fields(
        docs,
        map_texts(
            _compute_counts,
            "text",
            ", ".join(f"{name} BIGINT" for name in COUNT_DESCRIPTIONS),
        ),
    )


def _compute_counts(texts: Texts) -> pa.Array:
    words, word_offsets = texts.words()
    packed = Texts(words.data, words.offsets[word_offsets])

    def count_chars(characters: bytes) -> np.ndarray:
        return packed.count(
            np.logical_or.reduce([packed.data == character for character in characters])
        )

    counts = {
        "word_chars": packed.count(packed.data & 0xC0 != 0x80),
        "n_symbols": count_chars(SYMBOLS),
        "n_capitals": packed.count(packed.between("A", "Z")),
        "n_digits": packed.count(packed.between("0", "9")),
        "n_exclamations": count_chars(EXCLAMATIONS),
        "n_punctuation": count_chars(PUNCTUATION),
        **_count_words(words, word_offsets),
        **_count_lines(texts),
    }
    return to_struct_array({name: counts[name] for name in COUNT_DESCRIPTIONS})


def _count_words(words: Texts, offsets: np.ndarray) -> dict[str, np.ndarray]:
    text_ids = owners(offsets)
    word_ids, n_distinct = _dense_ids_per_text(words.to_arrow(), text_ids)
    bigram_ids, _ = factorize(word_ids[:-1] * n_distinct + word_ids[1:])
    # Word ids are never shared between texts, so a trigram spanning a text boundary is unique and is never flagged.
    trigram_ids, _ = factorize(bigram_ids[:-1] * n_distinct + word_ids[2:])
    starts = np.flatnonzero(np.bincount(trigram_ids)[trigram_ids] > 1)
    is_repeated = np.zeros(len(word_ids), bool)
    is_repeated[starts] = is_repeated[starts + 1] = is_repeated[starts + 2] = True
    return {
        "n_words": np.diff(offsets),
        "n_repeat_words": segment_sums(is_repeated, offsets),
        "n_distinct_words": np.bincount(
            text_ids[examples(word_ids, n_distinct)], minlength=len(offsets) - 1
        ),
        "n_top_word": reduce_segments(
            np.maximum, np.bincount(word_ids)[word_ids], offsets
        ),
        "n_short_words": segment_sums(
            np.diff(words.offsets) <= MAX_SHORT_WORD_BYTES, offsets
        ),
    }


def _count_lines(texts: Texts) -> dict[str, np.ndarray]:
    lines = pc.split_pattern(texts.to_arrow(), b"\n")
    has_word = pc.match_substring_regex(lines.values, r"[^\x20\x09-\x0D]")
    text_ids = lines.value_parent_indices().filter(has_word).to_numpy()
    line_ids, n_ids = _dense_ids_per_text(lines.values.filter(has_word), text_ids)
    n_lines, n_unique = (
        np.bincount(x, minlength=len(texts))
        for x in (text_ids, text_ids[examples(line_ids, n_ids)])
    )
    return {"n_lines": n_lines, "n_dup_lines": n_lines - n_unique}


def _dense_ids_per_text(
    strings: pa.Array, text_ids: np.ndarray
) -> tuple[np.ndarray, int]:
    """Like ``factorize``, but equal strings share an id only if they belong to the same text."""
    ids, n_distinct = factorize(strings)
    return factorize(text_ids * n_distinct + ids)
