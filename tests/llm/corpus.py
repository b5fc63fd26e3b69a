"""Small synthetic corpora for the tests."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.support.tables import table

SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"

# Syllables for three synthetic languages.
SYLLABLES = {
    "aa": "ta ri mo ken sul pa vi no dre lan".split(),
    "bb": "zö gü schä urg bex ofz wy ißt quä hj".split(),
    "cc": "да ре по ни ст ло ко ва жи ум".split(),
}

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = (
    "key row doc variant content spans start stop score size count copy weight position fingerprint text_hash grade "
    "rejected held_back fold shard partition n_words _range"
).split()


def generate_text(n_words: int, seed: int, lang: str = "aa") -> str:
    """Generate random words of one to four syllables. Deterministic for a given seed."""
    rng = random.Random(f"{lang} {seed}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def documents(texts: Iterable[str | None], lang: str = "aa") -> DataFrame:
    """Create a documents DataFrame from texts, with sequential ids starting at 0."""
    return create_documents(
        (doc_id, text, lang, "web") for doc_id, text in enumerate(texts)
    )


def create_documents(rows: Iterable[Sequence]) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text, lang, source) rows."""
    return table(
        SCHEMA, [(*row, None if row[1] is None else len(row[1])) for row in rows]
    )


EDGE_CASE_ROWS = [
    (0, None, None, None),
    (1, "", "aa", "web"),
    (2, " \t\n\r\x0b\x0c ", "aa", "web"),
    (3, generate_text(80, 3), "aa", "web"),
    (3, generate_text(80, 3), "aa", "web"),
    (4, generate_text(70, 4), "aa", None),
    (4, generate_text(60, 5, "bb"), "bb", "books"),
    (None, generate_text(90, 6, "bb"), "bb", "books"),
    (None, None, "bb", "books"),
    (-5, "x", "aa", ""),
    (2**62, "é İ \U0001f600   \x00 点 12 <|endoftext|> it's\n\n  end ", None, "Ü"),
    (7, generate_text(40_000, 7), "aa", "web"),
    (8, "a" * 5000 + " ab" * 3000, "aa", "web"),
]


def create_edge_case_documents() -> DataFrame:
    """Create a DataFrame from ``EDGE_CASE_ROWS``, with extra columns to expose name collisions."""
    return create_documents(EDGE_CASE_ROWS).withColumns(
        dict.fromkeys([*CONFLICTING_COLUMNS, "with.dot"], F.lit("extra"))
    )
