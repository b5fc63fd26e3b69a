"""Slug generation and keyword matching on untokenised text."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from staycast.functions.sql import literal, quoted

SLUG_LENGTH = 60
UNKNOWN = "unknown"
OTHER = "other"

KeywordRules = Mapping[str, Sequence[str]]


def slugify(column: str) -> Column:
    """Convert free text to a slug for column names: lower-case Unicode letters and digits, joined by underscores.

    Values that differ only in case or punctuation share a slug. Null and all-punctuation values become ``unknown``.
    """
    separator_pattern = literal(r"[^\p{L}\p{N}]+")
    slug = (
        f"btrim(regexp_replace(lower({quoted(column)}), {separator_pattern}, '_'), '_')"
    )
    return F.expr(
        f"coalesce(nullif(substring({slug}, 1, {SLUG_LENGTH}), ''), {literal(UNKNOWN)})"
    )


def _contains_any(column: str, keywords: Sequence[str]) -> str:
    return " OR ".join(
        f"contains({quoted(column)}, {literal(keyword)})" for keyword in keywords
    )


def keyword_flag(column: str, keywords: Sequence[str]) -> Column:
    """Return 1 if the already lower-cased ``column`` contains any keyword as a substring, else 0. Null yields 0."""
    return F.expr(f"IF({_contains_any(column, keywords)}, 1L, 0L)")


def keyword_tag(column: str, rules: KeywordRules, default: str = OTHER) -> Column:
    """Return the first tag in ``rules`` with a keyword found in the already lower-cased ``column``, or ``default``."""
    cases = " ".join(
        f"WHEN {_contains_any(column, keywords)} THEN {literal(tag)}"
        for tag, keywords in rules.items()
    )
    return F.expr(f"CASE {cases} ELSE {literal(default)} END")
