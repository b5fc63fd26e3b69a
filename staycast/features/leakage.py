"""Name-based detection of target leakage: columns that reveal the outcome or data from after the first day."""

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from staycast.columns import NON_FEATURES
from staycast.errors import LeakageError, SchemaError


@dataclass(frozen=True)
class NameRule:
    """A case-insensitive rule for matching column names. Tokens are the underscore-separated parts of a name."""

    names: tuple[str, ...] = ()
    tokens: tuple[str, ...] = ()
    token_prefixes: tuple[str, ...] = ()
    fragments: tuple[str, ...] = ()
    suffixes: tuple[str, ...] = ()

    @property
    def pattern(self) -> str:
        """The rule as a single regular expression that behaves the same in Python and Spark."""
        templates = {
            "^{}$": self.names,
            "(^|_){}(_|$)": self.tokens,
            "(^|_){}": self.token_prefixes,
            "{}": self.fragments,
            "{}$": self.suffixes,
        }
        return (
            "|".join(
                template.format(re.escape(term))
                for template, terms in templates.items()
                for term in terms
            )
            or "(?!)"
        )

    def matches(self, name: str) -> bool:
        """Return whether ``name`` matches the rule."""
        return re.search(self.pattern, name.lower()) is not None

    def matches_column(self, column: str) -> Column:
        """Return a boolean column that is true where the name stored in ``column`` matches the rule."""
        return F.lower(column).rlike(self.pattern)


# Feature names that fail a build or a training run.
FORBIDDEN_NAME_RULE = NameRule(
    names=("duration", "event_observed"),
    tokens=("outtime", "dischtime", "dod", "los"),
    token_prefixes=("death",),
    fragments=("expire", "discharge", "last_careunit"),
)

# Column names that are expected in a processed extract and are silently dropped from it.
DROPPED_NAME_RULE = NameRule(
    names=(
        "los",
        "outtime",
        "admittime",
        "duration",
        "event_observed",
        "last_careunit",
    ),
    fragments=("dischtime", "deathtime", "dod", "expire", "discharge"),
    suffixes=("_last_24h", "_trend_24h"),
)


def require_no_leaks(
    features: Iterable[str], rule: NameRule = FORBIDDEN_NAME_RULE
) -> None:
    """Raise ``LeakageError`` if any feature names match ``rule``, listing all of them."""
    if leaky_features := [name for name in features if rule.matches(name)]:
        raise LeakageError(
            f"Features that may reveal the outcome: {', '.join(leaky_features)}"
        )


def select_features(
    columns: Iterable[str], rule: NameRule = FORBIDDEN_NAME_RULE
) -> list[str]:
    """Return all columns except the ids, start time and label, in order, after checking them for leakage."""
    features = [name for name in columns if name not in NON_FEATURES]
    require_no_leaks(features, rule)
    return features


def require_same_features(expected: Sequence[str], actual: Sequence[str]) -> None:
    """Raise ``SchemaError`` if two feature lists differ in names or order."""
    if list(expected) == list(actual):
        return
    missing = [name for name in expected if name not in actual]
    extra = [name for name in actual if name not in expected]
    detail = (
        f"missing {missing}, extra {extra}"
        if missing or extra
        else "same names in another order"
    )
    raise SchemaError(f"Feature lists differ: {detail}")
