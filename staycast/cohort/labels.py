"""The three-class length-of-stay label."""

import logging
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staycast.columns import CLASSES, LABEL, require_columns
from staycast.errors import DataQualityError
from staycast.functions.numbers import has_number
from staycast.functions.sql import quoted

log = logging.getLogger(__name__)

LOS_COLUMN = "los"
OK = "ok"
MISSING_LOS = "missing_los"
NEGATIVE_LOS = "negative_los"
INVALID_LOS_STATUSES = (MISSING_LOS, NEGATIVE_LOS)


@dataclass(frozen=True)
class BinningScheme:
    """Bins length of stay into classes. ``limits`` holds the class upper bounds as ``(days, inclusive)`` pairs."""

    name: str
    limits: tuple[tuple[float, bool], ...]
    labels: tuple[str, ...]

    @property
    def class_names(self) -> dict[int, str]:
        """The display label of each class."""
        return dict(zip(CLASSES, self.labels, strict=True))

    def category(self, length: str = LOS_COLUMN) -> Column:
        """Return the class for the ``length`` column (in days), or null if the value is missing or negative."""
        threshold_exprs = (
            f"bigint({quoted(length)} {'>' if inclusive else '>='} {days})"
            for days, inclusive in self.limits
        )
        return F.when(has_valid_los(length), F.expr(" + ".join(threshold_exprs)))


# The scheme the models predict, and a coarser one for comparison. Each lists its bounds in days and its class labels.
CURRENT_SCHEME = BinningScheme(
    "current",
    ((2, False), (7, True)),
    ("Class 0: <2 days", "Class 1: 2-7 days", "Class 2: >7 days"),
)
PAPER_STYLE_SCHEME = BinningScheme(
    "paper_style",
    ((7, True), (14, True)),
    ("Short: <=7 days", "Medium: 7-14 days", "Long: >14 days"),
)
SCHEMES = (CURRENT_SCHEME, PAPER_STYLE_SCHEME)


def has_valid_los(length: str = LOS_COLUMN) -> Column:
    """Return a predicate for completed stays whose length is non-negative and not NaN."""
    return F.expr(f"{quoted(length)} >= 0 AND NOT isnan({quoted(length)})")


def los_status(length: str = LOS_COLUMN) -> Column:
    """Return ``ok``, or the reason the stay cannot be labelled."""
    return (
        F.when(has_valid_los(length), OK)
        .when(has_number(length), NEGATIVE_LOS)
        .otherwise(MISSING_LOS)
    )


def label_stays(
    stays: DataFrame,
    scheme: BinningScheme = CURRENT_SCHEME,
    length: str = LOS_COLUMN,
    label: str = LABEL,
) -> DataFrame:
    """Build the cohort: filter to stays with a valid ``length`` and add their class as the ``label`` column."""
    require_columns(stays.columns, [length], "The stay table")
    return stays.filter(has_valid_los(length)).withColumn(
        label, scheme.category(length)
    )


def check_los_statuses(
    stays: DataFrame, refuse: Collection[str] = (), length: str = LOS_COLUMN
) -> dict[str, int]:
    """Count and log stays by status, and raise ``DataQualityError`` if any has a status listed in ``refuse``."""
    require_columns(stays.columns, [length], "The stay table")
    counts = dict.fromkeys((OK, *INVALID_LOS_STATUSES), 0) | dict(
        stays.groupBy(los_status(length)).count().collect()
    )
    log.info("Stays by length-of-stay status: %s", counts)
    violations = [
        f"{counts[status]} with {status}" for status in refuse if counts[status]
    ]
    if violations:
        raise DataQualityError(f"Stays cannot be labelled: {', '.join(violations)}")
    return counts
