"""Building blocks for declaring event features.

Features are computed in two steps. Events are first reduced to partial aggregates (*tallies*), one row per stay and
value of a column such as the item or the drug. Each stay's partial aggregates are then merged into its features.
"""

from collections.abc import Callable, Collection
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staycast.features.events import EarlyEvents
from staycast.functions.text import slugify
from staycast.sources.schemas import EventTable

# Maps each aggregate function to the function that merges its partial results.
MERGE_FUNCTIONS = {"count": "sum", "sum": "sum", "min": "min", "max": "max"}


@dataclass(frozen=True)
class Statistic:
    """A SQL ``formula`` over the aggregates named in ``inputs``, identified by ``word`` in feature names."""

    word: str
    inputs: tuple[str, ...]
    formula: str
    data_type: str

    def sql(self, aggregate_sql: Callable[[str], str]) -> str:
        """Render the formula, calling ``aggregate_sql`` to get the SQL for each input."""
        return self.formula.format(*map(aggregate_sql, self.inputs))


COUNT = Statistic("count", ("count",), "{}", "BIGINT")
USED = Statistic("used", ("count",), "sign({})", "BIGINT")
TOTAL = Statistic("total", ("sum",), "{}", "DOUBLE")
MEAN = Statistic("mean", ("sum", "count"), "{} / {}", "DOUBLE")
MIN = Statistic("min", ("min",), "{}", "DOUBLE")
MAX = Statistic("max", ("max",), "{}", "DOUBLE")


@dataclass(frozen=True)
class SummaryFeature:
    """A vocabulary-independent feature: ``combine`` applied to the SQL expression ``per_tally``, defaulting to 0.

    It reads the partial aggregates grouped by ``level``, or any single grouping set if ``level`` is None.
    """

    name: str
    per_tally: str
    combine: str
    data_type: str
    level: str | None = None

    def feature(self, hours: int) -> str:
        """Return the feature name for a window of ``hours``."""
        return f"{self.name}_{hours}h"


def row_count(name: str) -> SummaryFeature:
    """Declare a feature that counts rows."""
    return SummaryFeature(name, "count(1)", "sum", "BIGINT")


def distinct_count(name: str, column: str) -> SummaryFeature:
    """Declare an exact count of a column's distinct non-null values, without normalising them."""
    return SummaryFeature(
        name, f"int({column} IS NOT NULL)", "sum", "BIGINT", level=column
    )


def total(name: str, expression: str) -> SummaryFeature:
    """Declare a feature that sums a SQL expression."""
    return SummaryFeature(name, f"sum({expression})", "sum", "DOUBLE")


def any_flag(name: str, flag: str) -> SummaryFeature:
    """Declare a feature that is 1 if any row has the flag set, else 0."""
    return SummaryFeature(name, f"max({flag})", "max", "BIGINT")


@dataclass(frozen=True)
class FeatureFamily:
    """One feature per statistic for each of the ``limit`` most frequent levels (distinct values) of a column.

    If ``value`` is set, rows where it is null are ignored. If ``free_text`` is set, the levels are slugified.
    """

    name: str
    level: str
    limit: int
    statistics: tuple[Statistic, ...]
    value: str | None = None
    free_text: bool = False

    @property
    def aggregates(self) -> dict[str, str]:
        """The aggregate functions required for ranking and statistics, mapped to their partial aggregate columns."""
        required_functions = [
            "count",
            *(name for statistic in self.statistics for name in statistic.inputs),
        ]
        return {function: f"{self.name}_{function}" for function in required_functions}

    def level_column(self) -> Column:
        """Return the column expression for a row's level."""
        return slugify(self.level) if self.free_text else F.col(self.level)

    def feature(self, level: str, statistic: Statistic, hours: int) -> str:
        """Return the feature name for one level and statistic."""
        return f"{self.name}_{level}_{statistic.word}_{hours}h"

    def features(self, levels: Collection[str], hours: int) -> dict[str, str]:
        """Map the feature names for ``levels`` to their data types, ordered by statistic and then by level."""
        return {
            self.feature(level, statistic, hours): statistic.data_type
            for statistic in self.statistics
            for level in sorted(levels)
        }


@dataclass(frozen=True)
class Source:
    """An event table, the function that loads its in-window events, and the features derived from them.

    Events are aggregated once per entry in ``groupings``: a key column, then any functionally dependent columns.
    """

    name: str
    table: EventTable
    events: Callable[[EarlyEvents], DataFrame]
    groupings: tuple[tuple[str, ...], ...]
    summaries: tuple[SummaryFeature, ...] = ()
    families: tuple[FeatureFamily, ...] = ()

    @property
    def measures(self) -> tuple[SummaryFeature | FeatureFamily, ...]:
        """The summary features followed by the feature families."""
        return self.summaries + self.families

    @property
    def has_one_tally_per_level(self) -> bool:
        """Whether each feature reads one partial aggregate row. Summaries and slugified levels can merge several."""
        return not self.summaries and not any(
            family.free_text for family in self.families
        )

    def only_summaries(self) -> "Source":
        """Return a copy with only the summary features, whose schema does not depend on the data."""
        return replace(self, families=())

    def only_families(
        self, predicate: Callable[[FeatureFamily], bool] | None = None
    ) -> "Source":
        """Return a copy with only the feature families, optionally filtered by ``predicate``."""
        return replace(
            self, summaries=(), families=tuple(filter(predicate, self.families))
        )

    def only_free_text(self) -> "Source":
        """Return a copy with only the free-text families, whose feature names can contain arbitrary words."""
        return self.only_families(lambda family: family.free_text)
