"""Per-source features, as a block with one row per stay for modelling or in long format for analysis."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staycast.features.declarations import (
    MERGE_FUNCTIONS,
    FeatureFamily,
    Source,
    Statistic,
)
from staycast.features.events import EarlyEvents
from staycast.features.tallies import aggregate_events
from staycast.features.vocabulary import Vocabulary
from staycast.functions.sql import array_of, explode_rows, literal, quoted
from staycast.operators.guards import expect_unique
from staycast.operators.reshape import union_all
from staycast.sources.workspace import materialise


@dataclass(frozen=True)
class FeatureBlock:
    """One source's features for each stay that has events. A feature is null if the stay has no matching rows.

    ``rows`` has ``stay_id`` and one array column, named after the source and ordered like ``features``. Joins copy an
    array as a single value, whereas hundreds of columns would make Spark generate and run per-column code at every
    join. ``reused`` is true if the block was loaded from a previous run.
    """

    source: Source
    vocabulary: Vocabulary
    hours: int
    rows: DataFrame
    reused: bool = False

    @property
    def features(self) -> dict[str, str]:
        """Mapping of feature name to SQL data type."""
        data_types = {
            summary.feature(self.hours): summary.data_type
            for summary in self.source.summaries
        }
        for family in self.source.families:
            data_types |= family.features(self.vocabulary.levels(family), self.hours)
        return data_types

    def is_blank(self) -> bool:
        """Return whether the source had no events. A non-empty vocabulary short-circuits without a Spark job."""
        return not any(self.vocabulary.families.values()) and self.rows.isEmpty()

    def columns(self, fill: float | None) -> list[str]:
        """Return SQL expressions that unpack the array into one column per feature, replacing nulls with ``fill``."""
        return [
            f"CAST(coalesce(get({self.source.name}, {position}), {literal(fill)}) AS {data_type}) AS {quoted(name)}"
            for position, (name, data_type) in enumerate(self.features.items())
        ]

    def wide(self) -> DataFrame:
        """Return the block in wide format, with one column per feature."""
        return self.rows.selectExpr("stay_id", *self.columns(fill=None))

    def long(self) -> DataFrame:
        """Return the non-null values in long format, as ``(stay_id, feature, value)``."""
        exploded = self.rows.selectExpr(
            "stay_id", f"posexplode_outer({self.source.name}) AS (position, value)"
        )
        names_sql = array_of(map(literal, self.features), "STRING")
        return exploded.filter("value IS NOT NULL").selectExpr(
            "stay_id", f"{names_sql}[position] AS feature", "value"
        )


@dataclass(frozen=True)
class SourceAggregates:
    """One source's partial aggregates per stay, and the vocabulary used to pivot them into features."""

    source: Source
    vocabulary: Vocabulary
    hours: int
    rows: DataFrame

    @classmethod
    def build(
        cls, source: Source, early: EarlyEvents, vocabulary: Vocabulary | None = None
    ) -> Self:
        """Aggregate a source's events, fitting a vocabulary on these stays if none is given.

        The events are scanned once either way: to fit a vocabulary, the aggregates are materialised and then ranked.
        """
        aggregates = aggregate_events(source.events(early), source)
        if vocabulary is None:
            aggregates = (
                materialise(aggregates, f"{source.name}-tallies")
                if source.families
                else aggregates
            )
            vocabulary = Vocabulary.from_tallies(aggregates, source.families)
        return cls(source, vocabulary.of(source.families), early.hours, aggregates)

    def block(self) -> FeatureBlock:
        """Pivot the partial aggregates into a feature block with one row per stay.

        If a stay has at most one row per vocabulary level, the rows are shuffled while they are still narrow.
        Otherwise the row count per stay is unbounded, so they are combined map-side before the shuffle.
        """
        feature_exprs = [
            f"coalesce({summary.combine}({summary.name}), 0)"
            for summary in self.source.summaries
        ]
        for family in self.source.families:
            for statistic in family.statistics:
                for place in range(len(self.vocabulary.levels(family))):
                    feature_exprs.append(
                        statistic.sql(partial(_level_aggregate_sql, family, place))
                    )
        feature_array = F.expr(array_of(feature_exprs, "DOUBLE")).alias(
            self.source.name
        )
        indexed = self._placed()
        if self.source.has_one_tally_per_level:
            indexed = indexed.repartition("stay_id")
        return FeatureBlock(
            self.source,
            self.vocabulary,
            self.hours,
            indexed.groupBy("stay_id").agg(feature_array),
        )

    def long(self) -> DataFrame:
        """Return the same rows as ``block().long()``, skipping the shuffle if no aggregates need merging."""
        if self.source.has_one_tally_per_level:
            return union_all(map(self._family_rows, self.source.families))
        return self.block().long()

    def _placed(self) -> DataFrame:
        """Replace each level with its vocabulary index (-1 if absent) and drop rows that no feature uses."""
        data_types = dict(self.rows.dtypes)
        index_columns = {}
        for family in self.source.families:
            levels_sql = array_of(
                map(literal, self.vocabulary.levels(family)), data_types[family.name]
            )
            index_columns[family.name] = F.expr(
                f"coalesce(array_position({levels_sql}, {family.name}), 0) - 1"
            )
        indexed = self.rows.withColumns(index_columns)
        return (
            indexed
            if self.source.summaries
            else indexed.filter(" OR ".join(f"{name} >= 0" for name in index_columns))
        )

    def _family_rows(self, family: FeatureFamily) -> DataFrame:
        def build_row_exprs(statistic: Statistic) -> dict[str, str]:
            names = (
                literal(family.feature(level, statistic, self.hours))
                for level in self.vocabulary.levels(family)
            )
            value = statistic.sql(family.aggregates.get)
            return {
                "feature": f"get({array_of(names, 'STRING')}, int({family.name}))",
                "value": f"double({value})",
            }

        return (
            self._placed()
            .filter(f"{family.name} >= 0")
            .select("stay_id", explode_rows(map(build_row_exprs, family.statistics)))
        )


def _level_aggregate_sql(family: FeatureFamily, place: int, function: str) -> str:
    """Return the SQL that merges a stay's partial aggregates for the level at vocabulary index ``place``."""
    return f"{MERGE_FUNCTIONS[function]}(double({family.aggregates[function]})) FILTER (WHERE {family.name} = {place})"


def join_feature_blocks(
    stays: DataFrame, blocks: Sequence[FeatureBlock], fill: float | None = 0.0
) -> DataFrame:
    """Left join every block's features to ``stays``, replacing missing values with ``fill``.

    Each block and the result are checked for a unique ``stay_id``. Blocks are already partitioned by stay from their
    aggregation and sorted by that check, so all joins run in one stage without another shuffle or sort.
    """
    joined = stays
    for block in blocks:
        validated = expect_unique(
            block.rows, "stay_id", f"The {block.source.name} block"
        )
        joined = joined.join(validated.hint("merge"), "stay_id", "left")
    feature_exprs = [column for block in blocks for column in block.columns(fill)]
    return expect_unique(joined, "stay_id", "The stay table").selectExpr(
        *map(quoted, stays.columns), *feature_exprs
    )


def describe_blocks(blocks: Sequence[FeatureBlock]) -> DataFrame:
    """Return each block's count of populated features, count of stays with a non-zero value, and sum of values."""

    def describe_block(block: FeatureBlock) -> DataFrame:
        array_column = block.source.name
        flagged = block.rows.withColumn(
            "non_zero",
            (F.array_min(array_column) < 0) | (F.array_max(array_column) > 0),
        )
        exploded = flagged.select(
            "non_zero", F.posexplode(array_column).alias("position", "value")
        )
        per_feature = exploded.groupBy("position").agg(
            F.count_if("non_zero").alias("stays"), F.sum("value").alias("sum")
        )
        return per_feature.selectExpr(
            f"{literal(block.source.name)} AS source",
            f"{literal(block.reused)} AS reused",
            "count(sum) AS n_features",
            "coalesce(max(stays), 0) AS n_stays",
            "coalesce(sum(sum), 0) AS total",
        )

    return union_all(map(describe_block, blocks))
