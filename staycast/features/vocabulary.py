"""The vocabulary: the most frequent levels of each feature family, which determine the feature columns."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staycast.features.catalog import SOURCES
from staycast.features.declarations import FeatureFamily, Source
from staycast.features.events import EarlyEvents
from staycast.features.tallies import aggregate_events
from staycast.functions.sql import explode_rows, literal
from staycast.operators.ranking import top_n_per_group
from staycast.session import map_concurrently
from staycast.sources import files
from staycast.sources.workspace import create_small_dataframe

VOCABULARY_FILE = "vocabulary.json"


def count_levels(
    aggregates_df: DataFrame, families: Sequence[FeatureFamily], by: Sequence[str] = ()
) -> DataFrame:
    """Return the row count of every observed level, as ``(by, family, level, n_rows)``."""
    family_rows = explode_rows(
        {
            "family": literal(family.name),
            "level": family.name,
            "n_rows": family.aggregates["count"],
        }
        for family in families
    )
    levels_df = aggregates_df.select(*by, family_rows).filter("level IS NOT NULL")
    return levels_df.groupBy(*by, "family", "level").agg(
        F.sum("n_rows").alias("n_rows")
    )


def rank_levels(
    counts_df: DataFrame, families: Sequence[FeatureFamily], by: Sequence[str] = ()
) -> DataFrame:
    """Return each family's top levels from ``count_levels``, with ``level_rank`` added and ``level`` cast to string.

    Levels are ranked by row count across all stays, with ties broken by ascending level. The per-family limits bound
    the size of the result.
    """
    limits = {family.name: family.limit for family in families}
    top_df = top_n_per_group(
        counts_df,
        [*by, "family"],
        [F.desc("n_rows"), "level"],
        max(limits.values()),
        "level_rank",
    )
    limit_cases = " ".join(
        f"WHEN {literal(name)} THEN {limit:d}" for name, limit in limits.items()
    )
    return top_df.filter(f"level_rank <= CASE family {limit_cases} END").withColumn(
        "level", F.expr("string(level)")
    )


@dataclass(frozen=True)
class Vocabulary:
    """The top levels of each family in rank order, mapped to their row counts.

    A model is tied to the vocabulary it was trained with, so new stays must be featurised with the same one.
    """

    families: Mapping[str, Mapping[str, int]]

    @classmethod
    def from_tallies(
        cls, aggregates_df: DataFrame, families: Sequence[FeatureFamily]
    ) -> Self:
        """Fit the vocabulary of ``families`` from aggregated events."""
        level_counts: dict[str, dict[str, int]] = {
            family.name: {} for family in families
        }
        if families:
            ranked_df = rank_levels(count_levels(aggregates_df, families), families)
            for row in sorted(ranked_df.collect(), key=lambda row: row.level_rank):
                level_counts[row.family][row.level] = row.n_rows
        return cls(level_counts)

    @classmethod
    def from_events(
        cls, early: EarlyEvents, sources: Sequence[Source] = SOURCES
    ) -> Self:
        """Fit the vocabulary of every available source, without building features."""

        def fit(source: Source) -> Self:
            return cls.from_tallies(
                aggregate_events(source.events(early), source.only_families(), by=()),
                source.families,
            )

        available_sources = [
            source
            for source in sources
            if source.families and early.raw.offers(source.table)
        ]
        return cls.union(map_concurrently(early.raw.spark, fit, available_sources))

    @classmethod
    def union(cls, vocabularies: Iterable["Vocabulary"]) -> Self:
        """Merge the families of all ``vocabularies`` into one vocabulary."""
        return cls(
            {
                name: levels
                for vocabulary in vocabularies
                for name, levels in vocabulary.families.items()
            }
        )

    @classmethod
    def load(cls, spark: SparkSession, directory: files.Location) -> Self:
        """Load the vocabulary that ``save`` wrote to ``directory``."""
        return cls(files.read_json(spark, files.child(directory, VOCABULARY_FILE)))

    def save(self, spark: SparkSession, directory: files.Location) -> None:
        """Write the vocabulary to ``directory`` for reuse in later builds."""
        files.write_json(spark, files.child(directory, VOCABULARY_FILE), self.families)

    def of(self, families: Iterable[FeatureFamily]) -> "Vocabulary":
        """Return the vocabulary restricted to ``families``. A family that was never fitted has no levels."""
        return Vocabulary(
            {family.name: self.families.get(family.name, {}) for family in families}
        )

    def levels(self, family: FeatureFamily) -> list[str]:
        """Return a family's levels in column order, which is independent of their ranks."""
        return sorted(self.families.get(family.name, ()))

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame with one row per family and level."""
        rows = [
            (family, level, n_rows, rank)
            for family, levels in self.families.items()
            for rank, (level, n_rows) in enumerate(levels.items(), start=1)
        ]
        return create_small_dataframe(
            spark, rows, "family STRING, level STRING, n_rows BIGINT, level_rank BIGINT"
        )
