"""Checks on the feature columns that would be generated from the data."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staycast.cohort.splits import TemporalSplit
from staycast.features.catalog import SOURCES
from staycast.features.declarations import Source
from staycast.features.events import EarlyEvents
from staycast.features.leakage import (
    DROPPED_NAME_RULE,
    FORBIDDEN_NAME_RULE,
    require_same_features,
)
from staycast.features.tallies import aggregate_events
from staycast.features.vocabulary import count_levels, rank_levels
from staycast.functions.sql import explode_rows, display_name, literal, quoted
from staycast.functions.text import slugify
from staycast.operators.reshape import union_all
from staycast.session import map_concurrently
from staycast.sources.workspace import checkpoint


def profile_text_values(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Return the slug and row count of each distinct value in the text ``columns``, which are keyed by source name."""
    values = explode_rows(
        {"source": literal(name), "raw_value": quoted(column)}
        for name, column in columns.items()
    )
    counts_df = (
        df.select(values)
        .groupBy("source", "raw_value")
        .agg(F.count("*").alias("n_rows"))
    )
    return counts_df.select(
        "source", "raw_value", slugify("raw_value").alias("slug"), "n_rows"
    )


def audit_level_names(
    early: EarlyEvents, sources: Sequence[Source] = SOURCES
) -> DataFrame:
    """Return each free-text level's feature name, whether it is in the vocabulary, and which leakage rules it matches.

    A forbidden name that is not yet in the vocabulary will fail the build once its level becomes frequent.
    """
    sources = [
        source for source in map(Source.only_free_text, sources) if source.families
    ]
    families = [family for source in sources for family in source.families]

    def count_source_levels(source: Source) -> DataFrame:
        return count_levels(
            aggregate_events(source.events(early), source, by=()), source.families
        )

    counts_df = checkpoint(
        union_all(map_concurrently(early.raw.spark, count_source_levels, sources))
    )
    vocabulary_df = rank_levels(counts_df, families).drop("n_rows")
    name_templates = {
        family.name: family.feature("%s", family.statistics[0], early.hours)
        for family in families
    }
    feature_names_df = counts_df.join(
        F.broadcast(vocabulary_df), ["family", "level"], "left"
    ).select(
        "family",
        F.printf(display_name("family", name_templates), "level").alias("feature"),
        "n_rows",
        F.col("level_rank").isNotNull().alias("kept"),
    )
    leakage_flags = {
        "refused": FORBIDDEN_NAME_RULE.matches_column("feature"),
        "dropped": DROPPED_NAME_RULE.matches_column("feature"),
    }
    return feature_names_df.withColumns(leakage_flags)


def compare_period_vocabularies(
    early: EarlyEvents,
    temporal_split: TemporalSplit,
    sources: Sequence[Source] = SOURCES,
) -> DataFrame:
    """Compare the vocabularies of the training and scoring periods in a single pass over the events."""

    def rank_source_levels(source: Source) -> DataFrame:
        events = source.events(early).withColumn(
            "training", temporal_split.is_training()
        )
        counts_df = count_levels(
            aggregate_events(events, source.only_families(), ["training"]),
            source.families,
            ["training"],
        )
        return rank_levels(counts_df, source.families, ["training"])

    ranks_df = union_all(map_concurrently(early.raw.spark, rank_source_levels, sources))
    comparison_df = ranks_df.groupBy("family", "level").agg(
        F.expr("max(level_rank) FILTER (WHERE training) AS training_rank"),
        F.expr("max(level_rank) FILTER (WHERE NOT training) AS scoring_rank"),
    )
    status = (
        F.when(F.isnull("scoring_rank"), "missing")
        .when(F.isnull("training_rank"), "extra")
        .otherwise("shared")
    )
    return comparison_df.withColumn("status", status)


def require_matching_vocabularies(
    comparison_df: DataFrame, hours: int, sources: Sequence[Source] = SOURCES
) -> None:
    """Raise if a ``compare_period_vocabularies`` result gives the two periods different feature columns."""
    levels = comparison_df.collect()

    def get_feature_names(rank_col: str) -> list[str]:
        return [
            name
            for source in sources
            for family in source.families
            for name in family.features(
                [
                    row.level
                    for row in levels
                    if row.family == family.name and row[rank_col]
                ],
                hours,
            )
        ]

    require_same_features(
        get_feature_names("training_rank"), get_feature_names("scoring_rank")
    )
