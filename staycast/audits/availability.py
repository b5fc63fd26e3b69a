"""Measure how much features depend on late-arriving events, recorded after prediction time.

Training uses every event from a stay's first day, but a real-time prediction only sees those already stored.
"""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staycast.columns import require_columns
from staycast.features.blocks import SourceAggregates
from staycast.features.declarations import Source
from staycast.features.events import EarlyEvents
from staycast.features.tallies import aggregate_events
from staycast.features.vocabulary import Vocabulary
from staycast.functions.clock import add_hours
from staycast.sources.workspace import materialise

STORE_TIME_COLUMN = "storetime"
TOLERANCE = 1e-6


def late_recording_effect(
    source: Source, early: EarlyEvents, n_stays: int
) -> DataFrame:
    """Per feature, return how many of the ``n_stays`` late events affect, and the mean with and without those events.

    Events with a null ``storetime`` count as on time. Both versions come from a single scan and share a vocabulary.
    """
    events = source.events(early)
    require_columns(events.columns, [STORE_TIME_COLUMN], source.table.name)
    is_late = F.col(STORE_TIME_COLUMN) > add_hours("intime", early.hours)
    versions = F.when(is_late, F.lit(["full"])).otherwise(F.lit(["full", "known"]))
    versioned_df = aggregate_events(
        events.withColumn("version", F.explode(versions)),
        source,
        by=("stay_id", "version"),
    )
    materialised_df = materialise(versioned_df, f"{source.name}-versions")
    with_late_df, without_late_df = (
        materialised_df.filter(F.col("version") == name) for name in ("full", "known")
    )

    full_aggregates = SourceAggregates(
        source,
        Vocabulary.from_tallies(with_late_df, source.families),
        early.hours,
        with_late_df,
    )
    known_df = (
        replace(full_aggregates, rows=without_late_df)
        .long()
        .withColumnRenamed("value", "known")
    )
    comparison_df = (
        full_aggregates.long()
        .join(known_df, ["stay_id", "feature"], "left")
        .fillna(0.0, ["known"])
    )
    return comparison_df.groupBy(F.lit(source.name).alias("source"), "feature").agg(
        F.lit(n_stays).cast("long").alias("n_stays"),
        F.count_if(F.abs(F.col("value") - F.col("known")) > TOLERANCE).alias(
            "n_changed"
        ),
        F.try_divide(F.sum("value"), F.lit(n_stays)).alias("full_mean"),
        F.try_divide(F.sum("known"), F.lit(n_stays)).alias("known_mean"),
    )
