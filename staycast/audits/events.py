"""Consistency checks between events and stays."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staycast.cohort.labels import has_valid_los
from staycast.columns import MISSING_LEVEL
from staycast.errors import DataQualityError
from staycast.features.events import EarlyEvents
from staycast.functions.sql import explode_rows, literal
from staycast.operators.joins import lookup_join
from staycast.operators.reshape import union_all
from staycast.operators.windows import (
    FIRST_DAY_HOURS,
    WINDOW_END_COL,
    mark_in_window,
    with_window_end,
)
from staycast.session import map_concurrently
from staycast.sources.schemas import EVENT_TABLES, EventTable

ACCEPTED = "accepted"


def find_events_outside_window(
    events: DataFrame, stays: DataFrame, time_col: str, hours: int = FIRST_DAY_HOURS
) -> DataFrame:
    """Return stays with out-of-window events or null timestamps, which would cause leakage if left unfiltered.

    Events are joined on ``stay_id``; those with no matching stay are ignored.
    """
    windows_df = with_window_end(stays.select("stay_id", "intime"), hours)
    matched_df = lookup_join(
        events.select("stay_id", time_col), windows_df, ["stay_id"]
    )
    counts_df = matched_df.groupBy("stay_id").agg(
        F.count("*").alias("n_events"),
        F.count_if(F.col(time_col) < F.col("intime")).alias("n_before"),
        F.count_if(F.col(time_col) > F.col(WINDOW_END_COL)).alias("n_after"),
        F.count_if(F.isnull(time_col) | F.isnull("intime")).alias("n_no_time"),
    )
    return counts_df.withColumn(
        "n_invalid", F.expr("n_before + n_after + n_no_time")
    ).filter("n_invalid > 0")


def require_events_in_window(
    events: DataFrame, stays: DataFrame, time_col: str, hours: int = FIRST_DAY_HOURS
) -> None:
    """Raise ``DataQualityError`` if the events have not been filtered to the observation window."""
    if (
        n_invalid := find_events_outside_window(events, stays, time_col, hours)
        .agg(F.sum("n_invalid"))
        .first()[0]
    ):
        raise DataQualityError(
            f"{n_invalid} events have no time or lie outside the first {hours} hours of their stay"
        )


def classify_event_outcomes(
    events: DataFrame, stays: DataFrame, time_col: str, hours: int = FIRST_DAY_HOURS
) -> DataFrame:
    """Add an ``outcome`` column: ``accepted`` or the first rejection reason. Events need all three id columns."""
    stay_lookup_df = with_window_end(stays, hours).selectExpr(
        "stay_id",
        "subject_id AS _patient",
        "hadm_id AS _admission",
        "intime AS _start",
        WINDOW_END_COL,
        "true AS _known",
    )
    outcome = (
        F.when(F.isnull("stay_id"), "null_stay")
        .when(F.isnull("_known"), "unknown_stay")
        .when(
            F.expr("NOT (subject_id <=> _patient AND hadm_id <=> _admission)"),
            "ids_disagree",
        )
        .when(F.isnull(time_col) | F.isnull("_start"), "no_time")
        .when(F.col(time_col) < F.col("_start"), "before_window")
        .when(F.col(time_col) > F.col(WINDOW_END_COL), "after_window")
        .otherwise(ACCEPTED)
    )
    return lookup_join(events, stay_lookup_df, ["stay_id"], "left").select(
        *events.columns, outcome.alias("outcome")
    )


def reconcile_event_counts(
    events: DataFrame, stays: DataFrame, table: EventTable, hours: int = FIRST_DAY_HOURS
) -> DataFrame:
    """Return one row that counts each event exactly once: as used for features, or under its first exclusion reason.

    Events are pre-aggregated by join key before being joined to the stay flags for that key.
    """
    join_keys = list(table.keys)
    flagged_df = mark_in_window(
        events.select(*join_keys, table.time),
        stays.filter(has_valid_los()),
        join_keys,
        table.time,
        hours,
    )
    key_counts_df = flagged_df.groupBy(
        *join_keys, "in_window", F.isnull(table.time).alias("untimed")
    ).count()
    stay_flags_df = stays.groupBy(join_keys).agg(
        F.bool_or(F.coalesce(has_valid_los(), F.lit(False))).alias("labelled"),
        F.bool_or(has_valid_los() & F.col("intime").isNotNull()).alias("has_window"),
    )
    outcome_conditions = {
        "null_key": " OR ".join(f"{key} IS NULL" for key in join_keys),
        "no_stay": "labelled IS NULL",
        "no_label": "NOT labelled",
        "no_time": "untimed OR has_window IS NOT TRUE",
        "in_window": "in_window",
        "outside_window": "true",
    }
    outcome_sql = (
        "CASE "
        + " ".join(
            f"WHEN {condition} THEN '{outcome}'"
            for outcome, condition in outcome_conditions.items()
        )
        + " END"
    )
    classified_df = key_counts_df.join(stay_flags_df, join_keys, "left").selectExpr(
        "count", f"{outcome_sql} AS fate"
    )
    return classified_df.selectExpr(
        f"{literal(table.name)} AS source",
        "coalesce(sum(count), 0) AS n_rows",
        *(
            f"coalesce(sum(count) FILTER (WHERE fate = '{outcome}'), 0) AS {outcome}"
            for outcome in outcome_conditions
        ),
    )


def coverage_by_unit(
    early: EarlyEvents, tables: Sequence[EventTable] = EVENT_TABLES
) -> DataFrame:
    """Count stays with early events per care unit and source. For other stays, a zero feature means missing data."""
    linked_dfs = map_concurrently(early.raw.spark, early.linked, tables)
    linked_df = union_all(
        df.selectExpr("stay_id", f"{position} AS position")
        for position, df in enumerate(linked_dfs)
    )
    stay_counts_df = linked_df.groupBy("stay_id").agg(
        *(
            F.expr(f"count_if(position = {position}) AS {table.name}")
            for position, table in enumerate(tables)
        )
    )
    source_metrics = explode_rows(
        {
            "source": literal(table.name),
            "n_stays": "count(1)",
            "n_covered": f"count_if({table.name} > 0)",
            "n_events": f"coalesce(sum({table.name}), 0)",
        }
        for table in tables
    )
    care_units_df = early.stays.selectExpr(
        "stay_id", f"coalesce(first_careunit, {literal(MISSING_LEVEL)}) AS care_unit"
    )
    unit_counts_df = (
        care_units_df.join(stay_counts_df, "stay_id", "left")
        .groupBy("care_unit")
        .agg(source_metrics)
    )
    return unit_counts_df.withColumn("coverage", F.expr("n_covered / n_stays"))
