"""Data quality audit jobs. With ``strict``, a job raises on violations instead of only returning them."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from staycast.audits import availability, events, features, tables
from staycast.cohort.splits import (
    DEFAULT_TEMPORAL_SPLIT,
    SPLIT,
    TemporalSplit,
    find_patients_in_multiple_splits,
    require_no_patient_overlap,
)
from staycast.features.catalog import SOURCES
from staycast.operators.reshape import union_all
from staycast.plans.inputs import read_first_day_events, read_table
from staycast.session import map_concurrently
from staycast.sources.raw import RawTables, read_processed
from staycast.sources.schemas import (
    CHART_EVENTS,
    EVENT_TABLES,
    PROCESSED_TABLE,
    STAY_TABLES,
    STAYS,
    EventTable,
    Table,
)


def audit_event_window(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Find stays with chart events that fall outside the first day or have no timestamp."""
    chart_events_df = read_table(spark, data_dir, CHART_EVENTS)
    stays_df = read_table(spark, data_dir, STAYS)
    if strict:
        events.require_events_in_window(chart_events_df, stays_df, CHART_EVENTS.time)
    return events.find_events_outside_window(
        chart_events_df, stays_df, CHART_EVENTS.time
    )


def audit_event_linkage(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each source, count the raw events used for features and those dropped, broken down by reason."""
    reader = RawTables(spark, data_dir)
    stays_df = reader.read(STAYS)

    def reconcile_table(table: EventTable) -> DataFrame:
        return events.reconcile_event_counts(reader.read(table), stays_df, table)

    return union_all(map_concurrently(spark, reconcile_table, EVENT_TABLES))


def source_coverage_by_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of stays in each care unit that have first-day data from each source."""
    return events.coverage_by_unit(read_first_day_events(spark, data_dir))


def audit_feature_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how each feature would change if late-arriving events, recorded after the first day, were excluded."""
    first_day_events = read_first_day_events(spark, data_dir)
    sources_with_store_time = [
        source
        for source in SOURCES
        if availability.STORE_TIME_COLUMN in source.table.schema.names
    ]
    audit_source = partial(
        availability.late_recording_effect,
        early=first_day_events,
        n_stays=first_day_events.stays.count(),
    )
    return union_all(map_concurrently(spark, audit_source, sources_with_store_time))


def audit_split_overlap(
    spark: SparkSession,
    data_dir: str,
    periods: TemporalSplit = DEFAULT_TEMPORAL_SPLIT,
    strict: bool = False,
) -> DataFrame:
    """Find patients who appear in more than one temporal split of the processed table."""
    assignment_df = read_processed(spark, data_dir).withColumn(SPLIT, periods.split())
    if strict:
        require_no_patient_overlap(assignment_df)
    return find_patients_in_multiple_splits(assignment_df)


def audit_one_row_per_stay(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Check which tables are unique on ``stay_id`` and can therefore be joined to stays without fan-out."""
    dfs_by_name = _read_tables_with_processed(
        spark,
        data_dir,
        STAYS,
        *(table for table in EVENT_TABLES if "stay_id" in table.keys)
    )
    if strict:
        tables.require_one_row_per_stay(dfs_by_name)
    return tables.find_duplicate_stays(dfs_by_name)


def audit_leaky_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the columns of all stay-level tables against both target leakage rules."""
    return tables.audit_columns(
        _read_tables_with_processed(spark, data_dir, *STAY_TABLES)
    )


def audit_leaky_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every feature name that free-text values could generate against both target leakage rules."""
    return features.audit_level_names(read_first_day_events(spark, data_dir))


def audit_feature_alignment(
    spark: SparkSession,
    data_dir: str,
    periods: TemporalSplit = DEFAULT_TEMPORAL_SPLIT,
    strict: bool = False,
) -> DataFrame:
    """Report how the feature columns of the training and scoring periods would differ if built separately."""
    first_day_events = read_first_day_events(spark, data_dir)
    comparison_df = features.compare_period_vocabularies(first_day_events, periods)
    if strict:
        features.require_matching_vocabularies(comparison_df, first_day_events.hours)
    return comparison_df


def _read_tables_with_processed(
    spark: SparkSession, data_dir: str, *raw_tables: Table
) -> dict[str, DataFrame]:
    raw_dfs = map_concurrently(spark, RawTables(spark, data_dir).read, raw_tables)
    dfs_by_name = {table.name: df for table, df in zip(raw_tables, raw_dfs)}
    return dfs_by_name | {PROCESSED_TABLE: read_processed(spark, data_dir)}
