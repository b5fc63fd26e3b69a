"""Feature engineering jobs."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staycast.cohort.labels import label_stays, check_los_statuses
from staycast.cohort.splits import DEFAULT_TEMPORAL_SPLIT, TemporalSplit
from staycast.columns import NON_FEATURES
from staycast.features import catalog
from staycast.features.admission import ARRIVAL_FEATURES, build_arrival_features
from staycast.features.blocks import SourceAggregates, join_feature_blocks
from staycast.features.declarations import Source
from staycast.features.events import EarlyEvents
from staycast.features.fluids import fluid_balance
from staycast.features.frame import frame_from_raw, load_frame
from staycast.features.measurements import MeasurementTable, summaries_by_cutoff
from staycast.features.vocabulary import Vocabulary
from staycast.functions.clock import add_hours
from staycast.functions.sql import array_of, quoted
from staycast.operators.reshape import melt, union_all
from staycast.operators.sketches import approx_distinct_counts, approx_top_values
from staycast.plans.inputs import read_first_day_events, read_cohort, read_table
from staycast.session import map_concurrently
from staycast.sources.raw import RawTables
from staycast.sources.schemas import (
    ADMISSIONS,
    CHART_EVENTS,
    OUTPUT_EVENTS,
    PATIENTS,
    STAY_TABLES,
    STAYS,
)
from staycast.sources.workspace import new_scratch_path

CUTOFF_HOURS = (6, 12, 24, 48)
# A lab result is late if it was recorded more than this many hours after it was taken.
LATE_AFTER_HOURS = 24


def build_modeling_frame(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Build one labelled row per stay from all raw tables, checking for data leakage.

    The frame is written with one column per feature. Event feature names depend on the data, so the returned
    DataFrame packs those features into a single array, ordered by name.
    """
    frame = frame_from_raw(RawTables(spark, data_dir), strict=strict).write(
        output_dir or new_scratch_path(spark, "frame")
    )
    feature_array_sql = array_of(map(quoted, sorted(frame.event_features)), "DOUBLE")
    return frame.rows.selectExpr(
        *NON_FEATURES, *ARRIVAL_FEATURES, f"{feature_array_sql} AS event_features"
    )


def load_processed_frame(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Load the labelled extract without outcome or future columns, building it from raw tables if it is missing."""
    return load_frame(spark, data_dir, data_dir, strict).rows


def base_stay_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each labelled stay with the features available at ICU admission."""
    raw_tables = RawTables(spark, data_dir)
    stays_df = raw_tables.read(STAYS)
    check_los_statuses(stays_df)
    return build_arrival_features(
        label_stays(stays_df), raw_tables.read(PATIENTS), raw_tables.read(ADMISSIONS)
    )


def feature_vocabulary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the most frequent first-day levels of each feature family and save them for later builds."""
    vocabulary = Vocabulary.from_events(read_first_day_events(spark, data_dir))
    vocabulary.save(spark, output_dir or new_scratch_path(spark, "vocabulary"))
    return vocabulary.to_frame(spark)


def approx_top_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent chart items, lab tests and drugs using bounded-size sketches."""
    early_events = read_first_day_events(spark, data_dir)

    def estimate_top_levels(source: Source) -> DataFrame:
        [family] = source.families
        non_null_df = source.events(early_events).filter(
            f"{family.value or 1} IS NOT NULL"
        )
        levels_df = non_null_df.select(
            F.lit(family.name).alias("family"), family.level_column().alias("level")
        )
        top_levels_df = approx_top_values(
            levels_df, ["family"], "level", family.limit, "level_rank"
        )
        return top_levels_df.selectExpr(
            "family",
            "level_rank",
            "string(level) AS level",
            "approx_rows",
            "total_rows",
        )

    drug_source = catalog.PRESCRIPTION.only_families(
        lambda family: family.level == "drug"
    )
    return union_all(
        map_concurrently(
            spark, estimate_top_levels, (catalog.CHART, catalog.LAB, drug_source)
        )
    )


def approx_item_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct stays and patients per chart item, to distinguish common items from often repeated ones."""
    columns_by_alias = {"approx_stays": "stay_id", "approx_patients": "subject_id"}
    return approx_distinct_counts(
        read_table(spark, data_dir, CHART_EVENTS), ["itemid"], columns_by_alias
    )


def chart_features(spark: SparkSession, data_dir: str, wide: bool = False) -> DataFrame:
    """Compute the count, mean, minimum and maximum of the most frequent first-day chart measurements."""
    return _build_source_features(spark, data_dir, catalog.CHART, wide)


def lab_features(spark: SparkSession, data_dir: str, wide: bool = False) -> DataFrame:
    """Compute the count, mean, minimum and maximum of the most frequent first-day lab tests."""
    return _build_source_features(spark, data_dir, catalog.LAB, wide)


def input_features(spark: SparkSession, data_dir: str, wide: bool = False) -> DataFrame:
    """Aggregate first-day inputs: counts, total volume, frequent order categories and volumes of frequent fluids."""
    return _build_source_features(spark, data_dir, catalog.INPUT, wide)


def output_features(
    spark: SparkSession, data_dir: str, wide: bool = False
) -> DataFrame:
    """Aggregate first-day outputs: counts, total and urine volume, and volumes of frequent items."""
    return _build_source_features(spark, data_dir, catalog.OUTPUT, wide)


def procedure_features(
    spark: SparkSession, data_dir: str, wide: bool = False
) -> DataFrame:
    """Aggregate first-day procedures: counts, frequent categories and indicators for frequent procedures."""
    return _build_source_features(spark, data_dir, catalog.PROCEDURE, wide)


def prescription_features(
    spark: SparkSession, data_dir: str, wide: bool = False
) -> DataFrame:
    """Aggregate first-day prescriptions: counts, drug classes, frequent routes and indicators for frequent drugs."""
    return _build_source_features(spark, data_dir, catalog.PRESCRIPTION, wide)


def radiology_features(
    spark: SparkSession, data_dir: str, wide: bool = False
) -> DataFrame:
    """Aggregate first-day radiology notes: counts, keyword mentions, modalities and body regions."""
    return _build_source_features(spark, data_dir, catalog.RADIOLOGY, wide)


def stay_event_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the summary features of all sources into one zero-filled row per stay, with a fixed schema."""
    early_events = read_first_day_events(spark, data_dir)
    sources = [
        source.only_summaries() for source in catalog.SOURCES if source.summaries
    ]
    events = early_events.with_slots_if_needed()
    blocks = map_concurrently(
        spark, lambda source: SourceAggregates.build(source, events).block(), sources
    )
    return join_feature_blocks(early_events.stays.select("stay_id"), blocks)


def features_without_optional_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build long-format event features for a site that provides only output events and no item dictionary."""
    frame = frame_from_raw(
        RawTables(spark, data_dir, only=(*STAY_TABLES, OUTPUT_EVENTS))
    )
    return melt(
        frame.rows,
        ["stay_id"],
        {name: quoted(name) for name in frame.event_features},
        "DOUBLE",
    )


def frozen_vocabulary_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    periods: TemporalSplit = DEFAULT_TEMPORAL_SPLIT,
) -> DataFrame:
    """Fit and save a vocabulary on the training period, then use it to build route and drug features for all stays."""
    events = read_first_day_events(spark, data_dir)
    vocabulary_dir = output_dir or new_scratch_path(spark, "vocabulary")
    source = catalog.PRESCRIPTION.only_free_text()
    training_events = EarlyEvents(
        events.raw, events.stays.filter(periods.is_training())
    )
    Vocabulary.from_events(training_events, [source]).save(spark, vocabulary_dir)
    block = SourceAggregates.build(
        source, events, Vocabulary.load(spark, vocabulary_dir)
    ).block()
    features_df = join_feature_blocks(events.stays.select("stay_id"), [block])
    return melt(
        features_df,
        ["stay_id"],
        {name: quoted(name) for name in features_df.columns[1:]},
        "BIGINT",
    )


def chart_features_by_window(
    spark: SparkSession, data_dir: str, cutoffs: Collection[int] = CUTOFF_HOURS
) -> DataFrame:
    """Aggregate chart measurements at several cutoffs, to study how early a prediction can be made."""
    [family] = catalog.CHART.families
    return summaries_by_cutoff(
        RawTables(spark, data_dir), read_cohort(spark, data_dir), cutoffs, family.limit
    )


def first_day_fluid_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stay's first-day fluid input, output, urine and balance in millilitres."""
    return fluid_balance(read_first_day_events(spark, data_dir))


def upsert_late_lab_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write first-day lab aggregates from on-time results, then upsert the late-arriving results."""
    labs_df = read_first_day_events(spark, data_dir).labs()
    is_late = (
        F.col("storetime") > add_hours("charttime", LATE_AFTER_HOURS)
    ).eqNullSafe(True)
    table = MeasurementTable(
        spark, output_dir or new_scratch_path(spark, "lab-summaries")
    )
    table.add(labs_df.filter(~is_late), delivery="on time")
    table.add(labs_df.filter(is_late), delivery="late")
    return table.read(with_action=True)


def _build_source_features(
    spark: SparkSession, data_dir: str, source: Source, wide: bool
) -> DataFrame:
    aggregates = SourceAggregates.build(source, read_first_day_events(spark, data_dir))
    return aggregates.block().wide() if wide else aggregates.long()
