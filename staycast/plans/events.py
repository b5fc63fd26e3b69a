"""Event-level jobs that clean and tag events and join them to stays."""

from pyspark.sql import DataFrame, SparkSession

from staycast.audits.features import profile_text_values
from staycast.features.dictionary import deduplicate_dictionary
from staycast.features.tagging import NOTE_FLAGS, tag_medications, tag_notes
from staycast.functions.clock import hours_between
from staycast.functions.parsing import parse_decimal, parse_exact_time
from staycast.operators.reshape import union_all
from staycast.plans.inputs import read_first_day_events, read_table
from staycast.sources.schemas import (
    INPUT_EVENTS,
    ITEMS,
    PRESCRIPTIONS,
    PROCEDURE_EVENTS,
    RADIOLOGY_NOTES,
)

_ITEM = ("itemid", "item_label", "item_category")


def item_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the item dictionary to one row per event table and item, so lookup joins never duplicate events."""
    return deduplicate_dictionary(read_table(spark, data_dir, ITEMS))


def coerce_order_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse prescription doses and stop times from strings, returning null for unparseable values."""
    return read_table(spark, data_dir, PRESCRIPTIONS).select(
        "pharmacy_id",
        "dose_val_rx",
        "stoptime",
        parse_decimal("dose_val_rx").alias("dose"),
        parse_exact_time("stoptime").alias("stop_at"),
    )


def slug_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each distinct free-text category value with its slug, showing which values normalise to the same slug."""
    text_columns_by_table = (
        (PRESCRIPTIONS, {"drug": "drug", "route": "route"}),
        (INPUT_EVENTS, {"input_category": "ordercategoryname"}),
        (PROCEDURE_EVENTS, {"procedure_category": "ordercategoryname"}),
        (ITEMS, {"item_label": "label"}),
    )
    return union_all(
        profile_text_values(read_table(spark, data_dir, table), columns)
        for table, columns in text_columns_by_table
    )


def medication_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each medication order with its drug class."""
    orders_df = tag_medications(read_table(spark, data_dir, PRESCRIPTIONS))
    return orders_df.select("hadm_id", "pharmacy_id", "drug", "medication_category")


def radiology_note_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each radiology note with its modality and body region."""
    return tag_notes(read_table(spark, data_dir, RADIOLOGY_NOTES)).select(
        "note_id", "modality", "body_region"
    )


def radiology_note_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five keyword flags for each radiology note."""
    return tag_notes(read_table(spark, data_dir, RADIOLOGY_NOTES)).select(
        "note_id", *NOTE_FLAGS
    )


def chart_first_day_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the chart events from the first day of each stay."""
    return _select_measurements(
        read_first_day_events(spark, data_dir).chart(), "stay_id"
    )


def lab_first_day_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each lab result to every stay of the same admission whose first-day window contains it."""
    return _select_measurements(
        read_first_day_events(spark, data_dir).labs(), "labevent_id", "stay_id"
    )


def input_first_day_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return first-day fluid and drug inputs with their item labels and volumes in millilitres."""
    inputs_df = read_first_day_events(spark, data_dir).inputs()
    return inputs_df.select(
        "stay_id",
        "starttime",
        *_ITEM,
        "ordercategoryname",
        "amount",
        "amountuom",
        "volume_ml"
    )


def urine_output_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return first-day urine output events, identified by their dictionary label or category."""
    urine_df = read_first_day_events(spark, data_dir).outputs().filter("is_urine")
    return urine_df.select(
        "stay_id", "charttime", *_ITEM, "value", "valueuom", "volume_ml"
    )


def _select_measurements(events: DataFrame, *ids: str) -> DataFrame:
    hours_since_intime = hours_between("intime", "charttime").alias(
        "hours_since_intime"
    )
    return events.select(*ids, "charttime", "itemid", "valuenum", hours_since_intime)
