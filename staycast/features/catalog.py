"""Feature definitions for each event source. To add a feature or a source, declare it here."""

from staycast.features.declarations import (
    COUNT,
    MAX,
    MEAN,
    MIN,
    TOTAL,
    USED,
    FeatureFamily,
    Source,
    any_flag,
    distinct_count,
    row_count,
    total,
)
from staycast.features.events import EarlyEvents
from staycast.features.tagging import NOTE_FLAGS
from staycast.sources import schemas

CHART = Source(
    "chart",
    schemas.CHART_EVENTS,
    lambda early: early.numbers(schemas.CHART_EVENTS),
    groupings=(("itemid",),),
    families=(
        FeatureFamily("chart", "itemid", 20, (COUNT, MEAN, MIN, MAX), value="valuenum"),
    ),
)

LAB = Source(
    "lab",
    schemas.LAB_EVENTS,
    lambda early: early.numbers(schemas.LAB_EVENTS),
    groupings=(("itemid",),),
    families=(
        FeatureFamily("lab", "itemid", 20, (COUNT, MEAN, MIN, MAX), value="valuenum"),
    ),
)

INPUT = Source(
    "input",
    schemas.INPUT_EVENTS,
    EarlyEvents.inputs,
    groupings=(("itemid", "item_label"), ("ordercategoryname",)),
    summaries=(
        row_count("input_event_count"),
        distinct_count("input_unique_item_count", "itemid"),
        distinct_count("input_unique_category_count", "ordercategoryname"),
        total("input_total_volume_ml", "volume_ml"),
    ),
    families=(
        FeatureFamily(
            "input_category", "ordercategoryname", 12, (COUNT,), free_text=True
        ),
        FeatureFamily(
            "input_item_volume_ml",
            "item_label",
            12,
            (TOTAL,),
            value="volume_ml",
            free_text=True,
        ),
    ),
)

OUTPUT = Source(
    "output",
    schemas.OUTPUT_EVENTS,
    EarlyEvents.outputs,
    groupings=(("itemid", "item_label"),),
    summaries=(
        row_count("output_event_count"),
        distinct_count("output_unique_item_count", "itemid"),
        total("output_total_volume_ml", "volume_ml"),
        # Urine is summed as charted, without unit conversion. The fluid balance uses the converted volume.
        total("output_urine_volume_ml", "IF(is_urine, value, NULL)"),
    ),
    families=(
        FeatureFamily(
            "output_item_volume_ml",
            "item_label",
            12,
            (TOTAL,),
            value="volume_ml",
            free_text=True,
        ),
    ),
)

PROCEDURE = Source(
    "procedure",
    schemas.PROCEDURE_EVENTS,
    EarlyEvents.procedures,
    groupings=(("itemid", "item_label"), ("ordercategoryname",)),
    summaries=(
        row_count("procedure_event_count"),
        distinct_count("procedure_unique_item_count", "itemid"),
        distinct_count("procedure_unique_category_count", "ordercategoryname"),
    ),
    families=(
        FeatureFamily(
            "procedure_category", "ordercategoryname", 10, (COUNT,), free_text=True
        ),
        FeatureFamily("procedure_item", "item_label", 12, (USED,), free_text=True),
    ),
)

PRESCRIPTION = Source(
    "prescription",
    schemas.PRESCRIPTIONS,
    EarlyEvents.prescriptions,
    groupings=(("medication_category",), ("route",), ("drug",)),
    summaries=(
        row_count("prescription_order_count"),
        distinct_count("prescription_unique_drug_count", "drug"),
        distinct_count("prescription_unique_route_count", "route"),
        distinct_count("prescription_unique_category_count", "medication_category"),
    ),
    families=(
        FeatureFamily("prescription_category", "medication_category", 12, (COUNT,)),
        FeatureFamily("prescription_route", "route", 10, (COUNT,), free_text=True),
        FeatureFamily("prescription_drug", "drug", 15, (USED,), free_text=True),
    ),
)

RADIOLOGY = Source(
    "radiology",
    schemas.RADIOLOGY_NOTES,
    EarlyEvents.notes,
    groupings=(("note_type",), ("modality",), ("body_region",)),
    summaries=(
        row_count("radiology_note_count"),
        distinct_count("radiology_unique_note_type_count", "note_type"),
        *(any_flag(f"radiology_{flag}", flag) for flag in NOTE_FLAGS),
    ),
    families=(
        FeatureFamily("radiology_modality", "modality", 6, (COUNT,)),
        FeatureFamily("radiology_body_region", "body_region", 8, (COUNT,)),
    ),
)

SOURCES = (CHART, LAB, INPUT, OUTPUT, PROCEDURE, PRESCRIPTION, RADIOLOGY)
