"""DuckDB reference queries for the event-level jobs."""

from staycast.plans.inputs_sql import (
    ITEM_LOOKUP,
    NOTE_FLAG_COLUMNS,
    INPUTS,
    MEDICATION_CATEGORY,
    NOTE_TAGS,
    OUTPUTS,
    linked,
    nan_to_null,
    slugify,
)
from staycast.sources.schemas import CHART_EVENTS, LAB_EVENTS

_MEASUREMENT_COLUMNS = f"""stay_id, charttime, itemid, {nan_to_null("valuenum")} AS valuenum,
    (epoch_us(charttime) - epoch_us(intime)) / 3600e6 AS hours_since_intime"""

ITEM_DICTIONARY = f"SELECT * FROM {ITEM_LOOKUP}"

COERCE_ORDER_FIELDS = r"""
SELECT pharmacy_id, dose_val_rx, stoptime,
       CASE WHEN regexp_full_match(dose_text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
             AND isfinite(try_cast(dose_text AS DOUBLE)) THEN try_cast(dose_text AS DOUBLE) END AS dose,
       CASE WHEN regexp_full_match(stop_text, '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
             AND stop_text >= '0001' THEN try_cast(stop_text AS TIMESTAMP) END AS stop_at
FROM (SELECT *, trim(dose_val_rx, ' ') AS dose_text, trim(stoptime, ' ') AS stop_text FROM prescriptions)
"""

SLUG_LEVELS = f"""
SELECT source, raw_value, {slugify("raw_value")} AS slug, count(*) AS n_rows FROM (
    SELECT 'drug' AS source, drug AS raw_value FROM prescriptions
    UNION ALL SELECT 'route', route FROM prescriptions
    UNION ALL SELECT 'input_category', ordercategoryname FROM inputevents
    UNION ALL SELECT 'procedure_category', ordercategoryname FROM procedureevents
    UNION ALL SELECT 'item_label', label FROM d_items)
GROUP BY source, raw_value
"""

MEDICATION_CATEGORIES = (
    f"SELECT hadm_id, pharmacy_id, drug, {MEDICATION_CATEGORY} FROM prescriptions"
)

RADIOLOGY_NOTE_TAGS = f"SELECT note_id, {NOTE_TAGS} FROM radiology"

RADIOLOGY_NOTE_FLAGS = f"SELECT note_id, {NOTE_FLAG_COLUMNS} FROM radiology"

CHART_FIRST_DAY_EVENTS = f"SELECT {_MEASUREMENT_COLUMNS} FROM {linked(CHART_EVENTS)}"

LAB_FIRST_DAY_EVENTS = (
    f"SELECT labevent_id, {_MEASUREMENT_COLUMNS} FROM {linked(LAB_EVENTS)}"
)

INPUT_FIRST_DAY_EVENTS = f"""
SELECT stay_id, starttime, itemid, item_label, item_category, ordercategoryname, {nan_to_null("amount")} AS amount,
       amountuom, volume_ml
FROM {INPUTS}
"""

URINE_OUTPUT_EVENTS = f"""
SELECT stay_id, charttime, itemid, item_label, item_category, {nan_to_null("value")} AS value, valueuom, volume_ml
FROM {OUTPUTS} WHERE is_urine
"""
