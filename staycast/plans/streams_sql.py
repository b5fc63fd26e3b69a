"""DuckDB reference queries for the output of the streaming jobs once all input has been processed."""

from staycast.features.tagging import NOTE_FLAGS
from staycast.plans.inputs_sql import (
    NUMERIC_CHART_EVENTS,
    MEASUREMENT_STATISTICS,
    NOTES,
    ORDERS,
)

STREAM_CHART_FEATURES = f"SELECT stay_id, itemid, {MEASUREMENT_STATISTICS} FROM {NUMERIC_CHART_EVENTS} GROUP BY ALL"

STREAM_RADIOLOGY_FLAGS = f"""
SELECT stay_id, count(*) AS note_count, {", ".join(f"max({flag}) AS {flag}" for flag in NOTE_FLAGS)}
FROM {NOTES} GROUP BY stay_id
"""

STREAM_INPUT_QUARANTINE = """
SELECT e.subject_id, e.hadm_id, e.stay_id, starttime, itemid, CASE
    WHEN e.stay_id IS NULL THEN 'null_stay'
    WHEN s.stay_id IS NULL THEN 'unknown_stay'
    WHEN e.subject_id <> s.subject_id OR e.hadm_id <> s.hadm_id THEN 'ids_disagree'
    WHEN starttime IS NULL OR intime IS NULL THEN 'no_time'
    WHEN starttime < intime THEN 'before_window'
    WHEN starttime > intime + INTERVAL 24 HOUR THEN 'after_window'
    ELSE 'accepted' END AS outcome
FROM inputevents e LEFT JOIN icustays s ON e.stay_id = s.stay_id
"""

STREAM_ORDER_STAY_JOIN = (
    f"SELECT stay_id, pharmacy_id, starttime, drug, medication_category FROM {ORDERS}"
)
