"""Shared DuckDB subqueries for the cohort and the first-day events of each source."""

from staycast.features.tagging import (
    BODY_REGIONS,
    MEDICATION_CLASSES,
    MODALITIES,
    NOTE_FLAGS,
)
from staycast.functions.text import KeywordRules
from staycast.sources import schemas

HAS_VALID_LOS = "(los >= 0 AND NOT isnan(los))"
LOS_CLASS = "(CASE WHEN los < 2 THEN 0 WHEN los <= 7 THEN 1 ELSE 2 END)::BIGINT"
PAPER_STYLE_LOS_CLASS = (
    "(CASE WHEN los <= 7 THEN 0 WHEN los <= 14 THEN 1 ELSE 2 END)::BIGINT"
)
CLASS_LABELS = "['Class 0: <2 days', 'Class 1: 2-7 days', 'Class 2: >7 days']"
IS_TRAINING = "coalesce(year(intime) < 2164, false)"
DATE_SPLIT = "CASE WHEN year(intime) >= 2167 THEN 'test' WHEN year(intime) >= 2164 THEN 'val' ELSE 'train' END"

COHORT = f"(SELECT *, {LOS_CLASS} AS los_category FROM icustays WHERE {HAS_VALID_LOS})"
LABELLED_EXTRACT = f"(SELECT *, {LOS_CLASS} AS los_category FROM modeling_dataset WHERE {HAS_VALID_LOS})"

# Feature columns of the processed extract, in schema order.
CATEGORICAL_FEATURES = (
    "gender admission_type admission_location insurance language marital_status race first_careunit"
).split()
NUMERIC_FEATURES = (
    "anchor_age weight_kg heart_rate_mean_24h heart_rate_max_24h resp_rate_mean_24h mean_bp_min_24h spo2_min_24h "
    "temperature_mean_24h coma_scale_min_24h creatinine_mean_24h wbc_mean_24h sodium_mean_24h platelets_min_24h "
    "lactate_max_24h bilirubin_max_24h blood_loss_ml_24h ventilated_24h tele_consult_24h perfusion_mean_24h "
    "acuity_index organ_index workload_index"
).split()

ITEM_LOOKUP = """(
    SELECT linksto, itemid, coalesce(label, itemid::VARCHAR) AS item_label,
           coalesce(category, 'unknown') AS item_category, count(*) OVER (PARTITION BY linksto, itemid) AS n_entries
    FROM d_items WHERE linksto IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY linksto, itemid ORDER BY label NULLS LAST, category NULLS LAST) = 1)"""


def union(queries) -> str:
    """Combine queries with ``UNION ALL``."""
    return "\nUNION ALL\n".join(f"({query})" for query in queries)


def nan_to_null(column: str) -> str:
    """Return a SQL expression that replaces NaN with null."""
    return f"CASE WHEN NOT isnan({column}::DOUBLE) THEN {column} END"


def slugify(column: str) -> str:
    """Return a SQL expression that converts free text to a slug for use in a feature name."""
    slug_sql = (
        rf"trim(regexp_replace(lower({column}), '[^\p{{L}}\p{{N}}]+', '_', 'g'), '_')"
    )
    return f"coalesce(nullif(left({slug_sql}, 60), ''), 'unknown')"


def contains_any(column: str, keywords) -> str:
    """Return a SQL predicate that checks whether the lowercased text contains any of the keywords."""
    return (
        "coalesce("
        + " OR ".join(
            f"strpos(lower({column}), '{keyword}') > 0" for keyword in keywords
        )
        + ", false)"
    )


def first_matching_tag(column: str, rules: KeywordRules) -> str:
    """Return a SQL expression for the first tag with a keyword in the text, defaulting to ``other``."""
    cases = " ".join(
        f"WHEN {contains_any(column, keywords)} THEN '{tag}'"
        for tag, keywords in rules.items()
    )
    return f"CASE {cases} ELSE 'other' END"


def join_condition(table: schemas.EventTable) -> str:
    """Return the condition that joins events ``e`` to stays ``s`` on the table's join keys."""
    return " AND ".join(f"e.{key} = s.{key}" for key in table.keys)


def linked(table: schemas.EventTable, hours: int = 24) -> str:
    """Return a subquery that joins each event to every matching cohort stay whose time window contains it."""
    stay_id_sql = "" if "stay_id" in table.keys else "s.stay_id, "
    return f"""(SELECT e.*, {stay_id_sql}s.intime FROM {table.name} e JOIN {COHORT} s
        ON {join_condition(table)} AND e.{table.time} BETWEEN s.intime AND s.intime + INTERVAL {hours} HOUR)"""


def _labelled(table: schemas.EventTable) -> str:
    return f"""(SELECT e.*, coalesce(d.item_label, e.itemid::VARCHAR) AS item_label,
        coalesce(d.item_category, 'unknown') AS item_category
        FROM {linked(table)} e LEFT JOIN {ITEM_LOOKUP} d ON d.itemid = e.itemid AND d.linksto = '{table.name}')"""


def _volume_ml(amount: str, unit: str) -> str:
    return f"CASE lower({unit}) WHEN 'ml' THEN {nan_to_null(amount)} WHEN 'l' THEN 1000 * {nan_to_null(amount)} END"


MEDICATION_CATEGORY = (
    f"{first_matching_tag('drug', MEDICATION_CLASSES)} AS medication_category"
)
NOTE_TAGS = f"{first_matching_tag('text', MODALITIES)} AS modality, {first_matching_tag('text', BODY_REGIONS)} AS body_region"
NOTE_FLAG_COLUMNS = ", ".join(
    f"{contains_any('text', keywords)}::BIGINT AS {flag}"
    for flag, keywords in NOTE_FLAGS.items()
)
MEASUREMENT_STATISTICS = "count(*) AS n_values, avg(valuenum) AS mean_value, min(valuenum) AS min_value, max(valuenum) AS max_value"

NUMERIC_CHART_EVENTS = (
    f"(FROM {linked(schemas.CHART_EVENTS)} WHERE NOT isnan(valuenum))"
)
NUMERIC_LAB_EVENTS = f"(FROM {linked(schemas.LAB_EVENTS)} WHERE NOT isnan(valuenum))"
INPUTS = f"(SELECT *, {_volume_ml('amount', 'amountuom')} AS volume_ml FROM {_labelled(schemas.INPUT_EVENTS)})"
OUTPUTS = f"""(SELECT *, {_volume_ml("value", "valueuom")} AS volume_ml,
    regexp_matches(item_label, 'urine|foley|void', 'i') OR item_category ILIKE '%urine%' AS is_urine
    FROM {_labelled(schemas.OUTPUT_EVENTS)})"""
PROCEDURES = _labelled(schemas.PROCEDURE_EVENTS)
ORDERS = f"(SELECT *, {MEDICATION_CATEGORY} FROM {linked(schemas.PRESCRIPTIONS)})"
NOTES = f"(SELECT *, {NOTE_TAGS}, {NOTE_FLAG_COLUMNS} FROM {linked(schemas.RADIOLOGY_NOTES)})"
