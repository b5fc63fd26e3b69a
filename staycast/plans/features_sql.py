"""DuckDB reference queries for the feature engineering jobs."""

from staycast.features.tagging import NOTE_FLAGS
from staycast.plans.inputs_sql import (
    CATEGORICAL_FEATURES,
    NUMERIC_CHART_EVENTS,
    COHORT,
    INPUTS,
    IS_TRAINING,
    NUMERIC_LAB_EVENTS,
    LABELLED_EXTRACT,
    MEASUREMENT_STATISTICS,
    NOTES,
    NUMERIC_FEATURES,
    ORDERS,
    OUTPUTS,
    PROCEDURES,
    linked,
    nan_to_null,
    slugify,
    union,
)
from staycast.sources.schemas import CHART_EVENTS

# Feature family -> (events subquery, level expression, maximum number of levels).
FEATURE_FAMILIES = {
    "chart": (NUMERIC_CHART_EVENTS, "itemid", 20),
    "lab": (NUMERIC_LAB_EVENTS, "itemid", 20),
    "input_category": (INPUTS, slugify("ordercategoryname"), 12),
    "input_item_volume_ml": (
        f"(FROM {INPUTS} WHERE volume_ml IS NOT NULL)",
        slugify("item_label"),
        12,
    ),
    "output_item_volume_ml": (
        f"(FROM {OUTPUTS} WHERE volume_ml IS NOT NULL)",
        slugify("item_label"),
        12,
    ),
    "procedure_category": (PROCEDURES, slugify("ordercategoryname"), 10),
    "procedure_item": (PROCEDURES, slugify("item_label"), 12),
    "prescription_category": (ORDERS, "medication_category", 12),
    "prescription_route": (ORDERS, slugify("route"), 10),
    "prescription_drug": (ORDERS, slugify("drug"), 15),
    "radiology_modality": (NOTES, "modality", 6),
    "radiology_body_region": (NOTES, "body_region", 8),
}

_STATISTICS = {
    "count": "count(*)",
    "mean": "avg(valuenum)",
    "min": "min(valuenum)",
    "max": "max(valuenum)",
    "total": "sum(volume_ml)",
    "used": "1",
}
_DESCRIPTIVE_STATISTICS = ("count", "mean", "min", "max")

_EVENT_COUNTS = {
    "event_count": "count(*)",
    "unique_item_count": "count(DISTINCT itemid)",
}
_CATEGORY_COUNT = {"unique_category_count": "count(DISTINCT ordercategoryname)"}
_TOTAL_VOLUME = {"total_volume_ml": "coalesce(sum(volume_ml), 0)"}
_URINE_VOLUME = {
    "urine_volume_ml": "coalesce(sum(value) FILTER (is_urine AND NOT isnan(value)), 0)"
}
_ORDER_COUNTS = {
    "order_count": "count(*)",
    "unique_drug_count": "count(DISTINCT drug)",
    "unique_route_count": "count(DISTINCT route)",
    "unique_category_count": "count(DISTINCT medication_category)",
}
_NOTE_COUNTS = {
    "note_count": "count(*)",
    "unique_note_type_count": "count(DISTINCT note_type)",
}

# Source -> (events subquery, fixed summary aggregations).
_SUMMARIES = {
    "input": (INPUTS, _EVENT_COUNTS | _CATEGORY_COUNT | _TOTAL_VOLUME),
    "output": (OUTPUTS, _EVENT_COUNTS | _TOTAL_VOLUME | _URINE_VOLUME),
    "procedure": (PROCEDURES, _EVENT_COUNTS | _CATEGORY_COUNT),
    "prescription": (ORDERS, _ORDER_COUNTS),
    "radiology": (NOTES, _NOTE_COUNTS | {flag: f"max({flag})" for flag in NOTE_FLAGS}),
}


def ranked_levels(family: str, condition: str = "true") -> str:
    """Return SQL that ranks a family's levels by frequency in rows matching ``condition`` and flags the top N."""
    events_sql, level, limit = FEATURE_FAMILIES[family]
    return f"""SELECT '{family}' AS family, own::VARCHAR AS level, n_rows,
        row_number() OVER (ORDER BY n_rows DESC, own) AS level_rank, level_rank <= {limit} AS kept
        FROM (SELECT {level} AS own, count(*) AS n_rows FROM {events_sql} WHERE {condition} GROUP BY own)"""


def _level_features_sql(
    family: str, *stats: str, level: str | None = None, only: str = "true"
) -> str:
    events_sql, default_level, limit = FEATURE_FAMILIES[family]
    names = ", ".join(f"'{family}_' || own || '_{stat}_24h'" for stat in stats)
    values = ", ".join(f"({_STATISTICS[stat]})::DOUBLE" for stat in stats)
    return f"""WITH counted AS (SELECT *, {level or default_level} AS own FROM {events_sql})
        SELECT stay_id, unnest([{names}]) AS feature, unnest([{values}]) AS value FROM counted
        WHERE own IN (SELECT own FROM counted GROUP BY own ORDER BY count(*) DESC, own LIMIT {limit}) AND {only}
        GROUP BY stay_id, own"""


def _summary_columns_sql(source: str, events_sql: str | None = None) -> str:
    default_events_sql, summaries = _SUMMARIES[source]
    columns = ", ".join(
        f"{aggregate} AS {source}_{name}_24h" for name, aggregate in summaries.items()
    )
    return f"(SELECT stay_id, {columns} FROM {events_sql or default_events_sql} GROUP BY stay_id)"


def _summary_features_sql(source: str, events_sql: str | None = None) -> str:
    wide_sql = f"(SELECT stay_id, COLUMNS('_24h$')::DOUBLE FROM {_summary_columns_sql(source, events_sql)})"
    return f"SELECT * FROM (UNPIVOT {wide_sql} ON COLUMNS('_24h$') INTO NAME feature VALUE value)"


def source_features_sql(source: str, only: str) -> str:
    """Return SQL for a source's features over events matching ``only``, with top levels chosen from all its events."""
    stats_by_family = dict.fromkeys(("chart", "lab"), _DESCRIPTIVE_STATISTICS) | {
        name: ("total",) for name in FEATURE_FAMILIES if "volume" in name
    }
    families = [name for name in FEATURE_FAMILIES if name.startswith(source)]
    queries = [
        _level_features_sql(name, *stats_by_family.get(name, ("count",)), only=only)
        for name in families
    ]
    if source in _SUMMARIES:
        queries.append(
            _summary_features_sql(
                source, f"(FROM {_SUMMARIES[source][0]} WHERE {only})"
            )
        )
    return union(queries)


def _zero_fill_sql(features_sql: str) -> str:
    return f"""WITH found AS MATERIALIZED ({features_sql})
        SELECT stay_id, feature, coalesce(value, 0) AS value
        FROM (SELECT stay_id, unnest((SELECT list(DISTINCT feature) FROM found)) AS feature FROM {COHORT})
        LEFT JOIN found USING (stay_id, feature)"""


BASE_STAY_FEATURES = f"""
SELECT subject_id, hadm_id, stay_id, intime, los_category, gender, anchor_age, admission_type, admission_location,
       insurance, marital_status, race, language, first_careunit,
       hour(intime) AS icu_admit_hour, isodow(intime) - 1 AS icu_admit_dayofweek,
       coalesce(isodow(intime) >= 6, false)::BIGINT AS icu_admit_weekend,
       CASE WHEN intime < admittime THEN 0 ELSE (epoch_us(intime) - epoch_us(admittime)) / 3600e6 END
           AS hospital_to_icu_hours,
       coalesce(hospital_to_icu_hours <= 6, false)::BIGINT AS direct_icu_admit
FROM {COHORT} LEFT JOIN patients USING (subject_id) LEFT JOIN admissions USING (subject_id, hadm_id)
"""

LOAD_PROCESSED_FRAME = f"""
SELECT subject_id, hadm_id, stay_id, intime, los_category, {", ".join(CATEGORICAL_FEATURES)},
       {", ".join(f"{nan_to_null(name)} AS {name}" for name in NUMERIC_FEATURES)}
FROM {LABELLED_EXTRACT}
"""

FEATURE_VOCABULARY = f"SELECT * EXCLUDE (kept) FROM ({union(map(ranked_levels, FEATURE_FAMILIES))}) WHERE kept"

CHART_FEATURES = _level_features_sql("chart", *_DESCRIPTIVE_STATISTICS)

LAB_FEATURES = _level_features_sql("lab", *_DESCRIPTIVE_STATISTICS)

INPUT_FEATURES = union(
    [
        _summary_features_sql("input"),
        _level_features_sql("input_category", "count"),
        _level_features_sql("input_item_volume_ml", "total"),
    ]
)

OUTPUT_FEATURES = union(
    [
        _summary_features_sql("output"),
        _level_features_sql("output_item_volume_ml", "total"),
    ]
)

PROCEDURE_FEATURES = union(
    [
        _summary_features_sql("procedure"),
        _level_features_sql("procedure_category", "count"),
        _level_features_sql("procedure_item", "used"),
    ]
)

PRESCRIPTION_FEATURES = union(
    [
        _summary_features_sql("prescription"),
        _level_features_sql("prescription_category", "count"),
        _level_features_sql("prescription_route", "count"),
        _level_features_sql("prescription_drug", "used"),
    ]
)

RADIOLOGY_FEATURES = union(
    [
        _summary_features_sql("radiology"),
        _level_features_sql("radiology_modality", "count"),
        _level_features_sql("radiology_body_region", "count"),
    ]
)

_EVENT_FEATURES = union(
    [
        CHART_FEATURES,
        LAB_FEATURES,
        INPUT_FEATURES,
        OUTPUT_FEATURES,
        PROCEDURE_FEATURES,
        PRESCRIPTION_FEATURES,
        RADIOLOGY_FEATURES,
    ]
)

BUILD_MODELING_FRAME = f"""
SELECT base.*, coalesce(packed, []) AS event_features
FROM ({BASE_STAY_FEATURES}) base LEFT JOIN (
    SELECT stay_id, list(value ORDER BY feature) AS packed FROM ({_zero_fill_sql(_EVENT_FEATURES)}) GROUP BY stay_id
) USING (stay_id)
"""

STAY_EVENT_SUMMARY = f"""
SELECT stay_id, coalesce(COLUMNS('_24h$'), 0) FROM (SELECT stay_id FROM {COHORT})
{" ".join(f"LEFT JOIN {_summary_columns_sql(source)} USING (stay_id)" for source in _SUMMARIES)}
"""

FEATURES_WITHOUT_OPTIONAL_SOURCES = _zero_fill_sql(
    union(
        [
            _summary_features_sql(
                "output", f"(SELECT * REPLACE (false AS is_urine) FROM {OUTPUTS})"
            ),
            _level_features_sql(
                "output_item_volume_ml", "total", level=slugify("itemid::VARCHAR")
            ),
        ]
    )
)

FROZEN_VOCABULARY_FEATURES = f"""
WITH names AS (
    SELECT family || '_' || level || '_count_24h' AS feature
    FROM ({ranked_levels("prescription_route", IS_TRAINING)}) WHERE kept
    UNION ALL SELECT family || '_' || level || '_used_24h'
    FROM ({ranked_levels("prescription_drug", IS_TRAINING)}) WHERE kept
), found AS (
    SELECT stay_id, 'prescription_route_' || {slugify("route")} || '_count_24h' AS feature, count(*) AS value
    FROM {ORDERS} GROUP BY ALL
    UNION ALL SELECT DISTINCT stay_id, 'prescription_drug_' || {slugify("drug")} || '_used_24h', 1 FROM {ORDERS})
SELECT stay_id, feature, coalesce(value, 0) AS value
FROM (SELECT stay_id, unnest((SELECT list(feature) FROM names)) AS feature FROM {COHORT})
LEFT JOIN found USING (stay_id, feature)
"""

CHART_FEATURES_BY_WINDOW = union(
    f"""WITH counted AS (FROM {linked(CHART_EVENTS, hours)} WHERE NOT isnan(valuenum))
    SELECT {hours}::BIGINT AS window_hours, stay_id, itemid, {MEASUREMENT_STATISTICS} FROM counted
    WHERE itemid IN (SELECT itemid FROM counted GROUP BY itemid ORDER BY count(*) DESC, itemid LIMIT 20)
    GROUP BY stay_id, itemid""" for hours in (6, 12, 24, 48)
)

FIRST_DAY_FLUID_BALANCE = f"""
SELECT stay_id, coalesce(given, 0) AS input_ml, coalesce(lost, 0) AS output_ml, coalesce(urine, 0) AS urine_ml,
       input_ml - output_ml AS balance_ml
FROM {COHORT}
LEFT JOIN (SELECT stay_id, sum(volume_ml) AS given FROM {INPUTS} GROUP BY stay_id) USING (stay_id)
LEFT JOIN (
    SELECT stay_id, sum(volume_ml) AS lost, sum(volume_ml) FILTER (is_urine) AS urine FROM {OUTPUTS} GROUP BY stay_id
) USING (stay_id)
"""

UPSERT_LATE_LAB_FEATURES = f"""
SELECT stay_id, itemid, {MEASUREMENT_STATISTICS},
       CASE WHEN bool_and(late) THEN 'inserted' WHEN bool_or(late) THEN 'updated' ELSE 'unchanged' END AS merge_action
FROM (SELECT *, coalesce(storetime > charttime + INTERVAL 24 HOUR, false) AS late FROM {NUMERIC_LAB_EVENTS})
GROUP BY stay_id, itemid
"""
