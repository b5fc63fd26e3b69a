"""DuckDB reference queries for the data quality audit jobs."""

from staycast.plans.features_sql import (
    FEATURE_FAMILIES,
    source_features_sql,
    ranked_levels,
)
from staycast.plans.inputs_sql import (
    COHORT,
    DATE_SPLIT,
    IS_TRAINING,
    linked,
    join_condition,
    union,
)
from staycast.sources.schemas import EVENT_TABLES, EventTable

_LINKAGE_STATUSES = (
    "null_key",
    "no_stay",
    "no_label",
    "no_time",
    "in_window",
    "outside_window",
)

# The statistic suffix in the feature names of each free-text family.
_FREE_TEXT_STATISTICS = {
    "input_category": "count",
    "input_item_volume_ml": "total",
    "output_item_volume_ml": "total",
    "procedure_category": "count",
    "procedure_item": "used",
    "prescription_route": "count",
    "prescription_drug": "used",
}


def _leak_rules_sql(column: str) -> str:
    lower_name = f"lower({column})"
    return f"""{lower_name} IN ('duration', 'event_observed')
        OR list_has_any(string_split({lower_name}, '_'), ['outtime', 'dischtime', 'dod', 'los'])
        OR regexp_matches('_' || {lower_name}, '_death|expire|discharge|last_careunit') AS refused,
    {lower_name} IN ('los', 'outtime', 'admittime', 'duration', 'event_observed', 'last_careunit')
        OR regexp_matches({lower_name}, 'dischtime|deathtime|dod|expire|discharge|_(last|trend)_24h$') AS dropped"""


def _linkage_sql(table: EventTable) -> str:
    def stay_exists_sql(stays_relation: str, condition: str = "true") -> str:
        return f"EXISTS (FROM {stays_relation} s WHERE {join_condition(table)} AND {condition})"

    return f"""
    SELECT '{table.name}' AS source, count(*) AS n_rows,
           {", ".join(f"count(*) FILTER (fate = '{status}') AS {status}" for status in _LINKAGE_STATUSES)}
    FROM (SELECT CASE
        WHEN {" OR ".join(f"e.{key} IS NULL" for key in table.keys)} THEN 'null_key'
        WHEN NOT {stay_exists_sql("icustays")} THEN 'no_stay'
        WHEN NOT {stay_exists_sql(COHORT)} THEN 'no_label'
        WHEN e.{table.time} IS NULL OR NOT {stay_exists_sql(COHORT, "intime IS NOT NULL")} THEN 'no_time'
        WHEN {stay_exists_sql(COHORT, f"e.{table.time} BETWEEN intime AND intime + INTERVAL 24 HOUR")} THEN 'in_window'
        ELSE 'outside_window' END AS fate FROM {table.name} e)"""


AUDIT_EVENT_WINDOW = """
SELECT stay_id, count(*) AS n_events, count(*) FILTER (charttime < intime) AS n_before,
       count(*) FILTER (charttime > intime + INTERVAL 24 HOUR) AS n_after,
       count(*) FILTER (charttime IS NULL OR intime IS NULL) AS n_no_time, n_before + n_after + n_no_time AS n_invalid
FROM chartevents JOIN icustays USING (stay_id) GROUP BY stay_id HAVING n_invalid > 0
"""

AUDIT_EVENT_LINKAGE = union(map(_linkage_sql, EVENT_TABLES))

SOURCE_COVERAGE_BY_UNIT = union(
    f"""SELECT coalesce(first_careunit, 'Missing') AS care_unit, '{table.name}' AS source, count(*) AS n_stays,
        count(n) AS n_covered, coalesce(sum(n), 0)::BIGINT AS n_events, count(n) / count(*) AS coverage
    FROM {COHORT} LEFT JOIN (SELECT stay_id, count(*) AS n FROM {linked(table)} GROUP BY stay_id) USING (stay_id)
    GROUP BY care_unit"""
    for table in EVENT_TABLES
)

AUDIT_SPLIT_OVERLAP = f"""
SELECT subject_id, count(*) AS n_stays, count(DISTINCT split) AS n_splits,
       string_agg(DISTINCT split, ',' ORDER BY split) AS splits
FROM (SELECT subject_id, {DATE_SPLIT} AS split FROM modeling_dataset) GROUP BY subject_id HAVING n_splits > 1
"""

AUDIT_ONE_ROW_PER_STAY = union(
    f"""SELECT '{table}' AS table_name, coalesce(sum(n), 0)::BIGINT AS n_rows, count(*) AS n_stays,
        count(*) FILTER (n > 1) AS n_repeated,
        coalesce(list(stay_id ORDER BY stay_id) FILTER (n > 1 AND stay_id IS NOT NULL), [])[:10] AS examples,
        n_repeated = 0 AS passed
    FROM (SELECT stay_id, count(*) AS n FROM {table} GROUP BY stay_id)"""
    for table in (
        "icustays",
        "modeling_dataset",
        "chartevents",
        "inputevents",
        "outputevents",
        "procedureevents",
    )
)

AUDIT_LEAKY_COLUMNS = union(
    f"""SELECT '{table}' AS table_name, column_name, n_filled, {_leak_rules_sql("column_name")} FROM (
        UNPIVOT (
            SELECT count(CASE WHEN typeof(COLUMNS(*)) <> 'DOUBLE' OR COLUMNS(*)::VARCHAR NOT LIKE '%nan'
                         THEN COLUMNS(*) END)
            FROM {table}
        ) ON COLUMNS(*) INTO NAME column_name VALUE n_filled)"""
    for table in ("icustays", "patients", "admissions", "modeling_dataset")
)

AUDIT_LEAKY_LEVELS = union(
    f"""SELECT family, family || '_' || level || '_{statistic}_24h' AS feature, n_rows, kept, {_leak_rules_sql("feature")}
    FROM ({ranked_levels(family)})"""
    for family, statistic in _FREE_TEXT_STATISTICS.items()
)

AUDIT_FEATURE_ALIGNMENT = f"""
SELECT family, level, earlier.level_rank AS training_rank, later.level_rank AS scoring_rank,
       CASE WHEN later.kept IS NULL THEN 'missing' WHEN earlier.kept IS NULL THEN 'extra' ELSE 'shared' END AS status
FROM (FROM ({union(ranked_levels(family, IS_TRAINING) for family in FEATURE_FAMILIES)}) WHERE kept) earlier
FULL JOIN (FROM ({union(ranked_levels(family, f"NOT {IS_TRAINING}") for family in FEATURE_FAMILIES)}) WHERE kept) later
USING (family, level)
"""

_IS_ON_TIME = "coalesce(storetime <= intime + INTERVAL 24 HOUR, true)"

AUDIT_FEATURE_AVAILABILITY = union(
    f"""SELECT '{source}' AS source, feature, (SELECT count(*) FROM {COHORT}) AS n_stays,
           count(*) FILTER (abs(whole.value - coalesce(timely.value, 0)) > 1e-6) AS n_changed,
           sum(whole.value) / (SELECT count(*) FROM {COHORT}) AS full_mean,
           coalesce(sum(timely.value), 0) / (SELECT count(*) FROM {COHORT}) AS known_mean
    FROM ({source_features_sql(source, "true")}) whole
    LEFT JOIN ({source_features_sql(source, _IS_ON_TIME)}) timely USING (stay_id, feature) GROUP BY feature"""
    for source in ("chart", "lab", "input", "output", "radiology")
)
