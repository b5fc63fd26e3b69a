"""DuckDB reference queries for the cohort jobs."""

from staycast.plans.inputs_sql import (
    LOS_CLASS,
    CLASS_LABELS,
    COHORT,
    DATE_SPLIT,
    IS_TRAINING,
    PAPER_STYLE_LOS_CLASS,
    HAS_VALID_LOS,
    nan_to_null,
)

_COHORT_BY_SCHEME = f"""(
    SELECT 'current' AS scheme, los_category, intime FROM {COHORT}
    UNION ALL SELECT 'paper_style', {PAPER_STYLE_LOS_CLASS}, intime FROM {COHORT})"""

LABEL_STAYS = f"""
SELECT stay_id, subject_id, {nan_to_null("los")} AS los,
       CASE WHEN los IS NULL OR isnan(los) THEN 'missing_los' WHEN los < 0 THEN 'negative_los' ELSE 'ok' END AS status,
       CASE WHEN {HAS_VALID_LOS} THEN {LOS_CLASS} END AS los_category,
       CASE WHEN {HAS_VALID_LOS} THEN {PAPER_STYLE_LOS_CLASS} END AS paper_style_category
FROM icustays
"""

LOS_SCHEME_SUMMARY = f"""
SELECT scheme, los_category,
       (CASE scheme WHEN 'current' THEN {CLASS_LABELS}
        ELSE ['Short: <=7 days', 'Medium: 7-14 days', 'Long: >14 days'] END)[los_category + 1] AS label,
       count(*) AS n_stays, 100 * count(*) / (SELECT count(*) FROM {COHORT}) AS "percent"
FROM {_COHORT_BY_SCHEME} GROUP BY scheme, los_category
"""

SPLIT_CLASS_SUPPORT = f"""
SELECT *, 100 * n_stays / split_total AS percent_within_split FROM (
    SELECT *, (sum(n_stays) OVER (PARTITION BY scheme, split))::BIGINT AS split_total FROM (
        SELECT scheme, {DATE_SPLIT} AS split, los_category, count(*) AS n_stays
        FROM {_COHORT_BY_SCHEME} GROUP BY ALL))
"""

LABEL_DEFINITION_STUDY = f"""
WITH diagnostics AS (
    SELECT scheme, sum(n_stays)::BIGINT AS n_stays,
           first(los_category ORDER BY n_stays, los_category) AS smallest_class,
           min(n_stays) AS smallest_count, min("percent") AS smallest_percent,
           max(n_stays) / min(n_stays) AS largest_to_smallest_ratio,
           coalesce(max(n_stays) FILTER (los_category = 2), 0) AS long_count,
           coalesce(max("percent") FILTER (los_category = 2), 0) AS long_percent
    FROM ({LOS_SCHEME_SUMMARY}) GROUP BY scheme)
SELECT *, CASE
    WHEN (SELECT long_percent < 5 OR long_count < 500 FROM diagnostics WHERE scheme = 'paper_style')
        THEN 'paper_long_class_sparse'
    WHEN (SELECT long_count FROM diagnostics WHERE scheme = 'current')
        > 1.5 * (SELECT long_count FROM diagnostics WHERE scheme = 'paper_style') THEN 'current_has_more_support'
    ELSE 'both_usable' END AS verdict
FROM diagnostics
"""

BALANCED_CLASS_WEIGHTS = f"""
SELECT stay_id, los_category,
       count(*) OVER () / (count(DISTINCT los_category) OVER () * count(*) OVER (PARTITION BY los_category)) AS weight
FROM {COHORT} WHERE {IS_TRAINING}
"""

# The admission cohort without its split column, which cannot be reproduced in SQL.
ADMISSIONS_WITH_LAB_COUNTS = f"""
SELECT a.hadm_id, a.subject_id AS patient_id, los AS hospital_days, {LOS_CLASS} AS hospital_class,
       count(e.hadm_id) AS n_lab_results, count(DISTINCT itemid) AS n_lab_tests
FROM (SELECT *, (epoch_us(dischtime) - epoch_us(admittime)) / 86400e6 AS los FROM admissions) a
LEFT JOIN labevents e ON e.hadm_id = a.hadm_id AND charttime BETWEEN admittime AND admittime + INTERVAL 24 HOUR
WHERE los >= 0 GROUP BY ALL
"""
