"""DuckDB reference queries for the backtests with deterministic results."""

from staycast.plans.inputs_sql import LABELLED_EXTRACT
from staycast.plans.preprocessing_sql import CATEGORICAL_VALUES, NUMERIC_VALUES

_IS_LABELLED_TRAINING = (
    f"training AND stay_id IN (SELECT stay_id FROM {LABELLED_EXTRACT})"
)

MODEL_BUNDLE_ROUNDTRIP = f"""
SELECT feature, position, 'numeric' AS kind, median(own) AS fill_value, NULL::BIGINT AS n_levels,
       0::BIGINT AS changed_predictions
FROM {NUMERIC_VALUES} WHERE {_IS_LABELLED_TRAINING} GROUP BY feature, position
UNION ALL
SELECT feature, position, 'categorical', NULL, count(DISTINCT coalesce(own, 'Missing')), 0
FROM {CATEGORICAL_VALUES} WHERE {_IS_LABELLED_TRAINING} GROUP BY feature, position
"""

FEATURE_DRIFT_REPORT = f"""
WITH deciles AS (
    SELECT feature, [ordered[(k * len(ordered) + 9) // 10] FOR k IN range(1, 10)] AS cuts
    FROM (SELECT feature, list(own ORDER BY own) AS ordered FROM {NUMERIC_VALUES}
          WHERE training AND own IS NOT NULL GROUP BY feature)),
binned AS (
    SELECT stay_id, training, feature, CASE WHEN own IS NULL THEN 'missing' WHEN cuts IS NULL THEN 'unseen'
           ELSE len([1 FOR cut IN cuts IF cut < own])::VARCHAR END AS bin
    FROM {NUMERIC_VALUES} LEFT JOIN deciles USING (feature)
    UNION ALL
    SELECT stay_id, training, feature, CASE WHEN own IS NULL THEN 'missing'
           WHEN bool_or(training) OVER (PARTITION BY feature, own) THEN '=' || own ELSE 'unseen' END
    FROM {CATEGORICAL_VALUES}),
dated AS (SELECT binned.*, year(intime) AS own_year FROM binned JOIN modeling_dataset USING (stay_id)),
counted AS (
    SELECT intime_year, feature, bin, count(*) FILTER (own_year = intime_year) AS n, count(*) FILTER (training) AS m
    FROM dated, (SELECT DISTINCT own_year AS intime_year FROM dated WHERE own_year >= 2164) GROUP BY ALL),
shares AS (
    SELECT *, greatest(n / sum(n) OVER one, 0.0001) AS a, greatest(m / sum(m) OVER one, 0.0001) AS b
    FROM counted WINDOW one AS (PARTITION BY intime_year, feature))
SELECT intime_year, feature, sum(n)::BIGINT AS n_rows, sum(n * (bin = 'missing')::INT)::BIGINT AS n_missing,
       sum(n * (bin = 'unseen')::INT)::BIGINT AS n_unseen, sum((a - b) * ln(a / b)) AS psi
FROM shares GROUP BY intime_year, feature
"""
