"""DuckDB reference queries for the preprocessing jobs."""

from staycast.plans.inputs_sql import (
    CATEGORICAL_FEATURES,
    IS_TRAINING,
    NUMERIC_FEATURES,
    nan_to_null,
    union,
)


def _feature_values_sql(name: str, value_sql: str) -> str:
    position = [*CATEGORICAL_FEATURES, *NUMERIC_FEATURES].index(name)
    return f"""SELECT stay_id, {IS_TRAINING} AS training, '{name}' AS feature, {position}::BIGINT AS position,
        {value_sql} AS own FROM modeling_dataset"""


NUMERIC_VALUES = f"({union(_feature_values_sql(name, f'({nan_to_null(name)})::DOUBLE') for name in NUMERIC_FEATURES)})"
CATEGORICAL_VALUES = (
    f"({union(_feature_values_sql(name, name) for name in CATEGORICAL_FEATURES)})"
)

_IMPUTED = f"""(
    SELECT *, coalesce(own, fill) AS filled FROM {NUMERIC_VALUES} JOIN (
        SELECT feature, median(own) AS fill FROM {NUMERIC_VALUES} WHERE training AND own IS NOT NULL GROUP BY feature
    ) USING (feature))"""

_SCALED = f"""(
    SELECT *, CASE WHEN low = high THEN filled - low ELSE (filled - centre) / spread END AS value FROM {_IMPUTED} JOIN (
        SELECT feature, avg(filled) AS centre, stddev_pop(filled) AS spread, min(filled) AS low, max(filled) AS high
        FROM {_IMPUTED} WHERE training GROUP BY feature
    ) USING (feature))"""

_ENCODED = f"""(
    WITH cells AS (SELECT *, coalesce(own, 'Missing') AS level FROM {CATEGORICAL_VALUES})
    SELECT *, [(known = level)::BIGINT FOR known IN levels] AS encoded FROM cells JOIN (
        SELECT feature, list(DISTINCT level ORDER BY level) AS levels FROM cells WHERE training GROUP BY feature
    ) USING (feature))"""

FEATURE_TYPE_PROFILE = union(
    f"""SELECT feature, position, '{kind}' AS kind, count(*) - count(own) AS n_missing,
        count(DISTINCT own) AS n_distinct FROM {values_sql} GROUP BY feature, position"""
    for kind, values_sql in (
        ("numeric", NUMERIC_VALUES),
        ("categorical", CATEGORICAL_VALUES),
    )
)

IMPUTE_MEDIAN = (
    f"SELECT stay_id, feature, filled AS value, own IS NULL AS imputed FROM {_IMPUTED}"
)

STANDARDIZE_NUMERIC = f"SELECT stay_id, feature, value FROM {_SCALED}"

ONE_HOT_CATEGORIES = f"SELECT stay_id, feature, level, encoded FROM {_ENCODED}"

PREPROCESS_MATRIX = f"""
SELECT stay_id, is_training, numbers || indicators::DOUBLE[] AS features
FROM (SELECT stay_id, training AS is_training, list(value ORDER BY position) AS numbers FROM {_SCALED} GROUP BY ALL)
JOIN (SELECT stay_id, flatten(list(encoded ORDER BY position)) AS indicators FROM {_ENCODED} GROUP BY ALL)
USING (stay_id)
"""
