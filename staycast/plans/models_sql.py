"""DuckDB reference queries for the model jobs with deterministic results."""

from staycast.plans.inputs_sql import IS_TRAINING, LABELLED_EXTRACT

MAJORITY_BASELINE = f"""
SELECT stay_id, los_category, majority AS predicted_los_category, (majority = 0)::DOUBLE AS prob_class_0,
       (majority = 1)::DOUBLE AS prob_class_1, (majority = 2)::DOUBLE AS prob_class_2
FROM (SELECT *, (
    SELECT los_category FROM {LABELLED_EXTRACT} WHERE {IS_TRAINING}
    GROUP BY los_category ORDER BY count(*) DESC, los_category LIMIT 1
) AS majority FROM {LABELLED_EXTRACT})
"""
