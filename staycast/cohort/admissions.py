"""Admission-level cohort, built with the same rules as the ICU stay cohort."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staycast.cohort.labels import label_stays, check_los_statuses
from staycast.cohort.splits import (
    DEFAULT_SEED,
    SPLIT,
    require_no_patient_overlap,
    split_by_patient,
)
from staycast.columns import require_columns
from staycast.functions.clock import hours_between
from staycast.operators.windows import window_join

PATIENT = "patient_id"
DAYS = "hospital_days"
CLASS = "hospital_class"


def build_admission_cohort(
    admissions: DataFrame, labs: DataFrame, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return each admission with its class, first-day lab result and test counts, and patient-level split.

    Admissions with a missing or negative length of stay are excluded, and their counts are logged.
    """
    require_columns(
        admissions.columns,
        ["hadm_id", "subject_id", "admittime", "dischtime"],
        "The admission table",
    )
    los_days = hours_between("admittime", "dischtime") / 24
    los_df = admissions.select(
        "hadm_id", F.col("subject_id").alias(PATIENT), "admittime", los_days.alias(DAYS)
    )
    check_los_statuses(los_df, length=DAYS)
    cohort_df = label_stays(los_df, length=DAYS, label=CLASS)
    assignment_df = split_by_patient(cohort_df, seed=seed, patient=PATIENT)
    require_no_patient_overlap(assignment_df, patient=PATIENT)

    lab_results_df = labs.select("hadm_id", "charttime", "itemid")
    first_day_labs_df = window_join(
        lab_results_df,
        cohort_df,
        ["hadm_id"],
        "charttime",
        stay_id="hadm_id",
        start="admittime",
    )
    item_counts_df = first_day_labs_df.groupBy("hadm_id", "itemid").count()
    lab_counts_df = item_counts_df.groupBy("hadm_id").agg(
        F.sum("count").alias("results"), F.count("itemid").alias("tests")
    )
    return assignment_df.join(lab_counts_df, "hadm_id", "left").selectExpr(
        *("hadm_id", PATIENT, DAYS, CLASS),
        "coalesce(results, 0) AS n_lab_results",
        "coalesce(tests, 0) AS n_lab_tests",
        SPLIT,
    )
