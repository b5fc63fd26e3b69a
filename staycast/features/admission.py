"""Features that are available at ICU admission."""

from pyspark.sql import DataFrame

from staycast.columns import NON_FEATURES
from staycast.features.leakage import require_no_leaks
from staycast.functions.clock import hours_between
from staycast.operators.joins import lookup_join
from staycast.sources.schemas import ADMISSION_JOIN_KEYS

# Patient and admission columns that are used as features without transformation.
PATIENT_FEATURES = ("gender", "anchor_age")
ADMISSION_FEATURES = (
    "admission_type",
    "admission_location",
    "insurance",
    "marital_status",
    "race",
    "language",
)

# A stay that starts within this many hours of hospital admission is a direct ICU admission.
DIRECT_ADMISSION_HOURS = 6

_TIMING_FEATURES = {
    "icu_admit_hour": "bigint(hour(intime))",
    "icu_admit_dayofweek": "bigint(weekday(intime))",
    "icu_admit_weekend": "IF(weekday(intime) >= 5, 1L, 0L)",
    "hospital_to_icu_hours": "IF(hours_waited < 0, 0D, hours_waited)",
    "direct_icu_admit": f"IF(hours_waited <= {DIRECT_ADMISSION_HOURS}, 1L, 0L)",
}

ARRIVAL_FEATURES = (
    *PATIENT_FEATURES,
    *ADMISSION_FEATURES,
    "first_careunit",
    *_TIMING_FEATURES,
)


def join_patients_and_admissions(
    stays: DataFrame, patients: DataFrame, admissions: DataFrame
) -> DataFrame:
    """Left join patient and admission attributes to stays, leaving nulls where there is no match."""
    with_patient = lookup_join(
        stays, patients.select("subject_id", *PATIENT_FEATURES), ["subject_id"], "left"
    )
    admission_lookup = admissions.select(
        *ADMISSION_JOIN_KEYS, "admittime", *ADMISSION_FEATURES
    )
    return lookup_join(with_patient, admission_lookup, ADMISSION_JOIN_KEYS, "left")


def build_arrival_features(
    stays: DataFrame, patients: DataFrame, admissions: DataFrame
) -> DataFrame:
    """Return each stay's ids, start time and label, followed by ``ARRIVAL_FEATURES``. Monday is weekday 0."""
    require_no_leaks(ARRIVAL_FEATURES)
    enriched = join_patients_and_admissions(stays, patients, admissions).withColumn(
        "hours_waited", hours_between("admittime", "intime")
    )
    feature_exprs = [
        f"{_TIMING_FEATURES.get(name, name)} AS {name}" for name in ARRIVAL_FEATURES
    ]
    return enriched.selectExpr(*NON_FEATURES, *feature_exprs)
