"""Stay-level cohort jobs: labels, splits, cross-validation folds and class weights."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staycast.cohort import study
from staycast.cohort.admissions import build_admission_cohort
from staycast.cohort.folds import FOLD, deal_folds
from staycast.cohort.labels import (
    CURRENT_SCHEME,
    PAPER_STYLE_SCHEME,
    INVALID_LOS_STATUSES,
    los_status,
    check_los_statuses,
)
from staycast.cohort.los_source import load_lengths_of_stay
from staycast.cohort.splits import (
    ASSIGNMENT_COLUMNS,
    DEFAULT_TEMPORAL_SPLIT,
    DEFAULT_SEED,
    SPLIT,
    SPLITS,
    TEST,
    TRAIN,
    TemporalSplit,
    check_split,
    class_shares_by_split,
    split_by_patient,
    summarise_splits,
)
from staycast.cohort.weights import balanced_weight, count_classes
from staycast.columns import LABEL
from staycast.evaluation.comparison import METRICS, MODEL
from staycast.evaluation.reports import METRICS_TABLE, SavedReports, write_assignment
from staycast.functions.numbers import nan_to_null
from staycast.plans.inputs import read_cohort, read_table
from staycast.sources.schemas import ADMISSIONS, LAB_EVENTS, STAYS
from staycast.sources.workspace import new_scratch_path


def label_stays(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Label each stay under both schemes, or report why it has no label. With ``strict``, raise on unlabelled stays."""
    stays_df = read_table(spark, data_dir, STAYS)
    check_los_statuses(stays_df, refuse=INVALID_LOS_STATUSES if strict else ())
    return stays_df.select(
        "stay_id",
        "subject_id",
        nan_to_null("los").alias("los"),
        los_status().alias("status"),
        CURRENT_SCHEME.category().alias(LABEL),
        PAPER_STYLE_SCHEME.category().alias("paper_style_category"),
    )


def los_scheme_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stays per class under both binning schemes, with display labels and percentages."""
    return study.class_shares(study.count_by_scheme(read_table(spark, data_dir, STAYS)))


def split_class_support(
    spark: SparkSession, data_dir: str, periods: TemporalSplit = DEFAULT_TEMPORAL_SPLIT
) -> DataFrame:
    """Report class support in each temporal split under both schemes, to check that every class has enough stays."""
    assignment_df = read_table(spark, data_dir, STAYS).withColumn(
        SPLIT, periods.split()
    )
    return study.class_support_by_split(study.count_by_scheme(assignment_df, [SPLIT]))


def label_definition_study(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    processed_dir: str | None = None,
    reports_dir: str | None = None,
) -> DataFrame:
    """Compare the binning schemes' suitability for modelling by class support and imbalance.

    All study tables are written as CSV, including the test metrics of a training run if its reports exist.
    """
    _, stays_df = load_lengths_of_stay(spark, data_dir, processed_dir or data_dir)
    reports = SavedReports(spark, reports_dir or data_dir)
    test_metrics_df = None
    if reports.has(METRICS_TABLE):
        test_metrics_df = (
            reports.read(METRICS_TABLE)
            .filter(F.col(SPLIT) == TEST)
            .select(MODEL, *METRICS)
        )
    result = study.study_labels(stays_df, test_metrics=test_metrics_df)
    result.write(output_dir or new_scratch_path(spark, "label-study"))
    return result.diagnostics


def patient_split(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    test_share: float = 0.15,
    validation_share: float = 0.15,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Randomly split the cohort by patient, then validate the assignment and write it as CSV."""
    assignment_df = split_by_patient(
        read_cohort(spark, data_dir), test_share, validation_share, seed
    )
    check_split(assignment_df, SPLITS if validation_share else (TRAIN, TEST))
    write_assignment(assignment_df, output_dir or new_scratch_path(spark, "split"))
    return assignment_df.select(*ASSIGNMENT_COLUMNS)


def split_summary(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Count the patients and stays in each patient-level split."""
    return summarise_splits(split_by_patient(read_cohort(spark, data_dir), seed=seed))


def split_class_shares(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Compute the class distribution of each patient-level split, to check that the random splits are comparable."""
    return class_shares_by_split(
        split_by_patient(read_cohort(spark, data_dir), seed=seed)
    )


def prepare_admission_cohort(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Build a hospital admission cohort with length-of-stay labels, first-day lab counts and a patient-level split."""
    return build_admission_cohort(
        read_table(spark, data_dir, ADMISSIONS),
        read_table(spark, data_dir, LAB_EVENTS),
        seed,
    )


def patient_group_folds(
    spark: SparkSession, data_dir: str, folds: int = 3, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Assign the cohort to cross-validation folds, grouped by patient and stratified by class."""
    folds_df, _ = deal_folds(read_cohort(spark, data_dir), folds, seed)
    return folds_df.select("subject_id", "stay_id", LABEL, FOLD)


def balanced_class_weights(
    spark: SparkSession, data_dir: str, periods: TemporalSplit = DEFAULT_TEMPORAL_SPLIT
) -> DataFrame:
    """Compute a sample weight for each stay in the training period so that every class has the same total weight."""
    train_df = read_cohort(spark, data_dir).filter(periods.is_training())
    return train_df.select(
        "stay_id", LABEL, balanced_weight(count_classes(train_df)).alias("weight")
    )
