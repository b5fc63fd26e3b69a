"""Train, validation and test splits for the stay cohort."""

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staycast.cohort.labels import CURRENT_SCHEME
from staycast.columns import LABEL, STAY_IDS, require_columns
from staycast.errors import DataQualityError, OptionError
from staycast.functions.numbers import seeded_hash
from staycast.functions.sql import display_name, quoted
from staycast.operators.order_statistics import order_statistics
from staycast.session import run_concurrently
from staycast.sources.workspace import checkpoint

PATIENT, SPLIT = "subject_id", "split"
TRAIN, VALIDATION, TEST = "train", "val", "test"
SPLITS = (TRAIN, VALIDATION, TEST)
ASSIGNMENT_COLUMNS = (*STAY_IDS, SPLIT, LABEL)

DEFAULT_SEED = 42
MAX_EXAMPLES = 10


def started_on_or_after(day: date) -> Column:
    """Return a predicate for stays that started on or after ``day``; false if ``intime`` is null."""
    return F.expr(f"intime IS NOT NULL AND intime >= TIMESTAMP_NTZ '{day}'")


@dataclass(frozen=True)
class TemporalSplit:
    """Date cutoffs for fitting on earlier stays and applying the result to later ones.

    The defaults suit records whose dates were shifted into the future for de-identification.
    """

    validation_from: date = date(2164, 1, 1)
    test_from: date = date(2167, 1, 1)

    def is_training(self) -> Column:
        """Return a predicate for stays that started in the training period; false if ``intime`` is null."""
        return F.expr(
            f"intime IS NOT NULL AND intime < TIMESTAMP_NTZ '{self.validation_from}'"
        )

    def is_later(self) -> Column:
        """Return a predicate for stays that started after the training period; false if ``intime`` is null."""
        return started_on_or_after(self.validation_from)

    def split(self) -> Column:
        """Return each stay's split by start date.

        Stays with a null ``intime`` go to training. Readmitted patients can appear in multiple splits.
        """
        return (
            F.when(started_on_or_after(self.test_from), TEST)
            .when(self.is_later(), VALIDATION)
            .otherwise(TRAIN)
        )


DEFAULT_TEMPORAL_SPLIT = TemporalSplit()


def filter_trainable_rows(df: DataFrame) -> DataFrame:
    """Keep rows with a non-null patient ID, stay ID and label."""
    return df.filter(
        f"subject_id IS NOT NULL AND stay_id IS NOT NULL AND {LABEL} IS NOT NULL"
    )


def split_by_patient(
    stays: DataFrame,
    test_share: float = 0.15,
    validation_share: float = 0.15,
    seed: int = DEFAULT_SEED,
    patient: str = PATIENT,
) -> DataFrame:
    """Add a ``split`` column, assigned randomly per ``patient`` to prevent leakage between splits.

    Shares are fractions of patients, with counts rounded up. Patients are ordered by a seeded hash, and only the two
    cutoff hashes are collected. Each row is then compared against the cutoffs, so the stays are neither joined nor
    shuffled and the result is independent of row order and partitioning.
    """
    if not (
        0 < test_share < 1
        and 0 <= validation_share < 1
        and test_share + validation_share < 1
    ):
        raise OptionError(
            "The test share must lie in (0, 1), the validation share in [0, 1) and their sum below 1, "
            f"but they are {test_share} and {validation_share}"
        )
    require_columns(stays.columns, [patient], "The stay table")

    def get_cutoff_ranks(n_patients: Column) -> list[Column]:
        n_test = F.ceil(n_patients * test_share)
        return [
            n_test,
            n_test
            + F.ceil((n_patients - n_test) * (validation_share / (1 - test_share))),
        ]

    patient_hash = seeded_hash(patient, seed, "split")
    distinct_hashes = stays.select(patient_hash.alias("draw")).distinct()
    _, cutoffs = run_concurrently(
        stays.sparkSession,
        lambda: require_patient_ids(stays, patient),
        lambda: order_statistics(
            checkpoint(distinct_hashes), ["draw"], "BIGINT", get_cutoff_ranks
        ),
    )
    if not cutoffs:
        raise DataQualityError("There are no stays to split")
    test_cutoff, val_cutoff = cutoffs[0]
    split = (
        F.when(patient_hash <= test_cutoff, TEST)
        .when(patient_hash <= val_cutoff, VALIDATION)
        .otherwise(TRAIN)
    )
    return stays.withColumn(SPLIT, split)


def require_patient_ids(stays: DataFrame, patient: str = PATIENT) -> None:
    """Raise an error if the ``patient`` column is missing or contains nulls."""
    require_columns(stays.columns, [patient], "The stay table")
    if not stays.filter(f"{quoted(patient)} IS NULL").isEmpty():
        raise DataQualityError(
            f"Stays without a {patient} cannot be divided by patient"
        )


def summarise_splits(assignment: DataFrame) -> DataFrame:
    """Return patient and stay counts per split, along with the total stay count."""
    split_sizes = assignment.groupBy(SPLIT).agg(
        F.count_distinct("subject_id").alias("n_patients"),
        F.count("*").alias("n_stays"),
    )
    return split_sizes.withColumn(
        "total_stays", F.sum("n_stays").over(Window.partitionBy())
    )


def class_shares_by_split(assignment: DataFrame) -> DataFrame:
    """Return each class's stay count and share within each split, for comparing class distributions."""
    counts = assignment.groupBy(SPLIT, LABEL).agg(F.count("*").alias("n_stays"))
    label = display_name(LABEL, CURRENT_SCHEME.class_names)
    share = F.col("n_stays") / F.sum("n_stays").over(Window.partitionBy(SPLIT))
    return counts.select(
        SPLIT, LABEL, label.alias("label"), "n_stays", share.alias("share")
    )


def find_patients_in_multiple_splits(
    assignment: DataFrame, patient: str = PATIENT
) -> DataFrame:
    """Return patients with stays in more than one split. Null patient IDs are treated as a single patient."""
    require_columns(assignment.columns, [patient, SPLIT], "The split assignment")
    per_split = assignment.groupBy(quoted(patient), SPLIT).count()
    per_patient = per_split.groupBy(quoted(patient)).agg(
        F.sum("count").alias("n_stays"),
        F.count(SPLIT).alias("n_splits"),
        F.array_join(F.sort_array(F.collect_list(SPLIT)), ",").alias("splits"),
    )
    return per_patient.filter("n_splits > 1")


def require_no_patient_overlap(assignment: DataFrame, patient: str = PATIENT) -> None:
    """Raise ``DataQualityError`` if any patient appears in more than one split."""
    overlap = find_patients_in_multiple_splits(assignment, patient).select(
        quoted(patient)
    )
    if n_patients := overlap.count():
        examples = [
            row[0] for row in overlap.orderBy(quoted(patient)).take(MAX_EXAMPLES)
        ]
        raise DataQualityError(
            f"{n_patients} patients are in more than one split, for example {examples}"
        )


def check_split(
    assignment: DataFrame, expected: Collection[str] = SPLITS, patient: str = PATIENT
) -> dict[str, int]:
    """Validate that no patient spans splits and no expected split is empty, then return stay counts per split."""
    split_sizes, _ = run_concurrently(
        assignment.sparkSession,
        lambda: dict(assignment.groupBy(SPLIT).count().collect()),
        lambda: require_no_patient_overlap(assignment, patient),
    )
    if empty_splits := [name for name in expected if name not in split_sizes]:
        raise DataQualityError(f"Splits without any stay: {', '.join(empty_splits)}")
    return split_sizes
