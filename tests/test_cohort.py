"""Tests for labels, splits, folds, class weights and the binning scheme comparison."""

import math

import pytest
from pyspark.sql import functions as F

from staycast.cohort import splits, study
from staycast.cohort.labels import (
    CURRENT_SCHEME,
    PAPER_STYLE_SCHEME,
    INVALID_LOS_STATUSES,
    check_los_statuses,
)
from staycast.cohort.los_source import load_lengths_of_stay
from staycast.cohort.weights import balanced_weight, count_classes
from staycast.errors import DataQualityError, MissingInputError, SchemaError
from staycast.plans import cohort, cohort_sql
from tests.support.comparison import assert_same_rows, collect_sorted, run_duckdb_sql
from tests.support.tables import table

pytestmark = pytest.mark.usefixtures("spark")


def create_stays(spark, n_patients: int):
    columns = (
        "id AS stay_id",
        f"id % {n_patients} AS subject_id",
        "id % 3 AS los_category",
    )
    return spark.range(2 * n_patients).selectExpr(*columns)


def count_patients_per_split(split_df) -> dict[str, int]:
    return dict(
        splits.summarise_splits(split_df).select("split", "n_patients").collect()
    )


def test_los_category_boundaries():
    los_values = [
        0.0,
        1.999,
        2.0,
        7.0,
        7.001,
        14.0,
        14.001,
        math.inf,
        -0.1,
        math.nan,
        None,
    ]
    categories = (
        table("los DOUBLE", zip(los_values))
        .select(CURRENT_SCHEME.category(), PAPER_STYLE_SCHEME.category())
        .collect()
    )
    assert categories == [
        (0, 0),
        (0, 0),
        (1, 0),
        (1, 0),
        (2, 1),
        (2, 1),
        (2, 2),
        (2, 2),
        *[(None, None)] * 3,
    ]


def test_invalid_los_values_are_counted_or_rejected():
    stays_df = table("los DOUBLE", zip([1.0, None, math.nan, -1.0]))
    assert check_los_statuses(stays_df) == {
        "ok": 1,
        "missing_los": 2,
        "negative_los": 1,
    }
    with pytest.raises(
        DataQualityError, match="2 with missing_los, 1 with negative_los"
    ):
        check_los_statuses(stays_df, refuse=INVALID_LOS_STATUSES)


@pytest.mark.parametrize("patients", [3, 20, 60, 40_001])
def test_split_fractions_apply_to_patients_and_round_up(spark, patients):
    n_test = math.ceil(0.15 * patients)
    n_validation = math.ceil(0.15 / (1 - 0.15) * (patients - n_test))
    expected = {
        "test": n_test,
        "val": n_validation,
        "train": patients - n_test - n_validation,
    }
    assert (
        count_patients_per_split(splits.split_by_patient(create_stays(spark, patients)))
        == expected
    )


def test_split_depends_on_seed_but_not_partitioning_or_id_order(spark):
    stays_df = create_stays(spark, 1000)
    split_df = splits.split_by_patient(stays_df)
    assert_same_rows(
        splits.split_by_patient(stays_df.repartition(7).orderBy(F.desc("stay_id"))),
        split_df,
    )
    assert collect_sorted(splits.split_by_patient(stays_df, seed=1)) != collect_sorted(
        split_df
    )
    assert split_df.where("split = 'test'").agg(F.avg("subject_id")).first()[
        0
    ] == pytest.approx(500, abs=80)


def test_zero_validation_fraction_yields_two_splits(spark):
    split_df = splits.split_by_patient(
        create_stays(spark, 10), test_share=0.25, validation_share=0
    )
    assert count_patients_per_split(split_df) == {"train": 7, "test": 3}
    with pytest.raises(DataQualityError, match="without any stay: val"):
        splits.check_split(split_df)


@pytest.mark.parametrize("shares", [(0, 0.1), (1, 0), (0.2, -0.1), (0.5, 0.5)])
def test_rejects_invalid_split_fractions(spark, shares):
    with pytest.raises(ValueError, match="share"):
        splits.split_by_patient(create_stays(spark, 10), *shares)


def test_patient_overlap_raises_with_example_ids():
    split_df = table(
        "subject_id BIGINT, split STRING",
        [(8, "val"), (8, "test"), (9, "val"), (9, "val")],
    )
    with pytest.raises(DataQualityError, match=r"1 patients .* \[8\]"):
        splits.require_no_patient_overlap(split_df)


def test_folds_are_grouped_by_patient_and_stratified_by_class(spark, any_data_dir):
    folds_pdf = cohort.patient_group_folds(spark, any_data_dir).toPandas()
    assert folds_pdf.stay_id.is_unique
    assert folds_pdf.groupby("subject_id").fold.nunique().max() == 1
    for _, class_pdf in folds_pdf.groupby("los_category"):
        tolerance = len(class_pdf) / 50 + 2 * folds_pdf.subject_id.value_counts().max()
        assert class_pdf.fold.value_counts().tolist() == pytest.approx(
            [len(class_pdf) / 3] * 3, abs=tolerance
        )


def test_weights_balance_observed_classes():
    stays_df = table("los_category BIGINT", zip([0, 0, 0, 2]))
    assert collect_sorted(
        stays_df.select(balanced_weight(count_classes(stays_df)))
    ) == [(2 / 3,)] * 3 + [(2.0,)]
    with pytest.raises(DataQualityError, match="2 stays"):
        count_classes(table("los_category BIGINT", zip([0, 3, None])))


@pytest.mark.parametrize(
    ("over_a_week", "over_two_weeks", "verdict"),
    [
        (900, 499, "paper_long_class_sparse"),
        (751, 500, "current_has_more_support"),
        (750, 500, "both_usable"),
    ],
)
def test_binning_scheme_verdict_depends_on_class_support(
    spark, over_a_week, over_two_weeks, verdict
):
    stays_df = spark.range(10_000).selectExpr(
        f"IF(id < {over_two_weeks}, 20D, IF(id < {over_a_week}, 10D, 1D)) AS los"
    )
    diagnostics_df = study.diagnose_schemes(
        study.class_shares(study.count_by_scheme(stays_df))
    )
    assert collect_sorted(diagnostics_df.select("verdict")) == [(verdict,)] * 2


def test_loads_los_from_first_available_source(spark, tmp_path):
    with pytest.raises(
        MissingInputError, match=r"icustays\.csv.*modeling_dataset\.parquet"
    ):
        load_lengths_of_stay(spark, tmp_path, tmp_path)
    table("stay_id BIGINT, subject_id BIGINT", [(1, 1)]).write.parquet(
        str(tmp_path / "modeling_dataset.parquet")
    )
    with pytest.raises(SchemaError, match="hadm_id, los"):
        load_lengths_of_stay(spark, tmp_path, tmp_path)
    lines = [
        "subject_id,hadm_id,stay_id,los",
        "1,,10,2.5",
        ",2,20,1",
        "3,3,30,-1",
        "4,4,40,NaN",
    ]
    (tmp_path / "icustays.csv").write_text("\n".join(lines))
    source, stays_df = load_lengths_of_stay(spark, tmp_path, tmp_path)
    assert (source, collect_sorted(stays_df)) == ("csv", [(1, None, 10, 2.5)])


def test_admission_cohort_supports_custom_column_names(spark, data_dir):
    cohort_df = cohort.prepare_admission_cohort(spark, data_dir)
    assert_same_rows(
        cohort_df.drop("split"),
        run_duckdb_sql(data_dir, cohort_sql.ADMISSIONS_WITH_LAB_COUNTS),
    )
    patients_pdf = cohort_df.select("patient_id", "split").distinct().toPandas()
    assert patients_pdf.patient_id.is_unique
    assert (patients_pdf.split == "test").sum() == math.ceil(0.15 * len(patients_pdf))


def test_schema_error_names_missing_column(spark):
    with pytest.raises(SchemaError, match="person"):
        splits.split_by_patient(create_stays(spark, 5), patient="person")
    with pytest.raises(SchemaError, match="nights"):
        check_los_statuses(create_stays(spark, 5), length="nights")
