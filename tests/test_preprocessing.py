"""Test feature imputation, scaling and encoding."""

import math

import numpy as np
import pandas as pd
import pytest

from staycast.errors import DataQualityError
from staycast.models.preprocessing import Preprocessor, fit_category_levels
from staycast.models.training_set import TrainingSet
from staycast.plans import preprocessing
from staycast.session import METHOD_LIMIT_SETTING
from tests.support.tables import table

pytestmark = pytest.mark.usefixtures("spark")

TRAINING_SCHEMA = (
    "ward STRING, `pulse.max` DOUBLE, constant DOUBLE, empty DOUBLE, tubed BOOLEAN"
)
TRAINING_ROWS = [
    ("b", 1.0, 0.1, None, True),
    (None, 2.0, 0.1, math.nan, False),
    ("Missing", 3.0, None, None, False),
    ("", 10.0, 0.1, None, None),
    ("b", math.nan, 0.1, None, False),
]


@pytest.fixture(scope="module")
def fitted(spark) -> Preprocessor:
    train_df = table(TRAINING_SCHEMA, TRAINING_ROWS)
    return Preprocessor.fit(train_df, train_df.columns)


def test_terms_list_numeric_features_first_and_exclude_empty_features(fitted):
    assert fitted.kinds.numeric == ("pulse.max", "constant", "empty", "tubed")
    assert fitted.terms == [
        "pulse.max",
        "constant",
        "tubed",
        "ward=",
        "ward=Missing",
        "ward=b",
    ]


def test_training_rows_are_imputed_with_interpolated_median_and_standardised(fitted):
    vectors = np.array(
        [
            row[0]
            for row in table(TRAINING_SCHEMA, TRAINING_ROWS)
            .select(fitted.vector())
            .collect()
        ]
    )
    imputed = np.array([1, 2, 3, 10, 2.5])
    np.testing.assert_allclose(
        vectors[:, 0], (imputed - imputed.mean()) / imputed.std()
    )
    np.testing.assert_allclose(
        vectors[:, 1:3].T, [[0] * 5, [2, -0.5, -0.5, -0.5, -0.5]]
    )
    np.testing.assert_array_equal(vectors[:, 3:], np.eye(3)[[2, 1, 1, 0, 2]])


def test_unseen_rows_are_encoded_with_fitted_parameters(fitted):
    [vector] = (
        table(TRAINING_SCHEMA, [("unseen", 3.7, 2.1, 5.0, True)])
        .select(fitted.vector())
        .first()
    )
    assert vector == pytest.approx([0, 2, 2, 0, 0, 0])


def test_one_hot_encodes_high_cardinality_column(spark):
    codes = spark.range(10_001).selectExpr("format_string('%05d', id) AS code")
    vector = (
        codes.where("code = '09999'")
        .select(Preprocessor.fit(codes, ["code"]).vector())
        .first()[0]
    )
    assert (len(vector), sum(vector), vector.index(1)) == (10_001, 1, 9999)


def test_rejects_categorical_column_exceeding_max_levels(spark):
    with pytest.raises(DataQualityError, match="over 10 levels"):
        fit_category_levels(
            spark.range(11).selectExpr("string(id) AS code"), ["code"], max_levels=10
        )


def test_infinite_value_raises_error_with_column_name():
    with pytest.raises(DataQualityError, match="dose"):
        Preprocessor.fit(table("dose DOUBLE", zip([1.0, math.inf])), ["dose"])


def test_feature_matrix_stores_term_names_in_metadata(spark, data_dir):
    matrix = preprocessing.preprocess_matrix(spark, data_dir)
    terms = matrix.schema["features"].metadata["terms"]
    assert len(terms) == len(matrix.first().features)
    assert terms[0] == "anchor_age"
    assert terms[-1].startswith("first_careunit=")


def test_approx_medians_are_within_rank_error_tolerance(spark, any_data_dir):
    extract = pd.read_parquet(f"{any_data_dir}/modeling_dataset.parquet")
    estimates = preprocessing.approx_feature_medians(spark, any_data_dir).collect()
    assert len(estimates) == 22
    for feature, n_values, median in estimates:
        values = extract[feature].dropna().astype(float)
        assert n_values == len(values)
        assert (median is None) == values.empty
        assert (
            max((values < median).sum(), (values > median).sum())
            <= 0.501 * n_values + 1
        )


def test_preparing_training_set_sets_codegen_method_limit(spark):
    spark.conf.unset(METHOD_LIMIT_SETTING)
    TrainingSet.prepare(
        table(
            "stay_id BIGINT, los_category BIGINT, ward STRING",
            [(1, 0, "a"), (2, 1, "b")],
        ),
        ["ward"],
    )
    assert spark.conf.get(METHOD_LIMIT_SETTING) == "8000"
