"""Tests for column expression helpers."""

import math
import re
from datetime import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Column

from staycast.functions import clock, numbers, parsing, sql, text
from staycast.sources.schemas import DOUBLE, LONG, TEXT, TIME
from tests.support.tables import START_TIME, after, table

pytestmark = pytest.mark.usefixtures("spark")


def assert_expression_results(
    expression: Column, expected: dict, data_type: str = "STRING"
) -> None:
    rows = (
        table(f"x {data_type}", [(value,) for value in expected])
        .select(expression)
        .collect()
    )
    assert dict(zip(expected, (row[0] for row in rows), strict=True)) == expected


def test_slugify_normalises_variants_and_preserves_unicode_letters():
    expected_slugs = {
        "IV Drip": "iv_drip",
        " iv--drip ": "iv_drip",
        "Crème ½ 点滴": "crème_½_点滴",
        "ΟΔΟΣ": "οδος",
    }
    assert_expression_results(
        text.slugify("x"),
        expected_slugs | dict.fromkeys([None, "", "!!", "__"], "unknown"),
    )


def test_slugify_truncates_last_and_may_leave_trailing_underscore():
    assert_expression_results(
        text.slugify("x"), {"a" * 59 + " b": "a" * 59 + "_", "--" + "é" * 70: "é" * 60}
    )


@settings(max_examples=10, deadline=None)
@given(st.lists(st.text(st.characters(max_codepoint=0x24F), max_size=80), min_size=20))
def test_slugify_matches_regex_reference(values):
    expected = {
        value: re.sub(r"[\W_]+", "_", value.lower()).strip("_")[:60] or "unknown"
        for value in values
    }
    assert_expression_results(text.slugify("x"), expected)


def test_keyword_tag_uses_rule_order_not_match_position():
    rules = {"first": ("zz", "a (b"), "second": ("aa",)}
    assert_expression_results(
        text.keyword_tag("x", rules),
        {"aa zz": "first", "baab": "second", "a (b": "first", None: "other"},
    )


def test_keyword_flag_matches_at_end_of_long_text():
    assert_expression_results(
        text.keyword_flag("x", ("needle",)),
        {"hay " * 50_000 + "needle": 1, "hay": 0, None: 0},
    )


def test_parse_decimal_accepts_only_finite_decimals():
    valid_cases = {" 5. ": 5.0, ".5": 0.5, "+1e3": 1000.0, "-2E-1": -0.2}
    invalid_inputs = [
        None,
        "",
        ".",
        "1-2",
        "1,000.0",
        "2d",
        "1f",
        "0x1p3",
        "NaN",
        "Infinity",
        "1e999",
        "٣",
        "1\n",
    ]
    assert_expression_results(
        parsing.parse_decimal("x"), valid_cases | dict.fromkeys(invalid_inputs)
    )


def test_parse_exact_time_accepts_only_valid_zero_padded_timestamps():
    valid_cases = {
        "2152-02-29": datetime(2152, 2, 29),
        " 2150-03-08 02:30:00 ": datetime(2150, 3, 8, 2, 30),
        "1582-10-10": datetime(1582, 10, 10),
    }
    invalid_inputs = [
        "2150-02-29",
        "2150-1-1",
        "2150-01-01T00:00:00",
        "2150-01-01 24:00:00",
        "0000-01-01",
        "today",
        None,
    ]
    assert_expression_results(
        parsing.parse_exact_time("x"), valid_cases | dict.fromkeys(invalid_inputs)
    )


@pytest.mark.parametrize(
    ("data_type", "expected"),
    [
        (
            LONG,
            {
                "9007199254740993.0": 2**53 + 1,
                "-7": -7,
                "1.5": None,
                "NA": None,
                "9" * 20: None,
            },
        ),
        (
            DOUBLE,
            {"1e-3": 0.001, "-inf": -math.inf, "NaN": None, "2d": None, "abc": None},
        ),
        (TEXT, {"NA": None, "None": None, "": None, " NA": " NA", "na": "na"}),
        (
            TIME,
            {
                "2150-03-08 02:30:00.000001": datetime(2150, 3, 8, 2, 30, 0, 1),
                "2150-13-01": None,
                "NULL": None,
            },
        ),
    ],
)
def test_unparseable_fields_become_null(data_type, expected):
    assert_expression_results(parsing.parse_field("x", data_type), expected)


def test_boolean_strings_parse_as_numbers():
    assert_expression_results(
        parsing.parse_number_or_flag("x"),
        {"True": 1.0, "false": 0.0, "2.5": 2.5, "maybe": None},
    )


def test_volume_ml_converts_only_recognised_units():
    rows = [
        (2.0, "L"),
        (-3.0, "ML"),
        (4.0, "mL "),
        (5.0, "cc"),
        (6.0, None),
        (math.nan, "ml"),
    ]
    volumes_df = table("amount DOUBLE, unit STRING", rows).select(
        numbers.volume_ml("amount", "unit")
    )
    assert [row[0] for row in volumes_df.collect()] == [
        2000.0,
        -3.0,
        None,
        None,
        None,
        None,
    ]


def test_time_arithmetic_ignores_daylight_saving():
    df = table(
        "one TIMESTAMP_NTZ, other TIMESTAMP_NTZ",
        [(START_TIME, after(24, microseconds=36))],
    )
    elapsed_hours, shifted_time = df.select(
        clock.hours_between("one", "other"), clock.add_hours("one", 24)
    ).first()
    assert elapsed_hours == pytest.approx(24 + 1e-8, abs=1e-12)
    assert shifted_time == after(24)


@pytest.mark.parametrize(
    "value",
    ["it's", "a\\b\\", "${env:HOME}", "a\nb", "\\u0041", 0.1, -(2**63), True, None],
)
def test_sql_literal_round_trips(spark, value):
    assert spark.range(1).selectExpr(sql.literal(value)).first()[0] == value


def test_quoted_identifier_supports_special_characters(spark):
    name = "a.b `c` d"
    assert spark.range(1).toDF(name).selectExpr(sql.quoted(name)).columns == [name]
