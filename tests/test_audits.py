"""Tests for the data quality audits and their strict modes."""

import math

import pytest

from staycast.audits.events import require_events_in_window
from staycast.audits.predictions import check_predictions, count_changed_predictions
from staycast.audits.tables import find_duplicate_stays, require_one_row_per_stay
from staycast.columns import PREDICTION, PROBABILITIES
from staycast.errors import DataQualityError, SchemaError, StaycastError
from staycast.operators.windows import window_join
from staycast.plans import audits, cohort
from tests.support.comparison import collect_sorted
from tests.support.tables import START_TIME, after, table

pytestmark = pytest.mark.usefixtures("spark")

PREDICTION_SCHEMA = f"stay_id BIGINT, {PREDICTION} BIGINT, " + ", ".join(
    f"{name} DOUBLE" for name in PROBABILITIES
)
VALID_PREDICTION = (0, 0.5, 0.25, 0.25)


def test_events_pass_window_audit_only_after_window_join():
    stays = table("stay_id BIGINT, intime TIMESTAMP_NTZ", [(1, START_TIME)])
    events = table(
        "stay_id BIGINT, at TIMESTAMP_NTZ",
        [(1, after(24)), (1, after(24, 1)), (1, None), (2, None)],
    )
    require_events_in_window(window_join(events, stays, ["stay_id"], "at"), stays, "at")
    with pytest.raises(DataQualityError, match="^2 events"):
        require_events_in_window(events, stays, "at")


def test_duplicate_stay_audit_counts_null_ids_but_omits_them_from_examples():
    tables = {
        "twice": table("stay_id BIGINT", zip([None, None, 4, 4, 5])),
        "empty": table("stay_id BIGINT", []),
    }
    assert collect_sorted(find_duplicate_stays(tables)) == [
        ("empty", 0, 0, 0, [], True),
        ("twice", 5, 3, 2, [4], False),
    ]
    with pytest.raises(
        DataQualityError, match=r"twice repeats 2 stay ids, such as \[4\]"
    ):
        require_one_row_per_stay(tables)
    with pytest.raises(SchemaError, match="stay_id"):
        find_duplicate_stays({"other": table("id BIGINT", [])})


def test_prediction_audit_counts_each_violation_type():
    inputs = table("stay_id BIGINT", zip(range(1, 6)))
    invalid_rows = [
        (1, *VALID_PREDICTION),
        (1, *VALID_PREDICTION),
        (2, 3, 1.5, 0.0, 0.0),
        (3, None, *VALID_PREDICTION[1:]),
        (9, 0, math.nan, None, 0.0),
    ]
    assert check_predictions(
        inputs, table(PREDICTION_SCHEMA, invalid_rows)
    ).first().asDict() == {
        "n_input": 5,
        "n_predictions": 5,
        "n_missing": 2,
        "n_repeated": 1,
        "n_unexpected": 1,
        "n_bad_class": 2,
        "n_bad_probabilities": 2,
        "passed": False,
    }
    assert (
        check_predictions(
            inputs,
            table(
                PREDICTION_SCHEMA,
                [(stay_id, *VALID_PREDICTION) for stay_id in range(1, 6)],
            ),
        )
        .first()
        .passed
    )


def test_changed_and_unmatched_predictions_are_counted():
    baseline = table(
        PREDICTION_SCHEMA,
        [(1, *VALID_PREDICTION), (2, *VALID_PREDICTION), (3, *VALID_PREDICTION)],
    )
    assert (
        count_changed_predictions(
            baseline,
            table(
                PREDICTION_SCHEMA,
                [
                    (1, *VALID_PREDICTION),
                    (2, 0, 0.5, 0.25, 0.2501),
                    (4, *VALID_PREDICTION),
                ],
            ),
        )
        == 3
    )


@pytest.mark.parametrize(
    ("job", "finding"),
    [
        (cohort.label_stays, r"\d+ with missing_los"),
        (audits.audit_event_window, r"\d+ events"),
        (audits.audit_split_overlap, r"\d+ patients .* \[(\d+, ){9}\d+\]"),
        (audits.audit_one_row_per_stay, "chartevents repeats"),
        (audits.audit_feature_alignment, r"missing \['\w+_24h'.*extra \['\w+_24h'"),
    ],
)
def test_strict_mode_raises_with_audit_findings(spark, awkward_dir, job, finding):
    with pytest.raises(StaycastError, match=finding):
        job(spark, awkward_dir, strict=True)
