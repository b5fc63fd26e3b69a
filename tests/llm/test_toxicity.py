"""Tests for ordinal regression and the toxicity severity model built on it."""

import numpy as np
import pandas as pd
import pytest

from staycast.llm import jobs, toxicity
from staycast.llm.ordinal import SparseMatrix, fit_cumulative_link
from staycast.llm.toxicity import SeverityModel
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    create_edge_case_documents,
    generate_text,
)
from tests.support.comparison import collect_sorted
from tests.support.tables import table

pytestmark = pytest.mark.usefixtures("spark")

# Made-up placeholder words that represent insults of each severity grade.
INSULTS_BY_GRADE = {0: "", 1: "fuzzwit", 2: "grobblech", 5: "skulqux"}
LABEL_SCHEMA = "doc_id BIGINT, grade INT"


def test_cumulative_link_recovers_known_weights_and_thresholds():
    rng = np.random.default_rng(0)
    weights = np.array([2.0, -1.0, 0.0, 0.5])
    thresholds = np.array([-0.5, 1.0, 3.0])
    inputs = rng.exponential(size=(20_000, 4)) * (rng.random((20_000, 4)) < 0.3)
    grades = np.searchsorted(
        thresholds, inputs @ weights + rng.logistic(size=len(inputs))
    )
    fitted_params = fit_cumulative_link(
        SparseMatrix(*inputs.nonzero(), inputs[inputs > 0], inputs.shape),
        grades,
        1.0,
        0.01,
    )
    np.testing.assert_allclose(
        np.concatenate(fitted_params), [*weights, *thresholds], atol=0.08
    )


def test_expected_severity_increases_with_grade_including_unseen_word_forms():
    grades = list(INSULTS_BY_GRADE) * 40
    train_df = documents(
        f"{generate_text(30, i)} {INSULTS_BY_GRADE[grade]}"
        for i, grade in enumerate(grades)
    )
    model = SeverityModel.fit(train_df, table(LABEL_SCHEMA, enumerate(grades)))
    texts = [
        f"{insult.upper()}{suffix}, {generate_text(30, 999)}"
        for suffix in ("", "s")
        for insult in INSULTS_BY_GRADE.values()
    ]
    predictions = model.score(documents(texts)).orderBy("doc_id").toPandas()
    assert predictions.grade[:4].tolist() == list(INSULTS_BY_GRADE)
    assert predictions.expected_severity[:4].tolist() == pytest.approx(
        list(INSULTS_BY_GRADE), abs=0.4
    )
    assert predictions.expected_severity[4:].is_monotonic_increasing
    assert predictions.toxic.tolist() == [False, True, True, True] * 2


def test_severity_is_independent_of_insult_position_in_long_text():
    filler = f"{generate_text(200, 0)} " * 1000
    insults = f"{INSULTS_BY_GRADE[1]} " * 200
    long_texts = [
        insults + filler + filler,
        filler + insults + filler,
        filler + filler + insults,
        filler + filler,
    ]
    grades = [0, 1] * 40
    train_texts = [
        f"{generate_text(30, i)} {INSULTS_BY_GRADE[grade]}"
        for i, grade in enumerate(grades)
    ]
    model = SeverityModel.fit(
        documents([*train_texts, long_texts[2]]),
        table(LABEL_SCHEMA, enumerate([*grades, 1])),
    )
    predictions = (
        model.score(documents(long_texts)).drop("text").orderBy("doc_id").toPandas()
    )
    assert predictions.toxic.tolist() == [True, True, True, False]
    assert predictions.expected_severity[:3].nunique() == 1


@pytest.fixture(scope="module")
def crowded(spark):
    """Build a labeled corpus of short texts in two languages and 100 near-duplicates of a long toxic text in a third."""
    grades = [0, 0, 0, 0, 1] * 60
    insults = {"aa": INSULTS_BY_GRADE[1], "bb": INSULTS_BY_GRADE[2]}
    texts = [
        f"{generate_text(30, n, lang)} {insults[lang] * grade}"
        for lang in insults
        for n, grade in enumerate(grades)
    ]
    near_duplicates = [
        f"{generate_text(4000, 0, 'cc')} {INSULTS_BY_GRADE[5]} {generate_text(3, n, 'cc')}"
        for n in range(100)
    ]
    return documents(texts + near_duplicates), table(
        LABEL_SCHEMA, enumerate(grades * 2 + [1] * len(near_duplicates))
    )


def test_long_toxic_near_duplicates_do_not_mask_insults_in_other_languages(crowded):
    clean_texts = [generate_text(30, 999), generate_text(30, 999, "bb")]
    test_df = documents(
        [
            *clean_texts,
            f"{clean_texts[0]} {INSULTS_BY_GRADE[1]}",
            f"{clean_texts[1]} {INSULTS_BY_GRADE[2]}",
        ]
    )
    predictions = (
        SeverityModel.fit(*crowded).score(test_df).orderBy("doc_id").toPandas()
    )
    assert predictions.toxic.tolist() == [False, False, True, True]


def test_fetching_design_matrix_in_batches_gives_same_severities(crowded, monkeypatch):
    baseline_model = SeverityModel.fit(*crowded)
    monkeypatch.setattr(toxicity, "_CELLS_PER_FETCH", 5000)
    batched_model = SeverityModel.fit(*crowded)
    baseline, batched = (
        model.score(crowded[0]).drop("text").orderBy("doc_id").toPandas()
        for model in (baseline_model, batched_model)
    )
    np.testing.assert_allclose(
        baseline.expected_severity, batched.expected_severity, atol=1e-3
    )


def test_scores_all_rows_with_edge_case_documents_and_labels():
    labels = table(
        LABEL_SCHEMA,
        [(0, 1), (3, 0), (3, 1), (4, None), (None, 1), (7, 0), (7, 0), (99, 1)],
    )
    predictions = (
        SeverityModel.fit(create_edge_case_documents(), labels)
        .score(create_edge_case_documents())
        .toPandas()
    )
    assert len(predictions) == len(EDGE_CASE_ROWS)
    assert predictions.expected_severity.between(0, 1).all()


def test_model_fitted_without_labels_predicts_non_toxic():
    model = SeverityModel.fit(documents([]), table(LABEL_SCHEMA, []))
    assert collect_sorted(
        model.score(documents([None])).select("expected_severity", "grade", "toxic")
    ) == [(0.0, 0, False)]
    assert model.score(documents([])).collect() == []


def test_detects_toxic_documents_in_holdout_set(spark, data_root):
    docs, labels = (
        jobs.read_table(spark, data_root / "sf0.1", name)
        for name in ("documents", "labels")
    )
    model = SeverityModel.fit(
        docs, labels.where("doc_id % 4 > 0").selectExpr("doc_id", "toxic AS grade")
    )
    holdout_df = docs.join(
        labels.where("doc_id % 4 = 0").selectExpr("doc_id", "toxic AS actual"), "doc_id"
    )
    flagged_rate = (
        model.score(holdout_df)
        .select("actual", "toxic")
        .toPandas()
        .groupby("actual")
        .toxic.mean()
    )
    assert flagged_rate[0] < 0.01 and flagged_rate[1] > 0.88


def test_toxicity_job_grades_every_document(spark, data_dir):
    predictions = jobs.grade_toxicity(spark, data_dir).toPandas()
    assert sorted(predictions.doc_id) == sorted(
        pd.read_parquet(f"{data_dir}/documents.parquet").doc_id
    )
    assert predictions.toxic.mean() == pytest.approx(
        pd.read_parquet(f"{data_dir}/labels.parquet").toxic.mean(), abs=0.04
    )
