"""Tests for language identification and its character n-gram models."""

import tracemalloc
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from staycast.llm import jobs, language
from staycast.llm.kneser_ney import CharacterModel, ngram_probabilities
from staycast.llm.language import UNDETERMINED, LanguageIdentifier
from staycast.llm.texts import SLICE_BYTES, Texts
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    create_documents,
    create_edge_case_documents,
    generate_text,
)
from tests.support.comparison import assert_same_rows, collect_sorted

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture(scope="module")
def labelled(spark):
    return create_documents(
        (doc_id, generate_text(40, doc_id, lang), lang, "web")
        for doc_id in range(60)
        for lang in ("aa", "bb")
    )


@pytest.fixture(scope="module")
def identifier(labelled) -> LanguageIdentifier:
    return LanguageIdentifier.fit(labelled)


def kneser_ney_probability(counts: Counter, ngram: tuple, alphabet_size: int) -> float:
    if not ngram:
        return 1 / alphabet_size
    lower_order_prob = kneser_ney_probability(
        Counter(seen[1:] for seen in counts), ngram[1:], alphabet_size
    )
    successor_counts = [n for seen, n in counts.items() if seen[:-1] == ngram[:-1]]
    count_of_counts = Counter(counts.values())
    discount = min(
        max(
            count_of_counts[1] / max(count_of_counts[1] + 2 * count_of_counts[2], 1),
            0.1,
        ),
        0.9,
    )
    mass = (
        max(counts[ngram] - discount, 0)
        + discount * len(successor_counts) * lower_order_prob
    )
    return mass / sum(successor_counts) if successor_counts else lower_order_prob


def test_probabilities_match_kneser_ney_formula_and_sum_to_one_per_context():
    text = np.random.default_rng(0).choice(4, 150, p=[0.5, 0.3, 0.15, 0.05]).tolist()
    counts = Counter(zip(text, text[1:], text[2:]))
    model = CharacterModel.estimate(
        np.array(list(counts), np.uint64), np.array(list(counts.values()))
    )
    ngrams = list(np.ndindex(5, 5, 5))
    [actual] = ngram_probabilities([model], np.array(ngrams, np.uint64), alphabet=5)
    np.testing.assert_allclose(
        actual,
        [kneser_ney_probability(counts, ngram, 5) for ngram in ngrams],
        rtol=1e-5,
    )
    np.testing.assert_allclose(actual.reshape(-1, 5).sum(axis=1), 1, rtol=1e-5)


def test_accepts_known_languages_and_rejects_unknown_with_best_guess(identifier):
    texts = [
        generate_text(30, 100),
        generate_text(4, 101, "bb").upper() + " 123!!",
        generate_text(30, 102, "cc"),
        "chief yokes fudge " * 9,
    ]
    predictions = identifier.identify(documents(texts)).orderBy("doc_id").toPandas()
    assert predictions.lang_pred[:2].tolist() == ["aa", "bb"]
    assert set(predictions.lang_pred) == {"aa", "bb"}
    assert predictions.rejected.tolist() == [False, False, True, True]
    assert predictions.score[:2].min() > 0.8 > 0.2 > predictions.score[2:].max()


def test_fit_is_bounded_and_independent_of_partitioning(labelled, identifier):
    baseline, repartitioned = (
        LanguageIdentifier.fit(df, 4, 5000)
        for df in (labelled, labelled.repartition(3))
    )
    assert len(baseline.models[0].discounted.keys) < len(
        identifier.models[0].discounted.keys
    )
    assert_same_rows(baseline.identify(labelled), repartitioned.identify(labelled))


def test_training_duplicates_do_not_affect_predictions_or_rejection(
    labelled, identifier
):
    duplicates = documents([generate_text(40, 0)] * 1000)
    retrained = LanguageIdentifier.fit(
        labelled.union(duplicates), max_bytes_per_language=50_000
    )
    assert_same_rows(retrained.identify(labelled), identifier.identify(labelled))


def test_long_texts_do_not_dominate_or_truncate_training_sample(monkeypatch):
    def count_grams_spy(sample, order):
        sampled_texts.extend(row.text.encode() for row in sample.collect())
        return original_count_grams(sample, order)

    sampled_texts = []
    original_count_grams = language._count_grams
    monkeypatch.setattr(language, "_count_grams", count_grams_spy)
    short_texts = [generate_text(25, seed) for seed in range(3000)]
    long_texts = [
        generate_text(n_words, n_words) for n_words in (*range(45_000, 45_006), 400_000)
    ]
    LanguageIdentifier.fit(
        documents(short_texts + long_texts), max_bytes_per_language=400_000
    )
    assert 380_000 < sum(map(len, sampled_texts)) <= 400_000
    assert (
        sum(len(text) for text in sampled_texts if text.decode() in short_texts)
        > 360_000
    )


def test_learns_language_from_text_exceeding_sample_budget(labelled):
    trained = LanguageIdentifier.fit(
        labelled.union(documents([generate_text(20_000, 0, "cc")], "cc")), 4, 50_000
    )
    predictions = trained.identify(documents([generate_text(30, 1, "cc")]))
    assert collect_sorted(predictions.select("lang_pred", "rejected")) == [
        ("cc", False)
    ]


def test_long_text_is_fully_scored_in_bounded_memory(identifier):
    text = f"{generate_text(200, 0)} " * 1000 + f"{generate_text(200, 0, 'bb')} " * 5000
    texts = Texts.of(pa.array([text]))
    tracemalloc.start()
    [entropies], [n_letters] = identifier.cross_entropies(texts)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert n_letters == len(text) > 8 * SLICE_BYTES
    assert identifier.languages[entropies.argmin()] == "bb"
    assert peak_bytes < 64 * SLICE_BYTES


def test_fits_edge_case_rows_and_only_texts_without_letters_are_undetermined():
    predictions = (
        LanguageIdentifier.fit(create_edge_case_documents())
        .identify(create_edge_case_documents())
        .toPandas()
    )
    has_no_letters = predictions.text.map(
        lambda text: not any(map(str.isalpha, text or ""))
    )
    assert len(predictions) == len(EDGE_CASE_ROWS)
    assert (predictions.lang_pred == UNDETERMINED).equals(has_no_letters)
    assert (
        predictions.score.between(0, 1).all()
        and predictions.rejected[has_no_letters].all()
    )


def test_fit_and_identify_handle_empty_input(identifier):
    predictions = LanguageIdentifier.fit(documents([])).identify(documents(["word"]))
    assert collect_sorted(predictions.select("lang_pred", "score", "rejected")) == [
        (UNDETERMINED, 0.0, True)
    ]
    assert identifier.identify(documents([])).collect() == []


def test_identifies_language_of_held_out_sample_documents(spark, data_dir):
    predictions = (
        jobs.identify_languages(spark, data_dir)
        .toPandas()
        .merge(pd.read_parquet(f"{data_dir}/documents.parquet"))
    )
    assert 0.25 < predictions.held_out.mean() < 0.4
    assert (predictions.lang_pred == predictions.lang)[
        predictions.held_out
    ].mean() > 0.98
    assert predictions.rejected.mean() < 0.01


def test_rejects_sample_language_excluded_from_training(spark, data_dir):
    docs = jobs.read_table(spark, data_dir, "documents")
    predictions = (
        LanguageIdentifier.fit(docs.where("lang != 'es'"))
        .identify(docs)
        .select("lang", "rejected")
        .toPandas()
    )
    rejection_rates = predictions.groupby("lang").rejected.mean()
    assert rejection_rates.drop("es").max() < 0.02 < 0.9 < rejection_rates["es"]
