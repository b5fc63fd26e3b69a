"""Tests for source mixing by weighted fair queueing."""

import re
from collections import Counter

import pytest

from staycast.llm import jobs, jobs_sql
from staycast.llm.mixing import cyclic_weights, mix_sources
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    create_documents,
    create_edge_case_documents,
    generate_text,
)
from tests.support.comparison import assert_same_rows, collect_sorted, run_duckdb_sql
from tests.support.tables import table

pytestmark = pytest.mark.usefixtures("spark")

WORDS_PER_DOC = 10


@pytest.fixture(scope="module")
def docs(spark):
    sources = ["hot"] * 300 + ["small"] * 10 + [None] * 80 + ["unweighted"] * 10
    return create_documents(
        (doc_id, generate_text(WORDS_PER_DOC, doc_id), "aa", source)
        for doc_id, source in enumerate(sources)
    )


@pytest.fixture(scope="module")
def weights(spark):
    return table(
        "source STRING, weight DOUBLE",
        [("hot", 1.0), ("small", 2.0), (None, 1.0), ("absent", 9.0)],
    )


@pytest.fixture(scope="module")
def mix(docs, weights):
    return mix_sources(docs, weights)


def test_redistributes_budget_of_exhausted_source(mix):
    usage = mix.usage().toPandas().fillna({"source": "null"}).groupby("source")
    expected = {"hot": 1850, "null": 1850, "small": 300, "unweighted": 0}
    assert usage.target.first().to_dict() == usage.taken.sum().to_dict() == expected
    assert usage.taken.agg(set).to_dict() == {
        "hot": {0, 10},
        "null": {20, 30},
        "small": {30},
        "unweighted": {0},
    }


def test_mix_prefixes_match_weights_and_documents_are_shuffled(mix):
    mixed = mix.documents().collect()
    for n in range(1, 16):
        assert Counter(row.source for row in mixed[: 4 * n]) == {
            "hot": n,
            "small": 2 * n,
            None: n,
        }
    assert len(mixed) == 400
    assert [row.doc_id for row in mixed if row.source == "hot"][:20] != list(range(20))


def test_mix_depends_on_seed_but_not_partitioning(docs, weights, mix):
    assert collect_sorted(
        mix_sources(docs.repartition(5), weights).usage()
    ) == collect_sorted(mix.usage())
    reseeded_rows = mix_sources(docs, weights, budget=400, seed=1).documents().collect()
    assert len(reseeded_rows) == 40 and reseeded_rows != mix.documents().take(40)


def test_query_plans_have_no_python_udfs_or_nested_loop_joins(mix, capsys):
    mix.documents().explain()
    mix.usage().explain()
    assert not re.search(
        "Python|Arrow|Pandas|NestedLoop|Cartesian", capsys.readouterr().out
    )


def test_edge_case_rows_are_queued_individually_with_columns_preserved():
    edge_case_docs = create_edge_case_documents()
    weights = cyclic_weights(edge_case_docs)
    assert collect_sorted(weights) == [
        (None, 2.0),
        ("", 1.0),
        ("books", 2.0),
        ("web", 3.0),
        ("Ü", 1.0),
    ]
    full_mix = mix_sources(edge_case_docs, weights, budget=10**9)
    usage = full_mix.usage().toPandas()
    assert len(usage) == len(EDGE_CASE_ROWS) and usage.taken.equals(3 * usage["size"])
    assert Counter(full_mix.documents().collect()) == Counter(
        3 * edge_case_docs.where(r"text RLIKE '\\S'").collect()
    )


def test_empty_input_produces_empty_mix():
    empty_mix = mix_sources(documents([]), cyclic_weights(documents([])))
    assert empty_mix.usage().collect() == empty_mix.documents().collect() == []


def test_sample_source_usage_is_within_one_document_of_sql_targets(spark, data_dir):
    usage = jobs.mix_by_source(spark, data_dir).toArrow()
    assert_same_rows(
        usage.drop(["taken", "source"]),
        run_duckdb_sql(data_dir, jobs_sql.MIXING_TARGETS),
    )
    by_source = usage.to_pandas().groupby("source")
    assert (
        (by_source.taken.sum() - by_source.target.first()).abs()
        <= by_source["size"].max()
    ).all()
