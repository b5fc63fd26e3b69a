"""Tests for the five-stage pipeline from documents to training sequences."""

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    documents,
    create_documents,
    create_edge_case_documents,
    generate_text,
)

STAGE_NAMES = [name for name, _ in corpus_pipeline.STAGES]


def run_stages(spark, docs, work_dir) -> dict[str, list]:
    docs.write.parquet(str(work_dir / "documents.parquet"))
    corpus_pipeline.run(spark, str(work_dir), str(work_dir / "out"))
    results = {
        name: spark.read.parquet(str(work_dir / "out" / name)) for name in STAGE_NAMES
    }
    assert all(results[name].dtypes == docs.dtypes for name in STAGE_NAMES[:-1])
    return {name: df.collect() for name, df in results.items()}


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    clean_rows = [
        (doc_id, generate_text(120, doc_id), "aa", f"source {doc_id % 3}")
        for doc_id in range(60)
    ]
    dirty_texts = {
        100: generate_text(120, 0, "cc"),
        101: "12 34 !!",
        102: clean_rows[1][1].upper(),
        103: f"{generate_text(50, 103)}|{clean_rows[2][1][:400]}|{generate_text(50, 104)}",
        104: clean_rows[3][1][:200],
    }
    docs = create_documents(
        clean_rows
        + [(doc_id, text, None, "source 0") for doc_id, text in dirty_texts.items()]
    )
    identified, deduplicated, trimmed, mixed, pieces = run_stages(
        spark, docs, tmp_path
    ).values()

    assert sorted(row.doc_id for row in identified) == [*range(60), 102, 103, 104]
    assert sorted(row.doc_id for row in deduplicated) == [*range(60), 103, 104]
    expected_texts = {doc_id: text for doc_id, text, *_ in clean_rows} | {
        103: f"{generate_text(50, 103)}||{generate_text(50, 104)}"
    }
    assert {row.doc_id: row.text for row in trimmed} == expected_texts
    assert all(
        row.n_chars == len(row.text) and row.text == expected_texts[row.doc_id]
        for row in mixed
    )
    assert Counter(row.source[-1] for row in mixed) == pytest.approx(
        {"0": 10, "1": 20, "2": 30}, abs=1
    )
    assert Counter(row.doc_id for row in pieces if row.start == 0) == Counter(
        row.doc_id for row in mixed
    )


def test_handles_edge_case_rows_and_preserves_extra_columns(spark, tmp_path):
    results = run_stages(spark, create_edge_case_documents(), tmp_path)
    assert all(row.text for row in results["language_id"])
    assert sum(row.doc_id == 3 for row in results["near_dedup"]) == 1
    assert {value for row in results["mixing"] for value in row[5:]} == {"extra"}
    assert sum(row.start == 0 for row in results["packing"]) == len(results["mixing"])


def test_passage_deduplication_preserves_null_text(spark):
    [row] = corpus_pipeline.cut_repeated_passages(
        spark, documents([None]), ""
    ).collect()
    assert (row.doc_id, row.text, row.n_chars) == (0, None, None)


def test_empty_input_produces_empty_stage_outputs(spark, tmp_path):
    assert run_stages(spark, documents([]), tmp_path) == dict.fromkeys(STAGE_NAMES, [])
