"""Tests for suffix-array deduplication, from the priority queue to the Spark job."""

import hashlib
import random
import tracemalloc
from os.path import commonprefix

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from pyspark.sql import functions as F

from staycast.llm import jobs
from staycast.llm.repeats import dedup
from staycast.llm.repeats.dedup import ShardingConfig, find_repeats
from staycast.llm.repeats.induction import build_suffix_array
from staycast.llm.repeats.shards import first_occurrences
from staycast.llm.repeats.spans import bytes_outside_spans, text_outside_spans
from staycast.llm.repeats.spill import ScratchSpace
from tests.llm.brute_force import find_repeated_spans
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    create_edge_case_documents,
    generate_text,
)

pytestmark = pytest.mark.usefixtures("spark")

PATTERNS = st.lists(st.sampled_from([0, 1, 2, 255]), min_size=1, max_size=4)
RUNS = st.lists(st.tuples(PATTERNS, st.integers(1, 9)), min_size=1)


def collect_spans(df) -> list[list[tuple]]:
    return [list(map(tuple, row.repeats)) for row in df.orderBy("doc_id").collect()]


@settings(deadline=None, max_examples=60)
@given(RUNS, st.sampled_from([1, 7, 100, 300]), st.sampled_from([64, 1 << 20]))
def test_suffix_and_lcp_arrays_match_naive_sort(runs, max_lcp, array_bytes):
    text = b"".join(bytes(symbols) * n_repeats for symbols, n_repeats in runs)
    suffix_array, lcp = build_suffix_array(
        np.frombuffer(text, np.uint8), 256, max_lcp, ScratchSpace(array_bytes)
    )
    suffixes = sorted(text[start:] for start in range(len(text)))
    assert [text[start:] for start in suffix_array] == suffixes
    assert lcp.tolist() == [
        min(len(commonprefix(pair)), max_lcp)
        for pair in zip([b"", *suffixes], suffixes)
    ]


def test_large_suffix_sort_spills_to_disk_with_bounded_memory():
    text = np.frombuffer(generate_text(40_000, 0).encode() * 2, np.uint8)
    scratch = ScratchSpace(16_384)
    expected = build_suffix_array(text, 256, 100, ScratchSpace(1 << 30))
    tracemalloc.start()
    actual = build_suffix_array(text, 256, 100, scratch)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    np.testing.assert_array_equal(actual, expected)
    assert scratch.spilled_tuples > len(text) > 30 * scratch.array_bytes
    assert peak_bytes < expected[0].nbytes


def test_flags_repeats_of_at_least_100_bytes_and_keeps_first_occurrence():
    passage = generate_text(40, 0)
    texts = [passage, f"({passage[:99]})", f"[{passage[50:150]}]", passage, "z" * 101]
    texts.append(f"<{passage[:120]}|{passage[120:]}")
    expected = [
        [],
        [],
        [(1, 101)],
        [(0, len(passage))],
        [(1, 101)],
        [(1, 121), (122, len(passage) + 2)],
    ]
    assert (
        collect_spans(find_repeats(documents(texts)))
        == expected
        == find_repeated_spans(texts, 100)
    )


def test_spans_are_unaffected_by_key_skew_sharding_spills_and_task_retries(monkeypatch):
    def fail_once(batches, **options):
        yield from first_occurrences(batches, **options)
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("A failure made up for the test")

    rng = random.Random(0)
    original = generate_text(60, 1, "bb")
    offsets = [rng.randrange(len(original)) for _ in range(150)]
    texts = [
        f"{original[:offset]}{generate_text(2, offset)}{original[offset:]} {'la ' * (offset % 40)}"
        for offset in offsets
    ]
    monkeypatch.setattr(dedup, "first_occurrences", fail_once)
    result = find_repeats(
        documents(texts),
        40,
        ShardingConfig(shard_bytes=50_000, key_bytes=500, array_bytes=32_768),
    )
    assert collect_spans(result) == find_repeated_spans(texts, 40)


def test_preserves_edge_case_rows_and_treats_identical_rows_as_one_document():
    rows = find_repeats(create_edge_case_documents()).collect()
    assert len(rows) == len(EDGE_CASE_ROWS)
    assert {row.spans for row in rows} == {"extra"}
    assert all(
        [list(map(tuple, row.repeats))] == find_repeated_spans([row.text], 100)
        for row in rows
    )
    assert find_repeats(documents([])).collect() == []


def test_span_removal_respects_character_boundaries_for_text_but_not_bytes():
    spans = F.expr("array(named_struct('start', 2, 'stop', 8))")
    result = (
        documents(["aé点点b"])
        .select(bytes_outside_spans("text", spans), text_outside_spans("text", spans))
        .first()
    )
    assert result == (b"a\xc3\xb9b", "aé点b")


def test_sample_passage_deduplication_matches_brute_force(spark, data_dir):
    texts = pd.read_parquet(f"{data_dir}/documents.parquet").sort_values("doc_id").text
    expected = []
    for data, spans in zip(texts.map(str.encode), find_repeated_spans(texts, 100)):
        boundaries = [0, *np.ravel(spans).astype(int), len(data)]
        retained = b"".join(
            data[start:stop] for start, stop in zip(boundaries[::2], boundaries[1::2])
        )
        expected.append(
            (
                len(data),
                len(data) - len(retained),
                len(spans),
                hashlib.sha256(retained).hexdigest(),
            )
        )
    assert [
        row[1:]
        for row in sorted(jobs.remove_repeated_passages(spark, data_dir).collect())
    ] == expected
