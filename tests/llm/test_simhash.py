"""Tests for SimHash fingerprints, Hamming neighbour search and connected components."""

import random

import numpy as np
import pandas as pd
import pytest

from staycast.llm import jobs
from staycast.llm.components import connected_components
from staycast.llm.hamming import find_neighbours
from staycast.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from staycast.sources.workspace import scratch_tables
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_ROWS, documents, create_edge_case_documents
from tests.support.comparison import collect_sorted
from tests.support.tables import table

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture
def store(spark):
    with scratch_tables(spark, "test") as scratch_store:
        yield scratch_store


@pytest.mark.parametrize(("distance", "max_bucket"), [(3, 256), (3, 8), (4, 256)])
def test_finds_all_near_duplicate_pairs_despite_bucket_skew(
    store, distance, max_bucket
):
    rng = random.Random(distance)
    masks = [
        sum(1 << bit for bit in rng.sample(range(n_bits), rng.randint(0, 4)))
        for n_bits in (10, 28, 64) * 60
    ]
    unsigned = sorted(
        {
            centre ^ mask
            for centre in (0, 2**64 - 1, rng.getrandbits(64))
            for mask in masks
        }
    )
    signed = np.array(unsigned, np.uint64).view(np.int64).tolist()
    result = find_neighbours(
        table("label BIGINT, fingerprint BIGINT", enumerate(signed)),
        distance,
        max_bucket,
        store,
    )
    adjacency = result.select("node.label", "neighbours.label").collect()
    expected = set(brute_force.find_near_duplicate_pairs(unsigned, distance))
    assert {
        tuple(sorted((node, neighbour)))
        for node, neighbours in adjacency
        for neighbour in neighbours
    } == expected
    assert max(len(neighbours) for _, neighbours in adjacency) <= max_bucket


@pytest.mark.usefixtures("without_coalescing")
def test_chains_spanning_partitions_form_one_component_each(store):
    nodes = random.Random(0).sample(range(60), 60)
    edges = [pair for index, pair in enumerate(zip(nodes, nodes[1:])) if index % 25]
    adjacency = table("a LONG, b LONG", edges).selectExpr(
        "struct(a AS id) node", "array(struct(b AS id)) neighbours"
    )
    expected = [
        pair
        for pair in enumerate(brute_force.least_reachable(60, edges))
        if pair[0] != pair[1]
    ]
    roots = connected_components(adjacency.repartition(6), store, links_per_task=10)
    assert collect_sorted(roots.select("node.id", "root.id")) == expected


def test_edge_case_fingerprints_match_brute_force_and_blank_texts_form_one_group():
    rows = find_near_duplicate_groups(create_edge_case_documents()).collect()
    expected = {
        (doc_id, brute_force.simhash(text)) for doc_id, text, *_ in EDGE_CASE_ROWS
    }
    assert len(rows) == len(EDGE_CASE_ROWS)
    assert {(row.doc_id, row.fingerprint % 2**64) for row in rows} == expected
    assert all(
        row.component_id == (row.doc_id if row.fingerprint else 0) for row in rows
    )


def test_deduplication_keeps_one_row_per_group_and_preserves_schema():
    deduplicated = drop_near_duplicates(create_edge_case_documents())
    assert deduplicated.dtypes == create_edge_case_documents().dtypes
    assert [row[0] for row in collect_sorted(deduplicated)] == [
        None,
        -5,
        0,
        3,
        4,
        4,
        7,
        8,
        2**62,
    ]
    assert drop_near_duplicates(documents([])).collect() == []


def test_sample_near_duplicate_groups_match_brute_force(spark, data_dir):
    docs = pd.read_parquet(f"{data_dir}/documents.parquet").sort_values(
        "doc_id", ignore_index=True
    )
    fingerprints = list(map(brute_force.simhash, docs.text))
    roots = brute_force.least_reachable(
        len(docs), brute_force.find_near_duplicate_pairs(fingerprints, 3)
    )
    expected = list(
        zip(docs.doc_id, map("{:016x}".format, fingerprints), docs.doc_id[roots])
    )
    assert collect_sorted(jobs.group_near_duplicates(spark, data_dir)) == expected
