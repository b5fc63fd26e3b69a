"""Tests for tokenisation, sequence packing and compressed token files."""

import random
import zlib
from collections import Counter
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from staycast.errors import DataQualityError, OptionError
from staycast.llm import jobs
from staycast.llm.jobs import END_ID, FILE_TOKENIZER, PACKING_TOKENIZER
from staycast.llm.packing import Piece, PackingConfig, pack_documents, pack_pool
from staycast.llm.rans import FrequencyTable, decode_block, encode_block
from staycast.llm.texts import Texts
from staycast.llm.token_files import read_token_files, write_token_files
from staycast.llm.tokens import Vocabulary, get_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    create_edge_case_documents,
    generate_text,
)
from tests.support.comparison import collect_sorted

pytestmark = pytest.mark.usefixtures("spark")

FRAGMENTS = [
    *" \n\t\r\x00\x85 　.,!#'|<>09aZéİΣ点́\U0001f600",
    "  ",
    "'s",
    "word",
    "<|endoftext|>",
]


@cache
def plain_tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(get_tokenizer_path(name).removeprefix("file://"))


def reference_token_ids(name: str, text: str | None) -> bytes:
    return np.array(
        [
            *plain_tokenizer(name).encode(text or "", add_special_tokens=False).ids,
            END_ID,
        ],
        "<u4",
    ).tobytes()


def load(spark, name: str) -> Vocabulary:
    return Vocabulary.load(spark, get_tokenizer_path(name), END_ID)


@pytest.mark.parametrize("name", [FILE_TOKENIZER, PACKING_TOKENIZER])
def test_cached_word_encoding_matches_full_text_encoding(spark, monkeypatch, name):
    rng = random.Random(0)
    vocabulary = load(spark, name)
    monkeypatch.setattr("staycast.llm.tokens._MAX_REMEMBERED_BYTES", 50_000)
    for fragments in (FRAGMENTS, FRAGMENTS[:-1], FRAGMENTS[:-1]):
        texts = [
            "".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(3000)
        ]
        actual = [
            ids.astype("<u4").tobytes()
            for ids in vocabulary.encode(Texts.of(pa.array(texts)))
        ]
        assert actual == [reference_token_ids(name, text) for text in texts]


def test_split_sensitive_tokenizer_falls_back_to_full_text_encoding(spark, tmp_path):
    tokenizer = Tokenizer.from_str(plain_tokenizer(FILE_TOKENIZER).to_str())
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    tokenizer.save(str(tmp_path / "spaced.json"))
    [actual] = Vocabulary.load(spark, tmp_path / "spaced.json", END_ID).encode(
        Texts.of(pa.array(["one, two.\nthree"]))
    )
    assert actual.tolist() == [*tokenizer.encode("one, two.\nthree").ids, END_ID]


@settings(deadline=None)
@given(st.lists(st.integers(1, 90), max_size=60))
def test_pack_pool_fills_sequences_and_preserves_all_tokens(lengths):
    pieces = [
        Piece(doc_id, length, 0, np.arange(length))
        for doc_id, length in enumerate(lengths)
    ]
    sequences, remainder = pack_pool(pieces, (4, 16, 32))
    output_pieces = [
        piece for sequence in (*sequences, remainder) for piece in sequence
    ]
    assert {sum(map(len, sequence)) for sequence in sequences} <= {4, 16, 32}
    assert sum(map(len, remainder)) < 32
    assert all(piece.start == piece.ids[0] for piece in output_pieces)
    assert sorted(
        (piece.doc_id, token_id) for piece in output_pieces for token_id in piece.ids
    ) == [
        (doc_id, token_id)
        for doc_id, length in enumerate(lengths)
        for token_id in range(length)
    ]


def test_pack_pool_fills_large_gap_from_shorter_tiers_and_packs_rest_by_tier():
    sequences, remainder = pack_pool(
        [Piece(0, n, 0, np.arange(n)) for n in (20, 12, 9, 7, 3, 1)], (4, 16, 32)
    )
    assert ([list(map(len, sequence)) for sequence in sequences], remainder) == (
        [[20, 12], [9, 7], [3, 1]],
        [],
    )


def test_steps_have_equal_token_counts_one_context_length_and_balanced_replicas(spark):
    rng = random.Random(0)
    config = PackingConfig((32, 128), step_tokens=1024, replicas=2, pool_tokens=20_000)
    docs = documents(
        generate_text(rng.randint(1, 30 if seed % 5 == 0 else 8), seed)
        for seed in range(3000)
    )
    vocabulary = load(spark, PACKING_TOKENIZER)
    packed = pack_documents(docs, vocabulary, config)
    pieces = packed.toPandas().eval("cost = length ** 2")
    steps = pieces.groupby("step_id").agg(
        tokens=("length", "sum"), contexts=("context", "nunique")
    )
    loads = pieces.pivot_table("cost", "step_id", "replica", "sum")[
        steps.tokens == 1024
    ]
    assert set(pieces.context) == {32, 128} and set(steps.contexts) == {1}
    assert (steps.tokens != 1024).sum() <= 2
    assert (loads.max(axis=1) / loads.min(axis=1)).median() < 1.02
    assert collect_sorted(
        pack_documents(docs.orderBy("text"), vocabulary, config)
    ) == collect_sorted(packed)


def test_steps_mix_sources_with_contiguous_id_ranges(spark):
    config = PackingConfig((128,), step_tokens=2048, replicas=2, pool_tokens=4096)
    docs = documents(generate_text(8, seed) for seed in range(2000))
    pieces = (
        pack_documents(docs, load(spark, PACKING_TOKENIZER), config)
        .toPandas()
        .eval("early = doc_id < 1000")
    )
    steps = (
        pieces.groupby("step_id")
        .agg(tokens=("length", "sum"), share=("early", "mean"))
        .query("tokens == 2048")
    )
    assert len(steps) > 10 and steps.share.between(0.25, 0.75).all()


def test_packing_preserves_all_tokens_of_edge_case_rows(spark):
    vocabulary = load(spark, PACKING_TOKENIZER)
    pieces = [
        (row.doc_id, row.ids)
        for row in pack_documents(create_edge_case_documents(), vocabulary).collect()
    ]
    encoded_docs = [
        (doc_id, reference_token_ids(PACKING_TOKENIZER, text))
        for doc_id, text, *_ in EDGE_CASE_ROWS
    ]
    actual, expected = (
        [
            (doc_id, token_id)
            for doc_id, ids in rows
            for token_id in np.frombuffer(ids, "<u4")
        ]
        for rows in (pieces, encoded_docs)
    )
    assert Counter(actual) == Counter(expected)
    assert pack_documents(documents([]), vocabulary).collect() == []


def test_sample_documents_are_packed_losslessly_with_minimal_padding(spark, data_dir):
    pieces = jobs.pack_sequences(spark, data_dir).toPandas()
    texts = pd.read_parquet(f"{data_dir}/documents.parquet").set_index("doc_id").text
    ids = texts.map(lambda text: reference_token_ids(PACKING_TOKENIZER, text))
    for key_col, offset_col in (("doc_id", "start"), ("sequence_id", "offset")):
        ordered = pieces.sort_values([key_col, offset_col])
        assert (ordered.groupby(key_col).length.cumsum() - ordered.length).equals(
            ordered[offset_col]
        )
    assert (
        pieces.groupby("doc_id").length.sum().to_dict() == (ids.map(len) // 4).to_dict()
    )
    assert all(
        zlib.crc32(ids[p.doc_id][4 * p.start :][: 4 * p.length]) == p.ids_crc32
        for p in pieces.itertuples()
    )
    assert (
        ~pieces.groupby("sequence_id").length.sum().isin(PackingConfig().contexts)
    ).sum() <= 1


@pytest.mark.parametrize("n_tokens", [0, 1, 511, 100_003])
@pytest.mark.parametrize("n_ids", [1, 70_000])
def test_block_round_trips_and_supports_random_access(n_tokens, n_ids):
    ids = np.random.default_rng(0).zipf(1.2, n_tokens) % n_ids
    table = FrequencyTable.from_counts(np.bincount(ids, minlength=n_ids))
    block = encode_block(ids, table, steps_per_segment=20)
    np.testing.assert_array_equal(decode_block(block, table), ids)
    np.testing.assert_array_equal(
        decode_block(block, table, n_tokens // 2, 60_000), ids[n_tokens // 2 : 60_000]
    )


def test_block_size_is_near_entropy_and_corruption_is_detected():
    ids = np.random.default_rng(0).geometric(0.01, 1_000_000)
    counts = np.bincount(ids)
    table = FrequencyTable.from_counts(counts)
    block = encode_block(ids, table)
    assert 8 * len(block) < 1.02 * -np.log2(counts[ids] / len(ids)).sum()
    # Deliberately corrupt the block: truncate it, flip a bit or empty it.
    for corrupted in (
        block[:-1],
        block[:500] + bytes([block[500] ^ 1]) + block[501:],
        b"",
    ):
        with pytest.raises(DataQualityError, match="damaged"):
            decode_block(corrupted, table)
    with pytest.raises(DataQualityError, match="does not belong"):
        decode_block(block, FrequencyTable.from_counts(counts + 1))


def test_edge_case_rows_round_trip_in_doc_id_order(spark, tmp_path):
    write_token_files(
        create_edge_case_documents(),
        tmp_path,
        load(spark, FILE_TOKENIZER),
        block_tokens=100,
    )
    rows = read_token_files(spark, tmp_path).orderBy("start").collect()
    assert [row.doc_id for row in rows] == [
        -5,
        0,
        1,
        2,
        3,
        3,
        4,
        4,
        7,
        8,
        2**62,
        None,
        None,
    ]
    assert [row.start for row in rows[1:]] == [
        row.start + row.n_tokens for row in rows[:-1]
    ]
    expected = Counter(
        (doc_id, reference_token_ids(FILE_TOKENIZER, text))
        for doc_id, text, *_ in EDGE_CASE_ROWS
    )
    assert Counter((row.doc_id, bytes(row.ids)) for row in rows) == expected

    with pytest.raises(OptionError, match="new or empty"):
        write_token_files(documents([]), tmp_path, load(spark, FILE_TOKENIZER))
    next(tmp_path.rglob("*.parquet")).unlink()
    with pytest.raises(DataQualityError, match="blocks of tokens instead of"):
        read_token_files(spark, tmp_path)


def test_empty_corpus_round_trips(spark, tmp_path):
    write_token_files(documents([]), tmp_path, load(spark, FILE_TOKENIZER))
    assert read_token_files(spark, tmp_path).collect() == []


@pytest.mark.usefixtures("without_coalescing")
def test_sample_documents_round_trip_across_multiple_shards(spark, data_dir, tmp_path):
    docs = pd.read_parquet(f"{data_dir}/documents.parquet").sort_values("doc_id")
    ids = docs.text.map(lambda text: reference_token_ids(FILE_TOKENIZER, text))
    lengths = ids.map(len) // 4
    expected = list(
        zip(docs.doc_id, lengths.cumsum() - lengths, lengths, ids.map(zlib.crc32))
    )
    assert (
        collect_sorted(jobs.export_tokens(spark, data_dir, output_dir=str(tmp_path)))
        == expected
    )
    assert len(list(tmp_path.glob("blocks/shard=*"))) > 1
