"""Tests for content-defined chunking and fingerprint-based containment."""

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh3_64_intdigest

from staycast.llm.__main__ import main
from staycast.llm.chunking import (
    ChunkSizes,
    fingerprint_to_hex,
    containment,
    fingerprint,
    split_texts,
)
from staycast.llm.texts import Texts
from tests.llm.corpus import documents, create_edge_case_documents, generate_text
from tests.support.tables import table

pytestmark = pytest.mark.usefixtures("spark")


def reference_chunks(data: bytes, sizes: ChunkSizes) -> list[bytes]:
    chunks = []
    start = 0
    rolling_hash = 0
    base_threshold = 2**16 // (sizes.normal - sizes.least)
    for stop, byte in enumerate(data, start=1):
        rolling_hash = (2 * rolling_hash + xxh3_64_intdigest(bytes([byte]))) % 2**16
        threshold = (
            0
            if stop - start < sizes.least
            else (
                base_threshold // 2
                if stop - start < sizes.normal
                else base_threshold * 2
            )
        )
        if rolling_hash < threshold or stop - start == sizes.most or stop == len(data):
            chunks.append(data[start:stop])
            start = stop
    return chunks


@pytest.mark.parametrize("sizes", [ChunkSizes(), ChunkSizes(100, 400, 700)])
def test_chunks_match_reference_and_average_near_target_size(sizes):
    texts = [
        text.encode()
        for text in (
            generate_text(8000, 0, "bb"),
            "",
            "x",
            "a" * 1000,
            generate_text(50, 1, "cc"),
        )
    ]
    chunks = split_texts(Texts.of(pa.array(texts)), sizes)
    assert chunks == [reference_chunks(text, sizes) for text in texts]
    assert np.mean(list(map(len, chunks[0]))) == pytest.approx(sizes.normal, rel=0.2)


def test_containment_is_shift_resistant_and_proportional_to_overlap():
    text = generate_text(1000, 0)
    other = generate_text(1000, 1)
    pairs = [
        (text, text),
        (text, f"a shift {text} {other}"),
        (f"{text} {other}", text),
        (text, other),
    ]
    pairs += [("", None), ("", text), (text, None)]
    df = table("part STRING, whole STRING", pairs)
    scores = [
        score
        for [score] in df.select(
            containment(fingerprint("part"), fingerprint("whole"))
        ).collect()
    ]
    assert scores == [
        1,
        pytest.approx(1, abs=0.05),
        pytest.approx(0.5, abs=0.05),
        0,
        1,
        0,
        0,
    ]


def test_edge_case_fingerprints_match_iff_texts_match():
    result = (
        create_edge_case_documents()
        .select("text", fingerprint_to_hex(fingerprint("text")).alias("digits"))
        .fillna("")
        .toPandas()
    )
    assert (
        result.text.nunique()
        == result.digits.nunique()
        == len(result.drop_duplicates())
    )
    assert (result.digits == "").equals(result.text == "")
    assert documents([]).select(fingerprint("text")).collect() == []


def test_cli_writes_fingerprints_whose_chunk_lengths_sum_to_text_length(
    spark, tmp_path
):
    documents([generate_text(100, 0)]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    main(["fingerprint_documents", str(tmp_path), str(tmp_path / "result")])
    [row] = spark.read.parquet(str(tmp_path / "result")).collect()
    assert sum(chunk % 2**16 for chunk in row.fingerprint) == len(generate_text(100, 0))
