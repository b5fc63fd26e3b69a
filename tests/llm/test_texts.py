"""Tests for splitting text batches into parts of bounded size."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from staycast.llm.texts import Texts


@settings(deadline=None)
@given(
    st.lists(st.text("ab \né点\U0001f600", max_size=40), max_size=6), st.integers(4, 20)
)
def test_parts_respect_max_bytes_and_preserve_all_characters(strings, max_bytes):
    reconstructed = [""] * len(strings)
    for rows, part in Texts.of(pa.array(strings, pa.string())).parts(max_bytes):
        assert len(part.data) <= max_bytes
        for row_index, text in enumerate(part, rows.start):
            reconstructed[row_index] += text.decode()
    assert reconstructed == strings


def test_splits_word_only_if_it_exceeds_max_bytes():
    parts = Texts.of(pa.array(["one two\nthree abcdefghijk"])).parts(8)
    assert [text for _, part in parts for text in part] == [
        b"one two",
        b"\nthree",
        b" abcdefg",
        b"hijk",
    ]
