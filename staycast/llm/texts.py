"""A flat-array representation of a batch of texts, and helpers for processing Spark text columns in such batches."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staycast.llm.arrays import (
    batch_segments,
    lengths_to_offsets,
    concat_ranges,
    segment_sums,
)
from staycast.sources.workspace import ship_package

# Kernels can need tens of bytes of memory per input byte, so they process this much text at a time.
SLICE_BYTES = 1 << 20

# Sort key for a null ``doc_id``, which places nulls last.
MAX_DOC_ID = 2**63 - 1

SPACE_BYTE = 0x20
_NUM_CODE_POINTS = 0x110000


@dataclass(frozen=True)
class Texts:
    """A batch of texts, stored as concatenated UTF-8 bytes and the offsets of the text boundaries."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> "Texts":
        """Create a view of an Arrow string or binary array, which must not contain nulls."""
        column = column.cast(pa.large_binary())
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[bytes]:
        return (
            self.data[start:stop].tobytes()
            for start, stop in pairwise(self.offsets.tolist())
        )

    def to_arrow(self) -> pa.LargeBinaryArray:
        """Return a zero-copy view as an Arrow binary array."""
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def slices(self, max_bytes: int = SLICE_BYTES) -> Iterator[tuple[slice, "Texts"]]:
        """Yield size-limited batches of whole texts with their row ranges. An oversized text gets its own batch."""
        for rows in batch_segments(self.offsets, max_bytes):
            offsets = self.offsets[rows.start : rows.stop + 1]
            yield rows, Texts(self.data[offsets[0] : offsets[-1]], offsets - offsets[0])

    def parts(self, max_bytes: int = SLICE_BYTES) -> Iterator[tuple[slice, "Texts"]]:
        """Like ``slices``, but split an oversized text into parts with the same row range, for sums over words.

        A part ends before whitespace, or at a character boundary if it has none. ``max_bytes`` must be at least 4.
        """
        for rows, remaining in self.slices(max_bytes):
            while len(remaining.data) > max_bytes:
                lookahead = _wrap_single_text(remaining.data[1 : max_bytes + 1])
                is_space = lookahead.white_space()
                is_boundary = (
                    is_space if is_space.any() else lookahead.data & 0xC0 != 0x80
                )
                split_at = max_bytes - int(is_boundary[::-1].argmax())
                yield rows, _wrap_single_text(remaining.data[:split_at])
                remaining = _wrap_single_text(remaining.data[split_at:])
            yield rows, remaining

    def white_space(self) -> np.ndarray:
        """Return a mask of the ASCII whitespace bytes."""
        return (self.data == SPACE_BYTE) | self.between("\t", "\r")

    def between(self, low: str, high: str) -> np.ndarray:
        """Return a mask of the bytes within an inclusive range of ASCII characters."""
        return self.data - np.uint8(ord(low)) <= ord(high) - ord(low)

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the bytes selected by ``mask`` in each text."""
        return segment_sums(mask, self.offsets)

    def words(self) -> tuple["Texts", np.ndarray]:
        """Split on ASCII whitespace, returning all words and the offsets that delimit each text's words."""
        in_word = ~self.white_space()
        is_start = in_word.copy()
        is_start[1:] &= ~in_word[:-1]
        text_starts = self.offsets[self.offsets < len(in_word)]
        is_start[text_starts] = in_word[text_starts]
        data = self.data[in_word]
        return Texts(
            data, np.append(np.flatnonzero(is_start[in_word]), len(data))
        ), lengths_to_offsets(self.count(is_start))

    def letters(self, margin: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """Normalise the texts to lowercase letters, returning their code points and the text offsets.

        Each text is left-padded with ``margin`` spaces, and each run of letters is followed by a single space.
        """
        strings = [
            f"{' ' * margin}{text.decode(errors='replace').lower()} " for text in self
        ]
        offsets = lengths_to_offsets([len(string) for string in strings])
        codes = np.frombuffer("".join(strings).encode("utf-32-le"), "<u4")
        is_letter = _build_letter_table()[codes]
        mask = is_letter.copy()
        mask[1:] |= is_letter[:-1]
        mask[concat_ranges(offsets[:-1], np.full(len(self), margin))] = True
        return np.where(is_letter, codes, SPACE_BYTE)[mask].astype(
            np.uint64
        ), lengths_to_offsets(segment_sums(mask, offsets))


def to_utf8_bytes(text: Column | str) -> Column:
    """Cast a text column to binary, treating null as an empty string."""
    return F.coalesce(text, F.lit("")).cast("binary")


def map_texts(
    kernel: Callable[[Texts], pa.Array], text: Column | str, return_type: str
) -> Column:
    """Apply ``kernel`` to a text column as an Arrow UDF, one slice at a time, producing one value per text."""

    @F.arrow_udf(return_type)
    def apply(column: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [kernel(texts) for _, texts in Texts.of(column).slices()]
        )

    ship_package(SparkSession.active())
    return apply(to_utf8_bytes(text))


def to_struct_array(fields: dict[str, np.ndarray | pa.Array]) -> pa.StructArray:
    """Combine named columns into a struct array that a kernel can return."""
    return pa.record_batch(fields).to_struct_array()


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of ``struct`` as a top-level column. The struct is evaluated only once."""
    return df.withColumns(
        {name: struct[name] for name in df.select(struct).schema[0].dataType.names}
    )


def _wrap_single_text(data: np.ndarray) -> Texts:
    return Texts(data, np.array([0, len(data)]))


@cache
def _build_letter_table() -> np.ndarray:
    return np.char.isalpha(np.arange(_NUM_CODE_POINTS, dtype=np.uint32).view("U1"))
