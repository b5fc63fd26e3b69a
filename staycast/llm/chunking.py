"""Document fingerprinting with content-defined chunking.

A rolling gear hash selects boundaries, so an insertion affects only nearby chunks. Chunk sizes are normalised as in
Xia et al., "FastCDC" (2016): the boundary condition is stricter before the normal size and looser after it.

A fingerprint is the sorted set of a text's chunks, each encoded as a BIGINT with a digest in the high 48 bits and the
chunk length in the low 16 bits.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from staycast.errors import OptionError
from staycast.llm.texts import Texts, map_texts

_LENGTH_MASK = 0xFFFF
# The hash shifts by one bit per byte, so its window size in bytes equals its width in bits.
_GEAR_BITS = 16
_GEAR_TABLE = np.array(
    [xxh3_64_intdigest(bytes([byte])) % 2**_GEAR_BITS for byte in range(256)], np.uint16
)
_NORMALISATION = 2


@dataclass(frozen=True)
class ChunkSizes:
    """Minimum, normal and maximum chunk sizes in bytes. Only a text's last chunk may be shorter than ``least``."""

    least: int = 16
    normal: int = 64
    most: int = 256

    def __post_init__(self) -> None:
        if not _GEAR_BITS <= self.least < self.normal <= self.most <= _LENGTH_MASK:
            raise OptionError(
                f"Chunk sizes must ascend from {_GEAR_BITS} to {_LENGTH_MASK} at most: {self}"
            )


def fingerprint(text: Column | str, sizes: ChunkSizes = ChunkSizes()) -> Column:
    """Compute the fingerprint of each text as ``ARRAY<BIGINT>``. Null or empty text yields an empty array."""

    def fingerprint_batch(texts: Texts) -> pa.Array:
        fingerprints = [
            sorted(
                {
                    xxh3_64_intdigest(chunk) & ~_LENGTH_MASK | len(chunk)
                    for chunk in chunks
                }
            )
            for chunks in split_texts(texts, sizes)
        ]
        return pa.array(fingerprints, pa.list_(pa.uint64())).view(pa.list_(pa.int64()))

    return map_texts(fingerprint_batch, text, "ARRAY<BIGINT>")


def containment(query: Column | str, reference: Column | str) -> Column:
    """Return the fraction of the ``query`` fingerprint's bytes that are in chunks shared with ``reference``.

    An empty ``query`` yields 1 if ``reference`` is also empty, and 0 otherwise.
    """
    shared_fraction = F.try_divide(
        _total_chunk_bytes(F.array_intersect(query, reference)),
        _total_chunk_bytes(query),
    )
    return F.coalesce(shared_fraction, (F.size(reference) == 0).cast("double"))


def fingerprint_to_hex(chunks: Column | str) -> Column:
    """Format a fingerprint as a string with 16 hexadecimal digits per chunk."""
    return F.lower(
        F.array_join(
            F.transform(chunks, lambda chunk: F.lpad(F.hex(chunk), 16, "0")), ""
        )
    )


def split_texts(texts: Texts, sizes: ChunkSizes) -> list[list[bytes]]:
    """Split each text into content-defined chunks."""
    hashes = _gear_hashes(texts.data)
    data = texts.data.tobytes()
    base_threshold = 2**_GEAR_BITS // (sizes.normal - sizes.least)
    # Byte i of each mask indicates whether a chunk may end before byte i of the data.
    strict_mask = b"\0" + (hashes < base_threshold // _NORMALISATION).tobytes()
    loose_mask = (
        b"\0"
        + (hashes < min(base_threshold * _NORMALISATION, 2**_GEAR_BITS - 1)).tobytes()
    )

    result = []
    for start, end in pairwise(texts.offsets.tolist()):
        result.append(chunks := [])
        while start < end:
            boundary = strict_mask.find(1, start + sizes.least, start + sizes.normal)
            if boundary < 0:
                boundary = loose_mask.find(1, start + sizes.normal, start + sizes.most)
            stop = min(boundary if boundary >= 0 else start + sizes.most, end)
            chunks.append(data[start:stop])
            start = stop
    return result


def _gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute ``hash = (hash << 1) + gear[byte]`` after each byte, vectorised by doubling the window size."""
    hashes, window_size = _GEAR_TABLE[data], 1
    while window_size < _GEAR_BITS:
        hashes[window_size:] += hashes[:-window_size] << window_size
        window_size *= 2
    return hashes


def _total_chunk_bytes(chunks: Column | str) -> Column:
    return F.aggregate(
        chunks,
        F.lit(0).cast("long"),
        lambda acc, chunk: acc + chunk.bitwiseAND(_LENGTH_MASK),
    )
