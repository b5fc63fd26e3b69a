"""NumPy helpers for ragged arrays, stored as a flat array of values plus the offsets of the segment boundaries."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# 2^64 divided by the golden ratio: an odd multiplier that mixes every input bit into the high bits.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Return the start offset of each segment, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def owners(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each pair of start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def reduce_segments(
    ufunc: np.ufunc, values: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Reduce each segment of ``values`` with ``ufunc``. Empty segments yield 0, and booleans count as 0 and 1."""
    result = np.zeros(len(offsets) - 1, np.result_type(values, np.int64))
    non_empty = offsets[:-1] < offsets[1:]
    result[non_empty] = ufunc.reduceat(
        values, offsets[:-1][non_empty], dtype=result.dtype
    )
    return result


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each segment of ``values``."""
    return reduce_segments(np.add, values, offsets)


def batch_segments(offsets: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield batches of consecutive segments totalling at most ``limit`` elements. A longer segment gets its own."""
    start = 0
    while start < len(offsets) - 1:
        stop = max(
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def factorize(values: np.ndarray | pa.Array) -> tuple[np.ndarray, int]:
    """Encode values as integer codes from 0 in order of first appearance. Return the codes and the distinct count."""
    encoded = (
        values if isinstance(values, pa.Array) else pa.array(values)
    ).dictionary_encode()
    return encoded.indices.to_numpy().astype(np.int64), len(encoded.dictionary)


def examples(codes: np.ndarray, n_distinct: int) -> np.ndarray:
    """Return the index of one occurrence of each code produced by ``factorize``."""
    indices = np.empty(n_distinct, np.int64)
    indices[codes] = np.arange(len(codes))
    return indices


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective hash to unsigned 64-bit integers."""
    product = values * GOLDEN_RATIO_64
    return product ^ (product >> np.uint64(32))


def as_matrix(lists: pa.Array, width: int) -> np.ndarray:
    """Convert an Arrow array of equal-length lists to a NumPy matrix."""
    return lists.flatten().to_numpy().reshape(len(lists), width)


def as_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Convert segments to an Arrow list array."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
