"""Find the first occurrence of every window in a shard of passages, using the shard's suffix array."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from staycast.llm.arrays import owners
from staycast.llm.repeats.induction import build_suffix_array
from staycast.llm.repeats.spill import ScratchSpace, ArrayBuilder
from staycast.llm.texts import Texts

FIRST_RUNS_SCHEMA = "doc BIGINT, variant INT, start INT, stop INT"

_BYTE_ALPHABET_SIZE = 256
_LOCATION_DTYPE = np.dtype(
    [("doc", np.int64), ("variant", np.int32), ("start", np.int32)]
)


def first_occurrences(
    batches: Iterator[pa.RecordBatch], window: int, array_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield the runs of windows with no earlier occurrence, as ``FIRST_RUNS_SCHEMA``. Passages must be in corpus order."""
    scratch = ScratchSpace(array_bytes)
    text, is_window_start, offsets, locations = _read_shard(batches, window, scratch)
    if not len(text):
        return
    is_first = _mark_first_occurrences(
        *build_suffix_array(text, _BYTE_ALPHABET_SIZE, window, scratch),
        is_window_start,
        window,
        scratch
    )
    for low, high in scratch.chunks(len(text)):
        boundaries = (
            np.flatnonzero(np.diff(is_first[low:high], prepend=False, append=False))
            + low
        )
        starts, stops = boundaries[0::2], boundaries[1::2]
        passage_indices = np.searchsorted(offsets, starts, "right") - 1
        doc, variant, start = (
            locations[name][passage_indices] for name in _LOCATION_DTYPE.names
        )
        shift = start - offsets[passage_indices]
        bounds = {
            "start": (starts + shift).astype(np.int32),
            "stop": (stops + shift).astype(np.int32),
        }
        yield pa.record_batch({"doc": doc, "variant": variant, **bounds})


def _read_shard(
    batches: Iterator[pa.RecordBatch], window: int, scratch: ScratchSpace
) -> list[np.ndarray]:
    """Return the concatenated passages, a mask of valid window starts, and each passage's offset and corpus location."""
    builders = text, is_window_start, offsets, locations = [
        ArrayBuilder(scratch, dtype)
        for dtype in (np.uint8, bool, np.int64, _LOCATION_DTYPE)
    ]
    for batch in batches:
        locations.append(
            np.rec.fromarrays(
                [batch[name].to_numpy() for name in _LOCATION_DTYPE.names],
                _LOCATION_DTYPE,
            )
        )
        for _, passages in Texts.of(batch["content"]).slices():
            remaining_bytes = passages.offsets[1:][
                owners(passages.offsets)
            ] - np.arange(len(passages.data))
            is_window_start.append(remaining_bytes >= window)
            offsets.append(passages.offsets[:-1] + text.size)
            text.append(passages.data)
    return [builder.finish() for builder in builders]


def _mark_first_occurrences(
    suffix_array: np.ndarray,
    lcp: np.ndarray,
    is_window_start: np.ndarray,
    window: int,
    scratch: ScratchSpace,
) -> np.ndarray:
    """Mark the earliest of each group of identical windows. Groups are contiguous in the suffix array and may span chunks."""
    sentinel = len(suffix_array)
    is_first = scratch.zeros(sentinel + 1, bool)
    earliest = sentinel
    for low, high in scratch.chunks(len(suffix_array)):
        starts = np.where(
            is_window_start.take(suffix_array[low:high]),
            suffix_array[low:high],
            sentinel,
        )
        group_starts = np.flatnonzero(np.append(True, lcp[low:high] < window))
        minima = np.minimum.reduceat(np.append(earliest, starts), group_starts)
        is_first[minima[:-1]], earliest = True, minima[-1]
    is_first[earliest] = True
    return is_first
