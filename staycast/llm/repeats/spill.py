"""Arrays and a priority queue that spill to disk when they exceed a memory budget.

Like Spark's own sort spills, the files are private to a single task attempt. They are anonymous temporary files in
the executor's local directory, are deleted on close, and are never read by anything else.
"""

import os
import tempfile
from collections import defaultdict
from collections.abc import Iterable, Iterator
from typing import BinaryIO

import numpy as np
from numpy.typing import DTypeLike

_MAX_CHUNK_SIZE = 1 << 17


class ScratchSpace:
    """Allocator for temporary arrays that limits each array to ``array_bytes`` of memory."""

    def __init__(self, array_bytes: int):
        self.array_bytes = array_bytes
        self.chunk = min(max(array_bytes // 8, 1), _MAX_CHUNK_SIZE)
        self.spilled_tuples = 0

    def chunks(self, size: int) -> list[tuple[int, int]]:
        """Split ``range(size)`` into (start, stop) chunks that are small enough to process in memory."""
        return [
            (start, min(start + self.chunk, size))
            for start in range(0, size, self.chunk)
        ]

    def file(self) -> BinaryIO:
        """Create an empty spill file."""
        local_dirs = os.environ.get("SPARK_LOCAL_DIRS", "").split(",")
        return tempfile.TemporaryFile(
            dir=local_dirs[os.getpid() % len(local_dirs)] or None
        )

    def zeros(self, size: int, dtype: DTypeLike) -> np.ndarray:
        """Allocate a zero-filled array, memory-mapped if it exceeds the budget."""
        if size * np.dtype(dtype).itemsize <= self.array_bytes:
            return np.zeros(size, dtype)
        with self.file() as file:
            return np.asarray(np.memmap(file, dtype, "w+", shape=size))

    def concatenate(self, arrays: Iterable[np.ndarray], dtype: DTypeLike) -> np.ndarray:
        """Concatenate arrays, memory-mapping the result if it exceeds the budget."""
        builder = ArrayBuilder(self, dtype)
        for array in arrays:
            builder.append(array)
        return builder.finish()


class ArrayBuilder:
    """Incrementally builds an array of unknown length, spilling to disk if it exceeds the memory budget."""

    def __init__(self, scratch: ScratchSpace, dtype: DTypeLike):
        self.size = 0
        self._scratch = scratch
        self._dtype = np.dtype(dtype)
        self._parts = [np.empty(0, dtype)]
        self._file: BinaryIO | None = None

    def append(self, values: np.ndarray) -> None:
        """Append values to the array."""
        self._parts.append(values.astype(self._dtype))
        self.size += len(values)
        if self.size * self._dtype.itemsize > self._scratch.array_bytes:
            self._file = self._file or self._scratch.file()
            self._file.writelines(part.tobytes() for part in self._parts)
            self._parts = []

    def finish(self) -> np.ndarray:
        """Return the completed array. The builder cannot be used afterwards."""
        if self._file is None:
            parts, self._parts = self._parts, []
            return np.concatenate(parts)
        with self._file as file:
            file.flush()
            return np.asarray(np.memmap(file, self._dtype, "r"))


class SpillingPriorityQueue:
    """A monotone priority queue of (rank, suffix, LCP) tuples, one for each rank below ``size``.

    LCP is the length of the longest common prefix. The current window of ranks is held in memory and indexed directly
    by rank. Tuples for later windows are buffered, spilled in runs, and read back sequentially when their window
    becomes current.
    """

    def __init__(
        self,
        size: int,
        index_dtype: DTypeLike,
        lcp_dtype: DTypeLike,
        scratch: ScratchSpace,
    ):
        self.size = size
        self._scratch = scratch
        self._tuple = np.dtype(
            [("rank", index_dtype), ("suffix", index_dtype), ("common", lcp_dtype)]
        )
        self._width = max(
            min(size, scratch.array_bytes // np.dtype(index_dtype).itemsize), 1
        )
        self._base = 0
        self._vacant = np.iinfo(lcp_dtype).max
        self._suffixes = np.empty(self._width, index_dtype)
        self._common = np.full(self._width + 1, self._vacant, lcp_dtype)
        self._buffer: list[np.ndarray] = []
        self._buffered = 0
        self._runs: dict[int, list[tuple[int, int]]] = defaultdict(list)
        self._file: BinaryIO | None = None

    def push(self, ranks: np.ndarray, suffixes: np.ndarray, lcps: np.ndarray) -> None:
        """Add tuples. No LCP may equal the maximum value of its dtype, which is the sentinel for an empty slot."""
        if self._width < self.size:
            deferred = ranks >= self._base + self._width
            if deferred.any():
                self._defer(ranks[deferred], suffixes[deferred], lcps[deferred])
                ranks = ranks[~deferred]
                suffixes = suffixes[~deferred]
                lcps = lcps[~deferred]
            ranks = ranks - self._base
        self._suffixes[ranks] = suffixes
        self._common[ranks] = lcps

    def drain(self, limit: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Pop all tuples in rank order, yielding (first rank, suffixes, LCPs) batches of up to ``limit`` tuples.

        A batch ends before the first missing rank, which the caller must push before requesting the next batch.
        """
        for base in range(0, self.size, self._width):
            self._advance(base)
            start = 0
            width = min(self._width, self.size - base)
            while start < width:
                missing = self._common[start : start + limit] == self._vacant
                if missing[0]:
                    raise RuntimeError(f"Nothing was pushed for rank {base + start}")
                stop = start + (int(missing.argmax()) or limit)
                yield base + start, self._suffixes[start:stop], self._common[start:stop]
                start = stop
        if self._file:
            self._file.close()

    def _defer(self, ranks: np.ndarray, suffixes: np.ndarray, lcps: np.ndarray) -> None:
        tuples = np.empty(len(ranks), self._tuple)
        tuples["rank"], tuples["suffix"], tuples["common"] = ranks, suffixes, lcps
        self._buffer.append(tuples)
        self._buffered += len(tuples)
        if self._buffered >= self._scratch.chunk:
            self._flush()

    def _flush(self) -> None:
        if not self._buffer:
            return
        tuples, self._buffer, self._buffered = np.concatenate(self._buffer), [], 0
        tuples = tuples[np.argsort(tuples["rank"] // self._width, kind="stable")]
        self._file = self._file or self._scratch.file()
        for run in np.split(
            tuples, np.flatnonzero(np.diff(tuples["rank"] // self._width)) + 1
        ):
            self._runs[int(run["rank"][0]) // self._width].append(
                (self._file.seek(0, os.SEEK_END), run.nbytes)
            )
            self._file.write(run.tobytes())
        self._scratch.spilled_tuples += len(tuples)

    def _advance(self, base: int) -> None:
        if base == self._base:
            return
        self._flush()
        self._base = base
        self._common.fill(self._vacant)
        for offset, n_bytes in self._runs.pop(base // self._width, []):
            self._file.seek(offset)
            run = np.frombuffer(self._file.read(n_bytes), self._tuple)
            self.push(run["rank"], run["suffix"], run["common"])
