"""Build suffix arrays and longest common prefix (LCP) arrays by external-memory induced sorting.

Based on Nong, Zhang and Chan, "Linear Suffix Array Construction by Almost Pure Induced-Sorting" (2009), and Bingmann,
Fischer and Osipov, "Inducing Suffix and LCP Arrays in External Memory" (2013).

A suffix is *L-type* if the next one is smaller and *S-type* otherwise; an *LMS* (leftmost S-type) suffix is an S-type
suffix that follows an L-type one. Given the sorted LMS suffixes, an ascending pass induces the rank of each L-type
suffix from its successor, and a descending pass does the same for the S-type suffixes. Each pass drains a disk-backed
priority queue whose entries include the LCP with their neighbour. The LMS suffixes themselves are sorted by naming the
LMS substrings between them and recursing on the reduced text of names, which is at most half as long.

Every step processes a bounded chunk. The text and its derived tables are memory-mapped once they exceed the memory
budget, so lookups in them use random I/O, whereas the queues use sequential I/O.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow.compute as pc

from staycast.llm.arrays import lengths_to_offsets, owners, concat_ranges
from staycast.llm.repeats.spill import ScratchSpace, SpillingPriorityQueue
from staycast.llm.texts import Texts

_BATCH_BITS = 15

# Batches of LMS suffixes: (rank among the LMS suffixes, text position, LCP with the previous one).
SeedBatches = Iterable[tuple[np.ndarray, np.ndarray, np.ndarray]]


def build_suffix_array(
    text: np.ndarray, alphabet: int, max_lcp: int, scratch: ScratchSpace
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array of ``text`` and each suffix's LCP with the previous one, capped at ``max_lcp``.

    ``text`` must be non-empty, with all symbols in ``range(alphabet)``.
    """
    level = _RecursionLevel(text, alphabet, scratch)
    names, n_names = level.name_stretches()
    if n_names < len(names):
        reduced_sa, reduced_lcp = build_suffix_array(
            names, n_names, (max_lcp + 1) // 2, scratch
        )
    else:
        reduced_sa = scratch.zeros(len(names), level.index)
        reduced_lcp = scratch.zeros(len(names), np.uint8)
        for low, high in scratch.chunks(len(names)):
            reduced_sa[names[low:high]] = np.arange(low, high)
    del names
    return level.induce(
        level.sorted_valleys(reduced_sa, reduced_lcp, max_lcp), max_lcp, counting=True
    )


class _RecursionLevel:
    """The text at one recursion level, with the lookup tables used by the induction passes.

    A *bucket* holds the suffixes of the same type (L or S) that begin with an equally long run of the same symbol.
    This lets a whole run be placed in one step, and gives adjacent buckets a known LCP. Bucket 0 is reserved for the
    empty suffix, which is the smallest LMS suffix.

    In attribute and method names, ``valley`` means an LMS suffix, ``stretch`` an LMS substring and ``falling`` L-type.
    """

    def __init__(self, text: np.ndarray, alphabet: int, scratch: ScratchSpace):
        self.text = text
        self.size = len(text)
        self.scratch = scratch
        self.index = np.int32 if self.size < 2**30 else np.int64
        runs, self.run_before = self._measure_runs()
        self.is_valley = scratch.zeros(self.size + 1, bool)
        for low, high in scratch.chunks(self.size + 1):
            self.is_valley[low:high] = (runs[low:high] < 0) & (
                self.run_before[low:high] > 0
            )
        lms_chunks = (
            np.flatnonzero(self.is_valley[low:high]) + low
            for low, high in scratch.chunks(self.size + 1)
        )
        self.valleys = scratch.concatenate(lms_chunks, self.index)

        first_bucket, max_l_run = self._lay_out_buckets(runs, alphabet)
        self.n_buckets = int(first_bucket[-1])
        # Downcast these two arrays: the induction passes access them randomly, which is faster when they are small.
        self.run_before = self._narrowed(
            self.run_before, -1 - max(int(runs.max()), -int(runs.min()))
        )
        self.bucket = self._narrowed(
            self._assign_buckets(runs, first_bucket), -self.n_buckets
        )
        is_l_type, self.repetitions, self.seam, self.edge = self._describe_buckets(
            first_bucket, max_l_run
        )
        self.suffixes_before, self.falling_before, self.valleys_before = (
            self._count_buckets(is_l_type)
        )

    def name_stretches(self) -> tuple[np.ndarray, int]:
        """Return the name (dense rank) of each LMS substring, and the number of distinct names."""
        fits_in_memory = 2 * self.bucket.nbytes <= self.scratch.array_bytes
        return self._name_by_sorting() if fits_in_memory else self._name_by_inducing()

    def sorted_valleys(
        self, reduced_sa: np.ndarray, reduced_lcp: np.ndarray, max_lcp: int
    ) -> SeedBatches:
        """Yield the LMS suffixes in ``reduced_sa`` order, with their LCPs converted from names to symbols."""
        yield np.zeros(1, int), self.valleys[-1:], np.zeros(1, int)
        for low, high in self.scratch.chunks(len(reduced_sa)):
            current = reduced_sa[low:high]
            previous = np.append(
                reduced_sa[low - 1] if low else len(reduced_sa), current[:-1]
            )
            starts = self.valleys[current]
            lcp = np.minimum(
                self.valleys[current + reduced_lcp[low:high]] - starts, max_lcp
            )
            yield np.arange(low, high) + 1, starts, self._extend(
                starts, self.valleys[previous], lcp, max_lcp
            )

    def induce(
        self, seeds: SeedBatches, max_lcp: int, counting: bool
    ) -> tuple[np.ndarray, np.ndarray]:
        """Induce the order of all suffixes from the LMS ``seeds``, and return it with the LCP array.

        If ``counting`` is false, matching symbols do not increase the LCP, which then only indicates whether two
        adjacent suffixes are equal up to their next LMS position.
        """
        l_pass = _InductionPass(self, True, max_lcp, counting)
        for ranks, starts, lcp in seeds:
            buckets = self.bucket.take(starts)
            lcp = np.maximum(lcp, l_pass.capped(self.seam.take(buckets)))
            l_pass.queue.push(ranks + self.falling_before.take(buckets), starts, lcp)
        suffix_array, lcp = l_pass.run()
        del l_pass

        s_pass = _InductionPass(self, False, max_lcp, counting)
        for low, high in self.scratch.chunks(int(self.falling_before[-1])):
            l_ranks = np.arange(low, high)
            buckets = _segment_ids_between(self.falling_before, low, high)
            indices = l_ranks + self.valleys_before[buckets]
            is_last_in_bucket = l_ranks + 1 == self.falling_before[1:][buckets]
            next_lcp = np.where(
                is_last_in_bucket,
                s_pass.capped(self.edge[1:][buckets]),
                lcp[1:][indices],
            )
            ranks = (
                l_ranks - self.falling_before[buckets] + self.suffixes_before[buckets]
            )
            s_pass.queue.push(self.size - 1 - ranks, suffix_array[indices], next_lcp)
        del suffix_array, lcp
        suffix_array, lcp = s_pass.run()
        return suffix_array[::-1], lcp[:0:-1]

    def _name_by_sorting(self) -> tuple[np.ndarray, int]:
        """Name LMS substrings by sorting the distinct ones in memory, which is fastest as they are short and repetitive."""
        inner_lms = self.valleys[1:-1]
        big_endian_dtype = self.bucket.dtype.newbyteorder(">")
        symbols = np.insert(self.bucket, inner_lms, self.bucket[inner_lms])[
            self.valleys[0] :
        ].astype(big_endian_dtype)
        lms_substrings = Texts(
            symbols.view(np.uint8),
            lengths_to_offsets(np.diff(self.valleys) + 1) * symbols.itemsize,
        )
        encoded = lms_substrings.to_arrow().dictionary_encode()
        ranks = pc.rank(encoded.dictionary).to_numpy().astype(self.index) - 1
        return ranks[encoded.indices.to_numpy()], len(ranks)

    def _name_by_inducing(self) -> tuple[np.ndarray, int]:
        suffix_array, equals_previous = self.induce(
            self._valleys_by_bucket(), 1, counting=False
        )
        name_at = self._zeros(self.size // 2 + 1)
        n_names, n_classes, last_class = 0, 0, 0
        for low, high in self.scratch.chunks(self.size):
            classes = n_classes + np.cumsum(equals_previous[low:high] == 0)
            lms_indices = np.flatnonzero(self.is_valley.take(suffix_array[low:high]))
            n_classes = classes[-1]
            if len(lms_indices):
                counts = n_names + np.cumsum(
                    np.diff(classes[lms_indices], prepend=last_class) > 0
                )
                name_at[suffix_array[low:high][lms_indices] >> 1] = counts - 1
                n_names = int(counts[-1])
                last_class = classes[lms_indices[-1]]
        names = (
            name_at[self.valleys[low:high] >> 1]
            for low, high in self.scratch.chunks(len(self.valleys) - 1)
        )
        return self.scratch.concatenate(names, self.index), n_names

    def _zeros(self, size: int) -> np.ndarray:
        return self.scratch.zeros(size, self.index)

    def _narrowed(self, values: np.ndarray, bound: int) -> np.ndarray:
        downcast = self.scratch.zeros(len(values), np.min_scalar_type(bound))
        downcast[:] = values
        return downcast

    def _measure_runs(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the remaining run length at each position, and the length of the run that ends just before it.

        Lengths are negative for S-type runs.
        """
        runs = self._zeros(self.size + 1)
        run_before = self._zeros(self.size + 1)
        runs[-2:], run_before[-1] = (1, -1), 1
        for low, high in reversed(self.scratch.chunks(self.size - 1)):
            symbols = self.text[low:high]
            next_symbols = self.text[low + 1 : high + 1]
            signs = (symbols > next_symbols).view(np.int8) - (
                symbols < next_symbols
            ).view(np.int8)
            runs[low:high] = run_before[low + 1 : high + 1] = signs
            ties = np.flatnonzero(signs == 0) + low
            run_starts = ties[np.diff(ties, prepend=-2) > 1]
            run_ends = ties[np.diff(ties, append=high + 1) > 1] + 1
            tie_ends = np.repeat(run_ends, run_ends - run_starts)
            runs[ties] = runs[tie_ends] + np.sign(runs[tie_ends]) * (tie_ends - ties)
            run_before[run_starts + np.abs(runs[run_starts])] = runs[run_starts]
        return runs, run_before

    def _lay_out_buckets(
        self, runs: np.ndarray, alphabet: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each symbol's first bucket and the length of its longest L-type run.

        L-type runs sort by ascending length, and S-type runs by descending length.
        """
        max_l_run = self._zeros(alphabet)
        first_bucket = self._zeros(alphabet + 1)
        for low, high in self.scratch.chunks(self.size):
            symbols = self.text[low:high].astype(np.intp)
            np.maximum.at(max_l_run, symbols, runs[low:high])
            np.maximum.at(first_bucket[1:], symbols, -runs[low:high])
        first_bucket[0] = 1
        first_bucket[1:] += max_l_run
        return self._accumulate(first_bucket), max_l_run

    def _assign_buckets(self, runs: np.ndarray, first_bucket: np.ndarray) -> np.ndarray:
        """Return the bucket of each position, overwriting ``runs`` in place."""
        for low, high in self.scratch.chunks(self.size):
            is_s_type = runs[low:high] < 0
            runs[low:high] += (
                first_bucket[self.text[low:high].astype(np.intp) + is_s_type]
                - ~is_s_type
            )
        runs[-1] = 0
        return runs

    def _describe_buckets(
        self, first_bucket: np.ndarray, max_l_run: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return each bucket's L-type flag, its run length, and its LCPs with two other buckets.

        These are the last L-type bucket of the same symbol (stored as ``seam``) and the previous bucket (``edge``).
        """
        is_l_type = self.scratch.zeros(self.n_buckets, bool)
        run_lengths, last_l_lcp, previous_lcp = (
            self._zeros(self.n_buckets + 1) for _ in range(3)
        )
        for low, high in self.scratch.chunks(self.n_buckets - 1):
            buckets = np.arange(low + 1, high + 1)
            symbols = _segment_ids_between(first_bucket, low + 1, high + 1)
            offset = buckets - first_bucket[symbols]
            longest = max_l_run[symbols]
            length = np.where(
                offset < longest, offset + 1, first_bucket[symbols + 1] - buckets
            )
            is_l_type[buckets], run_lengths[buckets], last_l_lcp[buckets] = (
                offset < longest,
                length,
                np.minimum(longest, length),
            )
            previous_lcp[buckets] = np.where(
                offset <= longest, np.minimum(offset, length), length
            )
        return is_l_type, run_lengths, last_l_lcp, previous_lcp

    def _count_buckets(self, is_l_type: np.ndarray) -> Iterator[np.ndarray]:
        """Count all suffixes, L-type suffixes and LMS suffixes before each bucket. Each array ends with its total."""
        suffix_counts, l_counts, lms_counts = (
            self._zeros(self.n_buckets + 1) for _ in range(3)
        )
        for low, high in self.scratch.chunks(self.size):
            np.add.at(suffix_counts[1:], self.bucket[low:high], self.index(1))
        for low, high in self.scratch.chunks(len(self.valleys)):
            np.add.at(
                lms_counts[1:], self.bucket[self.valleys[low:high]], self.index(1)
            )
        np.multiply(suffix_counts[1:], is_l_type, out=l_counts[1:])
        return map(self._accumulate, (suffix_counts, l_counts, lms_counts))

    def _accumulate(self, counts: np.ndarray) -> np.ndarray:
        for low, high in self.scratch.chunks(len(counts)):
            counts[low:high] = np.cumsum(counts[low:high]) + (
                counts[low - 1] if low else 0
            )
        return counts

    def _valleys_by_bucket(self) -> SeedBatches:
        """Yield the LMS suffixes ranked by bucket only, treating those in the same bucket as equal."""
        used_slots = self._zeros(self.n_buckets)
        batch_size = min(self.scratch.chunk, 1 << _BATCH_BITS)
        for low in range(0, len(self.valleys), batch_size):
            starts = self.valleys[low : low + batch_size]
            indices, buckets, group_starts, counts = _group_by_bucket(
                self.bucket[starts], np.arange(len(starts)), self.n_buckets
            )
            slots = (used_slots[buckets] - group_starts).repeat(counts) + np.arange(
                len(starts)
            )
            used_slots[buckets] += counts
            yield slots + self.valleys_before[buckets].repeat(counts), starts[
                indices
            ], slots > 0

    def _extend(
        self, left: np.ndarray, right: np.ndarray, lcp: np.ndarray, max_lcp: int
    ) -> np.ndarray:
        """Extend the known LCP of each suffix pair in place, up to the first mismatch or ``max_lcp``."""
        limit = np.minimum(self.size - np.maximum(left, right), max_lcp)
        pairs = np.flatnonzero(lcp < limit)
        while len(pairs):
            known_lcp = lcp[pairs]
            pairs = pairs[
                self.text.take(left[pairs] + known_lcp)
                == self.text.take(right[pairs] + known_lcp)
            ]
            lcp[pairs] += 1
            pairs = pairs[lcp[pairs] < limit[pairs]]
        return lcp


class _InductionPass:
    """One induced-sorting pass in rank order, where each popped suffix enqueues the suffixes of the run before it.

    The LCP of two adjacent suffixes in a bucket is the bucket's run length plus the LCP of their successors, which is
    the minimum LCP popped between those two successors.
    """

    def __init__(
        self, level: _RecursionLevel, ascending: bool, max_lcp: int, counting: bool
    ):
        self._level = level
        self._upward = ascending
        self._cap = max_lcp
        self._counting = counting
        self._common_type = np.min_scalar_type(2 * max_lcp + 1)
        size = (
            int(level.falling_before[-1]) + len(level.valleys)
            if ascending
            else level.size
        )
        self.queue = SpillingPriorityQueue(
            size, level.index, self._common_type, level.scratch
        )
        self._edge = level.edge if ascending else level.edge[1:]
        # Per bucket: the next free rank, and the rank after the last suffix that induced into it (0 if none has).
        self._next_rank = level.scratch.zeros(level.n_buckets, level.index)
        self._resume = level.scratch.zeros(level.n_buckets, level.index)
        if ascending:
            np.add(
                level.falling_before[:-1],
                level.valleys_before[:-1],
                out=self._next_rank,
            )
        else:
            np.subtract(level.size, level.suffixes_before[1:], out=self._next_rank)
        # Per LCP value: the last rank in earlier batches whose LCP was at most that value.
        self._last_within = np.full(max_lcp + 1, -1, level.index)

    def capped(self, n_symbols: np.ndarray) -> np.ndarray:
        """Return the capped LCP contribution of ``n_symbols`` matching symbols, or 0 if ``counting`` is false."""
        return np.minimum(n_symbols, self._cap if self._counting else 0).astype(
            self._common_type
        )

    def run(self) -> tuple[np.ndarray, np.ndarray]:
        """Drain the queue and return the suffixes and their LCPs in pop order. The LCP array has a trailing 0."""
        level = self._level
        suffix_array = level.scratch.zeros(self.queue.size, level.index)
        lcp_array = level.scratch.zeros(self.queue.size + 1, self._common_type)
        for rank, suffixes, lcp in self.queue.drain(
            min(level.scratch.chunk, 1 << _BATCH_BITS)
        ):
            stop = rank + len(suffixes)
            suffix_array[rank:stop], lcp_array[rank:stop] = suffixes, lcp
            for sources, distances in self._predecessors(suffixes):
                self._enqueue(
                    rank, suffixes, lcp_array[rank : stop + 1], sources, distances
                )
            self._last_within.put(lcp, np.arange(rank, stop, dtype=level.index))
            np.maximum.accumulate(self._last_within, out=self._last_within)
        return suffix_array, lcp_array

    def _predecessors(
        self, suffixes: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray | int]]:
        """Yield the suffixes to enqueue in bounded chunks, as (source index in the batch, distance before the source)."""
        lengths = self._level.run_before.take(suffixes)
        sources = (lengths > 0 if self._upward else lengths < 0).nonzero()[0]
        lengths = np.abs(lengths[sources], dtype=self._level.index)
        offset = 0
        while len(sources):
            if lengths.max() == offset + 1:
                yield sources, offset + 1
                return
            step = max(self._level.scratch.chunk // len(sources), 1)
            counts = np.minimum(lengths - offset, step)
            yield sources.repeat(counts), concat_ranges(offset + 1, counts)
            offset += step
            sources = sources[lengths > offset]
            lengths = lengths[lengths > offset]

    def _enqueue(
        self,
        rank: int,
        suffixes: np.ndarray,
        lcp: np.ndarray,
        sources: np.ndarray,
        distances: np.ndarray | int,
    ) -> None:
        level = self._level
        target_buckets = level.bucket.take(suffixes[sources] - distances)
        sources, buckets, group_starts, counts = _group_by_bucket(
            target_buckets, sources, level.n_buckets
        )
        run_lengths = level.repetitions[buckets]
        resume_rank = self._resume[buckets]
        next_rank = self._next_rank[buckets]

        induced_lcp = np.empty(len(sources), self._common_type)
        induced_lcp[1:] = np.minimum.reduceat(lcp[1:], sources)[:-1]
        min_lcp_before_batch = self._last_within.searchsorted(resume_rank)
        induced_lcp[group_starts] = np.minimum(
            min_lcp_before_batch, np.minimum.accumulate(lcp)[sources[group_starts]]
        )
        if self._counting:
            induced_lcp = np.minimum(
                induced_lcp + self.capped(run_lengths).repeat(counts), self._cap
            )
        new_groups = (resume_rank == 0).nonzero()[0]
        induced_lcp[group_starts[new_groups]] = self.capped(
            self._edge[buckets[new_groups]]
        )

        ranks = (next_rank - group_starts).repeat(counts) + np.arange(len(sources))
        self.queue.push(
            ranks, suffixes[sources] - run_lengths.repeat(counts), induced_lcp
        )
        self._next_rank[buckets] = next_rank + counts
        self._resume[buckets] = sources[group_starts + counts - 1] + (rank + 1)


def _group_by_bucket(
    buckets: np.ndarray, indices: np.ndarray, n_buckets: int
) -> tuple[np.ndarray, ...]:
    """Return the batch ``indices`` sorted by bucket, the distinct buckets, and each group's start and size."""
    key_type = np.uint32 if n_buckets << _BATCH_BITS < 2**32 else np.int64
    keys = buckets.astype(key_type) << _BATCH_BITS | indices.astype(key_type)
    keys.sort()
    buckets = keys >> _BATCH_BITS
    is_boundary = np.ones(len(keys) + 1, bool)
    np.not_equal(buckets[1:], buckets[:-1], out=is_boundary[1:-1])
    bounds = is_boundary.nonzero()[0]
    starts = bounds[:-1]
    return (
        (keys & (1 << _BATCH_BITS) - 1).astype(np.intp),
        buckets[starts].astype(np.intp),
        starts,
        bounds[1:] - starts,
    )


def _segment_ids_between(offsets: np.ndarray, low: int, high: int) -> np.ndarray:
    """Return ``owners(offsets)[low:high]`` without computing the full array."""
    first, last = (
        np.searchsorted(offsets, np.array([low, high - 1], offsets.dtype), "right") - 1
    )
    return first + owners(np.clip(offsets[first : last + 2], low, high))
