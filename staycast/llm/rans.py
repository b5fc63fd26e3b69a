"""Encode and decode blocks of token ids with a static range asymmetric numeral system (rANS).

See Duda, "Asymmetric Numeral Systems" (2013), and Giesen, "Interleaved Entropy Coders" (2014). Token ``i`` of a block
belongs to lane ``i % lanes``. Each lane has a 64-bit state and all lanes share one stream of 32-bit words, so each step
codes one token per lane. Decoding a block requires only the frequency table. The layout is little-endian:

    header       "RANS", tokens, lanes, steps per segment (u32 each)
    checkpoints  per segment: first word (u32), CRC-32 of its ids as u32 (u32), the lanes' states (u64 each)
    words        u32 each
    trailer      CRC-32 of all of the above (u32)

Decoding can start at any checkpoint, so segments can also be read independently or in parallel.
"""

import struct
import zlib
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from staycast.errors import DataQualityError, OptionError
from staycast.llm.arrays import lengths_to_offsets

PRECISION = 20
MAX_LANES = 1024
STEPS_PER_SEGMENT = 512

_MAGIC = b"RANS"
_HEADER = struct.Struct("<4sIII")
_TRAILER = struct.Struct("<I")
_WORD_BITS = 32
_STATE_LOWER_BOUND = 1 << _WORD_BITS
# Each lane adds eight bytes per checkpoint, so it needs enough tokens to amortise that overhead.
_MIN_LANE_TOKENS = 256


@dataclass(frozen=True)
class FrequencyTable:
    """Token frequencies normalised to sum to ``2 ** PRECISION``. Ids with frequency 0 cannot be encoded."""

    frequencies: np.ndarray

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> "FrequencyTable":
        """Build a table proportional to ``counts``, with a frequency of at least 1 for each id that occurs."""
        free_slots = (1 << PRECISION) - np.count_nonzero(counts)
        if free_slots < 0:
            raise OptionError(f"At most {1 << PRECISION} different ids can be coded")
        frequencies = (counts > 0) + np.floor(
            counts / max(counts.sum(), 1) * free_slots
        ).astype(np.int64)
        frequencies[counts.argmax()] += (1 << PRECISION) - frequencies.sum()
        return cls(frequencies.astype(np.uint64))

    @cached_property
    def starts(self) -> np.ndarray:
        """The first slot of each id (its exclusive cumulative frequency)."""
        return lengths_to_offsets(self.frequencies)[:-1].astype(np.uint64)

    @cached_property
    def owners(self) -> np.ndarray:
        """The lookup table from slot to token id."""
        ids = np.arange(
            len(self.frequencies), dtype=np.min_scalar_type(len(self.frequencies))
        )
        return np.repeat(ids, self.frequencies.astype(np.int64))


def encode_block(
    ids: np.ndarray, table: FrequencyTable, steps_per_segment: int = STEPS_PER_SEGMENT
) -> bytes:
    """Encode ``ids`` as one block. rANS is last-in, first-out, so the ids are processed in reverse order."""
    ids = ids.astype("<u4")
    if len(ids) and (
        ids.max() >= len(table.frequencies) or not table.frequencies[ids].all()
    ):
        raise DataQualityError("An id has no frequency in the table")
    lanes = int(np.clip(len(ids) // _MIN_LANE_TOKENS, 1, MAX_LANES))
    segment_size = lanes * steps_per_segment
    checkpoints = np.zeros(-(-len(ids) // segment_size), _checkpoint_dtype(lanes))
    states = np.full(lanes, _STATE_LOWER_BOUND, np.uint64)
    encoded_segments = []
    for i in reversed(range(len(checkpoints))):
        segment = ids[i * segment_size : (i + 1) * segment_size]
        encoded_segments.insert(0, _encode_segment(segment, states, table))
        checkpoints["crc"][i], checkpoints["states"][i] = zlib.crc32(segment), states
    checkpoints["first_word"] = lengths_to_offsets(
        [len(words) for words in encoded_segments]
    )[:-1]
    body = b"".join(
        [
            _HEADER.pack(_MAGIC, len(ids), lanes, steps_per_segment),
            checkpoints.tobytes(),
            *encoded_segments,
        ]
    )
    return body + _TRAILER.pack(zlib.crc32(body))


def decode_block(
    block: bytes, table: FrequencyTable, start: int = 0, stop: int | None = None
) -> np.ndarray:
    """Return the ids in ``[start, stop)``, decoding only the segments that contain them.

    Raises ``DataQualityError`` if the block is corrupt or does not match ``table``.
    """
    body = memoryview(block)[: -_TRAILER.size]
    if block[: len(_MAGIC)] != _MAGIC or block[-_TRAILER.size :] != _TRAILER.pack(
        zlib.crc32(body)
    ):
        raise DataQualityError("A block of tokens is damaged")
    _, n_tokens, lanes, steps_per_segment = _HEADER.unpack_from(body)
    segment_size = lanes * steps_per_segment
    stop = n_tokens if stop is None else min(stop, n_tokens)
    checkpoints = np.frombuffer(
        body, _checkpoint_dtype(lanes), -(-n_tokens // segment_size), _HEADER.size
    )
    words = np.frombuffer(body[_HEADER.size + checkpoints.nbytes :], "<u4")

    segments = [np.empty(0, "<u4")]
    for i in range(start // segment_size, -(-stop // segment_size)):
        first_word, crc, states = checkpoints[i]
        segments.append(
            _decode_segment(
                words[first_word:],
                states.copy(),
                table,
                min(segment_size, n_tokens - i * segment_size),
            )
        )
        if zlib.crc32(segments[-1]) != crc:
            raise DataQualityError(
                "A block of tokens does not belong to this frequency table"
            )
    return np.concatenate(segments)[start % segment_size :][: max(stop - start, 0)]


def _checkpoint_dtype(lanes: int) -> np.dtype:
    return np.dtype(
        [("first_word", "<u4"), ("crc", "<u4"), ("states", "<u8", (lanes,))]
    )


def _encode_segment(
    ids: np.ndarray, states: np.ndarray, table: FrequencyTable
) -> np.ndarray:
    """Encode ``ids`` into ``states`` in place, and return the words emitted by renormalisation in decoding order."""
    emitted = []
    for offset in reversed(range(0, len(ids), len(states))):
        step_ids = ids[offset : offset + len(states)].astype(np.intp)
        state = states[: len(step_ids)]
        frequency = table.frequencies[step_ids]
        overflow_lanes = (state >> (64 - PRECISION) >= frequency).nonzero()[0]
        emitted.append(state[overflow_lanes])
        state[overflow_lanes] = emitted[-1] >> _WORD_BITS
        quotient = state // frequency
        state += (quotient << PRECISION) - quotient * frequency + table.starts[step_ids]
    return np.concatenate(emitted[::-1]).astype("<u4")


def _decode_segment(
    words: np.ndarray, states: np.ndarray, table: FrequencyTable, n_tokens: int
) -> np.ndarray:
    ids, words_read = np.empty(n_tokens, "<u4"), 0
    for offset in range(0, n_tokens, len(states)):
        state = states[: n_tokens - offset]
        slot = state & ((1 << PRECISION) - 1)
        ids[offset : offset + len(state)] = step_ids = table.owners[
            slot.view(np.int64)
        ].astype(np.intp)
        state[:] = (
            table.frequencies[step_ids] * (state >> PRECISION)
            + slot
            - table.starts[step_ids]
        )
        underflow_lanes = (state < _STATE_LOWER_BOUND).nonzero()[0][
            : len(words) - words_read
        ]
        state[underflow_lanes] = (
            state[underflow_lanes] << _WORD_BITS
            | words[words_read : words_read + len(underflow_lanes)]
        )
        words_read += len(underflow_lanes)
    return ids
