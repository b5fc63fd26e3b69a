"""Pack documents into training sequences of several context lengths, without padding or a shuffle.

Based on Yao et al., "Hierarchical Balance Packing" (2025). Each document is assigned to the shortest context that fits
it, so short texts avoid the attention cost of long contexts. For each tier, from longest to shortest:

1. pack the tier's pieces using best-fit bin packing;
2. fill the gaps with whole pieces from shorter tiers, then fill any remaining space by splitting the shortest piece;
3. group the sequences into steps with equal token counts and similar attention cost, balanced across replicas.

Partitions are packed independently, one bounded pool of documents at a time. Each has at most one incomplete sequence.
"""

from bisect import bisect_left, bisect_right, insort
from collections import defaultdict, deque
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import chain, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from staycast.errors import OptionError
from staycast.llm.texts import Texts, to_utf8_bytes
from staycast.llm.tokens import Vocabulary
from staycast.operators.sizing import MIN_TASK_BYTES, estimate_size_bytes

_INTEGER_COLUMNS = (
    "doc_id",
    "start",
    "length",
    "doc_tokens",
    "sequence_id",
    "offset",
    "context",
    "step_id",
    "replica",
)
_PIECE_SCHEMA = pa.schema(
    [*((name, pa.int64()) for name in _INTEGER_COLUMNS), ("ids", pa.binary())]
)
_IDS_PER_PARTITION = 1 << 32
_MAX_POOL_DOCUMENTS = 100_000


@dataclass(frozen=True)
class PackingConfig:
    """Packing options: ascending context lengths, tokens per training step, and the number of replicas per step.

    Each task packs about ``pool_tokens`` tokens at a time.
    """

    contexts: tuple[int, ...] = (256, 1024, 4096)
    step_tokens: int = 65_536
    replicas: int = 8
    pool_tokens: int = 4_000_000

    def __post_init__(self) -> None:
        if (
            not self.contexts
            or self.contexts[0] < 1
            or list(self.contexts) != sorted(set(self.contexts))
        ):
            raise OptionError(
                f"Contexts must be positive and ascending: {self.contexts}"
            )
        if self.replicas < 1 or any(
            self.step_tokens % (context * self.replicas) for context in self.contexts
        ):
            raise OptionError(
                "A step must give each replica a whole number of sequences of every context"
            )


@dataclass(frozen=True, slots=True)
class Piece:
    """A contiguous slice of a document's token ids, beginning at offset ``start``."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: np.ndarray

    def __len__(self) -> int:
        return len(self.ids)

    def part(self, start: int, stop: int) -> "Piece":
        """Return a new piece containing a copy of ``ids[start:stop]``."""
        return replace(self, start=self.start + start, ids=self.ids[start:stop].copy())


Sequence = list[Piece]


def pack_documents(
    docs: DataFrame, vocabulary: Vocabulary, tiers: PackingConfig = PackingConfig()
) -> DataFrame:
    """Tokenise and pack documents, returning one row per piece. Every token belongs to exactly one piece.

    Each row has the piece's ``doc_id``, ``start``, ``length`` and ``doc_tokens``; its ``sequence_id`` and ``offset`` in
    that sequence; the sequence's ``context``, ``step_id`` and ``replica``; and the token ``ids`` as little-endian
    uint32. Sequence and step ids are unique but not consecutive. A null or empty text yields only the end-of-text
    token, and rows with a null or duplicate ``doc_id`` are packed normally. The result depends on partitioning but not
    on row order within a partition, so task retries produce the same pieces.
    """
    # Coalesce small partitions, since each partition can end in an incomplete sequence.
    coalesced_df = docs.coalesce(
        min(max(estimate_size_bytes(docs) // MIN_TASK_BYTES, 1), 2**31 - 1)
    )
    texts_df = coalesced_df.select(
        F.col("doc_id").cast("long"), to_utf8_bytes("text").alias("text")
    )
    # Document ids are often clustered by source. Sort by hash so that every pool keeps the partition's source mix.
    sorted_df = texts_df.sortWithinPartitions(F.xxhash64("doc_id"), "doc_id", "text")
    tagged_df = sorted_df.withColumn("partition", F.spark_partition_id())
    return tagged_df.mapInArrow(
        partial(_pack_partition, vocabulary=vocabulary, tiers=tiers),
        from_arrow_schema(_PIECE_SCHEMA),
    )


def pack_pool(
    pieces: Iterable[Piece], contexts: tuple[int, ...]
) -> tuple[list[Sequence], Sequence]:
    """Return sequences that each exactly fill one of ``contexts``, and leftover pieces that fit the longest context."""
    max_context = contexts[-1]
    chunks = (
        piece.part(start, start + max_context)
        for piece in pieces
        for start in range(0, len(piece), max_context)
    )
    pending, packed = sorted(chunks, key=len), []
    for context, shorter_context in zip(contexts[::-1], (*contexts[-2::-1], 0)):
        while (tier_start := bisect_right(pending, shorter_context, key=len)) < len(
            pending
        ):
            open_sequences = deque(_pack_best_fit(pending[tier_start:], context))
            pending = pending[:tier_start]
            while open_sequences:
                sequence = open_sequences.popleft()
                while not _fill_exactly(sequence, pending, context):
                    if not open_sequences:
                        return packed, sequence
                    pending = sorted(open_sequences.pop(), key=len)
                packed.append(sequence)
    return packed, []


def attention_cost(sequence: Sequence) -> int:
    """Return the number of attended token pairs when attention is masked at piece boundaries."""
    return sum(len(piece) ** 2 for piece in sequence)


def _sequence_length(sequence: Sequence) -> int:
    return sum(map(len, sequence))


def _fill_greedily(sequence: Sequence, pending: list[Piece], context: int) -> int:
    """Move the longest pending pieces that fit into the sequence, and return its remaining capacity."""
    remaining = context - _sequence_length(sequence)
    while n_candidates := bisect_right(pending, remaining, key=len):
        sequence.append(pending.pop(n_candidates - 1))
        remaining -= len(sequence[-1])
    return remaining


def _pack_best_fit(pieces: list[Piece], context: int) -> list[Sequence]:
    """Bin-pack pieces sorted by ascending length into sequences, returned fullest first."""
    sequences = []
    while pieces:
        sequences.append([])
        _fill_greedily(sequences[-1], pieces, context)
    return sorted(sequences, key=_sequence_length, reverse=True)


def _fill_exactly(sequence: Sequence, pending: list[Piece], context: int) -> bool:
    """Fill a sequence to exactly ``context`` tokens. Return False if the pending pieces run out first."""
    remaining = _fill_greedily(sequence, pending, context)
    if remaining and not pending:
        return False
    if remaining:
        shortest = pending.pop(0)
        sequence.append(shortest.part(0, remaining))
        insort(pending, shortest.part(remaining, len(shortest)), key=len)
    return True


def _pack_partition(
    batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary, tiers: PackingConfig
) -> Iterator[pa.RecordBatch]:
    first_batch = next(batches, None)
    if first_batch is None:
        return
    batcher = _StepBatcher(
        tiers, first_batch["partition"][0].as_py() * _IDS_PER_PARTITION
    )
    leftover = []
    for pool in _iter_pools(
        chain([first_batch], batches), vocabulary, tiers.pool_tokens
    ):
        packed, leftover = pack_pool(leftover + pool, tiers.contexts)
        yield from batcher.add(packed)
    yield from batcher.add([leftover] if leftover else [], final=True)


def _iter_pools(
    batches: Iterable[pa.RecordBatch], vocabulary: Vocabulary, pool_tokens: int
) -> Iterator[list[Piece]]:
    pool, n_tokens = [], 0
    for batch in batches:
        for doc_id, ids in zip(
            batch["doc_id"].to_pylist(),
            vocabulary.encode(Texts.of(batch["text"])),
            strict=True,
        ):
            pool.append(Piece(doc_id, len(ids), 0, ids))
            n_tokens += len(ids)
            if n_tokens >= pool_tokens or len(pool) >= _MAX_POOL_DOCUMENTS:
                yield pool
                pool, n_tokens = [], 0
    yield pool


class _StepBatcher:
    """Groups sequences into training steps by context length, buffering incomplete steps until the next pool."""

    def __init__(self, tiers: PackingConfig, first_id: int):
        self._tiers = tiers
        self._waiting: dict[int, list[Sequence]] = defaultdict(list)
        self._sequence_ids = count(first_id)
        self._step_ids = count(first_id)

    def add(
        self, sequences: list[Sequence], final: bool = False
    ) -> Iterator[pa.RecordBatch]:
        """Buffer sequences and yield the rows of complete steps. If ``final`` is set, also flush incomplete steps."""
        for sequence in sequences:
            self._waiting[
                self._tiers.contexts[
                    bisect_left(self._tiers.contexts, _sequence_length(sequence))
                ]
            ].append(sequence)
        for context, pending in self._waiting.items():
            pending.sort(key=attention_cost)
            sequences_per_step = self._tiers.step_tokens // context
            rows = []
            while len(pending) >= (1 if final else sequences_per_step):
                rows += self._rows(pending[-sequences_per_step:], context)
                del pending[-sequences_per_step:]
            if rows:
                yield pa.record_batch(list(zip(*rows)), schema=_PIECE_SCHEMA)

    def _rows(self, step: list[Sequence], context: int) -> Iterator[tuple]:
        """Yield a step's rows, assigning its cost-sorted sequences to replicas in snake order to balance the load."""
        step_id = next(self._step_ids)
        replicas = self._tiers.replicas
        for index, sequence in enumerate(step):
            round_idx, slot = divmod(index, replicas)
            replica = replicas - 1 - slot if round_idx % 2 else slot
            sequence_id = next(self._sequence_ids)
            offset = 0
            for piece in sequence:
                doc_fields = piece.doc_id, piece.start, len(piece), piece.doc_tokens
                yield *doc_fields, sequence_id, offset, context, step_id, replica, piece.ids.astype(
                    "<u4"
                ).tobytes()
                offset += len(piece)
