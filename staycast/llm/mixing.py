"""Mix sources to target weights with weighted fair queueing, using only built-in Spark functions.

Each source queues its documents in a seeded random order, once per allowed epoch. A document's virtual finish time is
its source's cumulative word count, inclusive, divided by the source's weight (Demers, Keshav and Shenker, "Analysis and
Simulation of a Fair Queueing Algorithm", 1989). The mix is all documents sorted by that time, truncated at the budget.

Every contiguous slice of the mix therefore matches the weights to within one document per source, and an exhausted
source's share is redistributed by weight. Both sorts are range-partitioned, so sources can be arbitrarily large.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staycast.errors import OptionError
from staycast.functions.sql import quoted
from staycast.operators.running_totals import (
    hash_ranges,
    quantile_ranges,
    with_prefix_sum,
)
from staycast.sources.workspace import materialise, scratch_tables

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_COPIES_PER_TASK = 1 << 16


@dataclass(frozen=True)
class MixPlan:
    """A mixing plan. Its two narrow tables identify documents by ``key``, with ``copy`` distinguishing duplicates.

    ``queued`` has one row per document. ``turns`` has one row per occurrence in the mix, with the ``position`` of its
    first word.
    """

    docs: DataFrame
    queued: DataFrame
    turns: DataFrame

    def usage(self) -> DataFrame:
        """Return ``doc_id``, ``size``, ``source_size``, ``target``, words ``taken`` and ``source`` per document."""
        usage_df = self.turns.groupBy("key", "copy").agg(F.sum("size").alias("taken"))
        return self.queued.join(usage_df, ["key", "copy"], "left").selectExpr(
            "key.doc_id",
            "size",
            "source_size",
            "target",
            "coalesce(taken, 0) AS taken",
            "key.source",
        )

    def documents(self) -> DataFrame:
        """Return the selected documents in mix order with all their columns, one row per occurrence."""
        keyed_df = self.docs.select(
            _document_key().alias("key"),
            F.struct(*map(quoted, self.docs.columns)).alias("row"),
        )
        return (
            keyed_df.dropDuplicates(["key"])
            .join(self.turns, "key")
            .orderBy("position")
            .select("row.*")
        )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget: int | None = None,
    max_epochs: int = 3,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``budget`` words (default: the corpus size), using each document at most ``max_epochs`` times.

    ``weights`` has a ``weight`` for each ``source``; null is treated as a regular source. Sources without a positive
    weight and documents without words are never selected. Rows with the same ``doc_id``, ``source`` and ``text`` are
    queued separately but are interchangeable. The last document is included if at least half of it fits the budget.
    The result depends only on the input rows and the seed.
    """
    if max_epochs < 1 or (budget or 0) < 0:
        raise OptionError(
            "A mix needs at least one epoch and a budget that is not negative"
        )
    with scratch_tables(docs.sparkSession, "mix") as materialiser:
        entries_df = materialiser(_build_queue_entries(docs, seed))
        weights_df = weights.groupBy(F.struct("source").alias("queue")).agg(
            F.sum("weight").alias("weight")
        )
        sizes_df = entries_df.groupBy("queue").agg(F.sum("size").alias("source_size"))
        sources_df = materialiser(
            sizes_df.join(weights_df, "queue", "left").withColumn(
                "weight", F.greatest("weight", F.lit(0.0))
            )
        )
        budget = (
            (sources_df.agg(F.sum("source_size")).first()[0] or 0)
            if budget is None
            else budget
        )
        virtual_time = _words_per_weight(sources_df, budget, max_epochs)
        targets_df = sources_df.withColumn(
            "target",
            F.least(F.col("weight") * virtual_time, F.col("source_size") * max_epochs),
        )
        range_id = hash_ranges(docs.sparkSession, "lot")
        offsets_df = with_prefix_sum(
            entries_df,
            F.col("size"),
            ["lot", "key", "copy"],
            range_id,
            "ahead",
            by=["queue"],
        )
        queued_df = materialise(offsets_df.join(targets_df, "queue"), "mix-queues")
    return MixPlan(docs, queued_df, _schedule_documents(queued_df, budget, max_epochs))


def cyclic_weights(docs: DataFrame, cycle: Sequence[float] = (1, 2, 3)) -> DataFrame:
    """Assign weights from ``cycle`` round-robin to the sources, sorted in code-point order with nulls last."""
    partitioned_df = (
        docs.select("source").distinct().repartitionByRange(F.asc_nulls_last("source"))
    )
    sources_df = materialise(
        partitioned_df.withColumn("part", F.spark_partition_id()), "mix-sources"
    )
    ranked_df = with_prefix_sum(
        sources_df, F.lit(1), [F.asc_nulls_last("source")], F.col("part"), "rank"
    )
    return ranked_df.select(
        "source",
        F.lit(list(map(float, cycle)))[F.col("rank") % len(cycle)].alias("weight"),
    )


def _document_key() -> Column:
    """Return the join key that identifies a document. Struct equality is null-safe for the struct's fields.

    The type matches the one read back from a materialised table, since a cast in a join would add a shuffle.
    """
    fields = F.struct("doc_id", "source", F.xxhash64("text"))
    return fields.cast("STRUCT<doc_id: BIGINT, source: STRING, text_hash: BIGINT>")


def _build_queue_entries(docs: DataFrame, seed: int) -> DataFrame:
    """Return each row's ``key``, ``copy`` number, ``size``, ``queue`` and seeded random sort key ``lot``."""
    size = F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "long"
    )
    counts_df = docs.groupBy(_document_key().alias("key"), size.alias("size")).count()
    blocks_df = counts_df.selectExpr(
        "*", f"explode(sequence(0, count - 1, {_COPIES_PER_TASK})) AS first"
    )
    copy_expr = f"explode(sequence(first, least(first + {_COPIES_PER_TASK}, count) - 1)) AS copy"
    numbered_df = blocks_df.repartition("key", "first").selectExpr(
        "key", "size", copy_expr
    )
    return numbered_df.withColumns(
        {"queue": F.struct("key.source"), "lot": F.xxhash64("key", "copy", F.lit(seed))}
    )


def _words_per_weight(sources_df: DataFrame, budget: int, max_epochs: int) -> float:
    """Return the virtual time at which the budget is reached, redistributing the share of exhausted sources."""
    virtual_time = 0.0
    capacity = F.col("source_size") * max_epochs
    while True:
        is_exhausted = capacity <= F.col("weight") * virtual_time
        used_words, active_weight = sources_df.agg(
            F.sum(F.when(is_exhausted, capacity)),
            F.sum(F.when(~is_exhausted, F.col("weight"))),
        ).first()
        next_time = (
            (budget - (used_words or 0)) / active_weight
            if active_weight
            else virtual_time
        )
        if next_time <= virtual_time:
            return virtual_time
        virtual_time = next_time


def _schedule_documents(
    queued_df: DataFrame, budget: int, max_epochs: int
) -> DataFrame:
    epochs_df = queued_df.filter("size > 0 AND weight > 0").selectExpr(
        "*", f"explode(sequence(0, {max_epochs - 1})) AS epoch"
    )
    finish_df = epochs_df.selectExpr(
        "key",
        "copy",
        "size",
        "epoch",
        "(epoch * source_size + ahead + size) / weight AS finish",
    )
    sort_cols = ["finish", "key", "copy", "epoch"]
    scheduled_df = with_prefix_sum(
        finish_df,
        F.col("size"),
        sort_cols,
        quantile_ranges(finish_df, "finish"),
        "position",
    )
    return scheduled_df.filter(2 * F.col("position") + F.col("size") <= 2 * budget)
