"""Exact substring deduplication (Lee et al., "Deduplicating Training Data Makes Language Models Better", 2022).

A *window* is a substring of ``min_bytes`` bytes within one document. A single suffix array over the corpus would show
which windows also occur earlier. This job partitions that work into independent shards without missing any match:

1. Identical windows have the same anchor, so a window with a unique anchor is not a repeat and needs no sorting.
2. The remaining candidate windows are keyed by the first document that contains their anchor. Copied text is therefore
   shuffled in long passages to the same shard as its original. Identical passages are deduplicated to the earliest.
3. Skewed keys are split using progressively longer anchors, up to the full window length.
4. Each shard's suffix array yields the first occurrences. All other candidate windows are repeats.
"""

import math
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staycast.errors import OptionError
from staycast.functions.sql import quoted
from staycast.llm.repeats.anchors import MIN_ANCHOR_BYTES, split_by_anchor
from staycast.llm.repeats.shards import FIRST_RUNS_SCHEMA, first_occurrences
from staycast.llm.repeats.spans import extract_spans, merge_spans
from staycast.llm.texts import MAX_DOC_ID, to_utf8_bytes
from staycast.operators.sizing import get_shuffle_partitions
from staycast.sources.workspace import (
    Materialiser,
    materialise,
    releasing_shuffles,
    scratch_tables,
    ship_package,
)

_DOCUMENT = ["doc", "variant"]
_MIN_SHARD_BYTES = 1 << 16


@dataclass(frozen=True)
class ShardingConfig:
    """Partitioning and memory settings. They do not affect the results.

    Each task sorts about ``shard_bytes`` of text, of which a single key contributes at most ``key_bytes``. A task holds
    about a dozen arrays per recursion level of the sort, and spills those larger than ``array_bytes`` to disk.
    """

    shard_bytes: int = 4 << 20
    key_bytes: int = 2 << 20
    array_bytes: int = 32 << 20


def find_repeats(
    docs_df: DataFrame,
    min_bytes: int = 100,
    sharding: ShardingConfig = ShardingConfig(),
) -> DataFrame:
    """Add a ``repeats`` column with the maximal byte spans covered by windows that also occur earlier.

    Spans are ascending ``(start, stop)`` offsets into the UTF-8 text, suitable for ``spans.bytes_outside_spans`` or
    ``spans.text_outside_spans``. An occurrence is earlier if it is in a document with a smaller ``doc_id``, or at a
    smaller offset in the same document, even if the two overlap. Null or short texts have no spans, and a null
    ``doc_id`` sorts last. Rows with the same id and text count as one document and get the same spans; different texts
    with the same id are ordered by their hash.
    """
    if min_bytes < MIN_ANCHOR_BYTES:
        raise OptionError(
            f"Repeats must be at least {MIN_ANCHOR_BYTES} bytes long, not {min_bytes}"
        )
    spark = docs_df.sparkSession
    ship_package(spark)
    fallback_id = MAX_DOC_ID - F.shiftrightunsigned(F.xxhash64(docs_df["text"]), 32)
    doc = F.coalesce(docs_df["doc_id"].cast("long"), fallback_id)
    variant = F.hash(docs_df["text"])
    texts_df = docs_df.select(
        doc.alias("doc"),
        variant.alias("variant"),
        to_utf8_bytes("text").alias("content"),
    )

    with releasing_shuffles(spark), scratch_tables(spark, "repeats") as store:
        candidates_df = store(_find_candidate_runs(texts_df, min_bytes, store))
        passages_df = _split_skewed_keys(
            store(
                _deduplicate_passages(
                    _extract_passages(texts_df, candidates_df, min_bytes)
                )
            ),
            min_bytes,
            sharding,
            store,
        )
        first_runs_df = _find_first_occurrence_runs(passages_df, min_bytes, sharding)
        spans_df = materialise(
            _compute_repeated_spans(candidates_df, first_runs_df, min_bytes), "repeats"
        )

    joined_df = docs_df.join(
        spans_df.hint("shuffle_hash"),
        (doc == spans_df["doc"]) & (variant == spans_df["variant"]),
        "left",
    )
    passthrough_cols = [
        docs_df[quoted(name)] for name in docs_df.drop("repeats").columns
    ]
    return joined_df.select(
        *passthrough_cols, F.coalesce(spans_df["spans"], F.array()).alias("repeats")
    )


def _find_candidate_runs(
    texts_df: DataFrame, window: int, store: Materialiser
) -> DataFrame:
    """Return each document's ``runs`` of windows with a non-unique anchor, keyed by the first document containing it."""
    anchor_bytes = max(window // 3, MIN_ANCHOR_BYTES)
    anchors_df = store(
        split_by_anchor(
            texts_df.withColumn("start", F.lit(0)),
            window,
            anchor_bytes,
            with_content=False,
        )
    )
    repeated_anchors_df = (
        anchors_df.groupBy("key")
        .agg(F.min("doc").alias("first_doc"), F.count("*").alias("n"))
        .filter("n > 1")
    )
    run = F.struct("start", "stop", F.col("first_doc").alias("key"))
    # Materialise both sides so Spark can split skewed join partitions: an anchor may occur in a third of all documents.
    candidates_df = anchors_df.join(
        store(repeated_anchors_df).hint("shuffle_hash"), "key"
    )
    runs_df = candidates_df.groupBy(*_DOCUMENT).agg(
        F.sort_array(F.collect_set(run)).alias("runs")
    )
    return runs_df.withColumn("runs", merge_spans(F.col("runs"), only_equal="key"))


def _extract_passages(
    texts_df: DataFrame, candidates_df: DataFrame, window: int
) -> DataFrame:
    """Extract the text of each candidate run, through the end of its last window."""
    byte_spans = F.transform(
        "runs", lambda run: run.withField("stop", run["stop"] + window - 1)
    )
    passages = F.zip_with(
        "runs",
        extract_spans(F.col("content"), byte_spans),
        lambda run, text: run.withField("content", text),
    )
    return texts_df.join(candidates_df.hint("shuffle_hash"), _DOCUMENT).select(
        *_DOCUMENT, F.inline(passages)
    )


def _deduplicate_passages(passages_df: DataFrame) -> DataFrame:
    """Keep the earliest copy of each passage, since later copies cannot contain a first occurrence."""
    earliest_df = passages_df.groupBy("key", "content").agg(
        F.min(F.struct(*_DOCUMENT, "start")).alias("place")
    )
    return earliest_df.select(
        "key", "place.*", "content", F.length("content").alias("size")
    )


def _split_skewed_keys(
    passages_df: DataFrame, window: int, sharding: ShardingConfig, store: Materialiser
) -> DataFrame:
    """Re-key skewed passages by longer anchors so each key's text is bounded and fits in an average partition."""
    balanced_dfs, max_key_bytes = [], None
    for anchor_bytes in sorted(
        {max(window * tenths // 10, MIN_ANCHOR_BYTES) for tenths in (6, 9, 10)}
    ):
        key_sizes_df = passages_df.groupBy("key").agg(F.sum("size").alias("load"))
        total_bytes, largest_key_bytes = key_sizes_df.selectExpr(
            "coalesce(sum(load), 0)", "coalesce(max(load), 0)"
        ).first()
        max_key_bytes = max_key_bytes or min(
            max(
                total_bytes // get_shuffle_partitions(key_sizes_df.sparkSession),
                _MIN_SHARD_BYTES,
            ),
            sharding.key_bytes,
        )
        if largest_key_bytes <= max_key_bytes:
            break
        skewed_keys_df = store(
            key_sizes_df.filter(F.col("load") > max_key_bytes).select("key")
        )
        balanced_dfs.append(passages_df.join(skewed_keys_df, "key", "anti"))
        rekeyed_df = split_by_anchor(
            passages_df.join(skewed_keys_df, "key", "semi"),
            window,
            anchor_bytes,
            with_content=True,
        )
        passages_df = store(_deduplicate_passages(rekeyed_df))
    return reduce(DataFrame.unionByName, balanced_dfs, passages_df)


def _find_first_occurrence_runs(
    passages_df: DataFrame, window: int, sharding: ShardingConfig
) -> DataFrame:
    total_bytes = passages_df.agg(F.sum("size")).first()[0] or 0
    parallelism = passages_df.sparkSession.sparkContext.defaultParallelism
    n_shards = max(
        math.ceil(total_bytes / sharding.shard_bytes),
        min(parallelism, total_bytes // _MIN_SHARD_BYTES),
        1,
    )
    sharded_df = passages_df.repartition(n_shards, "key").select(
        *_DOCUMENT, "start", "content"
    )
    search_shard = partial(
        first_occurrences, window=window, array_bytes=sharding.array_bytes
    )
    return sharded_df.sortWithinPartitions(*_DOCUMENT, "start").mapInArrow(
        search_shard, FIRST_RUNS_SCHEMA
    )


def _compute_repeated_spans(
    candidates_df: DataFrame, first_runs_df: DataFrame, window: int
) -> DataFrame:
    """Return the byte spans covered by candidate windows that are not first occurrences.

    First-occurrence runs are subtracted by swapping their bounds in a positional union: a repeat starts where such a
    run stops, and stops where one starts.
    """
    candidate_runs_df = candidates_df.select(*_DOCUMENT, F.inline("runs")).select(
        *_DOCUMENT, "start", "stop"
    )
    bounds_df = candidate_runs_df.union(
        first_runs_df.select(*_DOCUMENT, "stop", "start")
    )
    sorted_bounds_df = bounds_df.groupBy(*_DOCUMENT).agg(
        *(F.sort_array(F.collect_list(name)).alias(name) for name in ("start", "stop"))
    )
    runs = F.filter(
        F.arrays_zip("start", "stop"), lambda run: run["start"] < run["stop"]
    )
    byte_spans = F.transform(
        runs, lambda run: run.withField("stop", run["stop"] + window - 1)
    )
    return sorted_bounds_df.select(*_DOCUMENT, merge_spans(byte_spans).alias("spans"))
