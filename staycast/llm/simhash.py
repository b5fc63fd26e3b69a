"""Near-duplicate detection by SimHash (Charikar, "Similarity Estimation Techniques from Rounding Algorithms", 2002)."""

from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from staycast.errors import OptionError
from staycast.functions.sql import quoted
from staycast.llm.components import connected_components
from staycast.llm.hamming import FINGERPRINT_BITS, find_neighbours
from staycast.llm.texts import MAX_DOC_ID, Texts, map_texts
from staycast.operators.joins import lookup_join
from staycast.sources.workspace import materialise, scratch_tables

HASH_SEED = 42

# Small enough that the per-bit counts of a batch cannot overflow uint16.
_SHINGLE_BATCH_SIZE = 1 << 15


def simhash(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute a BIGINT fingerprint in which a bit is set if over half of the XXH64 shingle hashes have it set.

    Words are split on ASCII whitespace, and A to Z are lowercased. Every occurrence of a repeated shingle counts. A
    text with fewer than ``shingle_words`` words forms a single shingle, and a null or blank text has fingerprint 0.
    """
    if shingle_words < 1:
        raise OptionError(f"A shingle needs at least one word, not {shingle_words}")
    return map_texts(
        partial(_compute_fingerprints, shingle_words=shingle_words), text, "BIGINT"
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    max_bucket_size: int = 256,
) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``fingerprint``, ``group_key`` and ``component_id`` for each row.

    Fingerprints within a Hamming distance of ``max_distance`` are linked. All rows in a connected component share a
    ``group_key``, and ``component_id`` is their minimum ``doc_id`` (null only if all ids are null). Empty texts get no
    special treatment. ``max_bucket_size`` bounds the work per probe and does not affect the result.
    """
    columns = (
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
        simhash("text", shingle_words).alias("fingerprint"),
    )
    with scratch_tables(docs.sparkSession, "simhash") as store:
        hashed = store(docs.select(*columns))
        nodes = store(
            hashed.groupBy("fingerprint").agg(
                F.expr(f"coalesce(min(doc_id), {MAX_DOC_ID}) AS label")
            )
        )
        roots = connected_components(
            find_neighbours(nodes, max_distance, max_bucket_size, store), store
        )
        with_labels = lookup_join(hashed, nodes, ["fingerprint"])
        with_roots = lookup_join(
            with_labels,
            roots.select("node.fingerprint", "root"),
            ["fingerprint"],
            "left",
        )
        groups = with_roots.selectExpr(
            *hashed.columns,
            "coalesce(root.fingerprint, fingerprint) AS group_key",
            f"nullif(coalesce(root.label, label), IF(doc_id IS NULL, {MAX_DOC_ID}, NULL)) AS component_id",
        )
        return materialise(groups, "near-duplicates")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one row per group from ``find_near_duplicate_groups``: the lowest ``doc_id``, nulls last.

    Ties are broken by the hash of the text, then by the hash of the whole row.
    """
    groups = find_near_duplicate_groups(docs, shingle_words, max_distance)
    min_key = F.min(F.struct(F.isnull("doc_id"), _row_key(F.col("text_hash"))))
    keys_to_keep = (
        groups.groupBy("group_key").agg(min_key.alias("first")).select("first.key")
    )
    keyed = docs.select(
        _row_key(F.xxhash64("text")), F.struct(*map(quoted, docs.columns)).alias("row")
    )
    deduplicated = keyed.groupBy("key").agg(
        F.min_by("row", F.xxhash64(F.col("row").cast("string"))).alias("row")
    )
    return deduplicated.join(keys_to_keep, "key", "semi").select("row.*")


def _row_key(text_hash: Column) -> Column:
    """Build a null-safe struct join key. Its explicit type avoids a cast and an extra shuffle in the join."""
    return (
        F.struct("doc_id", text_hash)
        .cast("STRUCT<doc_id: BIGINT, text_hash: BIGINT>")
        .alias("key")
    )


def _compute_fingerprints(texts: Texts, shingle_words: int) -> pa.Array:
    bits = np.zeros((len(texts), FINGERPRINT_BITS), bool)
    for row, text in zip(bits, texts):
        words = text.lower().split()
        shingles = zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        )
        hashes = np.fromiter(
            map(xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)), "<u8"
        )
        bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
        for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
            unpacked = np.unpackbits(
                hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8),
                bitorder="little",
            )
            bit_counts += unpacked.reshape(-1, FINGERPRINT_BITS).sum(
                axis=0, dtype=np.uint16
            )
        row[:] = 2 * bit_counts > len(hashes)
    return pa.array(np.packbits(bits, bitorder="little").view("<i8"))
