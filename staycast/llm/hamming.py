"""Find all pairs of 64-bit fingerprints within a given Hamming distance, using multi-index hashing.

Based on Norouzi, Punjani and Fleet, "Fast Search in Hamming Space with Multi-Index Hashing" (2012). Two fingerprints
that differ in at most d bits differ in at most d / 2 bits in one of their halves. Each half therefore keys a hash
table. Every fingerprint probes it with the small Hamming ball around its own half, and the candidates are verified
against the full fingerprint.

Oversized buckets are not joined directly. Their members and probes are recursively re-indexed by the halves of the
bits not yet fixed by the bucket key. No match is lost, and bucket sizes stay bounded as the corpus grows.
"""

from functools import reduce
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staycast.errors import OptionError
from staycast.functions.sql import array_of_structs
from staycast.sources.workspace import Materialiser

FINGERPRINT_BITS = 64
# Above this distance, the Hamming balls contain thousands of values and more segments would be needed.
MAX_DISTANCE = 5

_BUCKET_KEYS = ["open_from", "fixed"]
_NODE_SQL = "struct(label, fingerprint)"


def find_neighbours(
    df: DataFrame, max_distance: int, max_bucket_size: int, materialise: Materialiser
) -> DataFrame:
    """Return partial adjacency lists (``node``, ``neighbours``) that cover every pair within ``max_distance``.

    A pair may appear more than once. ``df`` must have distinct BIGINTs in ``fingerprint``, each with a ``label``.
    A node is a struct of both columns.
    """
    if not 0 <= max_distance <= MAX_DISTANCE or max_bucket_size < 2:
        raise OptionError(
            f"The distance must lie between 0 and {MAX_DISTANCE}, and a bucket must hold two or more"
        )
    probes_df = df.selectExpr("label", "fingerprint", "0L AS flips", "0 AS open_from")
    match_dfs, free_bits = [], FINGERPRINT_BITS
    while True:
        free_bits //= 2
        probes_df = _refine_probes(probes_df, free_bits, max_distance)
        bucket_sizes_df = probes_df.filter("flips = 0").groupBy(*_BUCKET_KEYS).count()
        hot_keys_df = bucket_sizes_df.filter(F.col("count") > max_bucket_size).select(
            *_BUCKET_KEYS
        )
        if hot_keys_df.isEmpty():
            return reduce(
                DataFrame.union,
                match_dfs,
                _verify_candidates(probes_df, _table(probes_df), max_distance),
            )
        hot_keys_df = materialise(hot_keys_df)
        unskewed_df = probes_df.join(hot_keys_df, _BUCKET_KEYS, "anti")
        # An oversized bucket sends many probes to nearby buckets, which skews the join. Spark can split the skewed
        # partitions only if the table is materialised.
        match_dfs.append(
            _verify_candidates(
                unskewed_df, materialise(_table(unskewed_df)), max_distance
            )
        )
        probes_df = materialise(
            probes_df.join(hot_keys_df, _BUCKET_KEYS, "semi").repartition("fingerprint")
        )


def _refine_probes(
    probes_df: DataFrame, half_width: int, max_distance: int
) -> DataFrame:
    """Expand each probe by fixing either half of its free bits to every value its remaining distance requires.

    A probe with no ``flips`` is also the fingerprint's entry in the table. When two fingerprints would find each
    other through the same initial flips, only the one with the lowest of those bits set emits the probe.
    """
    flips_sql = array_of_structs(
        {
            "side": str(side),
            "flip": f"{sum(1 << bit for bit in bits)}L",
            "needs": str(2 * radius + side),
        }
        for side in (0, 1)
        for radius in range((max_distance - side) // 2 + 1)
        for bits in combinations(range(half_width), radius)
    )
    exploded_df = probes_df.selectExpr(
        "label", "fingerprint", "flips", "open_from", f"inline({flips_sql})"
    )
    exploded_df = exploded_df.withColumn(
        "flip", F.expr(f"shiftleft(flip, open_from + side * {half_width})")
    )
    lowest_flip = "flip & ~IF(bit_count(flip) > 1, flip - 1, 0)"
    is_required = f"needs <= {max_distance} - bit_count(flips) AND (flips != 0 OR ({lowest_flip} & ~fingerprint) = 0)"
    refined_df = exploded_df.filter(is_required).selectExpr(
        "label",
        "fingerprint",
        "flips | flip AS flips",
        f"open_from + (1 - side) * {half_width} AS open_from",
    )
    return refined_df.withColumn(
        "fixed",
        F.expr(f"(fingerprint ^ flips) & ~shiftleft({2**half_width - 1}L, open_from)"),
    )


def _table(probes_df: DataFrame) -> DataFrame:
    return (
        probes_df.filter("flips = 0")
        .groupBy(*_BUCKET_KEYS)
        .agg(F.expr(f"collect_list({_NODE_SQL}) AS members"))
    )


def _verify_candidates(
    probes_df: DataFrame, table: DataFrame, max_distance: int
) -> DataFrame:
    matches = f"filter(members, member -> bit_count(member.fingerprint ^ fingerprint) BETWEEN 1 AND {max_distance})"
    candidates_df = probes_df.join(table.hint("shuffle_hash"), _BUCKET_KEYS)
    return candidates_df.selectExpr(
        f"{_NODE_SQL} AS node", f"{matches} AS neighbours"
    ).filter("size(neighbours) > 0")
