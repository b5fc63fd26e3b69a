"""Test DataFrame operators against brute-force results and under data skew."""

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from staycast.operators.joins import lookup_join
from staycast.operators.order_statistics import exact_medians
from staycast.operators.ranking import with_row_index
from staycast.operators.running_totals import quantile_ranges, with_prefix_sum
from staycast.operators.sampling import bounded_sample
from staycast.operators.sketches import approx_distinct_counts, approx_top_values
from staycast.operators.windows import mark_in_window, window_join
from tests.support.comparison import assert_same_rows, collect_sorted
from tests.support.tables import START_TIME, after, table

pytestmark = pytest.mark.usefixtures("spark")

STAY_SCHEMA = "stay_id BIGINT, hadm_id BIGINT, intime TIMESTAMP_NTZ"


def test_window_join_bounds_are_inclusive_with_microsecond_precision():
    times = {
        "early": after(0, -1),
        "first": START_TIME,
        "last": after(24),
        "late": after(24, 1),
        "untimed": None,
    }
    events = table(
        "stay_id BIGINT, name STRING, at TIMESTAMP_NTZ",
        [(1, *item) for item in times.items()],
    )
    joined_df = window_join(
        events,
        table(STAY_SCHEMA, [(1, 1, START_TIME), (2, 1, START_TIME)]),
        ["stay_id"],
        "at",
    )
    assert collect_sorted(joined_df.select("name")) == [("first",), ("last",)]


@pytest.mark.parametrize("hours", [1, 7, 24])
def test_window_operators_match_brute_force_join(hours):
    rng = random.Random(hours)

    def sample_key_and_time() -> tuple:
        return rng.choice([None, 1, 1, 2]), rng.choice(
            [None, *map(after, range(-40, 40))]
        )

    stays, events = (
        [(row_id, *sample_key_and_time()) for row_id in range(size)]
        for size in (15, 300)
    )
    expected = [
        (event_id, stay_id)
        for (event_id, event_key, event_time), (
            stay_id,
            stay_key,
            intime,
        ) in itertools.product(events, stays)
        if event_key
        and event_key == stay_key
        and event_time
        and intime
        and 0 <= (event_time - intime).total_seconds() <= hours * 3600
    ]
    args = (
        table("id BIGINT, hadm_id BIGINT, at TIMESTAMP_NTZ", events),
        table(STAY_SCHEMA, stays),
        ["hadm_id"],
        "at",
    )
    assert collect_sorted(window_join(*args, hours).select("id", "stay_id")) == expected
    marked_rows = collect_sorted(mark_in_window(*args, hours).select("id", "in_window"))
    assert marked_rows == [
        (event_id, event_id in dict(expected)) for event_id, _, _ in events
    ]


@pytest.mark.usefixtures(
    "without_broadcast", "without_coalescing", "with_small_partitions"
)
@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("hot", ["7", "NULL"])
def test_lookup_join_distributes_skewed_key_without_changing_result(spark, how, hot):
    facts = spark.range(0, 90_000, 1, 12).selectExpr(
        "id", f"IF(id % 2 = 0, {hot}, id % 1001) AS key"
    )
    lookup = spark.range(900).selectExpr("int(id) AS key", "-id AS found")
    assert_same_rows(
        lookup_join(facts, lookup, ["key"], how), facts.join(lookup, "key", how)
    )
    partition_ids = (
        lookup_join(facts, lookup, ["key"], how)
        .withColumn("task", F.spark_partition_id())
        .toPandas()
        .task
    )
    assert partition_ids.value_counts().max() < 30_000


def test_exact_medians_match_numpy_across_distributions():
    rng = np.random.default_rng(0)
    series = [
        [1.0, 2.0, 3.0, 4.0],
        [5.0],
        [-0.0, 0.0, 0.0, 7.0, -7.0],
        [-np.inf, 1e308, 1.5e308, np.inf, 5e-324],
        rng.normal(size=2001),
        1e9 + rng.integers(0, 10**6, 3000) * 1e-6,
        np.append(np.zeros(999), rng.exponential(size=1001)),
        1 + 2.0 ** -rng.integers(8, 52, 500),
    ]
    df = table(
        ", ".join(f"x{i} DOUBLE" for i in range(len(series))),
        itertools.zip_longest(*series),
    )
    assert exact_medians(df, [*df.columns, "NULL"]) == dict(
        enumerate(map(np.median, series))
    )


def test_row_index_follows_global_order_across_partitions(spark):
    df = spark.range(0, 200_000, 1, 5).withColumn(
        "padding", F.expr("sha2(string(id), 256)")
    )
    indexed_df, row_count = with_row_index(df, [F.desc("id")], "place")
    assert row_count == 200_000
    assert indexed_df.select(F.spark_partition_id()).distinct().count() > 1
    assert indexed_df.where("place <> 199999 - id").isEmpty()


def test_approx_distinct_counts_are_within_tolerance_and_ignore_duplicates(spark):
    df = spark.range(200_000).selectExpr("IF(id < 3, 'few', 'many') AS kind", "id")
    original, duplicated = (
        collect_sorted(approx_distinct_counts(input_df, ["kind"], {"ids": "id"}))
        for input_df in (df, df.union(df))
    )
    assert original == [
        ("few", 3, 3),
        ("many", 199_997, pytest.approx(199_997, rel=0.03)),
    ]
    assert [estimate for _, _, estimate in duplicated] == [
        estimate for _, _, estimate in original
    ]


def test_approx_top_values_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(
    spark,
):
    df = spark.range(120_000).selectExpr(
        "0 AS kind", "IF(id % 3 = 0, -1, IF(id % 4 = 0, -2, id)) AS v"
    )
    top_df = approx_top_values(df, ["kind"], "v", 2, "rank").select(
        "rank", "v", "approx_rows", "total_rows"
    )
    first, second = collect_sorted(top_df)
    assert first == (1, -1, pytest.approx(40_000, abs=120), 120_000)
    assert second == (2, -2, pytest.approx(20_000, abs=120), 120_000)


def test_prefix_sum_matches_unpartitioned_window(spark):
    df = spark.range(5000).selectExpr(
        "id", "IF(id % 50 = 0, NULL, pmod(hash(id), 900)) AS at", "id % 7 AS n"
    )
    ranges = quantile_ranges(df, "at")
    expected = df.withColumn(
        "before", F.sum("n").over(Window.orderBy("at", "id")) - F.col("n")
    )
    assert_same_rows(
        with_prefix_sum(df, F.col("n"), ["at", "id"], ranges, "before"), expected
    )
    assert df.groupBy(ranges).count().agg(F.max("count")).first()[0] < 300


def test_bounded_sample_approaches_group_limit_regardless_of_partitioning(spark):
    df = spark.range(30_000).selectExpr("id", "IF(id < 40, 'rare', 'common') AS kind")
    sample, repartitioned_sample = (
        bounded_sample(input_df, 2000, ["id"], 1, F.lit(2), "kind")
        for input_df in (df, df.repartition(3))
    )
    group_sizes = dict(sample.groupBy("kind").count().collect())
    assert group_sizes["rare"] == 40
    assert 970 <= group_sizes["common"] <= 1000
    assert_same_rows(sample, repartitioned_sample)
    assert bounded_sample(df.where("id < 0"), 5, ["id"], 1).isEmpty()


def test_distinct_sample_is_unaffected_by_duplicates(spark):
    df = spark.range(2000)
    expected = collect_sorted(bounded_sample(df, 200, ["id"], 1))
    duplicates = spark.range(1000).select(F.lit(expected[0][0]).cast("long"))
    assert (
        collect_sorted(
            bounded_sample(df.union(duplicates), 200, ["id"], 1, distinct=True)
        )
        == expected
    )
