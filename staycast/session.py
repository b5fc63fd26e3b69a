"""Helpers for creating a Spark session and running independent jobs concurrently."""

import os
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 8

# Without this setting, AQE does not split skewed join partitions if doing so would introduce an extra shuffle.
SPLIT_SKEW_SETTING = "spark.sql.adaptive.forceOptimizeSkewedJoin"
# The JVM does not JIT-compile methods above this bytecode size. This setting makes Spark generate smaller ones.
METHOD_LIMIT_SETTING = "spark.sql.codegen.hugeMethodLimit"
MAX_METHOD_BYTES = "8000"

# These settings do not affect results, so the library also works with an externally created session.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.serializer": "org.apache.spark.serializer.KryoSerializer",
    SPLIT_SKEW_SETTING: "true",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
# Unix domain sockets halve the overhead of short Python tasks. They are only enabled in local mode because
# cluster work directories often exceed the socket path length limit.
LOCAL_SETTINGS = {
    "spark.python.unix.domain.socket.enabled": str(os.name == "posix").lower()
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by ``settings``."""
    local_settings = LOCAL_SETTINGS if master and master.startswith("local") else {}
    builder = SparkSession.builder.appName("staycast").config(
        map={**RECOMMENDED_SETTINGS, **local_settings, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def limit_codegen_method_size(spark: SparkSession) -> None:
    """Set the codegen method size limit, if unset, to keep wide projections such as feature vectors fast."""
    spark.conf.set(
        METHOD_LIMIT_SETTING, spark.conf.get(METHOD_LIMIT_SETTING, MAX_METHOD_BYTES)
    )


def map_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run ``job`` on the items concurrently, so that one job's straggler tasks do not leave the cluster idle.

    Results preserve the order of ``items``. The threads inherit the caller's job group and scheduler pool.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Result]) -> list[Result]:
    """Run independent zero-argument jobs concurrently using ``map_concurrently``."""
    return map_concurrently(spark, lambda job: job(), jobs)
