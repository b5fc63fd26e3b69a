"""Fixtures shared by all tests."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from staycast.session import build_session
from tests.support.awkward import write_edge_case_tables

pytest.register_assert_rewrite("tests.support.comparison")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Create a session with task retries and a time zone that observes DST, which must not affect any result."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the root directory of the sample tables at several scale factors."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(data_root: Path) -> str:
    """Return the directory of the sample dataset with about 800 stays."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Generate edge-case tables with many ties, boundary values, unusual strings and one stay that is a hot key."""
    folder = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(folder)
    return str(folder)


@pytest.fixture(scope="session", params=["sample", "awkward"])
def any_data_dir(request: pytest.FixtureRequest, data_root: Path) -> str:
    """Parametrise over the edge-case and sample data, preferring the sample variant with more nulls and duplicates."""
    if request.param == "awkward":
        return request.getfixturevalue("awkward_dir")
    return (
        str(data_root / "odd")
        if (data_root / "odd").is_dir()
        else request.getfixturevalue("data_dir")
    )


@pytest.fixture
def without_broadcast(spark: SparkSession) -> Iterator[None]:
    """Force shuffle joins to simulate a stays table that is too large to broadcast."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture
def without_coalescing(spark: SparkSession) -> Iterator[None]:
    """Disable AQE partition coalescing to simulate large shuffle partitions."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.fixture
def with_small_partitions(spark: SparkSession) -> Iterator[None]:
    """Use many shuffle partitions and kilobyte-sized AQE thresholds to simulate cluster-scale data."""
    settings = {
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    }
    original_settings = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key, value in original_settings.items():
        spark.conf.set(key, value)
