"""Storage for intermediate results in the shared directory configured by ``spark.checkpoint.dir``.

Data stored there survives executor loss, so only the lost executor's running tasks need to be retried.
"""

import io
import tempfile
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path
from weakref import WeakSet

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from staycast.errors import StaycastError
from staycast.sources import files

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Writes a DataFrame to storage once and returns a DataFrame that reads the stored result.
Materialiser = Callable[[DataFrame], DataFrame]

_PACKAGE_DIR = Path(__file__).resolve().parents[1]
_ARCHIVE_NAME = f"{_PACKAGE_DIR.name}.zip"
_lock = threading.RLock()
_contexts_with_package: WeakSet[SparkContext] = WeakSet()


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. Only local mode may fall back to a temporary directory."""
    with _lock:
        sc = spark.sparkContext
        shared_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
        if not shared_dir:
            if not sc.master.startswith("local"):
                raise StaycastError(
                    f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
                )
            shared_dir = tempfile.mkdtemp(prefix="staycast-")
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(shared_dir)
        return shared_dir


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared directory."""
    return files.child(get_shared_dir(spark), f"{purpose}-{uuid.uuid4().hex}")


@contextmanager
def scratch_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a path from ``new_scratch_path`` and delete it recursively on exit."""
    scratch_dir = new_scratch_path(spark, purpose)
    try:
        yield scratch_dir
    finally:
        file_system, hadoop_path = files.resolve(spark, scratch_dir)
        file_system.delete(hadoop_path, True)


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory so downstream steps can reuse it without recomputation."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def materialise(df: DataFrame, purpose: str) -> DataFrame:
    """Materialise a large result as Parquet, which is smaller than a ``checkpoint`` and supports pruning on read."""
    return _read_materialised(df, new_scratch_path(df.sparkSession, purpose))


@contextmanager
def scratch_tables(spark: SparkSession, purpose: str) -> Iterator[Materialiser]:
    """Yield a function like ``materialise`` whose tables are deleted on exit."""
    with scratch_folder(spark, purpose) as scratch_dir:
        yield lambda df: _read_materialised(
            df, files.child(scratch_dir, uuid.uuid4().hex)
        )


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup after each query, for steps that write their results to storage."""
    original_value = spark.conf.get(SHUFFLE_CLEANUP_KEY)
    spark.conf.set(SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_KEY, original_value)


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame via Arrow, so Spark can read it without starting a Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on executors, unless it was already submitted as an archive."""
    with _lock:
        sc = spark.sparkContext
        if sc in _contexts_with_package:
            return
        if _PACKAGE_DIR.is_dir() and not any(
            name.endswith(_ARCHIVE_NAME) for name in sc.listFiles
        ):
            path = files.child(new_scratch_path(spark, "package"), _ARCHIVE_NAME)
            files.write_bytes(spark, path, _build_package_zip())
            sc.addPyFile(files.qualify_path(spark, path))
        _contexts_with_package.add(sc)


def _read_materialised(df: DataFrame, path: str) -> DataFrame:
    df.write.option("parquet.enable.dictionary", False).parquet(
        path, compression="zstd"
    )
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _build_package_zip() -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(
        buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
    ) as archive:
        for module in sorted(_PACKAGE_DIR.rglob("*.py")):
            archive.write(module, module.relative_to(_PACKAGE_DIR.parent))
    return buffer.getvalue()
