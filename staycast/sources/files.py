"""Hadoop FileSystem helpers for small files such as manifests and markers."""

import hashlib
import json
import os
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import SparkSession

from staycast.errors import MissingInputError

Location = str | os.PathLike[str]


def child(folder: Location, *names: str) -> str:
    """Join path segments onto ``folder``, which may be a URI."""
    return "/".join([os.fspath(folder).rstrip("/"), *names])


def resolve(spark: SparkSession, path: Location) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(os.fspath(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: Location) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, hadoop_path = resolve(spark, path)
    return file_system.exists(hadoop_path)


def require(spark: SparkSession, path: Location, what: str) -> str:
    """Return ``path`` as a string, or raise ``MissingInputError`` naming ``what`` if it does not exist."""
    if not exists(spark, path):
        raise MissingInputError(f"{what} not found: {path}")
    return os.fspath(path)


def qualify_path(spark: SparkSession, path: Location) -> str:
    """Return ``path`` as a fully qualified URI, including the file system scheme."""
    file_system, hadoop_path = resolve(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def list_entry_names(spark: SparkSession, folder: Location) -> list[str]:
    """Return the sorted names of the entries in ``folder``, or an empty list if it does not exist."""
    file_system, hadoop_path = resolve(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def compute_listing_digest(spark: SparkSession, path: Location) -> str:
    """Hash the names, sizes and modification times of the data files at or under ``path`` without opening them."""
    file_system, hadoop_path = resolve(spark, path)
    pending_paths, entries = [hadoop_path], []
    while pending_paths:
        for status in file_system.listStatus(pending_paths.pop()):
            if (name := status.getPath().getName()).startswith(("_", ".")):
                continue
            if status.isDirectory():
                pending_paths.append(status.getPath())
            else:
                entries.append((name, status.getLen(), status.getModificationTime()))
    return hashlib.sha256(json.dumps(sorted(entries)).encode()).hexdigest()


@contextmanager
def marked(spark: SparkSession, marker: Location) -> Iterator[None]:
    """Create an empty marker file on entry and delete it on success. It is left in place if the block fails."""
    write_bytes(spark, marker, b"")
    yield
    file_system, hadoop_path = resolve(spark, marker)
    file_system.delete(hadoop_path, False)


def write_bytes(spark: SparkSession, path: Location, content: bytes) -> None:
    """Write a small file, creating parent directories as needed."""
    file_system, hadoop_path = resolve(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def read_bytes(spark: SparkSession, path: Location) -> bytes:
    """Read the contents of a small file."""
    file_system, hadoop_path = resolve(spark, require(spark, path, "File"))
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def write_json(
    spark: SparkSession, path: Location, content: Any, indent: int | None = 2
) -> None:
    """Write a single JSON document."""
    write_bytes(
        spark, path, json.dumps(content, indent=indent, ensure_ascii=False).encode()
    )


def read_json(spark: SparkSession, path: Location) -> Any:
    """Read a single JSON document."""
    return json.loads(read_bytes(spark, path))
