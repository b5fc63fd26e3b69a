"""A merge-on-read Parquet table of per-key aggregates that supports upserts."""

from bisect import bisect_left
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staycast.errors import MissingInputError
from staycast.functions.sql import quoted
from staycast.sources import files

# SQL aggregate templates for merging a column's existing and incoming values.
MERGE_RULES = {
    "sum": "sum({})",
    "min": "min({})",
    "max": "max({})",
    "replace": "max_by({}, _last_version)",
}

_DELIVERIES = "deliveries"
_COMPACTED = "compacted"
_ATTEMPTS = "attempts"
_BUCKET = "key_bucket"
_BUCKETS_FILE = "_buckets.json"


@dataclass(frozen=True)
class SummaryTable:
    """A table that is unique on ``keys``. ``merge`` maps every other column to a rule in ``MERGE_RULES``.

    Each upserted batch (a delivery) must have at most one row per key. An upsert writes only those rows and batches
    are merged on read, so its cost scales with the batch size rather than the table size. To keep reads fast, the
    affected hash buckets are compacted every ``compact_after`` batches. The number of ``buckets`` must never change.

    A directory is committed only once its marker file exists, and the marker is written last. Readers never see an
    interrupted upsert, and the next upsert overwrites its partial output. Concurrent writers are not supported.
    """

    spark: SparkSession
    folder: files.Location
    keys: Sequence[str]
    merge: Mapping[str, str]
    compact_after: int = 64
    buckets: int = 256

    def version(self) -> int:
        """Return the number of committed batches, found by binary search over their contiguous commit markers."""
        upper_bound = 1
        while self._delivered_as(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound),
                True,
                upper_bound // 2 + 1,
                key=lambda version: not self._delivered_as(version),
            )
            - 1
        )

    def upsert(self, df: DataFrame, batch_name: str) -> bool:
        """Upsert ``df`` unless ``batch_name`` has already been committed. Return whether the batch was applied."""
        marker_name = f"name={quote(batch_name, safe='')}"
        attempts = files.list_entry_names(
            self.spark, self._marker(_ATTEMPTS, marker_name)
        )
        if any(marker_name in self._delivered_as(int(attempt)) for attempt in attempts):
            return False
        version = self.version() + 1
        version_columns = dict.fromkeys(
            ("_first_version", "_last_version"), F.lit(version)
        )
        versioned_df = df.select(*self.keys, *self.merge).withColumns(version_columns)
        versioned_df.write.parquet(self._path(_DELIVERIES, version), mode="overwrite")
        files.write_bytes(
            self.spark, self._marker(_ATTEMPTS, marker_name, version), b""
        )
        files.write_bytes(
            self.spark, self._marker(_DELIVERIES, version, marker_name), b""
        )
        if version - max(self._compactions(), default=0) >= self.compact_after:
            self._compact(version)
        return True

    def read(self, with_action: bool = False) -> DataFrame:
        """Read the current snapshot. ``with_action`` adds ``merge_action``, the latest batch's effect on each row."""
        base_version, bucket_versions = self._last_compaction()
        version = self.version()
        if version == 0:
            raise MissingInputError(f"Nothing has been delivered to {self.folder}")
        # With no buckets or pending batches, every batch was empty, so read the last one to get the schema.
        paths = self._bucket_paths(bucket_versions) + self._deliveries(
            base_version, version
        ) or self._deliveries(version - 1, version)
        df = self._merged(paths)
        if with_action:
            action = (
                F.when(F.col("_first_version") == version, "inserted")
                .when(F.col("_last_version") == version, "updated")
                .otherwise("unchanged")
            )
            df = df.withColumn("merge_action", action)
        return df.drop("_first_version", "_last_version")

    def superseded_folders(self) -> list[str]:
        """List directories that new reads no longer need. Cleanup is deferred, as in-flight reads may use them."""
        base_version, bucket_versions = self._last_compaction()
        all_bucket_paths = {
            path
            for version in self._compactions()
            for path in self._bucket_paths(self._homes(version))
        }
        return self._deliveries(0, base_version if bucket_versions else 0) + sorted(
            all_bucket_paths.difference(self._bucket_paths(bucket_versions))
        )

    def _compact(self, version: int) -> None:
        base_version, bucket_versions = self._last_compaction()
        pending_paths = self._deliveries(base_version, version)
        target_path = self._path(_COMPACTED, version)
        bucket_expr = F.pmod(F.xxhash64(*self.keys), self.buckets).cast("string")
        affected_buckets = {
            bucket
            for [bucket] in self.spark.read.parquet(*pending_paths)
            .select(bucket_expr)
            .distinct()
            .collect()
        }
        merged_df = self._merged(
            self._bucket_paths(
                {
                    bucket: bucket_versions[bucket]
                    for bucket in affected_buckets & set(bucket_versions)
                }
            )
            + pending_paths
        )
        bucketed_df = merged_df.withColumn(_BUCKET, bucket_expr).hint(
            "rebalance", _BUCKET
        )
        bucketed_df.write.parquet(target_path, mode="overwrite", partitionBy=_BUCKET)
        files.write_json(
            self.spark,
            files.child(target_path, _BUCKETS_FILE),
            bucket_versions | dict.fromkeys(affected_buckets, version),
        )
        files.write_bytes(self.spark, self._marker(_COMPACTED, version), b"")

    def _merged(self, paths: Sequence[str]) -> DataFrame:
        df = self.spark.read.parquet(*paths)
        if len(paths) == 1:
            return df
        rules = {**self.merge, "_first_version": "min", "_last_version": "max"}
        agg_exprs = [
            F.expr(MERGE_RULES[rule].format(quoted(name))).alias(name)
            for name, rule in rules.items()
        ]
        return df.groupBy(*self.keys).agg(*agg_exprs)

    def _compactions(self) -> list[int]:
        return sorted(
            map(int, files.list_entry_names(self.spark, self._marker(_COMPACTED)))
        )

    def _last_compaction(self) -> tuple[int, dict[str, int]]:
        version = max(self._compactions(), default=0)
        return version, self._homes(version) if version else {}

    def _homes(self, compaction_version: int) -> dict[str, int]:
        """Map each non-empty bucket to the compaction that last wrote it, as of ``compaction_version``."""
        return files.read_json(
            self.spark,
            files.child(self._path(_COMPACTED, compaction_version), _BUCKETS_FILE),
        )

    def _bucket_paths(self, bucket_versions: Mapping[str, int]) -> list[str]:
        return [
            files.child(self._path(_COMPACTED, version), f"{_BUCKET}={bucket}")
            for bucket, version in bucket_versions.items()
        ]

    def _deliveries(self, after_version: int, through_version: int) -> list[str]:
        return [
            self._path(_DELIVERIES, version)
            for version in range(after_version + 1, through_version + 1)
        ]

    def _delivered_as(self, version: int) -> list[str]:
        return files.list_entry_names(self.spark, self._marker(_DELIVERIES, version))

    def _path(self, subdir: str, version: int) -> str:
        return files.child(self.folder, subdir, f"{version:010d}")

    def _marker(self, *segments: str | int) -> str:
        return files.child(self.folder, "markers", *map(str, segments))
