"""Stream-stream join of medication orders and stays."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from staycast.features.tagging import tag_medications
from staycast.functions.clock import as_event_time
from staycast.operators.windows import FIRST_DAY_HOURS
from staycast.sources.schemas import ADMISSION_JOIN_KEYS
from staycast.streaming.job import StreamJob

_ORDER_COLUMNS = ("pharmacy_id", "starttime", "drug")

# make_interval adds hours as elapsed time, whereas an INTERVAL literal would be affected by daylight saving time.
_FIRST_DAY_END_SQL = f"began_at + make_interval(0, 0, 0, 0, {FIRST_DAY_HOURS})"
_FIRST_DAY_CONDITION = f"ordered_at >= began_at AND ordered_at <= {_FIRST_DAY_END_SQL}"
# Bucket by week so that an order is only compared with stays in the same week. Only one in seven first-day windows
# spans two buckets and is stored twice in state.
_WEEK_BUCKET_SQL = "floor(unix_seconds({}) / (7 * 24 * 3600))"


class OrderStayJoin(StreamJob):
    """Appends each first-day order once per matching stay, regardless of which side arrives first."""

    def start(
        self,
        orders_df: DataFrame,
        stays_df: DataFrame,
        max_lateness: str | None = None,
        salt_buckets: int = 4,
    ) -> StreamingQuery:
        """Start the join, buffering both streams in the state store.

        By default, state is retained indefinitely. A ``max_lateness`` such as ``"30 days"`` sets a watermark that
        bounds the state, at the cost of missing later matches. Hot keys are not known in advance, so the orders for
        every admission and week are salted across ``salt_buckets`` values, which must not change between restarts.
        """
        orders_df = orders_df.dropna(subset=[*ADMISSION_JOIN_KEYS, "starttime"]).select(
            *ADMISSION_JOIN_KEYS, *_ORDER_COLUMNS
        )
        # Hashing the input partition ID also distributes duplicate orders, and is deterministic across task retries.
        salt = F.pmod(F.hash(*_ORDER_COLUMNS, F.spark_partition_id()), salt_buckets)
        orders_df = orders_df.withColumns(
            {"ordered_at": as_event_time("starttime"), "salt": salt}
        )
        orders_df = orders_df.withColumn(
            "week", F.expr(_WEEK_BUCKET_SQL.format("ordered_at"))
        )
        stays_df = stays_df.dropna(subset=[*ADMISSION_JOIN_KEYS, "intime"]).withColumn(
            "began_at", as_event_time("intime")
        )
        stays_df = stays_df.selectExpr(
            *(*ADMISSION_JOIN_KEYS, "stay_id", "began_at"),
            f"explode(sequence({_WEEK_BUCKET_SQL.format('began_at')}, {_WEEK_BUCKET_SQL.format(_FIRST_DAY_END_SQL)})) AS week",
            f"explode(sequence(0, {salt_buckets - 1:d})) AS salt",
        )
        if max_lateness:
            orders_df = orders_df.withWatermark("ordered_at", max_lateness)
            stays_df = stays_df.withWatermark("began_at", max_lateness)
        key_conditions = [
            orders_df[key] == stays_df[key]
            for key in (*ADMISSION_JOIN_KEYS, "week", "salt")
        ]
        matches_df = orders_df.join(
            stays_df, [*key_conditions, F.expr(_FIRST_DAY_CONDITION)]
        ).select("stay_id", *_ORDER_COLUMNS)
        return self._append(tag_medications(matches_df), "matches")

    def read(self) -> DataFrame:
        """Read the matches written so far, including each order's drug class."""
        return self.spark.read.parquet(self._path("matches"))
