"""Test that streaming results match batch results regardless of arrival order or restarts."""

import shutil
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from staycast.cohort.labels import label_stays
from staycast.columns import LABEL, PREDICTION
from staycast.errors import SchemaError
from staycast.models.bundle import ModelBundle
from staycast.models.logistic import Logistic
from staycast.models.scoring import SCORING_ID_COLUMNS
from staycast.plans import streams, streams_sql
from staycast.sources.schemas import PRESCRIPTIONS, STAYS
from staycast.streaming.arrivals import read_parquet_stream
from staycast.streaming.orders import OrderStayJoin
from staycast.streaming.scoring import ConfusionByYear, StreamingPredictions
from tests.support.comparison import assert_same_rows, collect_sorted, run_duckdb_sql
from tests.support.tables import START_TIME, after, generate_synthetic_features, table


def write_micro_batches(
    arrow_table: pa.Table, landing_dir: Path, parts: int = 2
) -> Iterator[None]:
    """Write the rows to ``landing_dir`` in random order, yielding after each Parquet file."""
    landing_dir.mkdir(parents=True)
    for i, row_indices in enumerate(
        np.array_split(np.random.default_rng(0).permutation(len(arrow_table)), parts)
    ):
        pq.write_table(arrow_table.take(row_indices), landing_dir / f"part-{i}.parquet")
        yield


def delete_last_commit(job_dir: Path) -> None:
    """Delete the latest checkpoint commit to simulate a crash between writing and committing a batch."""
    commits_dir = job_dir / "progress" / "commits"
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for path in [
        *commits_dir.glob(f"{last_batch_id}*"),
        *commits_dir.glob(f".{last_batch_id}.*"),
    ]:
        path.unlink()


@pytest.mark.parametrize(
    ("job", "streamed"),
    [
        (streams.stream_chart_features, ["chartevents.parquet"]),
        (streams.stream_radiology_flags, ["radiology.parquet"]),
        (streams.stream_input_quarantine, ["inputevents.parquet"]),
        (streams.stream_order_stay_join, ["prescriptions.parquet", "icustays.parquet"]),
    ],
)
def test_stream_restart_does_not_drop_or_duplicate_rows(
    spark, awkward_dir, tmp_path, job, streamed
):
    landing_dir = tmp_path / "landing"
    job_dir = tmp_path / "job"
    shutil.copytree(awkward_dir, landing_dir, ignore=shutil.ignore_patterns(*streamed))
    for _ in zip(
        *(
            write_micro_batches(
                pq.read_table(Path(awkward_dir, name)), landing_dir / name
            )
            for name in streamed
        )
    ):
        result = job(spark, str(landing_dir), str(job_dir)).toArrow()
        delete_last_commit(job_dir)
    assert_same_rows(
        result, run_duckdb_sql(awkward_dir, getattr(streams_sql, job.__name__.upper()))
    )


def test_watermark_evicts_old_order_join_state(spark, data_dir, tmp_path):
    orders = read_parquet_stream(
        spark, f"{data_dir}/prescriptions.parquet", PRESCRIPTIONS.schema
    )
    stays = read_parquet_stream(spark, f"{data_dir}/icustays.parquet", STAYS.schema)
    job = OrderStayJoin(spark, tmp_path)
    query = job.start(orders, label_stays(stays), max_lateness="30 days")
    query.awaitTermination()
    assert_same_rows(
        job.read(), run_duckdb_sql(data_dir, streams_sql.STREAM_ORDER_STAY_JOIN)
    )
    initial_state_rows, *_, final_state_rows = (
        progress.stateOperators[0].numRowsTotal for progress in query.recentProgress
    )
    assert final_state_rows < initial_state_rows / 10


def test_confusion_counts_accumulate_across_micro_batches(spark, tmp_path):
    rows = [("m", START_TIME, 0, 1)] * 5 + [
        ("m", after(24 * 365), 2, 2),
        ("m", None, 0, 0),
    ]
    predictions = table(
        f"model STRING, intime TIMESTAMP_NTZ, {LABEL} BIGINT, {PREDICTION} BIGINT", rows
    )
    job = ConfusionByYear(spark, tmp_path / "job")
    for _ in write_micro_batches(predictions.toArrow(), tmp_path / "landing", parts=3):
        job.start(
            read_parquet_stream(spark, tmp_path / "landing", predictions.schema)
        ).awaitTermination()
        delete_last_commit(job.folder)
    assert collect_sorted(job.read()) == [("m", 2150, 0, 1, 5), ("m", 2151, 2, 2, 1)]


def test_streaming_scores_match_batch_scores(spark, tmp_path):
    features_df = generate_synthetic_features(200)
    bundle_dir = tmp_path / "bundle"
    landing_dir = tmp_path / "landing"
    bundle = ModelBundle.fit(features_df, ["severity", "unit"], Logistic.name)
    bundle.save(spark, bundle_dir)
    job = StreamingPredictions(spark, tmp_path / "job")
    for _ in write_micro_batches(features_df.toArrow(), landing_dir):
        job.start(
            read_parquet_stream(spark, landing_dir, features_df.schema), bundle_dir
        ).awaitTermination()
        delete_last_commit(job.folder)
    assert collect_sorted(job.read()) == collect_sorted(
        bundle.score(features_df, SCORING_ID_COLUMNS)
    )
    with pytest.raises(SchemaError, match="severity"):
        job.start(
            read_parquet_stream(
                spark, landing_dir, features_df.drop("severity").schema
            ),
            bundle_dir,
        )
