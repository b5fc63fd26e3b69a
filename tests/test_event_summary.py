"""Tests for the per-stay event summary when the stays table is too large to broadcast."""

import re
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from staycast.operators.windows import MAX_STAYS_WITHOUT_BUCKETING, TIME_BUCKET_COL
from staycast.plans.features import stay_event_summary
from staycast.plans.features_sql import STAY_EVENT_SUMMARY
from staycast.sources import schemas
from tests.support.comparison import assert_same_rows, run_duckdb_sql
from tests.support.tables import START_TIME, after, write_table

STAY = {
    "subject_id": 1,
    "hadm_id": 11,
    "stay_id": 111,
    "intime": START_TIME,
    "los": 2.0,
}
CATEGORY_COLUMNS = ("itemid", "ordercategoryname", "drug", "route", "note_type")


@pytest.fixture
def ward(tmp_path: Path) -> Path:
    """Write synthetic events for every source, with duplicates and each key, timestamp and value null in turn."""
    values = {
        "itemid": 7,
        "ordercategoryname": "",
        "drug": "Insulin",
        "route": "Insulin",
        "note_type": "RR",
    }
    values |= {"amount": 2.0, "amountuom": "L", "text": "Chest tube."}
    for table in schemas.EVENT_TABLES:
        event = STAY | values | {table.time: after(5)}
        events_with_nulls = [
            event | {name: None} for name in (*table.keys, table.time, *values)
        ]
        write_table(
            tmp_path,
            table,
            [event, event, event | dict.fromkeys(CATEGORY_COLUMNS), *events_with_nulls],
        )
    return tmp_path


@pytest.mark.usefixtures("without_broadcast")
def test_shuffle_keys_exclude_time_bucket_and_item_label(spark, data_dir, capsys):
    stay_event_summary(spark, data_dir).explain()
    shuffle_keys = " ".join(
        re.findall(r"Exchange hashpartitioning\((.*)\)", capsys.readouterr().out)
    )
    assert [
        name
        for name in ("hadm_id", "itemid", TIME_BUCKET_COL, "item_label")
        if name in shuffle_keys
    ] == ["hadm_id", "itemid"]


@pytest.mark.usefixtures("without_broadcast")
@pytest.mark.parametrize(
    ("n_stays", "slotted"), [(2, False), (MAX_STAYS_WITHOUT_BUCKETING + 1, True)]
)
def test_handles_nulls_and_duplicates_and_buckets_only_above_stay_threshold(
    spark, ward, capsys, n_stays, slotted
):
    stays = [STAY | {"stay_id": 111 + i, "intime": after(-i)} for i in range(n_stays)]
    stays_with_nulls = [
        STAY | {"stay_id": i, name: None} for i, name in enumerate(STAY)
    ]
    write_table(ward, schemas.STAYS, stays + stays_with_nulls)
    summary_df = stay_event_summary(spark, str(ward))
    summary_df.explain()
    assert (
        TIME_BUCKET_COL in re.findall(r"(\w+)#", capsys.readouterr().out)
    ) == slotted
    write_table(ward, schemas.ITEMS, [])
    assert_same_rows(summary_df, run_duckdb_sql(ward, STAY_EVENT_SUMMARY))


@pytest.mark.usefixtures("without_broadcast")
@pytest.mark.parametrize("hadm_id", [11, 12])
def test_rejects_duplicate_stay_id(spark, ward, hadm_id):
    write_table(ward, schemas.STAYS, [STAY, STAY | {"hadm_id": hadm_id}])
    with pytest.raises(PySparkException, match="several rows for stay_id 111"):
        stay_event_summary(spark, str(ward)).collect()


@pytest.mark.usefixtures("without_broadcast", "with_small_partitions")
def test_skew_join_preserves_distinct_drug_count(spark, ward, capsys):
    skewed_dir = ward / "busy"
    prescriptions_df = spark.range(0, 60_000, 1, 6).selectExpr(
        *(
            "1L AS subject_id",
            "11L AS hadm_id",
            "string(id % 5000) AS drug",
            "string(id % 7) AS route",
        ),
        f"timestampadd(SECOND, int(id), TIMESTAMP_NTZ '{START_TIME}') AS starttime",
    )
    prescriptions_df.write.parquet(str(skewed_dir / "prescriptions.parquet"))
    for table in set(schemas.RAW_TABLES) - {schemas.PRESCRIPTIONS}:
        write_table(skewed_dir, table, [STAY] if table == schemas.STAYS else [])
    summary_df = stay_event_summary(spark, str(skewed_dir))
    [row] = summary_df.collect()
    summary_df.explain()
    assert "skew=true" in capsys.readouterr().out
    assert [
        row[name] for name in summary_df.columns if name.startswith("prescription")
    ] == [60_000, 5000, 7, 1]
