"""Test source file ingestion and table storage."""

import csv
import gzip
import io
import itertools
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark import TaskContext

from staycast.errors import MissingInputError, SchemaError, StaycastError
from staycast.sources import files, workspace
from staycast.sources.delimited import read_csv_as_strings, write_csv_table
from staycast.sources.ingest import ingest, compute_control_totals
from staycast.sources.raw import RawTables
from staycast.sources.schemas import ITEMS, PATIENTS, RADIOLOGY_NOTES, STAYS
from staycast.sources.summary_table import SummaryTable
from tests.support.comparison import assert_same_rows, collect_sorted
from tests.support.tables import table

# Synthetic note texts, each containing something that CSV readers tend to alter.
EDGE_CASE_TEXTS = [
    " padded ",
    "one\ntwo\n\n",
    "one\r\ntwo\r",
    'a "quote", so',
    "ends in \\",
    '\\"',
    "ü 点",
    "#",
    "x" * 70_000,
]


def read_patients(spark, input_dir: Path) -> list[tuple]:
    return collect_sorted(RawTables(spark, input_dir).read(PATIENTS))


def test_columns_are_selected_by_name_and_invalid_values_become_null(spark, tmp_path):
    lines = [
        "\N{BYTE ORDER MARK}anchor_age,extra,gender,subject_id",
        "61.0,x,F,1",
        'old,x,"NA",2',
        ",,,3",
    ]
    (tmp_path / "patients.csv").write_text("\n".join(lines))
    assert read_patients(spark, tmp_path) == [
        (1, "F", 61),
        (2, None, None),
        (3, None, None),
    ]


def test_uncompressed_csv_takes_precedence_over_gzip(spark, tmp_path):
    (tmp_path / "patients.csv.gz").write_bytes(
        gzip.compress(b"subject_id,gender,anchor_age\n1,zipped,1\n")
    )
    assert read_patients(spark, tmp_path) == [(1, "zipped", 1)]
    (tmp_path / "patients.csv").write_text("subject_id,gender,anchor_age\n1,plain,1\n")
    assert read_patients(spark, tmp_path) == [(1, "plain", 1)]


def test_parquet_columns_are_cast_to_schema_types(spark, tmp_path):
    df = table("gender STRING, anchor_age DOUBLE, subject_id INT", [("NA", 40.0, 1)])
    df.write.parquet(str(tmp_path / "patients.parquet"))
    assert read_patients(spark, tmp_path) == [(1, "NA", 40)]


def test_error_names_missing_table_or_columns(spark, tmp_path):
    with pytest.raises(MissingInputError, match=r"patients\.csv, .*patients\.csv\.gz"):
        read_patients(spark, tmp_path)
    (tmp_path / "patients.csv").write_text("subject_id\n1\n")
    with pytest.raises(SchemaError, match="gender, anchor_age"):
        read_patients(spark, tmp_path)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_preserves_note_text_from_external_csv_writer(spark, tmp_path, line_end):
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_end).writerows(
        [("subject_id", "text"), *enumerate(EDGE_CASE_TEXTS)]
    )
    (tmp_path / "radiology.csv.gz").write_bytes(
        gzip.compress(buffer.getvalue().encode())
    )
    assert collect_sorted(
        RawTables(spark, tmp_path).read(RADIOLOGY_NOTES, ["subject_id", "text"])
    ) == list(enumerate(EDGE_CASE_TEXTS))


def test_csv_round_trip_preserves_special_characters_in_first_and_last_columns(
    spark, tmp_path
):
    special_chars = " \t\n\r\",\\#'\0a\N{BYTE ORDER MARK}\N{LINE SEPARATOR}"
    texts = EDGE_CASE_TEXTS + [
        "".join(chars)
        for length in (1, 2, 3)
        for chars in itertools.product(special_chars, repeat=length)
    ]
    notes = table(
        "note_type STRING, subject_id BIGINT, text STRING",
        zip(texts, itertools.count(), texts),
    )
    write_csv_table(notes, tmp_path, "radiology.csv")
    assert collect_sorted(
        RawTables(spark, tmp_path).read(RADIOLOGY_NOTES, notes.columns)
    ) == collect_sorted(notes)


def test_large_file_is_read_into_multiple_partitions(spark, tmp_path):
    lines = (f"{subject_id},{'x' * 100},1\n" for subject_id in range(30_000))
    (tmp_path / "patients.csv").write_text(
        "subject_id,gender,anchor_age\n" + "".join(lines)
    )
    patients = RawTables(spark, tmp_path).read(PATIENTS)
    assert (
        patients.rdd.getNumPartitions() > 1
        or spark.sparkContext.defaultParallelism <= 2
    )
    assert patients.selectExpr("count(1)", "count(DISTINCT subject_id)").first() == (
        30_000,
        30_000,
    )


@pytest.fixture
def with_small_splits(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


@pytest.mark.usefixtures("with_small_splits")
@pytest.mark.parametrize(
    ("last_text", "is_split"), [('"say ""no"""', True), ('"two\nlines"', False)]
)
def test_csv_is_split_into_partitions_unless_it_has_multiline_fields(
    spark, tmp_path, last_text, is_split
):
    (tmp_path / "rows.csv").write_text(
        "id,text\n" + "1,some text\n" * 20_000 + f"2,{last_text}\n"
    )
    df = read_csv_as_strings(spark, str(tmp_path / "rows.csv"))
    assert (df.rdd.getNumPartitions() > 1) == is_split
    assert collect_sorted(df.groupBy("id").count()) == [("1", 20_000), ("2", 1)]


@pytest.mark.usefixtures("with_small_splits")
def test_ingests_large_uncompressed_notes_csv_without_extra_rows(
    spark, data_dir, tmp_path
):
    notes = RawTables(spark, data_dir).read(RADIOLOGY_NOTES)
    write_csv_table(notes, tmp_path, "radiology.csv")
    [ingested_df] = ingest(
        RawTables(spark, tmp_path),
        tmp_path / "typed",
        [RADIOLOGY_NOTES],
        [RADIOLOGY_NOTES],
    ).values()
    assert collect_sorted(ingested_df.select("note_id")) == collect_sorted(
        notes.select("note_id")
    )


@pytest.mark.parametrize("record", ["2,M", "2,M,40,surplus", '2,"M,40'])
def test_malformed_record_fails_job_regardless_of_selected_columns(
    spark, tmp_path, record
):
    # The test records are intentionally malformed.
    (tmp_path / "patients.csv").write_text(
        f"subject_id,gender,anchor_age\n1,F,30\n{record}\n3,F,50\n"
    )
    with pytest.raises(Exception, match="MALFORMED"):
        RawTables(spark, tmp_path).read(PATIENTS, ["subject_id"]).collect()


def test_ingest_overwrites_previous_load_and_skips_missing_optional_tables(
    spark, tmp_path, caplog
):
    for csv_rows in ("1,F,30\n2,M,40\n3,M,50\n", "4,ÄÖ,\n5,,20\n"):
        (tmp_path / "patients.csv").write_text(
            "subject_id,gender,anchor_age\n" + csv_rows
        )
        ingested_tables = ingest(
            RawTables(spark, tmp_path),
            tmp_path / "typed",
            [PATIENTS, ITEMS],
            required=[PATIENTS],
        )
    totals_df = compute_control_totals(ingested_tables).select(
        "column_name", "n_rows", "n_null", "total"
    )
    assert collect_sorted(totals_df) == [
        ("anchor_age", 2, 1, 20.0),
        ("gender", 2, 1, 2.0),
        ("subject_id", 2, 0, 9.0),
    ]
    assert "Skipping d_items" in caplog.text
    with pytest.raises(ValueError, match="onto itself"):
        ingest(RawTables(spark, tmp_path / "typed"), tmp_path / "typed", [PATIENTS])


def test_control_totals_do_not_rescan_ingested_tables(spark, tmp_path):
    (tmp_path / "patients.csv").write_text("subject_id,gender,anchor_age\n1,F,30\n")
    ingested_tables = ingest(RawTables(spark, tmp_path), tmp_path / "typed", [PATIENTS])
    assert compute_control_totals(ingested_tables).inputFiles() == []


@pytest.mark.parametrize(
    "lines",
    [
        [],
        [",,,NA,never,NaN"],
        ["1,1,1,ü 点,2150-03-08 02:30:00.000001,0.5"] * 2 + [",,,,,"],
        [
            "9223372036854775807,1,1, ,+12345-01-01 00:00:00,inf",
            "9223372036854775807,1,x,,,-inf",
        ],
        ["1,1,1,a,-0001-01-01 00:00:00,inf"],
    ],
)
def test_control_totals_from_ingest_match_stored_table(spark, tmp_path, lines):
    # The stays are synthetic, with missing, duplicate, malformed or extreme values.
    header = "stay_id,subject_id,hadm_id,first_careunit,intime,los"
    (tmp_path / "icustays.csv").write_text("\n".join([header, *lines]) + "\n")
    ingested_tables = ingest(RawTables(spark, tmp_path), tmp_path / "typed", [STAYS])
    assert_same_rows(
        compute_control_totals(ingested_tables),
        compute_control_totals(dict(ingested_tables)),
    )
    totals_df = compute_control_totals(ingested_tables)
    stored_df = ingested_tables[STAYS.name]
    expected = stored_df.selectExpr("count(1)", "string(max(intime))").first()
    assert (
        totals_df.selectExpr("max(n_rows)", "string(max(latest))").first() == expected
    )


def test_ingests_date_outside_timestamp_range(spark, tmp_path):
    # The date is synthetic.
    (tmp_path / "patients.csv").write_text(
        "subject_id,gender,anchor_age,dod\n1,F,30,1234567\n"
    )
    [ingested_df] = ingest(
        RawTables(spark, tmp_path), tmp_path / "typed", [PATIENTS]
    ).values()
    assert collect_sorted(ingested_df.selectExpr("year(dod)")) == [(1234567,)]


def test_control_totals_do_not_double_count_retried_tasks(spark, tmp_path, monkeypatch):
    def fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost")

    df = spark.range(0, 50_000, 1, 2).toDF("subject_id")
    (tmp_path / "patients.csv").touch()
    monkeypatch.setattr(
        RawTables, "read", lambda *_: df.mapInArrow(fail_once, df.schema)
    )
    totals_df = compute_control_totals(
        ingest(RawTables(spark, tmp_path), tmp_path / "typed", [PATIENTS])
    )
    assert collect_sorted(totals_df.select("n_rows", "total")) == [
        (50_000, sum(range(50_000)))
    ]


@pytest.fixture
def summaries(spark, tmp_path) -> SummaryTable:
    return SummaryTable(
        spark,
        tmp_path,
        ["key"],
        {"n": "sum", "top": "max", "last": "replace"},
        compact_after=3,
    )


def create_upsert_batch(*pairs: tuple[str, int]):
    return table(
        "key STRING, n BIGINT, top BIGINT, last BIGINT",
        [(key, n, n, n) for key, n in pairs],
    )


def test_upsert_applies_merge_rules_and_is_idempotent(summaries):
    assert summaries.upsert(create_upsert_batch(("a", 5), ("b", 1)), "first/one")
    assert summaries.upsert(create_upsert_batch(("a", 2), ("c", 4)), "second")
    assert not summaries.upsert(create_upsert_batch(("a", 5), ("b", 1)), "first/one")
    expected = [
        ("a", 7, 5, 2, "updated"),
        ("b", 1, 1, 1, "unchanged"),
        ("c", 4, 4, 4, "inserted"),
    ]
    assert collect_sorted(summaries.read(with_action=True)) == expected


def test_compaction_preserves_rows_and_committed_batch_ids(summaries):
    for i in range(1, 5):
        summaries.upsert(create_upsert_batch(("a", i)), f"batch {i}")
    assert not summaries.upsert(create_upsert_batch(("a", 1)), "batch 1")
    assert collect_sorted(summaries.read()) == [("a", 10, 4, 4)]
    superseded_dirs = summaries.superseded_folders()
    assert len(superseded_dirs) == 3
    assert not any(
        directory in path
        for directory in superseded_dirs
        for path in summaries.read().inputFiles()
    )


def test_compaction_rewrites_only_modified_buckets(summaries):
    summaries.upsert(create_upsert_batch(("a", 1), ("b", 1)), "both")
    for i in range(5):
        summaries.upsert(create_upsert_batch(("a", 1)), f"batch {i}")
    assert collect_sorted(summaries.read()) == [("a", 6, 1, 1), ("b", 1, 1, 1)]
    assert sorted(
        int(Path(path).parents[1].name) for path in summaries.read().inputFiles()
    ) == [3, 6]
    assert (summaries.version(), len(summaries.superseded_folders())) == (6, 7)


def test_interrupted_upsert_leaves_table_unchanged(summaries, monkeypatch):
    def raise_interrupt(*_):
        raise KeyboardInterrupt

    summaries.upsert(create_upsert_batch(("a", 1)), "first")
    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr(files, "write_bytes", raise_interrupt)
        summaries.upsert(create_upsert_batch(("a", 10)), "second")
    assert collect_sorted(summaries.read()) == [("a", 1, 1, 1)]
    summaries.upsert(create_upsert_batch(("a", 10)), "second")
    assert collect_sorted(summaries.read()) == [("a", 11, 10, 10)]


def test_get_shared_dir_raises_on_cluster_without_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(StaycastError, match=workspace.CHECKPOINT_DIR_KEY):
        workspace.get_shared_dir(cluster_session)


def test_scratch_folder_is_under_shared_dir_and_deleted_on_exit(spark):
    with workspace.scratch_folder(spark, "trial") as scratch_dir:
        files.write_json(spark, files.child(scratch_dir, "note.json"), ["ü"])
        assert files.read_json(spark, files.child(scratch_dir, "note.json")) == ["ü"]
    assert scratch_dir.startswith(workspace.get_shared_dir(spark))
    assert not files.exists(spark, scratch_dir)
