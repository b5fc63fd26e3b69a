"""Tests for feature engineering, using a dataset small enough to verify by hand."""

from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from staycast.cohort.labels import label_stays
from staycast.errors import (
    DataQualityError,
    LeakageError,
    MissingInputError,
    OptionError,
    SchemaError,
)
from staycast.features import catalog
from staycast.features.blocks import (
    SourceAggregates,
    join_feature_blocks,
    describe_blocks,
)
from staycast.features.declarations import MAX, FeatureFamily
from staycast.features.dictionary import with_item_labels
from staycast.features.events import EarlyEvents
from staycast.features.frame import (
    ModelingFrame,
    featurise,
    frame_from_extract,
    frame_from_raw,
    load_frame,
)
from staycast.features.leakage import (
    DROPPED_NAME_RULE,
    FORBIDDEN_NAME_RULE,
    require_same_features,
    select_features,
)
from staycast.features.vocabulary import Vocabulary
from staycast.plans import features, features_sql
from staycast.sources import files, schemas
from staycast.sources.raw import RawTables
from tests.support.comparison import assert_same_rows, collect_sorted, run_duckdb_sql
from tests.support.tables import START_TIME, after, table, write_table

pytestmark = pytest.mark.usefixtures("spark")

STAY_WITH_EVENTS = {"subject_id": 1, "hadm_id": 11, "stay_id": 111}
STAY_WITHOUT_EVENTS = {"subject_id": 2, "hadm_id": 22, "stay_id": 222}


def write_events(raw_dir: Path, event_table: schemas.EventTable, *events: dict) -> None:
    """Write each event for STAY_WITH_EVENTS on day one and again on day two, outside the feature window."""
    write_table(
        raw_dir,
        event_table,
        [
            STAY_WITH_EVENTS | {event_table.time: after(hour)} | event
            for hour in (5, 30)
            for event in events
        ],
    )


def load_first_day_events(spark, raw_dir: Path) -> EarlyEvents:
    raw = RawTables(spark, raw_dir)
    return EarlyEvents(raw, label_stays(raw.read(schemas.STAYS)))


@pytest.fixture
def ward(tmp_path: Path) -> Path:
    """Write raw tables with two valid stays, one stay with a negative LOS, and output events only."""
    stays = [
        STAY_WITH_EVENTS | {"intime": START_TIME, "los": 9.0},
        STAY_WITHOUT_EVENTS | {"los": 1.0},
        STAY_WITHOUT_EVENTS | {"stay_id": 333, "los": -1.0},
    ]
    write_table(tmp_path, schemas.STAYS, stays)
    write_table(
        tmp_path, schemas.PATIENTS, [{"subject_id": 1, "gender": "F", "anchor_age": 58}]
    )
    write_table(
        tmp_path,
        schemas.ADMISSIONS,
        [STAY_WITH_EVENTS | {"admittime": after(-6), "insurance": "Public"}],
    )
    urine_bag = {
        "itemid": 7,
        "label": "Bag",
        "category": "URINE",
        "linksto": "outputevents",
    }
    write_table(tmp_path, schemas.ITEMS, [urine_bag])
    output_events = [
        {"itemid": 7, "value": 0.5, "valueuom": "L"},
        {"itemid": 8, "value": 40.0, "valueuom": "ml"},
    ]
    write_events(tmp_path, schemas.OUTPUT_EVENTS, *output_events)
    return tmp_path


def test_builds_features_from_every_source(spark, ward):
    write_events(
        ward,
        schemas.CHART_EVENTS,
        *({"itemid": 4, "valuenum": value} for value in (60.0, 90.0, None)),
    )
    write_events(ward, schemas.LAB_EVENTS, {"itemid": 5, "valuenum": -1.0})
    write_events(
        ward, schemas.INPUT_EVENTS, {"itemid": 6, "amount": 3.0, "amountuom": "mg"}
    )
    procedures = [
        {"itemid": 9, "ordercategoryname": spelling} for spelling in ("X-Ray", "x ray")
    ]
    write_events(ward, schemas.PROCEDURE_EVENTS, *procedures)
    write_events(
        ward,
        schemas.PRESCRIPTIONS,
        *({"drug": drug, "route": "SC"} for drug in ("Insulin", "INSULIN")),
    )
    # The note text is synthetic.
    write_events(
        ward,
        schemas.RADIOLOGY_NOTES,
        {"note_id": "n", "text": "MRI of the knee. Small effusion."},
    )
    expected_by_prefix = {
        "chart_4": {"count": 2, "mean": 75, "min": 60, "max": 90},
        "lab_5": {"count": 1, "mean": -1, "min": -1, "max": -1},
        "input": {
            "event_count": 1,
            "unique_item_count": 1,
            "unique_category_count": 0,
            "total_volume_ml": 0,
        },
        "input_category": {"unknown_count": 1},
        "output": {
            "event_count": 2,
            "unique_item_count": 2,
            "total_volume_ml": 540,
            "urine_volume_ml": 0.5,
        },
        "output_item_volume_ml": {"8_total": 40, "bag_total": 500},
        "procedure": {
            "event_count": 2,
            "unique_item_count": 1,
            "unique_category_count": 2,
        },
        "procedure_category": {"x_ray_count": 2},
        "procedure_item": {"9_used": 1},
        "prescription": {
            "order_count": 2,
            "unique_drug_count": 2,
            "unique_route_count": 1,
            "unique_category_count": 1,
        },
        "prescription_category": {"insulin_count": 2},
        "prescription_route": {"sc_count": 2},
        "prescription_drug": {"insulin_used": 1},
        "radiology": {
            "note_count": 1,
            "unique_note_type_count": 0,
            "has_impression": 0,
        },
        "radiology_mentions": {
            "cxr": 0,
            "line_or_tube": 0,
            "effusion": 1,
            "pneumonia_or_opacity": 0,
        },
        "radiology_modality": {"mri_count": 1},
        "radiology_body_region": {"extremity_count": 1},
    }
    expected = {
        f"{prefix}_{name}_24h": value
        for prefix, values in expected_by_prefix.items()
        for name, value in values.items()
    }
    frame = frame_from_raw(RawTables(spark, ward))
    row_with_events, row_without_events = sorted(frame.rows.collect())
    assert frame.event_features == list(expected)
    assert {name: row_with_events[name] for name in expected} == expected
    assert {row_without_events[name] for name in expected} == {0}

    timing_columns = (
        "icu_admit_hour",
        "icu_admit_dayofweek",
        "icu_admit_weekend",
        "hospital_to_icu_hours",
        "direct_icu_admit",
    )
    assert [row_with_events[name] for name in timing_columns] == [9, 5, 1, 6.0, 1]
    assert [row_without_events[name] for name in timing_columns] == [
        None,
        None,
        0,
        None,
        0,
    ]


def test_empty_sources_keep_columns_in_summary_but_not_modeling_frame(spark, ward):
    for event_table in schemas.EVENT_TABLES:
        write_events(ward, event_table)
    assert_same_rows(
        features.stay_event_summary(spark, str(ward)),
        run_duckdb_sql(ward, features_sql.STAY_EVENT_SUMMARY),
    )
    assert_same_rows(
        features.build_modeling_frame(spark, str(ward)),
        run_duckdb_sql(ward, features_sql.BUILD_MODELING_FRAME),
    )
    assert features.chart_features(spark, str(ward)).isEmpty()
    assert features.features_without_optional_sources(spark, str(ward)).isEmpty()


def test_missing_optional_tables_are_logged_and_required_tables_raise(
    spark, ward, caplog
):
    assert frame_from_raw(RawTables(spark, ward)).recipe.sources == ("output",)
    assert "Skipping chartevents" in caplog.text
    with pytest.raises(MissingInputError, match="admissions"):
        frame_from_raw(RawTables(spark, ward, only=(schemas.STAYS, schemas.PATIENTS)))


def test_strict_mode_rejects_negative_los(spark, ward):
    with pytest.raises(DataQualityError, match="1 with negative_los"):
        frame_from_raw(RawTables(spark, ward), strict=True)


def test_join_fanout_from_duplicate_patient_raises(spark, ward):
    write_table(ward, schemas.PATIENTS, [{"subject_id": 1}] * 2)
    with pytest.raises(PySparkException, match="several rows for stay_id 111"):
        frame_from_raw(RawTables(spark, ward)).rows.collect()


def test_duplicate_stay_error_names_feature_block(spark, ward):
    early_events = load_first_day_events(spark, ward)
    block = SourceAggregates.build(catalog.OUTPUT, early_events).block()
    with pytest.raises(PySparkException, match="The output block has several rows"):
        join_feature_blocks(
            early_events.stays, [replace(block, rows=block.rows.union(block.rows))]
        ).collect()


def test_outcome_term_in_vocabulary_raises_leakage_error(spark, ward):
    write_events(ward, schemas.PRESCRIPTIONS, {"drug": "Discharge pack"})
    with pytest.raises(LeakageError, match="prescription_drug_discharge_pack_used_24h"):
        frame_from_raw(RawTables(spark, ward))


def test_vocabulary_ranks_levels_by_row_count_then_smallest_id(spark, ward):
    readings = [
        (100, 1.0),
        (100, 1.0),
        (10, 9999.0),
        (9, 1.0),
        (5, None),
        (5, None),
        (5, None),
    ]
    write_events(
        ward,
        schemas.CHART_EVENTS,
        *({"itemid": item_id, "valuenum": value} for item_id, value in readings),
    )
    peak_source = replace(
        catalog.CHART,
        families=(FeatureFamily("peak", "itemid", 2, (MAX,), value="valuenum"),),
    )
    aggregates = SourceAggregates.build(
        peak_source, replace(load_first_day_events(spark, ward), hours=6)
    )
    assert aggregates.vocabulary == Vocabulary({"peak": {"100": 2, "9": 1}})
    assert aggregates.block().wide().first().asDict() == {
        "stay_id": 111,
        "peak_100_max_6h": 1.0,
        "peak_9_max_6h": 1.0,
    }


def test_fixed_vocabulary_determines_columns_and_null_fill_is_optional(spark, ward):
    early_events = load_first_day_events(spark, ward)
    vocabulary = Vocabulary({"output_item_volume_ml": {"drain": 9, "bag": 1}})
    block = SourceAggregates.build(
        catalog.OUTPUT.only_families(), early_events, vocabulary
    ).block()
    features_df = join_feature_blocks(
        early_events.stays.select("stay_id"), [block], fill=None
    )
    assert features_df.columns[1:] == [
        "output_item_volume_ml_bag_total_24h",
        "output_item_volume_ml_drain_total_24h",
    ]
    assert collect_sorted(features_df) == [(111, 500.0, None), (222, None, None)]


@pytest.mark.parametrize("job", [features.lab_features, features.input_features])
def test_wide_and_long_formats_have_same_values(spark, awkward_dir, job):
    unpivoted_df = (
        job(spark, awkward_dir, wide=True)
        .unpivot("stay_id", None, "feature", "value")
        .dropna()
    )
    assert_same_rows(unpivoted_df, job(spark, awkward_dir))


def test_high_cardinality_drugs_are_partially_aggregated_before_shuffle(
    spark, ward, capsys
):
    write_events(
        ward, schemas.PRESCRIPTIONS, *({"drug": f"mixture {i}"} for i in range(5000))
    )
    features_df = features.prescription_features(spark, str(ward), wide=True)
    features_df.explain()
    _, pre_shuffle_plan = capsys.readouterr().out.split("Exchange")
    assert "partial_sum" in pre_shuffle_plan
    assert features_df.first().prescription_unique_drug_count_24h == 5000


def test_resumed_build_reuses_only_completed_blocks_for_same_stays(spark, ward):
    def interrupt(_: EarlyEvents):
        raise KeyboardInterrupt

    def build_and_get_reuse_flags(events: EarlyEvents) -> list[bool]:
        return [
            block.reused
            for block in featurise(events, blocks_dir=ward / "blocks").blocks
        ]

    write_events(ward, schemas.LAB_EVENTS, {"itemid": 5, "valuenum": 2.0})
    early_events = load_first_day_events(spark, ward)
    expected = featurise(early_events).rows.toArrow()
    with pytest.raises(KeyboardInterrupt):
        featurise(
            early_events,
            [catalog.LAB, replace(catalog.OUTPUT, events=interrupt)],
            blocks_dir=ward / "blocks",
        )
    events_without_labs = replace(
        early_events,
        raw=replace(
            early_events.raw, only=set(schemas.RAW_TABLES) - {schemas.LAB_EVENTS}
        ),
    )
    assert build_and_get_reuse_flags(events_without_labs) == [True, False]
    assert_same_rows(
        featurise(events_without_labs, blocks_dir=ward / "blocks").rows, expected
    )
    assert build_and_get_reuse_flags(
        replace(early_events, stays=early_events.stays.where("stay_id = 111"))
    ) == [False, False]


def test_load_frame_builds_if_missing_and_restores_saved_recipe(spark, ward):
    write_events(ward, schemas.PRESCRIPTIONS, {"drug": "Midodrine"})
    built_frame = load_frame(spark, ward, ward / "processed").write(ward / "processed")
    loaded_frame = load_frame(spark, None, ward / "processed")
    assert "prescription_drug_midodrine_used_24h" in loaded_frame.features
    assert (loaded_frame.features, loaded_frame.recipe) == (
        built_frame.features,
        built_frame.recipe,
    )
    assert_same_rows(loaded_frame.rows, built_frame.rows)


def test_write_overwrites_existing_frame_but_not_extract(tmp_path):
    frame = ModelingFrame(table("stay_id BIGINT, age BIGINT", [(1, 50)]), ["age"])
    frame.write(tmp_path / "own")
    assert frame.write(tmp_path / "own").rows.count() == 1
    frame.rows.toPandas().to_parquet(tmp_path / "modeling_dataset.parquet")
    with pytest.raises(OptionError, match="another folder"):
        frame.write(tmp_path)


def test_item_lookup_requires_only_id_and_label_columns():
    items_df = table("itemid BIGINT, label STRING", [(1, "b"), (1, "a"), (1, None)])
    labelled_df = with_item_labels(
        table("itemid BIGINT", [(1,), (2,)]), items_df, schemas.INPUT_EVENTS
    )
    assert collect_sorted(labelled_df) == [(1, "a", "unknown"), (2, "2", "unknown")]


def test_frame_from_extract_preserves_label_and_drops_leaky_columns():
    schema = "age BIGINT, los DOUBLE, Pulse_Last_24h DOUBLE, los_category BIGINT, stay_id BIGINT"
    extract_df = table(schema, [(50, 1.0, 80.0, 2, 1), (60, None, 70.0, 0, 2)])
    frame = frame_from_extract(extract_df)
    assert (frame.features, frame.rows.collect()) == (["age"], [(1, 2, 50)])
    with pytest.raises(DataQualityError, match="1 with missing_los"):
        frame_from_extract(extract_df, strict=True)
    with pytest.raises(LeakageError, match="hospital_los"):
        frame_from_extract(extract_df.withColumnRenamed("age", "hospital_los"))


@pytest.mark.parametrize(
    ("name", "refused", "dropped"),
    [
        ("blood_loss_ml_24h", False, False),
        ("infusion_duration", False, False),
        ("midodrine_used_24h", False, True),
        ("admittime", False, True),
        ("hospital_los", True, False),
        ("cause_of_Deaths", True, False),
        ("UNEXPIRED", True, True),
    ],
)
def test_leakage_rules(name, refused, dropped):
    assert (FORBIDDEN_NAME_RULE.matches(name), DROPPED_NAME_RULE.matches(name)) == (
        refused,
        dropped,
    )


def test_validation_errors_list_every_offending_feature():
    with pytest.raises(LeakageError, match="outtime, dod"):
        select_features(["stay_id", "los_category", "outtime", "age", "dod"])
    with pytest.raises(SchemaError, match=r"missing \['a'\], extra \['c'\]"):
        require_same_features(["a", "b"], ["b", "c"])
    with pytest.raises(SchemaError, match="another order"):
        require_same_features(["a", "b"], ["b", "a"])


def test_approx_top_levels_match_exact_counts(spark, data_dir):
    top_levels_pdf = (
        features.approx_top_levels(spark, data_dir).orderBy("level_rank").toPandas()
    )
    assert top_levels_pdf.groupby("family").size().to_dict() == {
        "chart": 20,
        "lab": 20,
        "prescription_drug": 15,
    }
    for family, estimates_pdf in top_levels_pdf.groupby("family"):
        exact_counts = (
            run_duckdb_sql(data_dir, features_sql.ranked_levels(family))
            .to_pandas()
            .set_index("level")
            .n_rows
        )
        assert set(estimates_pdf.total_rows) == {exact_counts.sum()}
        assert (
            estimates_pdf.approx_rows.tolist()
            == exact_counts[estimates_pdf.level].tolist()
        )
        assert (
            estimates_pdf.approx_rows.tolist()
            == exact_counts.nlargest(len(estimates_pdf)).tolist()
        )


def test_approx_distinct_counts_per_item_are_exact_at_low_cardinality(
    spark, any_data_dir
):
    exact_counts_sql = """
        SELECT itemid, count(*) AS n_rows, count(DISTINCT stay_id) AS approx_stays,
               count(DISTINCT subject_id) AS approx_patients
        FROM chartevents GROUP BY itemid"""
    assert_same_rows(
        features.approx_item_reach(spark, any_data_dir),
        run_duckdb_sql(any_data_dir, exact_counts_sql),
    )


def test_cached_block_is_rebuilt_when_events_or_item_dictionary_change(spark, ward):
    def build_and_describe_blocks() -> list[tuple]:
        frame = frame_from_raw(RawTables(spark, ward), blocks_dir=ward / "blocks")
        return collect_sorted(describe_blocks(frame.blocks))

    assert build_and_describe_blocks() == [
        ("output", False, 6, 1, 2 + 2 + 540 + 0.5 + 500 + 40)
    ]
    assert build_and_describe_blocks()[0][1] is True
    write_events(
        ward,
        schemas.OUTPUT_EVENTS,
        *[{"itemid": 8, "value": 10.0, "valueuom": "ml"}] * 3,
    )
    assert build_and_describe_blocks() == [("output", False, 5, 1, 3 + 1 + 30 + 30)]
    write_table(
        ward,
        schemas.ITEMS,
        [{"itemid": 8, "label": "Foley", "linksto": "outputevents"}],
    )
    assert build_and_describe_blocks() == [
        ("output", False, 5, 1, 3 + 1 + 30 + 30 + 30)
    ]


def test_partially_written_frame_is_rejected_and_can_be_rewritten(
    spark, ward, monkeypatch
):
    def interrupt(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(files, "write_json", interrupt)
        features.build_modeling_frame(spark, str(ward), str(ward / "processed"))
    with pytest.raises(MissingInputError, match="not written to the end"):
        load_frame(spark, None, ward / "processed")
    features.build_modeling_frame(spark, str(ward), str(ward / "processed"))
    assert load_frame(spark, None, ward / "processed").recipe.sources == ("output",)
