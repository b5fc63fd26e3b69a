"""Test the Spark query plan properties that determine performance at scale."""

import re
from dataclasses import replace

import pytest
from pyspark.sql import DataFrame

from staycast.columns import LABEL, PROBABILITIES
from staycast.evaluation.auc import class_auc
from staycast.features import catalog
from staycast.features.frame import featurise
from staycast.features.tallies import aggregate_events
from staycast.features.vocabulary import Vocabulary
from staycast.operators.joins import lookup_join
from staycast.operators.sizing import fits_broadcast
from staycast.plans import audits, events, features, preprocessing
from staycast.plans.inputs import read_first_day_events
from staycast.sources.raw import RawTables
from staycast.sources.schemas import EVENT_TABLES
from tests.support.comparison import collect_sorted


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def steps(plan: str, operator_name: str) -> list[str]:
    """Return the detail block of each matching operator in a formatted query plan."""
    return re.findall(
        rf"^\(\d+\) {operator_name}\b.*?\n\n", plan, re.MULTILINE | re.DOTALL
    )


def test_chartevents_is_scanned_once_with_column_pruning_and_aggregated_before_shuffle(
    spark, data_dir, plan_of
):
    plan = plan_of(
        aggregate_events(
            catalog.CHART.events(read_first_day_events(spark, data_dir)), catalog.CHART
        )
    )
    [scan] = [node for node in steps(plan, "Scan") if "chartevents" in node]
    assert (
        "struct<stay_id:bigint,charttime:timestamp_ntz,itemid:bigint,valuenum:double>"
        in scan
    )
    assert "IsNotNull(valuenum)" in scan
    [shuffle] = steps(plan, "Exchange")
    assert "charttime" not in shuffle


@pytest.mark.usefixtures("without_broadcast")
def test_featurise_respects_broadcast_threshold_and_does_not_shuffle_note_text(
    spark, data_dir, plan_of
):
    vocabulary = Vocabulary({"chart": {"1": 1}, "lab": {"1": 1}})
    plan = plan_of(
        featurise(read_first_day_events(spark, data_dir), vocabulary=vocabulary).rows
    )
    assert "Broadcast" not in plan
    assert not any("text#" in shuffle for shuffle in steps(plan, "Exchange"))
    for source in catalog.SOURCES:
        assert (
            sum(f"/{source.table.name}.parquet" in scan for scan in steps(plan, "Scan"))
            == 1
        )


def test_lookup_join_prefilters_large_lookup_with_broadcast_semi_join(spark, plan_of):
    small_df = spark.range(-1, 2).withColumnRenamed("id", "key")
    joined_df = lookup_join(
        small_df,
        spark.range(5_000_000).selectExpr("id AS key", "id + 1 AS found"),
        ["key"],
        "left",
    )
    assert any(
        "LeftSemi" in join for join in steps(plan_of(joined_df), "BroadcastHashJoin")
    )
    assert collect_sorted(joined_df) == [(-1, None), (0, 1), (1, 2)]


def test_highly_compressed_fact_table_is_not_broadcast(spark, tmp_path, plan_of):
    spark.range(0, 20_000_000, 1, 2).selectExpr("7L AS key").write.parquet(
        str(tmp_path / "feed")
    )
    facts = spark.read.parquet(str(tmp_path / "feed"))
    plan = plan_of(
        lookup_join(
            facts,
            spark.range(5_000_000).selectExpr("id AS key", "id + 1 AS found"),
            ["key"],
        )
    )
    [distinct_key_join] = steps(plan, "BroadcastHashJoin")
    assert fits_broadcast(facts)
    assert "LeftSemi" in distinct_key_join
    assert re.search(r"BroadcastExchange \(\d+\)\n.*HashAggregate", plan)
    assert len(steps(plan, "SortMergeJoin")) == 1


@pytest.mark.usefixtures("without_broadcast")
def test_build_modeling_frame_reads_each_event_once(spark, data_dir, monkeypatch):
    def read_with_row_count(raw, table, columns=None):
        def count_rows(batches):
            for batch in batches:
                accumulator.add(len(batch))
                yield batch

        df = original_read(raw, table, columns)
        accumulator = accumulators.get(table.name)
        return df.mapInArrow(count_rows, df.schema) if accumulator else df

    original_read = RawTables.read
    accumulators = {
        table.name: spark.sparkContext.accumulator(0) for table in EVENT_TABLES
    }
    expected = {
        table.name: RawTables(spark, data_dir).read(table).count()
        for table in EVENT_TABLES
    }
    monkeypatch.setattr(RawTables, "read", read_with_row_count)
    features.build_modeling_frame(spark, data_dir).collect()
    assert {
        name: accumulator.value for name, accumulator in accumulators.items()
    } == expected


def test_exact_auc_shuffles_scores_twice_and_score_ranges_once(spark, plan_of):
    score_exprs = (f"rand({seed}) AS {name}" for seed, name in enumerate(PROBABILITIES))
    assert (
        len(
            steps(
                plan_of(
                    class_auc(
                        spark.range(99).selectExpr(f"id % 3 AS {LABEL}", *score_exprs)
                    )
                ),
                "Exchange",
            )
        )
        == 3
    )


def test_encoding_looks_up_each_category_level_once(spark, data_dir, plan_of):
    plan = plan_of(preprocessing.preprocess_matrix(spark, data_dir))
    assert (plan.count("array_position"), plan.count("lambdafunction")) == (8, 0)


def test_earliest_stay_filter_is_pushed_down_to_event_scan(spark, data_dir, plan_of):
    all_events = read_first_day_events(spark, data_dir)
    recent_events = replace(
        all_events, stays=all_events.stays.filter("year(intime) = 2168")
    )
    [scan] = [
        node
        for node in steps(plan_of(recent_events.with_span().labs()), "Scan")
        if "labevents" in node
    ]
    assert "GreaterThanOrEqual(charttime,2168-" in scan
    assert collect_sorted(recent_events.with_span().labs()) == collect_sorted(
        recent_events.labs()
    )


def test_note_text_is_lowercased_once_for_all_keywords(spark, data_dir, plan_of):
    assert plan_of(events.radiology_note_tags(spark, data_dir)).count("lower(") == 1


@pytest.mark.parametrize(
    "job",
    [
        events.lab_first_day_events,
        features.stay_event_summary,
        features.frozen_vocabulary_features,
        audits.audit_event_linkage,
        audits.source_coverage_by_unit,
        preprocessing.preprocess_matrix,
    ],
)
def test_plan_has_no_nested_loop_or_cartesian_joins_collect_aggregates_or_python_udfs(
    spark, data_dir, plan_of, job
):
    assert not re.search(
        "NestedLoop|Cartesian|collect_|Python|InArrow", plan_of(job(spark, data_dir))
    )
