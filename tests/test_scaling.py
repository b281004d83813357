"""Tests for the physical plan properties needed to handle large and skewed inputs."""

import re
from collections import Counter
from unittest.mock import Mock

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from framecast.ml import target_encoding
from framecast.ml.target_encoding import TargetEncoder
from framecast.operators import concurrency, ordering
from framecast.operators.dedupe import deduplicate_stream
from framecast.operators.joins import bloom_filter_condition, with_group_size
from framecast.plans.demand.panel import build_monthly_demand, sorted_panel_export
from framecast.plans.demand.products import style_descriptor_split
from framecast.plans.demand.restatements import training_target_refresh
from framecast.plans.demand.training import (
    grid_forward_demand,
    build_target_rows,
    build_training_rows,
    training_table_build,
)
from framecast.plans.review.consultation import review_queue
from framecast.session import temporary_settings
from framecast.sources.tables import KeyedTable
from framecast.sources.workspace import Workspace
from framecast.streaming import lines
from tests.support import assert_same_rows

# Simulate large inputs: disable automatic broadcast joins and lower the AQE skew threshold to a few kilobytes.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


def executed_plan(df):
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@pytest.fixture
def as_if_large(spark):
    with temporary_settings(spark, LARGE_DATA_SETTINGS):
        yield


@pytest.fixture
def task_rows(monkeypatch):
    monkeypatch.setattr(concurrency, "TASK_ROWS", 150)
    return concurrency.TASK_ROWS


def max_partition_size(df, partition_expr):
    return max(
        Counter(
            row.part for row in df.withColumn("part", partition_expr).collect()
        ).values()
    )


@pytest.mark.usefixtures("as_if_large")
def test_skew_join_splits_hot_key_against_aggregated_dimension(spark):
    key = F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id") % 1000)
    result_df = with_group_size(
        spark.range(0, 90_000, 1, 8).withColumn("key", key), ["key"], "size"
    )
    assert "skew=true" in executed_plan(result_df)
    assert_same_rows(
        result_df.filter(F.col("key") == -1).groupBy("size").count(), [(30_000, 30_000)]
    )


def test_target_build_does_not_shuffle_or_sort_monthly_rows(spark, small_dir):
    workspace = Workspace(spark, small_dir)
    assert (
        executed_plan(build_monthly_demand(workspace)).count(
            "Exchange hashpartitioning"
        )
        == 1
    )
    after_explode, _ = executed_plan(build_target_rows(workspace)).split(
        "Generate posexplode"
    )
    assert "Exchange" not in after_explode
    assert "Sort" not in after_explode


@pytest.mark.usefixtures("as_if_large")
def test_styles_are_joined_before_exploding_months(spark, small_dir):
    after_explode, before_explode = executed_plan(
        build_training_rows(Workspace(spark, small_dir))
    ).split("posexplode(history")
    assert "Exchange hashpartitioning" not in after_explode
    assert "Exchange hashpartitioning(style_code" in before_explode


def test_window_group_limit_is_applied_before_shuffle(spark, small_dir):
    before_shuffle = executed_plan(review_queue(spark, small_dir)).split("Exchange")[1]
    assert "WindowGroupLimit" in before_shuffle


def test_deduplicate_stream_drops_most_duplicates_before_shuffle(spark, tmp_path):
    line_id = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id")).alias("line_id")
    spark.range(0, 30_000, 1, 1).select(line_id).write.parquet(
        str(tmp_path / "landing")
    )
    stream_df = spark.readStream.schema("line_id bigint").parquet(
        str(tmp_path / "landing")
    )
    writer = (
        deduplicate_stream(stream_df, ["line_id"])
        .writeStream.format("noop")
        .trigger(availableNow=True)
    )
    query = writer.start(checkpointLocation=str(tmp_path / "checkpoint"))
    query.awaitTermination()
    (state,) = query.lastProgress.stateOperators
    assert state.numRowsTotal == 20_001
    assert state.customMetrics["numDroppedDuplicateRows"] < 10


def test_scans_prune_unused_columns(spark, small_dir):
    assert "ReadSchema: struct<style_text:string>" in executed_plan(
        style_descriptor_split(spark, small_dir)
    )


@pytest.mark.usefixtures("as_if_large")
def test_bloom_filter_drops_unchanged_keys_before_shuffling_upserted_table(
    spark, out_dir
):
    table = KeyedTable(spark, out_dir, ["id"])
    changed_keys_df = spark.range(0, 20_000, 20)
    table.replace(spark.range(20_000).withColumn("value", F.lit(0)))
    table.upsert(spark.range(10).withColumn("value", F.lit(1)))
    candidates_df = table.read().filter(bloom_filter_condition(changed_keys_df, ["id"]))
    assert (
        "xxhash64"
        not in executed_plan(candidates_df).partition("Exchange hashpartitioning")[0]
    )
    candidate_ids = {row.id for row in candidates_df.collect()}
    assert set(range(0, 20_000, 20)) <= candidate_ids
    assert len(candidate_ids) < 1010


def test_refresh_aggregates_report_once_without_rereading_targets(
    spark, small_dir, out_dir, monkeypatch
):
    inputs_per_write = []
    original_write = DataFrameWriter.parquet

    def record_inputs_and_write(writer, path):
        inputs_per_write.append(" ".join(writer._df.inputFiles()))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_inputs_and_write)
    training_target_refresh(spark, small_dir, out_dir)
    assert not [files for files in inputs_per_write if "targets/" in files]
    training_target_refresh(spark, small_dir, out_dir)
    assert (
        len([files for files in inputs_per_write if "demand_report.parquet" in files])
        == 1
    )


def test_panel_sort_range_partitions_have_bounded_size(spark, small_dir, task_rows):
    ranges_df = spark.read.parquet(*sorted_panel_export(spark, small_dir).inputFiles())
    assert max_partition_size(ranges_df, F.col("_range")) < 2 * task_rows


def test_row_based_sizing_only_increases_shuffle_partitions_and_restores_config(
    spark, task_rows
):
    original_conf = spark.conf.getAll
    with temporary_settings(spark, {"spark.sql.shuffle.partitions": "1000"}):
        for row_count, expected_partitions in ((0, "1000"), (2000 * task_rows, "2001")):
            with concurrency.scoped_scan_split_size(spark, row_count, task_rows):
                assert (
                    spark.conf.get("spark.sql.shuffle.partitions")
                    == expected_partitions
                )
            assert spark.conf.get("spark.sql.shuffle.partitions") == "1000"
    assert spark.conf.getAll == original_conf


def test_grid_forward_demand_partitions_have_bounded_size(spark, small_dir, task_rows):
    assert (
        max_partition_size(
            grid_forward_demand(spark, small_dir), F.spark_partition_id()
        )
        < 6 * task_rows
    )


@pytest.mark.usefixtures("as_if_large")
def test_demand_lines_are_enriched_after_shuffle_by_style(
    spark, small_dir, monkeypatch
):
    monkeypatch.setattr(
        lines, "appending", lambda workspace, name, df, table, enrich: enrich(df)
    )
    workspace = Workspace(spark, small_dir)
    (enriched_df,) = lines.line_enrichment_writers(
        workspace, workspace.input("demand_lines")
    )
    after_shuffle, _ = executed_plan(enriched_df).split(
        "Exchange hashpartitioning(style_code", 1
    )
    assert "BroadcastHashJoin [month_start" in after_shuffle


def test_target_encoder_preaggregates_labels_before_stacking_categories(
    spark, monkeypatch
):
    stack_spy = Mock(wraps=target_encoding.stack_categories)
    monkeypatch.setattr(target_encoding, "stack_categories", stack_spy)
    id_col = F.col("id")
    train_df = spark.range(600).withColumns(
        {"shape": F.when(id_col % 2 == 0, "Oval"), "region": id_col % 3}
    )
    encoder = TargetEncoder.fit(train_df, ["shape", "region"], id_col, id_col % 5)
    assert stack_spy.call_args.args[0].count() == 6
    stats = dict(encoder.sums.of("shape").collect())
    for start, category in enumerate(["Oval", "missing"]):
        out_of_fold = [
            [n for n in range(start, 600, 2) if n % 5 != held_out_fold]
            for held_out_fold in range(6)
        ]
        assert stats[category] == [
            (len(labels), sum(labels), sum(n * n for n in labels))
            for labels in out_of_fold
        ]
