"""Tests that a keyed table's shuffle, sort and write volumes grow at most linearly with its size."""

import re
import uuid
from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from orderlake import settings
from orderlake.operators.key_filter import split_by_keys
from orderlake.operators.tuning import estimated_bytes
from orderlake.sources.scratch import materialize
from orderlake.sources.warehouse import open_order_table
from tests.helpers import (
    configured,
    make_many_orders,
    explain_plan,
    update,
    make_updates_df,
)
from tests.test_shuffle_volume import LARGE_TABLE_CONF, measure_shuffle_rows


@pytest.fixture(scope="module")
def orders(spark):
    return materialize(make_many_orders(spark).coalesce(1), "orders")


@pytest.fixture(scope="module")
def corrections(spark, orders):
    """Return synthetic updates that set the price of every order to 2."""
    update_metadata_df = make_updates_df(spark, [update("", 2, "2024-01-02")]).drop(
        *orders.columns
    )
    return materialize(orders.crossJoin(update_metadata_df), "corrections")


def count_and_total_price(table):
    return tuple(table.read().agg(F.count("*"), F.sum("price")).first())


def part_counts(table_dir):
    return [
        int(path.name.partition("=")[2])
        for path in sorted(table_dir.glob("snapshots/*/parts=*"))
    ]


def test_compacting_many_partitions_does_not_shuffle_unchanged_orders(
    spark, tmp_path, monkeypatch, orders, corrections
):
    shuffle_row_counts = []
    original_save = DataFrameWriter.save

    def spy_save(writer, path):
        shuffle_row_counts.extend(measure_shuffle_rows(writer._df))
        original_save(writer, path)

    with configured(
        spark,
        LARGE_TABLE_CONF | {settings.PART_BYTES.name: estimated_bytes(orders) // 40},
    ):
        table = open_order_table(spark, str(tmp_path), orders)
        table.upsert(corrections.limit(100))
        monkeypatch.setattr(DataFrameWriter, "save", spy_save)
        table.compact()
    assert max(shuffle_row_counts) < 1000
    assert part_counts(tmp_path) == [40, 40]
    assert count_and_total_price(table) == (50_000, 200)


def test_compaction_splits_oversized_partitions_by_stored_size(
    spark, tmp_path, orders, corrections
):
    table = open_order_table(spark, str(tmp_path), orders)
    partition_bytes = estimated_bytes(table.read()) // 4
    table.upsert(corrections.limit(100))
    with configured(spark, {settings.PART_BYTES.name: partition_bytes}):
        table.compact()
    assert part_counts(tmp_path) == [4]
    assert count_and_total_price(table) == (50_000, 200)


def test_large_changes_are_sorted_once_in_tasks_of_bounded_size(
    spark, tmp_path, orders, corrections
):
    table = open_order_table(spark, str(tmp_path), orders)
    table.upsert(
        corrections.withColumns({"row_no": F.lit(2), "price": F.lit(3)}).limit(100)
    )
    table.upsert(corrections)
    task_bytes = estimated_bytes(table.written_since(0)) // 20
    with configured(spark, LARGE_TABLE_CONF | {settings.TASK_BYTES.name: task_bytes}):
        merge_plan = explain_plan(table.read())
        assert count_and_total_price(table) == (50_000, 100_100)
    assert merge_plan.count(" Sort [") == 1
    assert (
        int(re.search(r"hashpartitioning\(order_id#\d+, (\d+)\)", merge_plan)[1]) >= 20
    )


@contextmanager
def stage_tasks(source_df):
    """Set the task size to 1/20 of the source and yield a list of per-stage task counts, filled on exit."""
    spark = source_df.sparkSession
    job_group = uuid.uuid4().hex
    task_counts = []
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        with configured(
            spark, {settings.TASK_BYTES.name: estimated_bytes(source_df) // 20}
        ):
            yield task_counts
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stage_ids = sorted(stage_id for job in jobs for stage_id in job.stageIds)
    task_counts.extend(
        info.numTasks for info in map(tracker.getStageInfo, stage_ids) if info
    )


def test_large_upsert_is_sorted_in_tasks_of_bounded_size(
    spark, tmp_path, orders, corrections
):
    table = open_order_table(spark, str(tmp_path), orders)
    with stage_tasks(corrections) as task_counts:
        table.upsert(corrections)
    assert task_counts[0] >= 20
    assert count_and_total_price(table) == (50_000, 100_000)


def test_initial_duplicate_key_check_runs_in_tasks_of_bounded_size(
    spark, tmp_path, orders
):
    duplicate_key_df = orders.replace("49999", "0", "order_id")
    with stage_tasks(orders) as task_counts, pytest.raises(
        ValueError, match="2 opening rows is '0'"
    ):
        open_order_table(spark, str(tmp_path), duplicate_key_df)
    assert task_counts[0] >= 20


def test_snapshots_and_changes_are_smaller_than_plain_parquet(
    spark, tmp_path, orders, corrections
):
    table = open_order_table(spark, str(tmp_path), orders)
    assert estimated_bytes(table.read()) < 0.75 * estimated_bytes(orders)
    table.upsert(corrections)
    assert estimated_bytes(table.written_since(0)) < 0.75 * estimated_bytes(corrections)


def test_key_filter_has_few_false_positives_at_two_bytes_per_key(spark, orders):
    df = spark.range(150_000).withColumn("order_id", F.col("id").cast("string"))
    with configured(spark, LARGE_TABLE_CONF | {settings.BROADCAST_BYTES.name: 100_000}):
        candidate_df, unmatched_df = split_by_keys(df, orders, "order_id")
        assert candidate_df.filter("id < 50000").count() == 50_000
        assert 95_000 < unmatched_df.count() == 150_000 - candidate_df.count()
        assert "ReusedExchange" in explain_plan(candidate_df.union(unmatched_df))


def test_aqe_rebalances_table_with_many_partitions_only_once(
    spark, tmp_path, monkeypatch, orders, corrections
):
    plans, original_save = [], DataFrameWriter.save

    def spy_save(writer, path):
        plans.append(explain_plan(writer._df))
        original_save(writer, path)

    monkeypatch.setattr(DataFrameWriter, "save", spy_save)
    with configured(spark, {settings.PART_BYTES.name: estimated_bytes(orders) // 40}):
        table = open_order_table(spark, str(tmp_path), orders)
        table.upsert(corrections.limit(100))
        table.compact()
    assert ["REBALANCE" in plan for plan in plans] == [True, False, False]
