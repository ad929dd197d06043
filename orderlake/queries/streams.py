"""Streaming queries that replay an input table in micro-batches and run to completion."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.operators.frames import decimals_as_doubles, union_all
from orderlake.queries import inputs
from orderlake.queries.inputs import OPTIONS, RUN_TIME
from orderlake.schema import ORDER_COLUMNS, SOURCE_COLUMNS
from orderlake.sources.keyed_table import KeyedTable
from orderlake.sources.scratch import scratch_path
from orderlake.sources.warehouse import open_order_table, open_quarantine_table
from orderlake.streaming.files import load_arriving_files
from orderlake.streaming.orders import (
    LiveReport,
    live_monthly_revenue,
    live_rankings,
    upsert_stream,
    upsert_unchecked_stream,
)
from orderlake.streaming.rows import CleaningStream, QualityCountStream
from orderlake.streaming.runner import StreamRun, replay_as_stream

_NUM_BATCHES = 3


def stream_load_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load landing files as they arrive and return the final order table."""
    landing = inputs.landing(spark, data_dir)
    warehouse = inputs.create_seeded_warehouse(spark, data_dir)
    files_df = replay_as_stream(landing.listing, _NUM_BATCHES)
    load_arriving_files(
        files_df, landing, warehouse, _new_run(spark), OPTIONS
    ).awaitTermination()
    return inputs.stored_orders(warehouse.orders, with_source=True)


def stream_clean_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean a stream of extracted rows and return the valid and rejected rows with their status."""
    stream = CleaningStream(spark, scratch_path(spark, "cleaning"))
    raw_df = replay_as_stream(inputs.extracted(spark, data_dir), _NUM_BATCHES)
    stream.start(raw_df, _new_run(spark), RUN_TIME).awaitTermination()
    valid_df = stream.cleaned.read().withColumn("status", F.lit("kept"))
    rejected_df = (
        stream.quarantine.read()
        .drop(*ORDER_COLUMNS)
        .withColumn("status", F.lit("rejected"))
    )
    combined_df = decimals_as_doubles(union_all([valid_df, rejected_df]))
    return combined_df.select(*SOURCE_COLUMNS, "status", *ORDER_COLUMNS, "missing_ids")


def stream_quality_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count dropped rows and imputed values per file as rows arrive."""
    stream = QualityCountStream(spark, scratch_path(spark, "quality-counts"))
    raw_df = replay_as_stream(inputs.extracted(spark, data_dir), _NUM_BATCHES)
    stream.start(raw_df, _new_run(spark)).awaitTermination()
    return stream.counts.read()


def stream_upsert_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a stream of possibly out-of-order updates and return the final order table."""
    table = _create_seeded_table(spark, data_dir)
    _merge_updates(spark, data_dir, table)
    return inputs.stored_orders(table)


def upsert_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a stream of unvalidated rows and return the stored and quarantined rows.

    Unless quarantined, a row with no order ID would fail its micro-batch on every restart.
    """
    table = _create_seeded_table(spark, data_dir)
    raw_df = replay_as_stream(inputs.extracted(spark, data_dir), _NUM_BATCHES)
    upsert_unchecked_stream(raw_df, table, _new_run(spark), RUN_TIME).awaitTermination()
    reopened = open_order_table(spark, table.path)
    sinks = {"stored": reopened, "quarantined": open_quarantine_table(reopened)}
    combined_df = union_all(
        t.read().withColumn("status", F.lit(status)) for status, t in sinks.items()
    )
    return decimals_as_doubles(
        combined_df.select("status", *ORDER_COLUMNS, *SOURCE_COLUMNS)
    )


def stream_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh monthly revenue as updates arrive and return the final series."""
    table = _create_seeded_table(spark, data_dir)
    report = live_monthly_revenue(table, scratch_path(spark, "monthly-revenue"))
    _merge_updates(spark, data_dir, table, report)
    return decimals_as_doubles(report.read().orderBy("month"))


def stream_top_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the four rankings as updates arrive and return the final rankings."""
    table = _create_seeded_table(spark, data_dir)
    report = live_rankings(table, scratch_path(spark, "rankings"))
    _merge_updates(spark, data_dir, table, report)
    return decimals_as_doubles(report.read())


def _new_run(spark: SparkSession) -> StreamRun:
    return StreamRun(scratch_path(spark, "checkpoint"))


def _create_seeded_table(spark: SparkSession, data_dir: str) -> KeyedTable:
    return open_order_table(
        spark, scratch_path(spark, "orders"), inputs.orders(spark, data_dir)
    )


def _merge_updates(
    spark: SparkSession, data_dir: str, table: KeyedTable, *reports: LiveReport
) -> None:
    updates_df = replay_as_stream(inputs.updates(spark, data_dir), _NUM_BATCHES)
    upsert_stream(updates_df, table, _new_run(spark), reports).awaitTermination()
