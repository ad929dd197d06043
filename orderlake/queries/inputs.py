"""Readers for the query input tables, and helpers for setting up scratch warehouses."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.operators.extract import CsvFiles
from orderlake.operators.frames import decimals_as_doubles
from orderlake.plans.options import LoadOptions
from orderlake.schema import ORDER_COLUMNS
from orderlake.sources.keyed_table import KeyedTable
from orderlake.sources.landing import LandingTables
from orderlake.sources.scratch import scratch_path
from orderlake.sources.tables import read_table
from orderlake.sources.warehouse import Warehouse, open_order_table

# Use a fixed run time so that query results are reproducible.
RUN_TIME = datetime(2025, 1, 15)
OPTIONS = LoadOptions(RUN_TIME)


def landing(spark: SparkSession, data_dir: str) -> LandingTables:
    """Read the landing zone's file listing and file contents."""
    return LandingTables(
        read_table(spark, data_dir, "landing_files"),
        read_table(spark, data_dir, "landing_lines"),
    )


def csv_files(spark: SparkSession, data_dir: str, multiline: bool = False) -> CsvFiles:
    """Return all order files in the landing zone, including those already loaded."""
    landing_zone = landing(spark, data_dir)
    return CsvFiles(landing_zone.files, landing_zone.lines, multiline=multiline)


def ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ledger of per-file stage completion markers."""
    return read_table(spark, data_dir, "task_ledger")


def uploads(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the upload requests and their lines."""
    return read_table(spark, data_dir, "uploads"), read_table(
        spark, data_dir, "upload_lines"
    )


def extracted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw extracted order rows, before cleaning."""
    return read_table(spark, data_dir, "extracted_orders")


def free_form_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw order rows with free-form dates, before cleaning."""
    return read_table(spark, data_dir, "free_form_orders")


def updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the cleaned updates to be merged, with their arrival timestamps."""
    return read_table(spark, data_dir, "order_updates")


def orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the order fact table, which has one row per order."""
    return read_table(spark, data_dir, "order_facts")


def create_scratch_warehouse(
    spark: SparkSession,
    initial_orders: DataFrame | None = None,
    initial_ledger: DataFrame | None = None,
) -> Warehouse:
    """Return a new scratch warehouse. Without initial orders, the first load initializes it."""
    warehouse = Warehouse(spark, scratch_path(spark, "warehouse"))
    if initial_orders is not None:
        warehouse.create(initial_orders, initial_ledger)
    return warehouse


def create_seeded_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a scratch warehouse seeded with the existing orders and ledger."""
    return create_scratch_warehouse(
        spark, orders(spark, data_dir), ledger(spark, data_dir)
    )


def stored_orders(table: KeyedTable, with_source: bool = False) -> DataFrame:
    """Reopen the table and return the six order columns, optionally with ``source_file``."""
    source_cols = [F.col("file_name").alias("source_file")] if with_source else []
    stored_df = open_order_table(table.spark, table.path).read()
    return decimals_as_doubles(stored_df.select(*ORDER_COLUMNS, *source_cols))
