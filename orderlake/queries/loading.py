"""Queries that load files, uploads and staged rows into the order table."""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions.periods import timestamp_literal
from orderlake.operators.frames import decimals_as_doubles, union_all
from orderlake.plans import journal, load
from orderlake.plans.backfill import load_upload_history
from orderlake.plans.stages import clean_and_load, clean_stage, load_stage, run_stages
from orderlake.plans.startup import start_up
from orderlake.quality.ledger import file_outcomes
from orderlake.queries import inputs
from orderlake.queries.inputs import OPTIONS
from orderlake.schema import ORDER_COLUMNS, SOURCE_COLUMNS
from orderlake.sources.scratch import scratch_path
from orderlake.sources.uploads import DailyLanding
from orderlake.sources.warehouse import StagedFiles, Warehouse

# File modification cutoff for the first of the two runs in ``load_with_journal``.
FIRST_RUN = datetime(2024, 12, 1)


def initial_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the order table from all files in the landing zone and return it.

    This bootstraps a new installation, which has no table or ledger yet.
    """
    warehouse = inputs.create_scratch_warehouse(spark)
    load.load_new_files(inputs.landing(spark, data_dir), warehouse, OPTIONS)
    return inputs.stored_orders(warehouse.orders)


def load_new_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load pending files into the order table and return the full table.

    This is the regular incremental load. Rerunning it without new files is a no-op.
    """
    warehouse = inputs.create_seeded_warehouse(spark, data_dir)
    load.load_new_files(inputs.landing(spark, data_dir), warehouse, OPTIONS)
    return inputs.stored_orders(warehouse.orders)


def load_in_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like ``load_new_files``, but persist the extract and clean stages and their quarantines.

    This is slower, but the output of each stage can be inspected.
    """
    warehouse = inputs.create_seeded_warehouse(spark, data_dir)
    run_stages(inputs.landing(spark, data_dir), warehouse, OPTIONS)
    return inputs.stored_orders(warehouse.orders)


def load_with_journal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load files that landed before ``FIRST_RUN``, then all files, and return the load journal.

    The journal records when each file was loaded and accounts for all of its lines.
    """
    landing = inputs.landing(spark, data_dir)
    path = inputs.create_seeded_warehouse(spark, data_dir).path
    first_run_files = landing.listing.filter(
        F.col("modified_at") < timestamp_literal(FIRST_RUN)
    )
    options = replace(OPTIONS, split_carriage_returns=True)
    for snapshot in (replace(landing, listing=first_run_files), landing):
        journal.load_with_journal(snapshot, Warehouse(spark, path), options)
    return Warehouse(spark, path).journal.files.read().drop("batch")


def resume_stopped_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a load interrupted before its ledger update, rerun it, and audit each file.

    The second run recovers from the warehouse directory alone. Each file should end up with
    exactly one load marker, or none if it failed.
    """
    landing = inputs.landing(spark, data_dir)
    interrupted = inputs.create_seeded_warehouse(spark, data_dir)
    load.store_files(landing, landing.files, interrupted, OPTIONS)

    restarted = Warehouse(spark, interrupted.path)
    load.load_new_files(landing, restarted, OPTIONS)
    ledger_before = inputs.ledger(spark, data_dir)
    ledger_after = restarted.ledger.read()
    outcomes = file_outcomes(
        landing.files, ledger_before, ledger_after, restarted.orders.read()
    )
    return decimals_as_doubles(outcomes)


def startup_to_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run application startup: load pending files, then return the five reports.

    Failed files are logged and recorded in the warehouse, and do not block the reports.
    """
    warehouse = inputs.create_seeded_warehouse(spark, data_dir)
    startup_result = start_up(inputs.landing(spark, data_dir), warehouse, OPTIONS)
    return decimals_as_doubles(startup_result.reports)


def load_extracted_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the extracted rows, upsert them into the order table, and return the full table.

    Use this for rows extracted earlier or externally. ``source_file`` is null for untouched orders.
    """
    warehouse = inputs.create_scratch_warehouse(spark, inputs.orders(spark, data_dir))
    clean_and_load(
        StagedFiles.from_rows(inputs.extracted(spark, data_dir)), warehouse, OPTIONS
    )
    return inputs.stored_orders(warehouse.orders, with_source=True)


def load_free_form_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and upsert rows with free-form dates, and return the full order table.

    Upserted orders include ``source_file``, ``source_row`` and a ``date_imputed`` flag. All three
    are null for untouched orders.
    """
    warehouse = inputs.create_scratch_warehouse(spark, inputs.orders(spark, data_dir))
    staged = StagedFiles.from_rows(inputs.free_form_orders(spark, data_dir))
    clean_stage(staged, warehouse, replace(OPTIONS, free_form_dates=True))
    load_stage(warehouse.awaiting_load(warehouse.cleaned), warehouse)

    reopened = Warehouse(spark, warehouse.path)
    flags_df = reopened.cleaned.read_rows().select(
        "order_id", *SOURCE_COLUMNS, "date_imputed"
    )
    stored_df = reopened.orders.read()
    is_upserted = F.col("file_name").isNotNull()
    upserted_df = stored_df.filter(is_upserted).join(
        flags_df, ["order_id", *SOURCE_COLUMNS], "left"
    )
    combined_df = union_all([upserted_df, stored_df.filter(~is_upserted)])
    source_cols = [
        F.col("file_name").alias("source_file"),
        F.col("row_no").alias("source_row"),
    ]
    return decimals_as_doubles(
        combined_df.select(*ORDER_COLUMNS, *source_cols, "date_imputed")
    )


def land_daily_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land each day's latest upload under a date-based file name and return the landed lines.

    Client file names are unreliable, so the upload timestamp alone determines the destination.
    """
    return _landed_uploads(spark, data_dir).read()


def load_landed_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land all uploads, load the resulting files, and return the order table."""
    warehouse = inputs.create_scratch_warehouse(spark)
    load.load_new_files(_landed_uploads(spark, data_dir), warehouse, OPTIONS)
    return inputs.stored_orders(warehouse.orders)


def scheduled_upload_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a daily noon load of the uploads and return each order with its ``upload_id``.

    Shows what a fixed schedule misses: once a day has been loaded, its later uploads are skipped.
    """
    warehouse = inputs.create_scratch_warehouse(spark)
    loaded_uploads = load_upload_history(
        *inputs.uploads(spark, data_dir), warehouse, OPTIONS
    )
    joined_df = loaded_uploads.attach_to(
        warehouse.orders.read(), ["file_name"], ["order_id"]
    )
    return decimals_as_doubles(joined_df.select(*ORDER_COLUMNS, "upload_id"))


def _landed_uploads(spark: SparkSession, data_dir: str) -> DailyLanding:
    landing = DailyLanding(spark, scratch_path(spark, "landing"))
    landing.land(*inputs.uploads(spark, data_dir))
    return landing
