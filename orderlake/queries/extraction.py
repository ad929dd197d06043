"""Queries that read and audit the files in the landing directory."""

from pyspark.sql import DataFrame, SparkSession

from orderlake import schema
from orderlake.operators.extract import CsvFiles
from orderlake.operators.profile import profile_files
from orderlake.plans.stages import extract_stage
from orderlake.quality import files as file_audits
from orderlake.quality import ledger as ledger_audits
from orderlake.queries import inputs
from orderlake.queries.inputs import RUN_TIME
from orderlake.sources.batches import BatchStore
from orderlake.sources.ledger import Stage, finished_files
from orderlake.sources.scratch import scratch_path


def extract_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the extract stage on all order files and read back the staged CSV.

    Downstream stages get a single schema instead of one per sender. Values are still raw strings.
    """
    warehouse = inputs.create_scratch_warehouse(spark)
    extract_stage(inputs.landing(spark, data_dir), warehouse, quarantine=False)
    return warehouse.extracted.read_rows()


def extract_multiline_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract rows, allowing quoted fields to span multiple lines.

    Use this for senders who export free-text notes, whose records line-by-line parsing would split.
    """
    return inputs.csv_files(spark, data_dir, multiline=True).numbered_rows()


def bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the malformed lines that extraction skips and return them.

    Each line is stored verbatim with its line number so that the sender can correct it.
    """
    quarantine = BatchStore(spark, scratch_path(spark, "bad-lines"), schema.BAD_LINES)
    quarantine.add(inputs.csv_files(spark, data_dir).bad_lines())
    return quarantine.read()


def file_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order file's status, header, delimiter and column count.

    Check this first when a file yields no orders.
    """
    landing = inputs.landing(spark, data_dir)
    profile = profile_files(landing.files, landing.lines)
    return profile.select("file_name", "status", "header", "delimiter", "width")


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing, duplicate and extra columns in each readable file.

    A missing column raises no error: it results in zeros, imputed dates or rejected rows.
    """
    landing = inputs.landing(spark, data_dir)
    return file_audits.schema_drift(profile_files(landing.files, landing.lines))


def file_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the data lines of each readable file by outcome.

    Malformed, dropped and kept lines add up to the total, so no data is lost silently.
    """
    return file_audits.file_quality_summary(inputs.csv_files(spark, data_dir), RUN_TIME)


def padding_repair_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the rows and dates each file would lose if trailing delimiters were not stripped.

    Use this to see which senders depend on the padding repair before disabling it.
    """
    landing = inputs.landing(spark, data_dir)
    return file_audits.padding_repair_effect(landing.files, landing.lines, RUN_TIME)


def resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate files that were resent under a different name.

    The ledger is keyed by file name, so a duplicate is reloaded and may revert later corrections.
    """
    landing = inputs.landing(spark, data_dir)
    return file_audits.resent_files(landing.files, landing.lines)


def pending_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the order files that are not yet loaded, with the next stage for each.

    This is the backlog for the next load. It uses only the file listing and opens no files.
    """
    files = inputs.landing(spark, data_dir).files
    return ledger_audits.pending_files(files, inputs.ledger(spark, data_dir))


def ledger_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each loaded file's stage durations and whether it was later rewritten or removed.

    Changes made to a file after it was loaded will never reach the table.
    """
    listing = inputs.landing(spark, data_dir).listing
    return ledger_audits.ledger_audit(listing, inputs.ledger(spark, data_dir))


def reconcile_loaded_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the files recorded as loaded against the stored orders.

    Missing orders indicate lost writes. Mismatches are usually later corrections.
    """
    landing = inputs.landing(spark, data_dir)
    loaded_files = finished_files(
        landing.files, inputs.ledger(spark, data_dir), Stage.LOAD
    )
    return file_audits.reconcile_files(
        CsvFiles(loaded_files, landing.lines), inputs.orders(spark, data_dir), RUN_TIME
    )


def load_run_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute control totals for loading the pending files.

    The lines read and the orders written must balance, which makes this a cheap check on a run.
    """
    landing = inputs.landing(spark, data_dir)
    ledger = inputs.ledger(spark, data_dir)
    stored = inputs.orders(spark, data_dir)
    return file_audits.load_control_totals(
        landing.files, landing.lines, ledger, stored, RUN_TIME
    )
