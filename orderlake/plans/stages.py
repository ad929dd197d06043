"""Extract, clean and load stages that can be run, inspected and restarted independently.

Each stage processes its pending files, writes its output, and only then records the files in the
ledger. Together they produce the same orders as ``load_new_files``, and also persist the extracted
rows, the cleaned rows, and a quarantine of all rejected records.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions.periods import timestamp_literal, utc_now
from orderlake.operators.clean import counts_per_file
from orderlake.operators.extract import CsvFiles
from orderlake.operators.lookup import LookupTable
from orderlake.operators.tuning import repartition_small_input
from orderlake.plans.notices import log_cleaning_issues, report_file_problems
from orderlake.plans.options import DEFAULTS, LoadOptions
from orderlake.sources.landing import Landing
from orderlake.sources.ledger import Stage
from orderlake.sources.warehouse import StagedFiles, StageOutput, Warehouse


class StagedRun(NamedTuple):
    """Counts of the files a run loaded into the order table and the files it could not read."""

    files_loaded: int
    files_failed: int


def extract_stage(
    landing: Landing,
    warehouse: Warehouse,
    options: LoadOptions = DEFAULTS,
    quarantine: bool = True,
) -> CsvFiles:
    """Stage new files' six order columns as comma-delimited CSV; return the files attempted."""
    output = warehouse.extracted
    csv = options.open(landing, output.without_staged(warehouse.pending(landing.files)))
    report_file_problems(csv, warehouse)
    if csv.readable_count:
        batch_id = output.rows.add(csv.numbered_rows())
        if quarantine:
            output.quarantine.add(csv.bad_lines(), batch_id)
        output.finish(csv.readable_files, batch_id)
    _record_stage_markers(output, warehouse, Stage.EXTRACT)
    return csv


def clean_stage(
    extracted: StagedFiles, warehouse: Warehouse, options: LoadOptions = DEFAULTS
) -> None:
    """Stage new files' valid rows as typed orders, quarantine the rest, and count both per file."""
    output = warehouse.cleaned
    pending = _filter_staged_files(
        extracted, output.without_staged(warehouse.pending(extracted.files))
    )
    if pending is not None:
        batch_id = output.rows.add(options.check_orders(pending.rows))
        counts = counts_per_file(output.rows.read([batch_id]))
        output.finish(
            pending.files.join(counts, "file_name", "left").fillna(0), batch_id
        )
        log_cleaning_issues(output.files.read([batch_id]), warehouse)
    _record_stage_markers(output, warehouse, Stage.CLEAN)


def load_stage(cleaned: StagedFiles, warehouse: Warehouse) -> int:
    """Upsert the cleaned rows of pending files and return the number of files loaded."""
    pending = _filter_staged_files(cleaned, warehouse.pending(cleaned.files))
    if pending is not None:
        warehouse.orders.upsert(
            pending.rows.withColumn("arrived_at", timestamp_literal(utc_now()))
        )
        warehouse.record(pending.files, Stage.LOAD)
    warehouse.tidy()
    return 0 if pending is None else pending.files.count()


def clean_and_load(
    extracted: StagedFiles, warehouse: Warehouse, options: LoadOptions = DEFAULTS
) -> None:
    """Resume from a completed extract stage, running the clean and load stages in one pass."""
    pending = _filter_staged_files(extracted, warehouse.pending(extracted.files))
    if pending is not None:
        orders = options.clean_orders(pending.rows)
        warehouse.orders.upsert(
            orders.withColumn("arrived_at", timestamp_literal(utc_now()))
        )
        warehouse.record(pending.files, Stage.CLEAN, Stage.LOAD)
    warehouse.tidy()


def run_stages(
    landing: Landing, warehouse: Warehouse, options: LoadOptions = DEFAULTS
) -> StagedRun:
    """Run the remaining stages for every pending file."""
    csv = extract_stage(landing, warehouse, options)
    clean_stage(warehouse.awaiting_load(warehouse.extracted), warehouse, options)
    files_loaded = load_stage(warehouse.awaiting_load(warehouse.cleaned), warehouse)
    return StagedRun(files_loaded, csv.failed_count)


def _filter_staged_files(staged: StagedFiles, files: DataFrame) -> StagedFiles | None:
    """Filter ``staged`` to the given files, or return ``None`` if ``files`` is empty."""
    file_lookup = LookupTable(
        files.select("file_name"), "stage-files", count=F.count("*")
    )
    if not file_lookup.measured["count"]:
        return None
    rows = file_lookup.attach_to(
        repartition_small_input(staged.rows), ["file_name"], ["row_no"], "left_semi"
    )
    return StagedFiles(file_lookup.rows, rows)


def _record_stage_markers(
    output: StageOutput, warehouse: Warehouse, stage: Stage
) -> None:
    """Write missing ledger markers for staged files, including those from an interrupted run."""
    unrecorded = warehouse.pending(output.files.read(), stage)
    if not unrecorded.isEmpty():
        warehouse.record(unrecorded, stage)
