"""Load orders with a write-ahead journal: exact run and file counts and a row-level audit trail.

The journal is written before the order table changes, since inserts and updates cannot be
distinguished afterwards. Orders are then upserted from the stored audit trail. A run interrupted
before its journal batch is committed has no effect; after that, it resumes from the journal alone.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake import schema
from orderlake.functions.periods import timestamp_literal, utc_now
from orderlake.operators.clean import line_counts
from orderlake.operators.history import audit_trail
from orderlake.operators.profile import OK
from orderlake.plans.notices import report_file_problems
from orderlake.plans.options import DEFAULTS, LoadOptions
from orderlake.sources.landing import Landing
from orderlake.sources.ledger import Stage
from orderlake.sources.scratch import materialize
from orderlake.sources.warehouse import Warehouse

LOADED = "loaded"


def load_with_journal(
    landing: Landing, warehouse: Warehouse, options: LoadOptions = DEFAULTS
) -> DataFrame:
    """Load the pending files as ``load_new_files`` does, and return this run's journal entries.

    There is one entry per pending file, with its ``outcome`` and line counts. ``warehouse.journal``
    retains the entries and audit trail of all runs. If the previous run was interrupted after
    committing its journal batch, this call resumes it instead of starting a new run.
    """
    journal = warehouse.journal
    batches = list(journal.files.finished())
    batch_id = batches[-1] if batches else None
    if batch_id is None or _unrecorded_files(warehouse, batch_id).isEmpty():
        batch_id = _write_journal_batch(
            landing, warehouse, options, run=len(batches) + 1
        )
    files = _unrecorded_files(warehouse, batch_id)
    if not files.isEmpty():
        warehouse.orders.upsert(journal.read_rows([batch_id]))
        warehouse.record(files, Stage.LOAD)
    warehouse.tidy()
    return journal.files.read([batch_id]).drop("batch")


def _unrecorded_files(warehouse: Warehouse, batch_id: int) -> DataFrame:
    entries = warehouse.journal.files.read([batch_id])
    return warehouse.pending(entries.filter(F.col("outcome") == LOADED))


def _write_journal_batch(
    landing: Landing, warehouse: Warehouse, options: LoadOptions, run: int
) -> int:
    csv = options.open(landing, warehouse.pending(landing.files))
    report_file_problems(csv, warehouse)
    cleaned = options.clean_lines(csv.parsed_lines()).drop("line")
    arrival_cols = {"arrived_at": timestamp_literal(utc_now())}
    lines = materialize(cleaned.withColumnRenamed("line_no", "row_no"), "cleaned-lines")
    updates = lines.filter("complete").select(
        *schema.SOURCE_COLUMNS, *schema.ORDER_COLUMNS
    )
    audit_rows = audit_trail(
        warehouse.orders.read(near=updates), updates.withColumns(arrival_cols)
    )
    batch_id = warehouse.journal.rows.add(audit_rows.withColumns(arrival_cols))

    action_counts = (
        warehouse.journal.read_rows([batch_id])
        .groupBy("file_name")
        .agg(
            F.count_if(F.col("action") == "insert").alias("rows_inserted"),
            F.count_if(F.col("action") == "update").alias("rows_updated"),
        )
    )
    outcome = F.when(F.col("status") == OK, LOADED).otherwise(F.col("status"))
    entries = (
        csv.files.withColumns({"run": F.lit(run), "outcome": outcome})
        .join(lines.groupBy("file_name").agg(*line_counts()), "file_name", "left")
        .join(action_counts, "file_name", "left")
    )
    warehouse.journal.finish(entries.fillna(0), batch_id)
    return batch_id
