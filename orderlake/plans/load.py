"""Load landing zone files into the order table in one pass, without intermediate staging."""

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from orderlake.functions.periods import timestamp_literal, utc_now
from orderlake.operators.clean import line_counts
from orderlake.plans.notices import report_file_problems
from orderlake.plans.options import DEFAULTS, LoadOptions
from orderlake.sources.landing import Landing
from orderlake.sources.ledger import Stage
from orderlake.sources.warehouse import Warehouse, upsert_or_quarantine

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadReport:
    """File statuses and metrics for a load.

    ``files`` lists each file that was pending, with its ``status`` and ``missing_columns``.
    ``line_counts`` holds the number of malformed, dropped, kept and imputed lines. These are
    observed metrics meant for monitoring, and they double-count lines if a task is retried.
    ``load_with_journal`` stores exact counts for each file.
    """

    files: DataFrame
    loaded_files: DataFrame
    files_loaded: int
    files_failed: int
    line_counts: dict[str, int]

    @property
    def succeeded(self) -> bool:
        """Whether the load finished with no failed files left pending."""
        return self.files_failed == 0


def load_new_files(
    landing: Landing, warehouse: Warehouse, options: LoadOptions = DEFAULTS
) -> LoadReport:
    """Extract, clean and upsert every order file that the ledger does not record as loaded.

    Each order takes the values of its last valid row, ordered by run, then file name, then line
    number. Empty and unreadable files are reported and stay pending. The table and the ledger are
    created if they do not exist.
    """
    report = store_files(landing, landing.files, warehouse, options)
    mark_files_loaded(report, warehouse)
    warehouse.tidy()
    return report


def store_files(
    landing: Landing,
    files: DataFrame,
    warehouse: Warehouse,
    options: LoadOptions = DEFAULTS,
    arrived_at: datetime | None = None,
) -> LoadReport:
    """Atomically upsert the orders from any pending ``files``, as the first step of a load.

    If the job stops here, the files are still pending, and the next run writes the same orders.
    """
    csv = options.open(landing, warehouse.pending(files))
    report_file_problems(csv, warehouse)
    counts = {}
    if csv.readable_count:
        observation = Observation()
        lines = options.clean_lines(csv.parsed_lines()).observe(
            observation, *line_counts()
        )
        arrival_cols = {
            "arrived_at": timestamp_literal(arrived_at or utc_now()),
            "row_no": F.col("line_no"),
        }
        warehouse.orders.upsert(lines.filter("complete").withColumns(arrival_cols))
        counts = observation.get
        log.info("Stored the orders of %d files: %s", csv.readable_count, counts)
    return LoadReport(
        csv.files, csv.readable_files, csv.readable_count, csv.failed_count, counts
    )


def mark_files_loaded(report: LoadReport, warehouse: Warehouse) -> None:
    """Record loaded files in the ledger so later runs skip them, as the second step of a load."""
    if report.files_loaded:
        warehouse.record(report.loaded_files, Stage.LOAD)


def upsert_updates(updates: DataFrame, warehouse: Warehouse) -> None:
    """Upsert cleaned rows that already have ``arrived_at``, then record their files as loaded.

    Rows without an order id are quarantined.
    """
    warehouse.check()
    upsert_or_quarantine(updates, warehouse.orders)
    warehouse.record(updates.select("file_name").distinct(), Stage.LOAD)
    warehouse.tidy()
