"""Report files that need attention. All are stored in a table; only the first few are logged."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.operators.extract import CsvFiles
from orderlake.operators.profile import OK
from orderlake.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

_MAX_LOGGED_FILES = 10


def report_file_problems(csv: CsvFiles, warehouse: Warehouse) -> None:
    """Record and log the files that are empty, unreadable or missing order columns."""
    if not csv.failed_count and not csv.incomplete_count:
        return
    is_failed = F.col("status") != OK
    problems = csv.files.filter(is_failed | (F.col("missing_columns") != ""))
    batch_id = warehouse.file_problems.add(problems)
    missing_columns_message = F.concat(F.lit("lacks "), "missing_columns")
    problem = F.when(is_failed, F.col("status")).otherwise(missing_columns_message)
    log.warning(
        "Files left pending: %d. Files that lack columns: %d. See batch %d of %s: %s",
        csv.failed_count,
        csv.incomplete_count,
        batch_id,
        warehouse.file_problems.path,
        _format_file_problems(problems.withColumn("problem", problem)),
    )


def log_cleaning_issues(counts: DataFrame, warehouse: Warehouse) -> None:
    """Log files with dropped rows or imputed dates, given their stored cleaning counts."""
    affected = counts.filter((F.col("rows_dropped") > 0) | (F.col("dates_imputed") > 0))
    problem = F.format_string(
        "%d rows dropped, %d dates imputed", "rows_dropped", "dates_imputed"
    )
    if summary := _format_file_problems(affected.withColumn("problem", problem)):
        log.warning(
            "Some files were not clean; see %s: %s",
            warehouse.cleaned.files.path,
            summary,
        )


def _format_file_problems(problems: DataFrame) -> str:
    rows = (
        problems.select("file_name", "problem")
        .orderBy("file_name")
        .take(_MAX_LOGGED_FILES)
    )
    return "; ".join(f"{name} ({problem})" for name, problem in rows)
