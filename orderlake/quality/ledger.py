"""Audit the processing status of landing zone files against the ledger."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions.numbers import revenue, sum_or_zero
from orderlake.operators.frames import union_all
from orderlake.sources.ledger import Stage, marked_files, markers_by_file


def pending_files(files: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the files not yet loaded, each with the ``next_stage`` to resume from."""
    next_stage = (
        F.when(F.col("clean_done"), "load")
        .when(F.col("extract_done"), "clean")
        .otherwise("extract")
    )
    return (
        files.join(markers_by_file(ledger), "file_name", "left")
        .filter(~F.col("load_done").eqNullSafe(True))
        .select("file_name", "modified_at", next_stage.alias("next_stage"))
    )


def ledger_audit(listing: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return each loaded file with its stage durations and its ``state`` since loading.

    A ``rewritten`` file needs attention: its current content will never be loaded.
    """
    state = (
        F.when(F.col("is_listed").isNull(), "removed")
        .when(F.col("modified_at") > F.col("load_at"), "rewritten")
        .otherwise("unchanged")
    )
    return (
        markers_by_file(ledger)
        .filter("load_done")
        .join(listing.withColumn("is_listed", F.lit(True)), "file_name", "left")
        .select(
            "file_name",
            F.col("load_at").alias("loaded_at"),
            state.alias("state"),
            _seconds_between("extract_at", "clean_at").alias("clean_seconds"),
            _seconds_between("clean_at", "load_at").alias("load_seconds"),
        )
    )


def file_outcomes(
    files: DataFrame,
    ledger_before: DataFrame,
    ledger_after: DataFrame,
    stored_orders: DataFrame,
) -> DataFrame:
    """Classify each file as skipped, loaded or failed by comparing two ledger snapshots.

    Also counts its load markers, and the stored orders whose current values came from it.
    """
    flag = F.lit(1)
    file_records = [
        files.select("file_name", flag.alias("listed")),
        marked_files(ledger_before, Stage.LOAD).withColumn("marked_before", flag),
        marked_files(ledger_after, Stage.LOAD).withColumn("marked", flag),
        stored_orders.select("file_name", "order_id", revenue().alias("revenue")),
    ]
    outcome = (
        F.when(F.count("marked_before") > 0, "skipped")
        .when(F.count("marked") > 0, "loaded")
        .otherwise("failed")
    )
    return (
        union_all(file_records)
        .groupBy("file_name")
        .agg(
            F.count("listed").alias("listings"),
            outcome.alias("outcome"),
            F.count("marked").alias("load_markers"),
            F.count("order_id").alias("current_orders"),
            sum_or_zero("revenue").alias("current_revenue"),
        )
        .filter(F.col("listings") > 0)
        .drop("listings")
    )


def _seconds_between(start_col: str, end_col: str) -> Column:
    return (F.col(end_col) - F.col(start_col)).cast("decimal(24,6)").cast("double")
