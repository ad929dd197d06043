"""Backfill the order table from upload history, with the same result as daily loads."""

from datetime import datetime, time, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.operators.lookup import LookupTable
from orderlake.operators.merge import deduplicate_by_key
from orderlake.plans.notices import report_file_problems
from orderlake.plans.options import DEFAULTS, LoadOptions
from orderlake.sources.ledger import Stage
from orderlake.sources.uploads import UPLOAD_ORDER, assign_daily_file_names
from orderlake.sources.warehouse import Warehouse


def load_upload_history(
    uploads: DataFrame,
    lines: DataFrame,
    warehouse: Warehouse,
    options: LoadOptions = DEFAULTS,
    daily_run_time: time = time(12),
) -> LookupTable:
    """Load and return the uploads that a job scheduled at ``daily_run_time`` would have loaded.

    At most two runs see a day's file: that day's run sees the latest upload so far, and the next
    day's sees the final upload. The first run to find it readable loads it, and a file name is
    never reloaded. Days are independent, so they are all loaded in a single pass.
    """
    since_midnight = datetime.combine(datetime.min, daily_run_time) - datetime.min
    same_day_run = F.col("ingest_date").cast("timestamp_ntz") + F.lit(since_midnight)
    arrived_at = F.when(F.col("uploaded_at") <= same_day_run, same_day_run).otherwise(
        same_day_run + F.lit(timedelta(days=1))
    )
    pending = warehouse.pending(assign_daily_file_names(uploads)).withColumn(
        "arrived_at", arrived_at
    )
    latest_per_run = deduplicate_by_key(
        pending, ["file_name", "arrived_at"], UPLOAD_ORDER
    )

    # Uploads from the same day share a file name, so read each under a unique name.
    upload_name = F.concat(F.lit("upload "), F.col("upload_id").cast("string"))
    csv = options.csv_files(
        latest_per_run.select(upload_name.alias("file_name")),
        lines.select(upload_name.alias("file_name"), "line_no", "line"),
    )
    report_file_problems(csv, warehouse)
    readable = latest_per_run.withColumn("upload", upload_name).join(
        csv.readable_files.select(F.col("file_name").alias("upload")), "upload"
    )
    earliest = F.min(F.struct("arrived_at", "upload_id", "upload")).alias("first")
    first_readable = (
        readable.groupBy("file_name").agg(earliest).select("file_name", "first.*")
    )
    loaded_uploads = LookupTable(first_readable, "loaded-uploads")

    rows = loaded_uploads.attach_to(
        csv.rows().withColumnRenamed("file_name", "upload"), ["upload"], ["row_no"]
    )
    warehouse.orders.upsert(options.clean_orders(rows))
    warehouse.record(loaded_uploads.rows, Stage.LOAD)
    warehouse.tidy()
    return loaded_uploads
