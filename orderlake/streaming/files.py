"""Streaming ingestion of order files from the landing zone."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from orderlake.plans.load import mark_files_loaded, store_files
from orderlake.plans.options import DEFAULTS, LoadOptions
from orderlake.sources.landing import Landing, order_files
from orderlake.sources.scratch import materialize, scratch_scope
from orderlake.sources.warehouse import Warehouse
from orderlake.streaming.orders import resolve_stream_arrival_time
from orderlake.streaming.runner import StreamRun


def load_arriving_files(
    file_stream: DataFrame,
    landing: Landing,
    warehouse: Warehouse,
    run: StreamRun,
    options: LoadOptions = DEFAULTS,
) -> StreamingQuery:
    """Load each file listed in ``file_stream``, e.g. the stream from ``LandingFolder.watch()``.

    The stream contains file names rather than lines, so each file is read in full with its header.
    Each micro-batch runs a regular load, and the ledger prevents loading the same name twice. The
    stream does not re-emit failed files; they remain pending for the next batch load.

    All files share one arrival time, later than that of any previous load. Ties are broken by the
    greatest file name, so the result does not depend on micro-batch boundaries or restarts.
    """
    warehouse.create()
    arrived_at = resolve_stream_arrival_time(warehouse.orders, run)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(warehouse.spark):
            # Coalesce and materialize: the file source creates a task per few files on every scan.
            coalesced_df = order_files(batch_df).coalesce(
                warehouse.spark.sparkContext.defaultParallelism
            )
            files_df = materialize(coalesced_df, "arrivals")
            report = store_files(landing, files_df, warehouse, options, arrived_at)
            mark_files_loaded(report, warehouse)

    return run.start(file_stream, process_batch)
