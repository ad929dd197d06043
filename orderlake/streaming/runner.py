"""Start streaming queries and replay stored tables as streams."""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from orderlake.sources.filesystem import Folder, escape_glob
from orderlake.sources.scratch import scratch_path

_MIN_ROWS_PER_FILE = 10_000


@dataclass(frozen=True)
class StreamRun:
    """Checkpoint location and trigger settings for a streaming query.

    If ``every`` is an interval such as ``"1 minute"``, the query runs until stopped. Otherwise it
    processes the available data and terminates. In both cases, a query started with the same
    ``checkpoint`` resumes where the previous one left off.
    """

    checkpoint: str
    every: str | None = None

    def start(
        self,
        df: DataFrame,
        on_batch: Callable[[DataFrame, int], None],
        mode: str = "append",
    ) -> StreamingQuery:
        """Run ``on_batch`` on each micro-batch. It must be idempotent: the last batch may be replayed."""
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        writer = (
            df.writeStream.outputMode(mode).foreachBatch(on_batch).trigger(**trigger)
        )
        return writer.option("checkpointLocation", self.checkpoint).start()


def replay_as_stream(df: DataFrame, batches: int) -> DataFrame:
    """Replay all rows of a stored table, unchanged, in approximately ``batches`` micro-batches.

    Use this to backfill a streaming job. Row order is not guaranteed.
    """
    spark = df.sparkSession
    path = scratch_path(spark, "replay")
    rows_per_batch = math.ceil(df.count() / batches)
    # Split each batch into several files so all cores can process it in parallel.
    num_splits = min(
        rows_per_batch // _MIN_ROWS_PER_FILE + 1, spark.sparkContext.defaultParallelism
    )
    df.write.option(
        "maxRecordsPerFile", math.ceil(rows_per_batch / num_splits)
    ).parquet(path)
    files_per_batch = math.ceil(len(Folder(spark, path).find("*.parquet")) / batches)
    reader = spark.readStream.schema(df.schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(escape_glob(path))
