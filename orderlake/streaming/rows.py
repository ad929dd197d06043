"""Clean extracted rows as they arrive.

A file's rows may span micro-batches, so dates are parsed with the fixed list of formats, which does
not require scanning the rest of the file.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from orderlake import schema
from orderlake.functions.periods import utc_now
from orderlake.operators.clean import (
    clean_orders,
    clean_values,
    counts_per_file,
    rejected_orders,
)
from orderlake.sources.batches import BatchStore
from orderlake.sources.keyed_table import KeyedTable
from orderlake.streaming.runner import StreamRun


class CleaningStream:
    """Appends valid orders to ``cleaned`` and raw rejected rows to ``quarantine``."""

    def __init__(self, spark: SparkSession, path: str):
        self.cleaned = BatchStore(spark, f"{path}/cleaned", schema.CLEANED)
        self.quarantine = BatchStore(spark, f"{path}/quarantine", schema.REJECTED)

    def start(
        self, extracted_df: DataFrame, run: StreamRun, run_time: datetime | None = None
    ) -> StreamingQuery:
        """Start the stream. Both outputs are keyed by micro-batch id, so retries are idempotent."""

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            self.cleaned.add_once(
                clean_orders(batch_df, run_time or utc_now()), batch_id
            )
            self.quarantine.add_once(rejected_orders(batch_df), batch_id)

        return run.start(extracted_df, write_batch)


class QualityCountStream:
    """Maintains ``counts``, a table of running counts of dropped rows and imputed values per file."""

    def __init__(self, spark: SparkSession, path: str):
        self.counts = KeyedTable(
            spark, path, schema.CLEANING_COUNTS, "file_name", ["rows_in"]
        )

    def start(self, extracted_df: DataFrame, run: StreamRun) -> StreamingQuery:
        """Start the stream. The state store holds one row per file; only changed rows are upserted."""
        counts_df = counts_per_file(clean_values(extracted_df, utc_now()))
        return run.start(
            counts_df, lambda batch_df, _: self.counts.upsert(batch_df), mode="update"
        )
