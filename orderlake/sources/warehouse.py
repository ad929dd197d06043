"""Warehouse storage for the order table, the task ledger and each stage's intermediate output."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from orderlake import schema
from orderlake.sources.batches import LOSSLESS_CSV, BatchStore, conform_to_schema
from orderlake.sources.keyed_table import KeyedTable
from orderlake.sources.ledger import Stage, marked_files, new_markers, unfinished_files


def open_order_table(
    spark: SparkSession, path: str, initial_df: DataFrame | None = None
) -> KeyedTable:
    """Open the order table, which stores each order with the arrival columns of its latest write.

    If the table does not exist and ``initial_df`` is given, it is created immediately from those
    rows, whose arrival columns are null.
    """
    table = KeyedTable(spark, path, schema.UPDATES, "order_id", schema.ARRIVAL_COLUMNS)
    if initial_df is not None:
        table.create(initial_df)
    return table


def open_quarantine_table(orders: KeyedTable) -> KeyedTable:
    """Open the table of rows rejected from ``orders``, deduplicated across repeated writes."""
    ddl = f"row_key string, {schema.UPDATES}, reason string"
    return KeyedTable(
        orders.spark, f"{orders.path}/quarantine", ddl, "row_key", ["arrived_at"]
    )


def upsert_or_quarantine(updates_df: DataFrame, orders: KeyedTable) -> None:
    """Upsert rows that have an ``order_id`` and quarantine the rest instead of failing."""
    is_null_key = F.col("order_id").isNull()
    observation = Observation()
    observed_df = updates_df.observe(
        observation, F.count_if(is_null_key).alias("refused")
    )
    orders.upsert(observed_df.filter(~is_null_key))
    if observation.get["refused"]:
        row_json = F.to_json(F.struct(*schema.SOURCE_COLUMNS, *schema.VALUE_COLUMNS))
        metadata = {"row_key": F.sha2(row_json, 256), "reason": F.lit("no order_id")}
        open_quarantine_table(orders).upsert(
            updates_df.filter(is_null_key).withColumns(metadata)
        )


@dataclass(frozen=True)
class StagedFiles:
    """Files and their rows, passed from one stage to the next.

    A file may have no rows, and ``rows`` may include rows from files not listed in ``files``.
    """

    files: DataFrame
    rows: DataFrame

    @classmethod
    def from_rows(cls, df: DataFrame) -> "StagedFiles":
        return cls(df.select("file_name").distinct(), df)


@dataclass(frozen=True)
class StageOutput:
    """A stage's output, stored as one numbered batch per run.

    The ``files`` manifest is written last and commits the batch, so each file is staged exactly
    once, no matter where a run is interrupted.
    """

    rows: BatchStore
    files: BatchStore

    def finish(self, files_df: DataFrame, batch_id: int) -> None:
        """Commit a batch by writing its file manifest."""
        self.files.add(files_df.withColumn("batch", F.lit(batch_id)), batch_id)

    def without_staged(self, files_df: DataFrame) -> DataFrame:
        """Filter out files that a committed batch has already staged."""
        return files_df.join(self.files.read(), "file_name", "left_anti")

    def read_rows(self, batch_ids: Iterable[int] | None = None) -> DataFrame:
        """Read the rows of the given committed batches, or of all committed batches by default."""
        return self.rows.read(self.files.finished() if batch_ids is None else batch_ids)


@dataclass(frozen=True)
class ExtractedOutput(StageOutput):
    """Extracted rows stored as CSV, with malformed lines in a separate quarantine table."""

    quarantine: BatchStore

    def read_quarantine(self) -> DataFrame:
        return self.quarantine.read(
            self.files.finished().keys() & self.quarantine.finished()
        )


class CleanedOutput(StageOutput):
    """Valid and rejected rows, written together in a single pass."""

    def read_rows(self, batch_ids: Iterable[int] | None = None) -> DataFrame:
        return conform_to_schema(
            super().read_rows(batch_ids).filter("complete"), schema.CLEANED
        )

    def read_quarantine(self) -> DataFrame:
        rejected_df = super().read_rows().filter(~F.col("complete"))
        return rejected_df.select(*schema.SOURCE_COLUMNS, "given.*", "missing_ids")


class Warehouse:
    """All tables written by the jobs, under one root path. Only one job may write at a time."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self.orders = open_order_table(spark, f"{path}/orders")
        self.ledger = KeyedTable(
            spark, f"{path}/ledger", schema.LEDGER, "task_name", ["completed_at"]
        )
        self.file_problems = BatchStore(
            spark, f"{path}/file_problems", schema.FILE_STATUS
        )
        self.extracted = ExtractedOutput(
            BatchStore(
                spark, f"{path}/extracted/rows", schema.EXTRACTED, "csv", LOSSLESS_CSV
            ),
            BatchStore(
                spark, f"{path}/extracted/files", "file_name string, batch bigint"
            ),
            BatchStore(spark, f"{path}/extracted/quarantine", schema.BAD_LINES),
        )
        self.cleaned = CleanedOutput(
            BatchStore(spark, f"{path}/cleaned/rows", schema.VALIDATED),
            BatchStore(
                spark,
                f"{path}/cleaned/files",
                f"{schema.CLEANING_COUNTS}, batch bigint",
            ),
        )
        self.journal = StageOutput(
            BatchStore(spark, f"{path}/journal/rows", schema.AUDIT_TRAIL),
            BatchStore(
                spark, f"{path}/journal/files", f"{schema.JOURNAL}, batch bigint"
            ),
        )

    def create(
        self,
        initial_orders_df: DataFrame | None = None,
        initial_ledger_df: DataFrame | None = None,
    ) -> None:
        """Create the ledger and order table if they do not exist, optionally with initial rows.

        Call this before the first load to bootstrap from existing tables. The ledger is created
        first, so a warehouse with orders never treats already loaded files as new.
        """
        if initial_orders_df is None:
            self.check()
        self.ledger.create(initial_ledger_df)
        self.orders.create(initial_orders_df)

    def check(self) -> None:
        """Fail if files are recorded as loaded although there is no order table."""
        if self.orders.exists() or not self.ledger.exists():
            return
        if not marked_files(self.ledger.read(), Stage.LOAD).isEmpty():
            raise FileNotFoundError(
                f"{self.path} has a ledger but no orders; create it again."
            )

    def tidy(self) -> None:
        """Finalize a batch load: ensure both tables exist and compact the orders if worthwhile."""
        self.create()
        self.orders.compact_if_worthwhile()

    def pending(self, files_df: DataFrame, stage: Stage = Stage.LOAD) -> DataFrame:
        """Return the files in ``files_df`` that have not completed ``stage``."""
        self.check()
        return unfinished_files(files_df, self.ledger.read(), stage)

    def awaiting_load(self, stage_output: StageOutput) -> StagedFiles:
        """Return a stage's files pending load, with rows from only the batches containing them."""
        pending_df = self.pending(stage_output.files.read())
        batch_ids = [
            row.batch for row in pending_df.select("batch").distinct().collect()
        ]
        return StagedFiles(pending_df, stage_output.read_rows(batch_ids))

    def record(self, files_df: DataFrame, *stages: Stage) -> None:
        """Atomically mark ``stages`` as completed at the current time for all given files."""
        self.ledger.upsert(new_markers(files_df, *stages))
