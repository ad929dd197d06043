"""An order table partitioned by month, for queries that filter by month."""

import uuid
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake import schema
from orderlake.functions.numbers import sum_or_zero
from orderlake.functions.periods import month_label, month_number
from orderlake.operators.frames import union_all
from orderlake.operators.merge import deduplicate_by_key
from orderlake.sources.batches import conform_to_schema, empty_frame
from orderlake.sources.filesystem import Folder
from orderlake.sources.partitions import read_partitions
from orderlake.sources.scratch import materialize_with_metrics

UNKNOWN_MONTH = "unknown"

_SCHEMA = f"{schema.UPDATES}, month string"

# The leading underscore hides this folder from Spark's readers.
_STAGING_DIR = "_merges"
_READY_DIR = f"{_STAGING_DIR}/ready"


@dataclass(frozen=True)
class MonthlyOrders:
    """Orders in plain Parquet, partitioned by the ``month`` of their date (``unknown`` if null).

    A merge writes its partitions to a staging folder, commits them with a single rename, and then
    swaps them in. If it is interrupted, ``read`` sees either all of its changes or none, and the
    next merge completes any pending swap. Replaced partitions remain under ``_merges/replaced-*``
    for a retention policy to expire. Concurrent writers are not supported.
    """

    spark: SparkSession
    path: str

    def read(self) -> DataFrame:
        """Read the orders with their arrival columns and ``month``, which supports pruning."""
        stored_df = read_partitions(self.spark, self.path, _SCHEMA)
        if staged_months := self._ready_months():
            staged_df = read_partitions(
                self.spark, f"{self.path}/{_READY_DIR}", _SCHEMA
            )
            return stored_df.filter(~F.col("month").isin(staged_months)).unionByName(
                staged_df
            )
        return stored_df

    def store(self, df: DataFrame) -> None:
        """Populate a new table from orders that are already unique by ``order_id``."""
        self._swap_in()
        if not self.read().isEmpty():
            raise FileExistsError(
                f"{self.path} already holds orders; upsert into it instead."
            )
        self._replace(
            _with_month(union_all([empty_frame(self.spark, schema.UPDATES), df])), []
        )

    def upsert(self, updates_df: DataFrame) -> DataFrame:
        """Upsert the latest update for each order, rewriting only the affected month partitions.

        Updates that arrived no later than the stored row are ignored. Returns per-month counts:
        ``inserted``, ``moved_in``, ``moved_out``, ``orders_before`` and ``orders_after``. Evaluate
        the result before the next merge.
        """
        self._swap_in()
        stored_df = self.read()
        arrival = F.struct(*schema.ARRIVAL_COLUMNS)
        latest_df = _with_month(
            deduplicate_by_key(updates_df, ["order_id"], schema.ARRIVAL_COLUMNS)
        )
        old_df = stored_df.select(
            "order_id", F.col("month").alias("old_month"), arrival.alias("held")
        )
        newer_df = latest_df.join(old_df, "order_id", "left").filter(
            F.col("held").isNull() | (arrival > F.col("held"))
        )
        changes_df, metrics = materialize_with_metrics(
            newer_df.drop("held"),
            "moves",
            gaining=F.collect_set("month"),
            losing=F.collect_set("old_month"),
        )
        if months := sorted({*metrics["gaining"], *metrics["losing"]}):
            unchanged_df = stored_df.filter(F.col("month").isin(months)).join(
                changes_df, "order_id", "anti"
            )
            self._replace(
                unchanged_df.unionByName(changes_df.drop("old_month")), months
            )
        return _count_changes_by_month(changes_df, self.read())

    def _replace(self, df: DataFrame, months: list[str]) -> None:
        """Overwrite the partitions present in ``df`` and clear any others listed in ``months``.

        Rebalancing writes a small month as one file and splits a large one across many tasks.
        """
        tmp_dir = f"{_STAGING_DIR}/new-{uuid.uuid4().hex}"
        df.hint("rebalance", "month").write.partitionBy("month").parquet(
            f"{self.path}/{tmp_dir}"
        )
        for month in months:
            self._folder.make_folder(f"{tmp_dir}/month={month}")
        self._folder.move(tmp_dir, _READY_DIR)
        self._swap_in()

    def _swap_in(self) -> None:
        """Move committed partitions from staging into the table.

        Safe to resume at any point, since data that is still staged has not been swapped in yet.
        """
        folder = self._folder
        archive_dir = f"{_STAGING_DIR}/replaced-{uuid.uuid4().hex}"
        for partition in (f"month={month}" for month in self._ready_months()):
            if folder.has(partition):
                folder.move(partition, f"{archive_dir}/{partition}")
            if folder.find(f"{_READY_DIR}/{partition}/*"):
                folder.move(f"{_READY_DIR}/{partition}", partition)
        if folder.has(_READY_DIR):
            folder.move(_READY_DIR, f"{archive_dir}/emptied")

    def _ready_months(self) -> list[str]:
        return [
            path.rpartition("=")[2]
            for path in self._folder.find(f"{_READY_DIR}/month=*")
        ]

    @cached_property
    def _folder(self) -> Folder:
        return Folder(self.spark, self.path)


def _with_month(orders_df: DataFrame) -> DataFrame:
    label = F.when(F.col("month").isNull(), UNKNOWN_MONTH).otherwise(month_label())
    with_month_df = conform_to_schema(orders_df, schema.UPDATES).withColumn(
        "month", month_number()
    )
    return with_month_df.withColumn("month", label)


def _count_changes_by_month(changes_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    month = F.col("month")
    old_month = F.col("old_month")
    one = F.lit(1)
    moved_df = changes_df.filter(month != old_month)
    event_dfs = [
        changes_df.filter(old_month.isNull()).select(month, one.alias("inserted")),
        moved_df.select(month, one.alias("moved_in")),
        moved_df.select(old_month.alias("month"), one.alias("moved_out")),
        stored_df.select(month, one.alias("orders_after")),
    ]
    count_cols = ["inserted", "moved_in", "moved_out", "orders_after"]
    net_change = F.col("inserted") + F.col("moved_in") - F.col("moved_out")
    return (
        union_all(event_dfs)
        .groupBy("month")
        .agg(*(sum_or_zero(name).alias(name) for name in count_cols))
        .select(
            "month",
            (F.col("orders_after") - net_change).alias("orders_before"),
            *count_cols,
        )
    )
