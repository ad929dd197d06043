"""Upsert a stream of cleaned rows into the orders table and refresh reports incrementally.

A streaming aggregation would double-count corrected orders. Instead, the orders table holds the
state, and reports are built from running totals that retract the values each correction replaces.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderlake.functions.periods import timestamp_literal, utc_now
from orderlake.operators.clean import clean_values
from orderlake.plans.leaderboard import RANKING_SCHEMA, Leaderboard
from orderlake.plans.totals import RunningTotals, totals_by_item, totals_by_month
from orderlake.reports.rankings import TOP_K
from orderlake.reports.revenue import monthly_series
from orderlake.sources.batches import BatchStore
from orderlake.sources.keyed_table import KeyedTable
from orderlake.sources.warehouse import upsert_or_quarantine
from orderlake.streaming.runner import StreamRun


@dataclass(frozen=True)
class LiveReport:
    """A small report materialized from running totals for each table version.

    ``present`` returns the report rows for a version. The totals must already be at that version.
    """

    totals: RunningTotals
    present: Callable[[int], DataFrame]
    editions: BatchStore

    def refresh(self) -> None:
        """Update the report to the latest table version, completing any interrupted refresh."""
        version = self.totals.refresh()
        self.editions.add_once(self.present(version), version)

    def read(self) -> DataFrame:
        """Return the report as of the last refresh."""
        return self.editions.read_latest()


def live_monthly_revenue(orders: KeyedTable, path: str) -> LiveReport:
    """Create a gap-filled monthly revenue report stored under ``path``."""
    totals = totals_by_month(orders, f"{path}/totals")

    def build_report(version: int) -> DataFrame:
        return monthly_series(
            totals.read().selectExpr("month", "revenue AS total_revenue")
        )

    snapshots = BatchStore(
        orders.spark, f"{path}/series", "month string, total_revenue decimal(38,8)"
    )
    return LiveReport(totals, build_report, snapshots)


def live_rankings(orders: KeyedTable, path: str, k: int = TOP_K) -> LiveReport:
    """Create a report of the four rankings. Totals cover all ids, so any id can re-enter the top k."""
    totals = totals_by_item(orders, f"{path}/totals")
    leaderboard = Leaderboard(orders.spark, totals, f"{path}/heads", k)
    return LiveReport(
        totals,
        leaderboard.catch_up,
        BatchStore(orders.spark, f"{path}/rankings", RANKING_SCHEMA),
    )


def upsert_stream(
    updates: DataFrame,
    orders: KeyedTable,
    run: StreamRun,
    reports: Sequence[LiveReport] = (),
) -> StreamingQuery:
    """Upsert each micro-batch of ``updates``, then refresh ``reports``.

    Precedence follows each row's arrival metadata, so out-of-order and replayed batches are safe.
    Rows without an order id are quarantined and do not block the rest of the batch.
    """

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        upsert_or_quarantine(batch_df, orders)
        for report in reports:
            report.refresh()

    for report in reports:
        report.refresh()
    return run.start(updates, upsert_batch)


def upsert_unchecked_stream(
    extracted_df: DataFrame,
    orders: KeyedTable,
    run: StreamRun,
    run_time: datetime | None = None,
) -> StreamingQuery:
    """Cast and upsert a stream of extracted rows, including those missing a customer or product.

    The stream is treated as a single load: the greatest file name takes precedence, then the latest
    row. Unparseable dates default to ``run_time`` or, if omitted, the stream's original start time.
    """
    arrived_at = resolve_stream_arrival_time(orders, run)
    typed_df = clean_values(extracted_df, run_time or arrived_at)
    return upsert_stream(
        typed_df.withColumn("arrived_at", timestamp_literal(arrived_at)), orders, run
    )


def resolve_stream_arrival_time(orders: KeyedTable, run: StreamRun) -> datetime:
    """Return the arrival timestamp shared by all rows of a stream, persisted with its checkpoint.

    The timestamp is reused on restart unless another load has since written newer rows. In that case
    a new one is recorded, so corrections streamed after that load take precedence over it.
    """
    orders.create()
    arrival_store = BatchStore(
        orders.spark, f"{run.checkpoint}/arrival", "stamp string, version bigint"
    )
    arrived_at = utc_now()
    for iso_timestamp, version in arrival_store.read_latest().collect():
        saved_arrival = datetime.fromisoformat(iso_timestamp)
        if (
            orders.written_since(version)
            .filter(F.col("arrived_at") > timestamp_literal(saved_arrival))
            .isEmpty()
        ):
            return saved_arrival
    record = {"stamp": F.lit(arrived_at.isoformat()), "version": F.lit(orders.version)}
    arrival_store.add(orders.spark.range(1, numPartitions=1).withColumns(record))
    return arrived_at
