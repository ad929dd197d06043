"""Queries that merge cleaned updates into the order table and audit the changes."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.operators import history, merge
from orderlake.operators.frames import decimals_as_doubles
from orderlake.plans.load import upsert_updates
from orderlake.plans.totals import totals_by_customer
from orderlake.quality import updates as update_audits
from orderlake.queries import inputs
from orderlake.sources.batches import publish
from orderlake.sources.monthly_orders import MonthlyOrders
from orderlake.sources.scratch import scratch_path

# Snapshot timestamp for ``orders_as_of``.
AS_OF = datetime(2024, 12, 1, 6)


def upsert_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the updates into the order table and return the full table.

    The latest row by arrival time wins, so a correction may have an earlier order date.
    """
    warehouse = inputs.create_scratch_warehouse(spark, inputs.orders(spark, data_dir))
    upsert_updates(inputs.updates(spark, data_dir), warehouse)
    return inputs.stored_orders(warehouse.orders)


def upsert_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition orders by month, upsert the updates, and count rows added and removed per month.

    A date correction can move an order to another partition. Unchanged months are not rewritten.
    """
    table = MonthlyOrders(spark, scratch_path(spark, "orders-by-month"))
    table.store(inputs.orders(spark, data_dir))
    return table.upsert(inputs.updates(spark, data_dir))


def refresh_customer_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize per-customer totals, upsert the updates, and refresh the totals.

    The refresh is incremental: only updated orders are re-aggregated.
    """
    warehouse = inputs.create_scratch_warehouse(spark, inputs.orders(spark, data_dir))
    totals = totals_by_customer(warehouse.orders, f"{warehouse.path}/customer_totals")
    totals.refresh()
    warehouse.orders.upsert(inputs.updates(spark, data_dir))
    totals.refresh()
    totals_df = totals.read().select(
        "customer_id",
        "order_count",
        F.col("quantity").alias("total_quantity_purchased"),
        F.col("revenue").alias("total_revenue"),
    )
    return decimals_as_doubles(totals_df).fillna(0)


def latest_per_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the updates, keeping the latest row for each order.

    A merge only needs to apply these rows. ``writes`` counts the updates received per order.
    """
    return decimals_as_doubles(merge.latest_per_order(inputs.updates(spark, data_dir)))


def upsert_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return an audit trail of inserts and updates.

    The order table keeps only the latest values, so the trail records which file changed what.
    """
    audit_df = history.audit_trail(
        inputs.orders(spark, data_dir), inputs.updates(spark, data_dir)
    )
    return decimals_as_doubles(publish(audit_df, scratch_path(spark, "audit-trail")))


def order_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the version history of every order (SCD Type 2).

    This supports point-in-time lookups, which the order table alone cannot serve.
    """
    orders_df = inputs.orders(spark, data_dir)
    updates_df = inputs.updates(spark, data_dir)
    versions_df = history.version_history(orders_df, updates_df)
    return decimals_as_doubles(
        publish(versions_df, scratch_path(spark, "order-history"))
    )


def orders_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a point-in-time snapshot of the order table at ``AS_OF``.

    Use it to explain a past report or to roll back later loads.
    """
    orders_df = inputs.orders(spark, data_dir)
    updates_df = inputs.updates(spark, data_dir)
    return decimals_as_doubles(history.orders_as_of(orders_df, updates_df, AS_OF))


def monthly_revenue_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changes to each month's revenue by arrival date.

    Explains why the revenue of a previously reported month has changed.
    """
    orders_df = inputs.orders(spark, data_dir)
    updates_df = inputs.updates(spark, data_dir)
    return decimals_as_doubles(history.revenue_restatement(orders_df, updates_df))


def cross_file_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders with conflicting values across files.

    The stored values of these orders depend on the file load order.
    """
    return update_audits.cross_file_conflicts(inputs.updates(spark, data_dir))


def late_order_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the lag between order date and arrival for each arrival date.

    Shows how long to wait for late-arriving data before treating a month's figures as final.
    """
    return update_audits.late_order_profile(inputs.updates(spark, data_dir))


def linked_customer_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the connected components of customer IDs linked by order corrections.

    Without this grouping, an account whose ID changed ranks as several smaller customers.
    """
    orders_df = inputs.orders(spark, data_dir)
    updates_df = inputs.updates(spark, data_dir)
    return update_audits.linked_customer_ids(orders_df, updates_df)
