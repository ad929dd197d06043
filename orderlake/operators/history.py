"""Reconstruct the order change history that upserts overwrite.

Every public function takes the stored orders and their updates. Updates apply in arrival order: by
``arrived_at``, then ``file_name``, then ``row_no``.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.numbers import revenue, sum_or_zero
from orderlake.functions.periods import timestamp_literal, month_label, month_number
from orderlake.functions.text import join_matching_names
from orderlake.operators.frames import union_all
from orderlake.operators.key_filter import filter_by_keys
from orderlake.operators.ordered import NearestNonNull, OrderedGroups, CumulativeSum
from orderlake.schema import (
    ARRIVAL_COLUMNS,
    ORDER_COLUMNS,
    SOURCE_COLUMNS,
    VALUE_COLUMNS,
)


def audit_trail(stored_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Label each incoming row with its ``action`` (insert or update) and ``changed_columns``.

    ``changed_columns`` is null for inserts. A row that resends an order unchanged counts as an
    update with no changed columns.
    """
    history_df, _ = _with_previous_values(stored_df, updates_df)
    previous = F.col("previous")
    changed_columns = join_matching_names(
        {c: ~F.col(c).eqNullSafe(previous[c]) for c in VALUE_COLUMNS}
    )
    return history_df.filter("is_update").select(
        *SOURCE_COLUMNS,
        *ORDER_COLUMNS,
        F.when(previous.isNull(), "insert").otherwise("update").alias("action"),
        F.when(previous.isNotNull(), changed_columns).alias("changed_columns"),
    )


def version_history(stored_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history: each order version with its ``valid_from`` and ``valid_to``.

    Consecutive duplicates do not create a new version. Stored rows have a null ``valid_from``.
    """
    history_df, by_order = _with_previous_values(stored_df, updates_df)
    changed_df = history_df.filter(~_value_struct().eqNullSafe(F.col("previous"))).drop(
        "previous"
    )
    versions_df = by_order.scan(
        by_order.computed_once(changed_df, "versions"),
        earlier=CumulativeSum(F.lit(1)),
        valid_to=NearestNonNull(F.col("arrived_at"), later=True),
    )
    never_updated_df = stored_df.join(_updated_ids(updates_df), "order_id", "left_anti")
    first_versions_df = never_updated_df.select(
        *ORDER_COLUMNS, F.lit(0).alias("earlier")
    )
    return union_all([versions_df, first_versions_df]).select(
        *ORDER_COLUMNS,
        (F.col("earlier") + 1).alias("version"),
        F.col("arrived_at").alias("valid_from"),
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )


def orders_as_of(
    stored_df: DataFrame, updates_df: DataFrame, as_of: datetime
) -> DataFrame:
    """Return a snapshot with the updates received by ``as_of``, flagging orders changed since."""
    update = F.struct(*ARRIVAL_COLUMNS, _value_struct().alias("values"))
    latest_updates_df = updates_df.groupBy("order_id").agg(
        F.max(F.when(F.col("arrived_at") <= timestamp_literal(as_of), update))[
            "values"
        ].alias("by_then"),
        F.max(update)["values"].alias("by_now"),
    )
    as_of_values = F.coalesce("by_then", "stored")
    current_values = F.coalesce("by_now", "stored")
    return (
        stored_df.select("order_id", _value_struct().alias("stored"))
        .join(latest_updates_df, "order_id", "full")
        .filter(as_of_values.isNotNull())
        .select(
            "order_id",
            as_of_values.alias("then"),
            (~as_of_values.eqNullSafe(current_values)).alias("changed_since"),
        )
        .select("order_id", "then.*", "changed_since")
    )


def revenue_restatement(stored_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Compute monthly revenue changes per arrival date, split into new orders and corrections.

    A correction adds its amount to its own month and reverses the previous version's amount in that
    version's month. ``revenue_after`` is the month's total revenue at the end of the day.
    """
    history_df, _ = _with_previous_values(stored_df, updates_df)
    previous_revenue = F.col("previous.price") * F.col("previous.quantity")
    deltas_df = history_df.filter("is_update").select(
        F.col("arrived_at").cast("date").alias("arrival_date"),
        F.col("previous").isNull().alias("is_new"),
        F.stack(
            F.lit(2),
            month_number(),
            revenue(),
            month_number("previous.order_date"),
            -previous_revenue,
        ).alias("month", "amount"),
    )
    baseline_df = stored_df.select(
        month_number().alias("month"), revenue().alias("amount")
    )
    amount, is_new = F.col("amount"), F.col("is_new")
    cumulative_window = Window.partitionBy("month").orderBy(
        F.asc_nulls_first("arrival_date")
    )
    return (
        union_all([deltas_df, baseline_df])
        .filter(F.col("month").isNotNull())
        .groupBy("month", "arrival_date")
        .agg(
            sum_or_zero(F.when(is_new, amount)).alias("new_revenue"),
            sum_or_zero(F.when(~is_new, amount)).alias("corrected_revenue"),
            sum_or_zero(amount).alias("net"),
        )
        .withColumn("revenue_after", F.sum("net").over(cumulative_window))
        .filter(F.col("arrival_date").isNotNull())
        .select(
            month_label(),
            "arrival_date",
            "new_revenue",
            "corrected_revenue",
            "revenue_after",
        )
    )


def _value_struct() -> Column:
    return F.struct(*VALUE_COLUMNS)


def _updated_ids(updates_df: DataFrame) -> DataFrame:
    """Return distinct order IDs, so that a frequently updated order cannot skew a join."""
    return updates_df.select("order_id").distinct()


def _with_previous_values(
    stored_df: DataFrame, updates_df: DataFrame
) -> tuple[DataFrame, OrderedGroups]:
    """Union the updates with their matching stored rows and add each row's ``previous`` values.

    Stored rows have null arrival columns, so they sort first. ``OrderedGroups`` spreads a hot key,
    such as an order that accounts for a third of all rows, across many tasks.
    """
    matched_df = filter_by_keys(
        stored_df.select(*ORDER_COLUMNS), _updated_ids(updates_df), "order_id"
    )
    by_order = OrderedGroups(updates_df, "order_id", ARRIVAL_COLUMNS)
    matched_df = by_order.computed_once(matched_df, "touched-orders")
    history_df = union_all(
        [updates_df.withColumn("is_update", F.lit(True)), matched_df]
    )
    return by_order.scan(history_df, previous=NearestNonNull(_value_struct())), by_order
