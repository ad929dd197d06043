"""Data quality checks on cleaned rows before they are upserted into the order table."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.numbers import sum_or_zero
from orderlake.functions.periods import day_number
from orderlake.functions.text import join_matching_names
from orderlake.operators.components import connected_components
from orderlake.operators.lookup import LookupTable
from orderlake.operators.merge import deduplicate_by_key
from orderlake.schema import VALUE_COLUMNS
from orderlake.sources.scratch import materialize


def cross_file_conflicts(updates: DataFrame) -> DataFrame:
    """Find orders whose latest rows differ across files, so load order decides what is stored."""
    latest_per_file = deduplicate_by_key(updates, ["order_id", "file_name"], ["row_no"])
    differing_columns = join_matching_names(
        {c: F.min(c) != F.max(c) for c in VALUE_COLUMNS}
    )
    return (
        latest_per_file.groupBy("order_id", *VALUE_COLUMNS)
        .agg(
            F.count("*").alias("files"),
            F.max(F.struct("arrived_at", "file_name")).alias("last"),
        )
        .groupBy("order_id")
        .agg(
            F.sum("files").alias("file_count"),
            F.count("*").alias("variant_count"),
            differing_columns.alias("differing_columns"),
            F.max("last")["file_name"].alias("winning_file"),
        )
        .filter(F.col("variant_count") > 1)
    )


def late_order_profile(updates: DataFrame) -> DataFrame:
    """Summarize the lag in days between order date and arrival, per arrival date.

    Lags are whole days, so their histogram is bounded by the date range and gives exact quantiles.
    """
    lag, rows = F.col("lag"), F.col("rows")
    window = Window.partitionBy("arrival_date")
    histogram = (
        updates.groupBy(
            F.col("arrived_at").cast("date").alias("arrival_date"),
            (day_number("arrived_at") - day_number("order_date")).alias("lag"),
        )
        .agg(F.count("*").alias("rows"))
        .withColumns(
            {
                "up_to": F.sum(rows).over(window.orderBy(lag)),
                "all": F.sum(rows).over(window),
            }
        )
    )

    def lag_percentile(percent: int) -> Column:
        return F.min(F.when(F.col("up_to") * 100 >= F.col("all") * percent, lag))

    return histogram.groupBy("arrival_date").agg(
        F.sum(rows).alias("row_count"),
        sum_or_zero(F.when(lag < 0, rows)).alias("future_rows"),
        sum_or_zero(F.when(lag >= F.dayofmonth("arrival_date"), rows)).alias(
            "earlier_month_rows"
        ),
        lag_percentile(50).alias("median_lag"),
        lag_percentile(95).alias("p95_lag"),
        F.max(lag).alias("max_lag"),
    )


def linked_customer_ids(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """Group customer ids that share an order id into connected components."""
    incoming = updates.select("order_id", "customer_id").distinct()
    matched = stored.join(
        updates.select("order_id").distinct(), "order_id", "left_semi"
    )
    order_customers = materialize(
        matched.select(incoming.columns).unionByName(incoming).dropna(), "owners"
    )
    # Linking an order's customers to its minimum customer id connects them without all-pairs edges.
    shared_orders = (
        order_customers.groupBy("order_id")
        .agg(F.min("customer_id").alias("a"), F.max("customer_id").alias("greatest"))
        .filter(F.col("a") != F.col("greatest"))
        .drop("greatest")
    )
    edges = (
        LookupTable(shared_orders, "disputed-orders")
        .attach_to(order_customers, ["order_id"], ["customer_id"])
        .select("a", F.col("customer_id").alias("b"))
        .filter(F.col("a") != F.col("b"))
        .distinct()
    )
    members = connected_components(materialize(edges, "links")).toDF(
        "customer_id", "group_id"
    )
    sizes = LookupTable(
        members.groupBy("group_id").agg(F.count("*").alias("group_size")), "groups"
    )
    with_group_size = sizes.attach_to(members, ["group_id"], ["customer_id"])
    return with_group_size.select("customer_id", "group_id", "group_size")
