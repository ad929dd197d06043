"""Reports over all products: totals, monthly series and year-over-year revenue change."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.numbers import ratio, revenue, sum_or_zero
from orderlake.functions.periods import start_of_day, month_label, month_number
from orderlake.operators.calendar import fill_gaps
from orderlake.operators.ordered import OrderedGroups, CumulativeSum
from orderlake.schema import AMOUNT_TYPE
from orderlake.sources.scratch import materialize


def product_totals(orders: DataFrame) -> DataFrame:
    """Aggregate revenue, quantity, distinct customers and order activity per product."""
    return orders.groupBy("product_id").agg(
        F.count("*").alias("order_count"),
        F.sum(revenue()).alias("total_revenue"),
        F.sum("quantity").alias("total_quantity_sold"),
        F.count_distinct("customer_id").alias("customer_count"),
        F.min("order_date").alias("first_order"),
        F.max("order_date").alias("last_order"),
    )


def product_monthly_series(orders: DataFrame) -> DataFrame:
    """Return each product's monthly totals from its first to last order, filling gaps with 0."""
    totals = (
        orders.dropna(subset=["product_id", "order_date"])
        .groupBy("product_id", month_number().alias("month"))
        .agg(
            F.count("*").alias("order_count"),
            F.sum("quantity").alias("total_quantity_sold"),
            F.sum(revenue()).alias("total_revenue"),
        )
    )
    running_total = F.sum("total_revenue").over(
        Window.partitionBy("product_id").orderBy("month")
    )
    series = totals.withColumn(
        "cumulative_revenue", F.coalesce(running_total, F.lit(0))
    )
    measures = ["order_count", "total_quantity_sold", "total_revenue"]
    return fill_gaps(series, "month", measures, ["product_id"]).withColumn(
        "month", month_label()
    )


def product_movers(orders: DataFrame, year: int) -> DataFrame:
    """Rank products by revenue change from ``year - 1`` to ``year``, largest gain first."""
    order_date = F.col("order_date")
    start = start_of_day(date(year - 1, 1, 1))
    end = start_of_day(date(year + 1, 1, 1))

    def revenue_in(calendar_year: int) -> Column:
        return sum_or_zero(F.when(F.year(order_date) == calendar_year, revenue())).cast(
            AMOUNT_TYPE
        )

    previous = F.col("revenue_before")
    current = F.col("revenue_after")
    changes = materialize(
        orders.filter(
            F.col("product_id").isNotNull() & (order_date >= start) & (order_date < end)
        )
        .groupBy("product_id")
        .agg(
            revenue_in(year - 1).alias("revenue_before"),
            revenue_in(year).alias("revenue_after"),
        )
        .withColumn("loss", previous - current),
        "product-changes",
    )
    ranked = OrderedGroups(changes, None, ["loss", "product_id"]).scan(
        changes, better=CumulativeSum(F.lit(1))
    )
    return ranked.select(
        "product_id",
        previous,
        current,
        (current - previous).alias("revenue_change"),
        F.when(previous > 0, ratio(current - previous, previous)).alias("growth"),
        (F.col("better") + 1).alias("position"),
    )
