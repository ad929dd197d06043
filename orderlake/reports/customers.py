"""Reports over all customers: totals, revenue concentration, RFM scores and cohort retention."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.numbers import ratio, revenue, sum_or_zero
from orderlake.functions.periods import (
    day_number,
    day_number_of,
    start_of_day,
    month_label,
    month_number,
)
from orderlake.operators.calendar import fill_gaps
from orderlake.operators.ordered import OrderedGroups, CumulativeSum
from orderlake.schema import AMOUNT_TYPE
from orderlake.sources.scratch import materialize, materialize_with_metrics

_TOP_SCORE = 5


def customer_totals(orders: DataFrame) -> DataFrame:
    """Aggregate revenue, quantity and order activity per customer."""
    return orders.groupBy("customer_id").agg(
        F.count("*").alias("order_count"),
        F.sum(revenue()).alias("total_revenue"),
        F.sum("quantity").alias("total_quantity_purchased"),
        F.count_distinct("product_id").alias("product_count"),
        F.min("order_date").alias("first_order"),
        F.max("order_date").alias("last_order"),
    )


def revenue_concentration(orders: DataFrame) -> DataFrame:
    """Rank customers with positive revenue and compute their individual and cumulative shares."""
    total = F.col("total_revenue")
    totals, metrics = materialize_with_metrics(
        orders.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.sum(revenue()).cast(AMOUNT_TYPE).alias("total_revenue"))
        .filter(total > 0)
        .withColumn("shortfall", -total),
        "customer-revenue",
        revenue=F.sum(total).cast("double"),
    )
    ranked = OrderedGroups(totals, None, ["shortfall", "customer_id"]).scan(
        totals,
        better=CumulativeSum(F.lit(1)),
        better_revenue=CumulativeSum(total, sum_type=AMOUNT_TYPE),
    )
    grand_total = F.lit(metrics["revenue"])
    return ranked.select(
        "customer_id",
        "total_revenue",
        (F.col("better") + 1).alias("position"),
        ratio(total, grand_total).alias("share"),
        ratio(F.col("better_revenue") + total, grand_total).alias("cumulative_share"),
    )


def customer_measures(orders: DataFrame, as_of: date) -> DataFrame:
    """Compute recency, frequency and revenue per customer from orders dated before ``as_of``."""
    return (
        orders.filter(
            F.col("customer_id").isNotNull()
            & (F.col("order_date") < start_of_day(as_of))
        )
        .groupBy("customer_id")
        .agg(
            (day_number_of(as_of) - F.max(day_number())).alias("recency_days"),
            F.count("*").alias("order_count"),
            sum_or_zero(revenue()).alias("total_revenue"),
        )
    )


def rfm_scores(orders: DataFrame, as_of: date) -> DataFrame:
    """Return ``customer_measures`` with a quintile score from 1 to 5 for each RFM measure.

    A score reflects the fraction of customers with a strictly worse value. Scores are monotonic,
    so the minimum value for each score serves as its threshold. These few thresholds are collected
    from exact histograms, so customers can be scored without a join.
    """
    customers, metrics = materialize_with_metrics(
        customer_measures(orders, as_of), "customer-measures", count=F.count("*")
    )
    measures = {
        "recency_score": -F.col("recency_days"),
        "frequency_score": F.col("order_count"),
        "revenue_score": F.col("total_revenue"),
    }
    histogram = materialize(
        customers.withColumns(measures)
        .unpivot([], list(measures), "scale", "merit")
        .groupBy("scale", "merit")
        .count(),
        "merits",
    )
    bucket = F.call_function(
        "div", F.col("worse") * _TOP_SCORE, F.lit(max(metrics["count"], 1))
    )
    thresholds = (
        OrderedGroups(histogram, "scale", ["merit"])
        .scan(histogram, worse=CumulativeSum(F.col("count")))
        .groupBy("scale", (bucket + 1).alias("score"))
        .agg(F.min("merit").alias("least"))
        .collect()
    )

    def compute_score(name: str) -> Column:
        scores = (
            F.when(measures[name] >= t.least, t.score)
            for t in thresholds
            if t.scale == name
        )
        return F.array_max(F.array(F.lit(1), *scores))

    return customers.withColumns({name: compute_score(name) for name in measures})


def cohort_retention(orders: DataFrame) -> DataFrame:
    """Compute retention and revenue by first-order month and months since, filling gaps with 0.

    All windows run over monthly aggregates, so their size is bounded by the date range regardless
    of how many orders a customer places.
    """
    activity = (
        orders.dropna(subset=["customer_id", "order_date"])
        .groupBy("customer_id", month_number().alias("month"))
        .agg(F.sum(revenue()).alias("revenue"))
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
        .groupBy("cohort_month", "month")
        .agg(
            F.count("*").alias("active_customers"),
            F.sum("revenue").alias("total_revenue"),
        )
        .withColumn("last_month", F.max("month").over(Window.partitionBy()))
    )
    measures = ["active_customers", "total_revenue"]
    series = fill_gaps(
        activity, "month", measures, ["cohort_month"], through=F.col("last_month")
    )
    size = F.first("active_customers").over(
        Window.partitionBy("cohort_month").orderBy("month")
    )
    return series.select(
        month_label("cohort_month"),
        (F.col("month") - F.col("cohort_month")).alias("months_since"),
        size.alias("cohort_size"),
        "active_customers",
        ratio(F.col("active_customers"), size).alias("retention"),
        "total_revenue",
    )
