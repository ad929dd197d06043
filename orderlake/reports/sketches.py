"""Approximate reports built on fixed-size, mergeable sketches to avoid shuffling ids."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.numbers import revenue
from orderlake.functions.periods import month_label, month_number
from orderlake.operators.calendar import fill_gaps
from orderlake.reports.rankings import unpivot_dimensions

# Large scans produce many per-task sketches, so merge them in this many groups before the final
# merge.
_MERGE_GROUPS = 64


def active_customers(orders: DataFrame, precision_bits: int = 15) -> DataFrame:
    """Estimate distinct customers per month and over the trailing twelve months.

    Each month has one HyperLogLog sketch and a year is the union of twelve. The standard error is
    about ``1.04 / sqrt(2 ** precision_bits)``, or 0.6% by default.
    """
    # Hash ids first so that empty strings are counted; the sketch would otherwise skip them.
    id_hash = F.when(F.col("customer_id").isNotNull(), F.xxhash64("customer_id"))
    monthly_sketches = (
        orders.filter(F.col("order_date").isNotNull())
        .groupBy(month_number().alias("month"), _merge_group())
        .agg(
            F.count("*").alias("orders"),
            F.hll_sketch_agg(id_hash, precision_bits).alias("part"),
        )
        .groupBy("month")
        .agg(
            F.sum("orders").alias("order_count"),
            F.hll_union_agg("part").alias("sketch"),
        )
    )
    sketch = F.when(F.col("order_count") > 0, F.col("sketch"))
    trailing_year_sketch = F.hll_union_agg(sketch).over(
        Window.orderBy("month").rowsBetween(-11, 0)
    )
    return fill_gaps(monthly_sketches, "month", ["order_count"]).select(
        month_label(),
        "order_count",
        F.coalesce(F.hll_sketch_estimate(sketch), F.lit(0)).alias("month_customers"),
        F.hll_sketch_estimate(trailing_year_sketch).alias("trailing_year_customers"),
    )


def order_value_quantiles(orders: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Estimate the p50, p90 and p99 order value per month, to within ``rank_error``."""
    percentiles = (50, 90, 99)
    quantiles = F.percentile_approx(
        revenue().cast("double"),
        [p / 100 for p in percentiles],
        math.ceil(1 / rank_error),
    )
    return (
        orders.dropna(subset=["price", "quantity", "order_date"])
        .groupBy(month_number().alias("month"))
        .agg(F.count("*").alias("order_count"), quantiles.alias("quantiles"))
        .select(
            month_label(),
            "order_count",
            *(F.col("quantiles")[i].alias(f"p{p}") for i, p in enumerate(percentiles)),
        )
    )


def heavy_hitters(
    orders: DataFrame, share: float = 0.005, error: float = 0.001
) -> DataFrame:
    """Find the customers and products that account for at least ``share`` of all orders.

    Counts are off by less than ``error`` as a fraction of all orders, and no item below
    ``share - error`` is returned. A frequent-items sketch with ``m`` counters has a maximum error
    of ``3.5 / m`` times its input size.
    """
    num_counters = F.lit(math.ceil(8 / error))
    max_items = F.lit(math.ceil(1 / (share - error)))
    ids = orders.select("customer_id", "product_id").toDF("customer", "product")
    partial_sketch = F.call_function(
        "approx_top_k_accumulate", F.col("item"), num_counters
    )
    merged_sketch = F.call_function("approx_top_k_combine", F.col("part"), num_counters)
    frequent_items = F.call_function(
        "approx_top_k_estimate", F.col("sketch"), max_items
    )
    return (
        unpivot_dimensions(ids, ids.columns)
        .dropna()
        .groupBy("dimension", _merge_group())
        .agg(F.count("*").alias("orders"), partial_sketch.alias("part"))
        .groupBy("dimension")
        .agg(F.sum("orders").alias("orders"), merged_sketch.alias("sketch"))
        .select("dimension", "orders", F.inline(frequent_items))
        .filter(F.col("count") >= F.col("orders") * (share - error / 2))
        .select("dimension", "item", F.col("count").alias("estimated_orders"))
    )


def _merge_group() -> Column:
    return F.pmod(F.spark_partition_id(), _MERGE_GROUPS).alias("merge_group")
