"""Data quality checks on stored orders, for issues that cleaning and upserting cannot catch."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions.numbers import revenue
from orderlake.operators.copies import find_duplicates
from orderlake.operators.frames import union_all
from orderlake.operators.lookup import LookupTable
from orderlake.operators.ordered import NearestNonNull, OrderedGroups, CumulativeSum
from orderlake.schema import VALUE_COLUMNS
from orderlake.sources.scratch import materialize


def duplicate_orders(orders: DataFrame) -> DataFrame:
    """Find likely duplicates: orders that match one with a lower id on all five other columns."""
    return find_duplicates(orders, "order_id", VALUE_COLUMNS).select(
        "order_id",
        F.col("original").alias("original_order_id"),
        "group_size",
        revenue().alias("excess_revenue"),
    )


def price_outliers(orders: DataFrame, factor: int = 10) -> DataFrame:
    """Find orders priced at least ``factor`` times above or below their product's median.

    The median is exact. It is computed from each product's price histogram by averaging the prices
    that have at most half of the orders on either side.
    """
    price = F.col("price")
    priced_orders = orders.filter(F.col("product_id").isNotNull() & (price > 0))
    histogram = materialize(
        priced_orders.groupBy("product_id", "price").count(), "prices"
    )
    cumulative_counts = OrderedGroups(histogram, "product_id", ["price"]).scan(
        histogram,
        below=CumulativeSum(F.col("count")),
        above=CumulativeSum(F.col("count"), later=True),
    )
    medians = (
        cumulative_counts.filter(
            F.abs(F.col("below") - F.col("above")) <= F.col("count")
        )
        .groupBy("product_id")
        .agg(F.avg(price).alias("median_price"))
    )
    median = F.col("median_price")
    direction = F.when(price >= median * factor, "high").when(
        price * factor <= median, "low"
    )
    return (
        LookupTable(medians, "medians")
        .attach_to(priced_orders, ["product_id"], ["order_id"])
        .select(
            "order_id",
            "product_id",
            "price",
            "median_price",
            direction.alias("direction"),
        )
        .filter(F.col("direction").isNotNull())
    )


def recover_zero_prices(orders: DataFrame) -> DataFrame:
    """Return null- or zero-priced orders with the product's last known price and the lost revenue.

    The as-of join is a single ordered scan of each product's orders, with priced orders sorted
    before unpriced ones at the same timestamp. Each order is matched to at most one donor order.
    """
    price = F.col("price")
    flagged = orders.filter(price.isNull() | (price >= 0)).withColumn(
        "is_unpriced", price.isNull() | (price == 0)
    )
    is_unpriced = F.col("is_unpriced")
    has_join_keys = F.col("product_id").isNotNull() & F.col("order_date").isNotNull()
    joinable = flagged.filter(has_join_keys)
    by_product = OrderedGroups(
        joinable, "product_id", ["order_date", "is_unpriced", "order_id"]
    )
    matched = by_product.scan(
        joinable,
        donor=NearestNonNull(F.when(~is_unpriced, F.struct("order_id", "price"))),
    )
    return (
        union_all([matched, flagged.filter(~has_join_keys)])
        .filter(is_unpriced)
        .select(
            "order_id",
            "product_id",
            F.col("donor.order_id").alias("donor_order_id"),
            F.col("donor.price").alias("suggested_price"),
            (F.col("donor.price") * F.col("quantity")).alias("lost_revenue"),
        )
    )
