"""Top-k customer and product rankings.

Ids are compared as exact strings, and null ids form their own group. Totals are exact and ignore
nulls. Null totals rank last, and ties are broken by ascending id with nulls first.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.numbers import ratio, revenue
from orderlake.functions.periods import month_label, month_number
from orderlake.operators.tuning import estimate_task_count, limit_task_size
from orderlake.sources.scratch import materialize

TOP_K = 5


@dataclass(frozen=True)
class Report:
    """Definition of a standard report: its dimension, measure and display labels."""

    name: str
    dimension: str
    measure: str
    total_column: str
    title: str
    chart: str
    label_prefix: str


# The four rankings, with the column names and titles that report consumers expect.
TOP_CUSTOMERS_BY_REVENUE = Report(
    name="top_customers_by_revenue",
    dimension="customer_id",
    measure="revenue",
    total_column="total_revenue",
    title="Top {k} Customers by Revenue",
    chart="Top {k} Customers by Revenue",
    label_prefix="Customer ",
)
TOP_PRODUCTS_BY_QUANTITY = Report(
    name="top_products_by_quantity",
    dimension="product_id",
    measure="quantity",
    total_column="total_quantity_sold",
    title="Top {k} Best-Selling Products by Quantity",
    chart="Top {k} Best-Selling Products",
    label_prefix="Product ",
)
TOP_PRODUCTS_BY_REVENUE = Report(
    name="top_products_by_revenue",
    dimension="product_id",
    measure="revenue",
    total_column="total_revenue",
    title="Top {k} Products by Revenue",
    chart="Top {k} Products by Revenue",
    label_prefix="Product ",
)
TOP_CUSTOMERS_BY_QUANTITY = Report(
    name="top_customers_by_quantity",
    dimension="customer_id",
    measure="quantity",
    total_column="total_quantity_purchased",
    title="Top {k} Customers by Quantity Purchased",
    chart="Top {k} Customers by Quantity Purchased",
    label_prefix="Customer ",
)
RANKINGS = (
    TOP_CUSTOMERS_BY_REVENUE,
    TOP_PRODUCTS_BY_QUANTITY,
    TOP_PRODUCTS_BY_REVENUE,
    TOP_CUSTOMERS_BY_QUANTITY,
)
RANKED_DIMENSIONS = ("customer_id", "product_id")


def top(orders: DataFrame, ranking: Report, k: int = TOP_K) -> DataFrame:
    """Return the top ``k`` items of a ranking, highest total first.

    Each task keeps only its local top ``k``, which avoids a global sort.
    """
    return (
        orders.withColumn("revenue", revenue())
        .groupBy(ranking.dimension)
        .agg(F.sum(ranking.measure).alias(ranking.total_column))
        .orderBy(*_ranking_order(ranking.total_column, ranking.dimension))
        .limit(k)
    )


def top_product_share(orders: DataFrame, k: int = TOP_K) -> DataFrame:
    """Return the top ``k`` products by quantity, each with its ``share`` of the top-k total."""
    quantity = F.col(TOP_PRODUCTS_BY_QUANTITY.total_column)
    total = F.sum(quantity).over(Window.partitionBy())
    return top(orders, TOP_PRODUCTS_BY_QUANTITY, k).withColumn(
        "share", ratio(quantity, total)
    )


def monthly_top_rankings(orders: DataFrame, k: int = TOP_K) -> DataFrame:
    """Compute all four rankings for every month with orders in a single scan.

    There are nearly as many monthly totals as orders, so both the aggregation and the sort scale
    their partition count with the input to keep task size bounded.
    """
    dated = orders.filter(F.col("order_date").isNotNull()).withColumn(
        "month", month_number()
    )
    with limit_task_size(orders):
        totals = materialize(
            item_totals(dated, RANKED_DIMENSIONS, within=["month"]), "totals"
        )
    num_tasks = max(
        estimate_task_count(orders), orders.sparkSession.sparkContext.defaultParallelism
    )
    entries = report_entries(totals.repartition(num_tasks, "month", "item"), RANKINGS)
    return top_k_per_report(entries, k, within=["month"]).select(
        month_label(), "report", "position", "item", "value"
    )


def unpivot_dimensions(orders: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Unpivot to one row per order and ``dimension``, with that column's value as ``item``."""
    other_columns = [c for c in orders.columns if c not in dimensions]
    return orders.unpivot(other_columns, list(dimensions), "dimension", "item")


def item_totals(
    orders: DataFrame, dimensions: Sequence[str], within: Sequence[str] = ()
) -> DataFrame:
    """Sum ``revenue`` and ``quantity`` per dimension and item in a single aggregation."""
    return (
        unpivot_dimensions(orders.withColumn("revenue", revenue()), dimensions)
        .groupBy(*within, "dimension", "item")
        .agg(F.sum("revenue").alias("revenue"), F.sum("quantity").alias("quantity"))
    )


def report_entries(totals: DataFrame, reports: Sequence[Report]) -> DataFrame:
    """Unpivot ``item_totals`` to one row per ``report`` and item, with its total as ``value``."""
    measures = ["revenue", "quantity"]
    keys = [c for c in totals.columns if c not in measures]
    dimension = F.col("dimension")
    measure = F.col("measure")
    report = F.coalesce(
        *(
            F.when((dimension == r.dimension) & (measure == r.measure), r.name)
            for r in reports
        )
    )
    entries = totals.unpivot(keys, measures, "measure", "value").withColumn(
        "report", report
    )
    return entries.filter(F.col("report").isNotNull()).drop("dimension", "measure")


def top_k_per_report(
    entries: DataFrame, k: int, within: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``k`` entries of each report, with their rank as ``position``.

    Spark applies the limit in every task before the shuffle, so no task receives a whole report.
    The sort compares doubles first for speed, then breaks ties on the exact totals.
    """
    approx = F.col("value").cast("double").desc_nulls_last()
    window = Window.partitionBy(*within, "report").orderBy(
        approx, *_ranking_order("value", "item")
    )
    return entries.withColumn("position", F.row_number().over(window)).filter(
        F.col("position") <= k
    )


def _ranking_order(total_column: str, item_column: str) -> list[Column]:
    return [F.desc_nulls_last(total_column), F.asc_nulls_first(item_column)]
