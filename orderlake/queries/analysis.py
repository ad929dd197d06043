"""Analytical queries over the stored orders: trends, customers, products and anomalies."""

from pyspark.sql import DataFrame, SparkSession

from orderlake.operators.frames import decimals_as_doubles
from orderlake.quality import orders as order_audits
from orderlake.queries.inputs import RUN_TIME, orders
from orderlake.reports import baskets, customers, products, revenue, sketches


def customer_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue, quantity and activity per customer."""
    return decimals_as_doubles(customers.customer_totals(orders(spark, data_dir)))


def customer_revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank customers by revenue and compute their cumulative revenue share.

    A steeply rising share means that revenue depends heavily on a few customers.
    """
    return decimals_as_doubles(customers.revenue_concentration(orders(spark, data_dir)))


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each customer on recency, frequency and revenue (RFM).

    A high revenue score with a low recency score indicates a valuable customer at risk of churn.
    """
    return decimals_as_doubles(
        customers.rfm_scores(orders(spark, data_dir), RUN_TIME.date())
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly active customers and revenue by cohort (month of first order).

    This separates new customer acquisition from the retention of existing customers.
    """
    return decimals_as_doubles(customers.cohort_retention(orders(spark, data_dir)))


def product_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue, quantity and distinct customers per product."""
    return decimals_as_doubles(products.product_totals(orders(spark, data_dir)))


def product_monthly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled monthly time series for each product.

    Including months without sales keeps averages and trends from being overstated.
    """
    return decimals_as_doubles(products.product_monthly_series(orders(spark, data_dir)))


def product_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by revenue change between the last two full years.

    The top products are candidates for investment, and the bottom ones need investigation.
    """
    return decimals_as_doubles(
        products.product_movers(orders(spark, data_dir), RUN_TIME.year - 1)
    )


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs with at least three customers in common.

    A lift above 1 means more shared customers than expected by chance, suggesting a bundle.
    """
    return baskets.products_bought_together(orders(spark, data_dir))


def monthly_revenue_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-over-month and year-over-year revenue growth.

    The year-over-year comparison controls for seasonality.
    """
    return decimals_as_doubles(revenue.monthly_revenue_growth(orders(spark, data_dir)))


def daily_revenue_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily revenue and flag large deviations from the baseline for that weekday.

    Low revenue is often the first sign of a missing file.
    """
    return decimals_as_doubles(revenue.daily_revenue_alerts(orders(spark, data_dir)))


def duplicate_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate sales stored under different order ids.

    Merging by order id cannot catch these, and each one inflates revenue.
    """
    return decimals_as_doubles(order_audits.duplicate_orders(orders(spark, data_dir)))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find prices that differ from their product's median by a factor of ten or more.

    These are usually caused by a misparsed decimal or thousands separator.
    """
    return decimals_as_doubles(order_audits.price_outliers(orders(spark, data_dir)))


def recover_zero_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the revenue lost to missing prices, using each product's last known price.

    Cleaning stores an unparseable price as 0. This suggests a price without modifying the table.
    """
    return decimals_as_doubles(
        order_audits.recover_zero_prices(orders(spark, data_dir))
    )


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers per month and per trailing year.

    Exact counts would shuffle every customer id once for each of twelve months.
    """
    return sketches.active_customers(orders(spark, data_dir))


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of order value per month."""
    return sketches.order_value_quantiles(orders(spark, data_dir))


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the customers and products that account for at least 0.5% of all orders.

    These are concentration risks for the business and hot keys for any job over the table.
    """
    return sketches.heavy_hitters(orders(spark, data_dir))
