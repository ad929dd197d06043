"""Queries for the five standard reports and their output formats."""

from pyspark.sql import DataFrame, SparkSession

from orderlake.operators.frames import decimals_as_doubles
from orderlake.plans.export import export_reports, read_exported_reports
from orderlake.queries import inputs
from orderlake.reports import bundle, commentary, rankings, revenue
from orderlake.sources.scratch import scratch_path


def top_customers_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five customers by revenue."""
    return _run_ranking(spark, data_dir, rankings.TOP_CUSTOMERS_BY_REVENUE)


def top_products_by_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five products by quantity sold."""
    return _run_ranking(spark, data_dir, rankings.TOP_PRODUCTS_BY_QUANTITY)


def top_products_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five products by revenue."""
    return _run_ranking(spark, data_dir, rankings.TOP_PRODUCTS_BY_REVENUE)


def top_customers_by_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five customers by quantity purchased."""
    return _run_ranking(spark, data_dir, rankings.TOP_CUSTOMERS_BY_QUANTITY)


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue for every month from the first order to the last.

    Months without sales are zero-filled so that charts do not skip them.
    """
    return decimals_as_doubles(revenue.monthly_revenue(inputs.orders(spark, data_dir)))


def report_bundle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all five reports in one DataFrame.

    The reports share a single scan, so a concurrent load cannot make them inconsistent.
    """
    return decimals_as_doubles(bundle.report_bundle(inputs.orders(spark, data_dir)))


def export_reports_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the five reports as JSON and read their records back.

    Downstream consumers can serve or chart the exported documents without Spark.
    """
    path = scratch_path(spark, "reports")
    export_reports(bundle.report_bundle(inputs.orders(spark, data_dir)), path)
    return read_exported_reports(spark, path)


def dashboard_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labelled data points for the five dashboard charts."""
    return decimals_as_doubles(bundle.dashboard_series(inputs.orders(spark, data_dir)))


def top_product_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five products' shares of their combined quantity sold, as in a pie chart."""
    return decimals_as_doubles(
        rankings.top_product_share(inputs.orders(spark, data_dir))
    )


def sales_insights_commentary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate text commentary on the five reports.

    Each sentence is returned with its supporting metric.
    """
    return commentary.sales_commentary(
        inputs.orders(spark, data_dir), inputs.RUN_TIME.date()
    )


def monthly_top_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four rankings for each month.

    Unlike all-time rankings, these do not favour long-standing customers and products.
    """
    return decimals_as_doubles(
        rankings.monthly_top_rankings(inputs.orders(spark, data_dir))
    )


def _run_ranking(
    spark: SparkSession, data_dir: str, ranking: rankings.Report
) -> DataFrame:
    return decimals_as_doubles(rankings.top(inputs.orders(spark, data_dir), ranking))
