"""Price, customer and demand models. Predictions are evaluated on a holdout quarter."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from orderlake.models import (
    forecast,
    price_index,
    recommendations,
    repeat_purchase,
    segments,
)
from orderlake.operators.frames import decimals_as_doubles
from orderlake.queries.inputs import RUN_TIME, orders

# The last full quarter before the run time (start inclusive, end exclusive).
HOLDOUT_START = date(2024, 10, 1)
HOLDOUT_END = date(2025, 1, 1)


def monthly_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a monthly price index adjusted for changes in product mix.

    Shows whether revenue growth was driven by price increases.
    """
    return price_index.monthly_price_index(orders(spark, data_dir))


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customers into five segments by recency, frequency and revenue (RFM)."""
    return decimals_as_doubles(
        segments.customer_segments(orders(spark, data_dir), RUN_TIME.date())
    )


def product_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual quantities per product for the holdout months."""
    forecast_df = forecast.product_demand_forecast(
        orders(spark, data_dir), HOLDOUT_START
    )
    return decimals_as_doubles(forecast_df)


def repeat_purchase_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's purchase probability and actual outcome for the holdout quarter."""
    orders_df = orders(spark, data_dir)
    return repeat_purchase.repeat_purchase_model(orders_df, HOLDOUT_START, HOLDOUT_END)


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five new products per customer, training on orders before the holdout quarter."""
    return recommendations.product_recommendations(
        orders(spark, data_dir), HOLDOUT_START
    )
