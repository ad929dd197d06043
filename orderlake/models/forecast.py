"""Top-down monthly demand forecast per product.

Most products have too few sales to estimate their own seasonality. The shop total is forecast first
from the same months last year and year-over-year growth, then allocated by recent product share.
"""

from datetime import date
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions.numbers import sum_or_zero
from orderlake.functions.periods import month_label, month_number, month_number_of
from orderlake.sources.scratch import materialize

# Number of trailing months used to measure year-over-year growth.
_GROWTH_MONTHS = 6


def product_demand_forecast(
    orders: DataFrame, first_month: date, months: int = 3, decay: float = 0.75
) -> DataFrame:
    """Compute each product's ``forecast_quantity`` for ``months`` months using only earlier data.

    Product shares are exponentially weighted by a factor of ``decay`` per month. For evaluation,
    ``actual_quantity`` holds actual sales and ``naive_quantity`` repeats the last training month.
    """
    start = month_number_of(first_month)
    month = F.col("month")
    quantity = F.col("quantity")
    monthly_demand = materialize(
        orders.filter(
            F.col("product_id").isNotNull() & (month_number() < start + months)
        )
        .groupBy("product_id", month_number().alias("month"))
        .agg(sum_or_zero(quantity).alias("quantity")),
        "monthly-demand",
    )
    by_month = (
        monthly_demand.filter(month < start)
        .groupBy(month)
        .agg(F.sum(quantity))
        .collect()
    )
    shop_totals = {
        m: max(float(total), 0.0) for m, total in sorted(by_month, reverse=True)
    }

    # The denominator of a product's share only includes shop sales since its first month.
    cumulative_totals = accumulate(
        total * decay ** (start - m) for m, total in shop_totals.items()
    )
    columns = {
        "since": pa.array(shop_totals, pa.int32()),
        "shop": pa.array(cumulative_totals, pa.float64()),
    }
    exposure = orders.sparkSession.createDataFrame(pa.table(columns))

    def sum_month_quantity(month_num: int) -> Column:
        return sum_or_zero(F.when(month == month_num, quantity))

    forecast_months = range(start, start + months)
    products = monthly_demand.groupBy("product_id").agg(
        F.min(month).alias("since"),
        F.sum(F.when(month < start, quantity * F.pow(decay, start - month))).alias(
            "own"
        ),
        sum_month_quantity(start - 1).alias("naive_quantity"),
        F.array(*map(sum_month_quantity, forecast_months)).alias("actual"),
    )
    share = F.least(F.greatest(F.try_divide("own", "shop"), F.lit(0.0)), F.lit(1.0))
    shop_forecast = F.lit(
        [_forecast_shop_quantity(shop_totals, start, m, decay) for m in forecast_months]
    )
    return (
        products.join(F.broadcast(exposure), "since")
        .select("*", F.posexplode("actual").alias("step", "actual_quantity"))
        .withColumn("month", F.col("step") + start)
        .select(
            "product_id",
            month_label(),
            F.round(share * shop_forecast[F.col("step")], 4).alias("forecast_quantity"),
            "actual_quantity",
            "naive_quantity",
        )
    )


def _forecast_shop_quantity(
    shop_totals: dict[int, float], start: int, month: int, decay: float
) -> float:
    """Forecast a month's shop total, falling back to a weighted average without prior-year data."""
    recent_months = range(start - _GROWTH_MONTHS, start)
    comparable = [
        m for m in recent_months if shop_totals.get(m) and shop_totals.get(m - 12)
    ]
    if comparable and shop_totals.get(month - 12):
        growth = sum(shop_totals[m] for m in comparable) / sum(
            shop_totals[m - 12] for m in comparable
        )
        return shop_totals[month - 12] * growth
    weights = {
        m: decay ** (start - m)
        for m in range(min(shop_totals, default=start - 1), start)
    }
    return sum(shop_totals.get(m, 0.0) * weight for m, weight in weights.items()) / sum(
        weights.values()
    )
