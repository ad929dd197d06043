"""Revenue time series. Orders are aggregated first, so windows run over one row per period."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.numbers import ratio, revenue
from orderlake.functions.periods import day_number, month_label, month_number
from orderlake.operators.calendar import fill_gaps
from orderlake.schema import AMOUNT_TYPE


def monthly_revenue(orders: DataFrame) -> DataFrame:
    """Return revenue per month from the first to the last dated order, filling gaps with 0."""
    return monthly_series(_revenue_by(orders, month_number().alias("month")))


def monthly_series(totals: DataFrame) -> DataFrame:
    """Build the ``monthly_revenue`` series from ``total_revenue`` aggregated by month number."""
    filled = fill_gaps(totals, "month", ["total_revenue"])
    return filled.orderBy("month").select(month_label(), "total_revenue")


def monthly_revenue_growth(orders: DataFrame) -> DataFrame:
    """Compute month-over-month growth, year-over-year growth and year-to-date revenue per month."""
    totals = _revenue_by(orders, month_number().alias("month"))
    months = fill_gaps(totals, "month", ["total_revenue"])
    total = F.col("total_revenue").cast(AMOUNT_TYPE)

    def compute_growth(lag_months: int) -> Column:
        previous = F.lag(total, lag_months).over(Window.orderBy("month"))
        return ratio(total - previous, F.abs(previous))

    ytd_window = Window.partitionBy(F.floor(F.col("month") / 12)).orderBy("month")
    trend = months.withColumns(
        {
            "month_growth": compute_growth(1),
            "year_growth": compute_growth(12),
            "year_to_date": F.sum(total).over(ytd_window),
        }
    )
    return trend.orderBy("month").withColumn("month", month_label())


def daily_revenue_alerts(orders: DataFrame, weeks: int = 8) -> DataFrame:
    """Flag days whose revenue deviates from a rolling baseline.

    ``baseline`` is the median revenue for the same weekday over the preceding ``weeks`` weeks.
    ``alert`` is ``high`` above twice a positive baseline and ``low`` below half of it.
    """
    days = fill_gaps(
        _revenue_by(orders, day_number().alias("day")), "day", ["total_revenue"]
    )
    total = F.col("total_revenue").cast(AMOUNT_TYPE)
    window = Window.partitionBy(F.pmod("day", 7)).orderBy("day").rowsBetween(-weeks, -1)
    prior = F.col("usual")
    twice_median = F.when(
        F.array_size(prior) == weeks, prior[(weeks - 1) // 2] + prior[weeks // 2]
    )
    alert = (
        F.when((twice_median > 0) & (total > twice_median), "high")
        .when((twice_median > 0) & (total * 4 < twice_median), "low")
        .otherwise("none")
    )
    return days.withColumn(
        "usual", F.sort_array(F.collect_list(total).over(window))
    ).select(
        F.date_from_unix_date("day").alias("order_day"),
        "total_revenue",
        (twice_median.cast("double") / 2).alias("baseline"),
        alert.alias("alert"),
    )


def _revenue_by(orders: DataFrame, period: Column) -> DataFrame:
    dated = orders.filter(F.col("order_date").isNotNull())
    return dated.groupBy(period).agg(F.sum(revenue()).alias("total_revenue"))
