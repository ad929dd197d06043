"""The five standard reports combined into one DataFrame, and the dashboard series built from it."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.periods import month_label, month_number
from orderlake.operators.calendar import fill_gaps
from orderlake.reports.rankings import (
    RANKED_DIMENSIONS,
    RANKINGS,
    TOP_K,
    Report,
    item_totals,
    top_k_per_report,
    report_entries,
)

MONTHLY_REVENUE = Report(
    name="monthly_revenue",
    dimension="month",
    measure="revenue",
    total_column="total_revenue",
    title="Monthly Revenue",
    chart="Monthly Revenue",
    label_prefix="",
)

# Reports keyed by section number, in presentation order.
SECTIONS = dict(enumerate((*RANKINGS, MONTHLY_REVENUE), start=1))
SECTION_OF = {report: section for section, report in SECTIONS.items()}


def report_bundle(orders: DataFrame, k: int = TOP_K) -> DataFrame:
    """Return the four rankings and monthly revenue as ``section, report, position, item, value``.

    All five reports come from a single scan, so they reflect the same table snapshot.
    """
    sales = orders.withColumn("month", month_number().cast("string"))
    totals = item_totals(sales, [*RANKED_DIMENSIONS, "month"])
    is_series = F.col("report") == MONTHLY_REVENUE.name
    entries = (
        report_entries(totals, list(SECTIONS.values()))
        .filter(~is_series | F.col("item").isNotNull())
        .withColumn("month", F.when(is_series, F.col("item").cast("int")))
    )
    # Each month is ranked in its own window partition, so the top-k filter never drops it.
    # Ranking positions are contiguous, so gap filling only affects the monthly series.
    ranked = top_k_per_report(entries, k, within=["month"]).withColumns(
        {"step": F.coalesce("month", "position"), "monthly": F.col("value")}
    )
    section = F.find_in_set(
        "report", F.lit(",".join(r.name for r in SECTIONS.values()))
    )
    return (
        fill_gaps(
            ranked.withColumn("section", section), "step", ["monthly"], keys=["section"]
        )
        .select(
            "section",
            map_section(lambda report: report.title.format(k=k)).alias("report"),
            F.row_number()
            .over(Window.partitionBy("section").orderBy("step"))
            .alias("position"),
            F.when(is_series, month_label("step"))
            .otherwise(F.col("item"))
            .alias("item"),
            F.when(is_series, F.col("monthly"))
            .otherwise(F.col("value"))
            .alias("value"),
        )
        .orderBy("section", "position")
    )


def dashboard_series(orders: DataFrame, k: int = TOP_K) -> DataFrame:
    """Return labelled data points for the five dashboard charts, with the newest month first."""
    position = F.col("position")
    is_series = F.col("section") == SECTION_OF[MONTHLY_REVENUE]
    window = Window.partitionBy("section").orderBy(
        F.when(is_series, -position).otherwise(position)
    )
    prefix = map_section(lambda report: report.label_prefix)
    return report_bundle(orders, k).select(
        map_section(lambda report: report.chart.format(k=k)).alias("chart"),
        F.row_number().over(window).alias("position"),
        F.concat(prefix, F.coalesce("item", F.lit("null"))).alias("label"),
        "value",
    )


def map_section(value_fn: Callable[[Report], Column | str]) -> Column:
    """Build a column that maps each bundle row's ``section`` to ``value_fn(report)``."""
    section = F.col("section")
    return F.coalesce(
        *(F.when(section == n, value_fn(report)) for n, report in SECTIONS.items())
    )
