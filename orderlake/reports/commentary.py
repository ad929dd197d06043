"""Rule-based commentary on the five standard reports.

Spark aggregates the orders into the report bundle: four top-k rankings and one row per month.
Fixed rules then generate text from those metrics, so every sentence can be traced to a number.
"""

from collections.abc import Iterator
from datetime import date
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from orderlake.functions.numbers import revenue, sum_or_zero
from orderlake.reports import rankings
from orderlake.reports.bundle import MONTHLY_REVENUE, SECTIONS, report_bundle

# Warn when a single customer exceeds this share of total revenue.
_CONCENTRATION_THRESHOLD = 0.05

_COMMENTARY_SCHEMA = pa.schema(
    {
        "section": pa.int32(),
        "heading": pa.string(),
        "position": pa.int32(),
        "topic": pa.string(),
        "subject": pa.string(),
        "value": pa.float64(),
        "takeaway": pa.string(),
    }
)


class Entry(NamedTuple):
    item: str | None
    value: float


class Takeaway(NamedTuple):
    """A generated sentence with its rule name, subject (an id or month) and supporting metric."""

    topic: str
    subject: str | None
    value: float
    takeaway: str


class ReportMetrics:
    """Report bundle metrics relative to ``as_of``, plus total revenue including undated orders."""

    def __init__(self, orders: DataFrame, as_of: date):
        self.entries: dict[rankings.Report, list[Entry]] = {
            r: [] for r in SECTIONS.values()
        }
        for row in sorted(
            report_bundle(orders).collect(), key=lambda row: row.position
        ):
            self.entries[SECTIONS[row.section]].append(
                Entry(row.item, float(row.value or 0))
            )
        months = self.entries[MONTHLY_REVENUE]
        current_month = f"{as_of:%Y-%m}"
        self.total_revenue = float(orders.agg(sum_or_zero(revenue())).first()[0])
        self.past_months = [m for m in months if m.item < current_month]
        self.future_months = [m for m in months if m.item > current_month and m.value]
        self.last_year = self.past_months[-12:]

    def named(self, ranking: rankings.Report) -> list[Entry]:
        """Return the entries of ``ranking`` that have a non-null id."""
        return [entry for entry in self.entries[ranking] if entry.item is not None]

    def only_in(self, ranking: rankings.Report, other: rankings.Report) -> list[Entry]:
        other_items = {entry.item for entry in self.entries[other]}
        return [entry for entry in self.named(ranking) if entry.item not in other_items]

    @property
    def yearly_growth(self) -> float:
        """Year-over-year revenue growth for the last twelve complete months.

        Returns 0 if the prior twelve months are incomplete or their total is not positive.
        """
        prior_year = self.past_months[-24:-12]
        if len(prior_year) < 12 or _total(prior_year) <= 0:
            return 0.0
        return _total(self.last_year) / _total(prior_year) - 1


def sales_commentary(orders: DataFrame, as_of: date) -> DataFrame:
    """Generate takeaways under five headings, numbered by ``section`` and ``position``."""
    metrics = ReportMetrics(orders, as_of)
    rules_by_heading = {
        "Attention": _attention_items,
        "Top Performers": _top_performers,
        "Best-Selling Products": _best_sellers,
        "Growth Opportunities": _opportunities,
        "Underperforming Areas": _weak_areas,
    }
    rows = [
        {
            "section": section,
            "heading": heading,
            "position": position,
            **takeaway._asdict(),
        }
        for section, (heading, rule) in enumerate(rules_by_heading.items(), start=1)
        for position, takeaway in enumerate(rule(metrics), start=1)
    ]
    return orders.sparkSession.createDataFrame(
        pa.Table.from_pylist(rows, _COMMENTARY_SCHEMA)
    )


def _attention_items(metrics: ReportMetrics) -> Iterator[Takeaway]:
    for customer, amount in metrics.named(rankings.TOP_CUSTOMERS_BY_REVENUE)[:1]:
        if (
            metrics.total_revenue > 0
            and amount > _CONCENTRATION_THRESHOLD * metrics.total_revenue
        ):
            share = amount / metrics.total_revenue
            text = f"Customer {customer} alone brings {share:.1%} of revenue, which is a risk."
            yield Takeaway("customer_dependence", customer, share, text)
    if gaps := [month for month, amount in metrics.past_months if amount == 0]:
        text = (
            f"Months without revenue: {len(gaps)}, the latest being {gaps[-1]}. "
            "Check for files that never arrived."
        )
        yield Takeaway("months_without_revenue", gaps[-1], len(gaps), text)
    if metrics.future_months:
        month, amount = metrics.future_months[-1].item, _total(metrics.future_months)
        text = f"Revenue of {amount:,.2f} is dated in the future, up to {month}. Check those dates."
        yield Takeaway("future_revenue", month, amount, text)
    for ranking in (
        rankings.TOP_CUSTOMERS_BY_REVENUE,
        rankings.TOP_PRODUCTS_BY_REVENUE,
    ):
        for item, amount in metrics.entries[ranking]:
            if item is None:
                text = f"Orders without a {ranking.dimension} make the top list, at {amount:,.2f}."
                yield Takeaway(f"missing_{ranking.dimension}", None, amount, text)


def _top_performers(metrics: ReportMetrics) -> Iterator[Takeaway]:
    by_revenue = metrics.named(rankings.TOP_CUSTOMERS_BY_REVENUE)
    for customer, amount in by_revenue[:1]:
        text = f"Customer {customer} leads on revenue with {amount:,.2f}{_format_lead(by_revenue)}."
        yield Takeaway("top_customer_by_revenue", customer, amount, text)
    by_quantity = metrics.named(rankings.TOP_CUSTOMERS_BY_QUANTITY)
    for customer, units in by_quantity[:1]:
        text = f"Customer {customer} bought the most, {units:,.0f} units{_format_lead(by_quantity)}."
        yield Takeaway("top_customer_by_quantity", customer, units, text)
    if metrics.past_months:
        month, amount = max(metrics.past_months, key=lambda entry: entry.value)
        text = f"{month} was the best month, at {amount:,.2f}."
        yield Takeaway("best_month", month, amount, text)


def _best_sellers(metrics: ReportMetrics) -> Iterator[Takeaway]:
    by_quantity = metrics.named(rankings.TOP_PRODUCTS_BY_QUANTITY)
    for product, units in by_quantity[:1]:
        text = f"Product {product} sold the most, {units:,.0f} units{_format_lead(by_quantity)}."
        yield Takeaway("top_product_by_quantity", product, units, text)
    by_revenue = metrics.named(rankings.TOP_PRODUCTS_BY_REVENUE)
    for product, amount in by_revenue[:1]:
        text = f"Product {product} earned the most, {amount:,.2f}{_format_lead(by_revenue)}."
        yield Takeaway("top_product_by_revenue", product, amount, text)


def _opportunities(metrics: ReportMetrics) -> Iterator[Takeaway]:
    if (growth := metrics.yearly_growth) > 0:
        text = f"Revenue of the last twelve months is up {growth:.1%} on the twelve before."
        yield Takeaway("yearly_growth", metrics.last_year[-1].item, growth, text)
    if _total(metrics.last_year) > 0 and len(metrics.last_year) > 1:
        month, amount = max(metrics.last_year, key=lambda entry: entry.value)
        lift = amount * len(metrics.last_year) / _total(metrics.last_year) - 1
        text = f"{month} ran {lift:.0%} above the recent average. Plan stock for that season."
        yield Takeaway("peak_season", month, lift, text)
    by_quantity = rankings.TOP_PRODUCTS_BY_QUANTITY
    by_revenue = rankings.TOP_PRODUCTS_BY_REVENUE
    for product, units in metrics.only_in(by_quantity, by_revenue)[:1]:
        text = f"Product {product} is a top seller but no top earner. Review its price."
        yield Takeaway("volume_without_revenue", product, units, text)
    for product, amount in metrics.only_in(by_revenue, by_quantity)[:1]:
        text = f"Product {product} is a top earner on modest volume. Promoting it should pay."
        yield Takeaway("revenue_without_volume", product, amount, text)


def _weak_areas(metrics: ReportMetrics) -> Iterator[Takeaway]:
    if (growth := metrics.yearly_growth) < 0:
        text = f"Revenue of the last twelve months is down {-growth:.1%} on the twelve before."
        yield Takeaway("yearly_decline", metrics.last_year[-1].item, growth, text)
    if len(metrics.last_year) > 1:
        month, amount = min(metrics.last_year, key=lambda entry: entry.value)
        text = f"{month} was the weakest recent month, at {amount:,.2f}."
        yield Takeaway("weakest_month", month, amount, text)
    pairs = zip(metrics.last_year, metrics.last_year[1:])
    if declines := [
        (b.value / a.value - 1, b.item) for a, b in pairs if a.value > max(b.value, 0)
    ]:
        decline, month = min(declines)
        text = f"The steepest recent fall came in {month}, {-decline:.1%} below the month before."
        yield Takeaway("steepest_fall", month, decline, text)
    by_quantity = rankings.TOP_CUSTOMERS_BY_QUANTITY
    by_revenue = rankings.TOP_CUSTOMERS_BY_REVENUE
    for customer, units in metrics.only_in(by_quantity, by_revenue)[:1]:
        text = f"Customer {customer} is among the largest buyers but not among the top spenders."
        yield Takeaway("low_value_buyer", customer, units, text)


def _total(entries: list[Entry]) -> float:
    return sum(entry.value for entry in entries)


def _format_lead(ranking: list[Entry]) -> str:
    """Format the ratio of the top entry to the runner-up as a sentence suffix."""
    if len(ranking) < 2 or ranking[1].value <= 0:
        return ""
    return f", {ranking[0].value / ranking[1].value:.1f} times as much as {ranking[1].item}"
