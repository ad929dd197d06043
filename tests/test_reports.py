"""Test what the SQL comparisons do not cover: row order, exports, estimates and commentary."""

import json
import math
from datetime import date
from decimal import Decimal
from itertools import combinations
from random import Random

import pytest

from orderlake.plans.export import export_reports, read_exported_reports
from orderlake.queries import analysis, reporting, reporting_sql
from orderlake.reports import rankings
from orderlake.reports.baskets import products_bought_together
from orderlake.reports.bundle import report_bundle
from orderlake.reports.commentary import sales_commentary
from orderlake.reports.revenue import monthly_revenue
from tests.helpers import (
    assert_matches_sql,
    make_orders_df,
    collect_sorted,
    run_sql,
    collect_tuples,
)


@pytest.fixture(params=["data_dir", "odd_dir", "empty_dir"])
def tables(request):
    return request.getfixturevalue(request.param)


def make_sales_df(spark, rows):
    """Build an orders DataFrame from five-field rows, generating a unique order ID for each."""
    return make_orders_df(spark, [(str(n), *row) for n, row in enumerate(rows)])


def test_ranking_breaks_ties_by_id_with_null_id_first_and_null_totals_last(spark):
    totals = {"b": 5, "B": 5, None: 5, "none": None, "returns": -1, "10": 9, "9": 9}
    orders_df = make_sales_df(
        spark, [(c, "p", 1, price, None) for c, price in totals.items()]
    )
    ranked_df = rankings.top(orders_df, rankings.TOP_CUSTOMERS_BY_REVENUE, k=9)
    assert [row[0] for row in collect_tuples(ranked_df)] == [
        "10",
        "9",
        None,
        "B",
        "b",
        "returns",
        "none",
    ]


def test_monthly_revenue_is_exact_and_sorted_by_month(spark):
    rows = [
        ("c", "p", "0.0001", "0.0001", "2024-02-29 23:59:59.999999"),
        (None, None, 1, None, "2023-11-01"),
        ("c", "p", 10**9, 10**15, "2024-02-01"),
    ]
    assert collect_tuples(monthly_revenue(make_sales_df(spark, rows))) == [
        ("2023-11", 0),
        ("2023-12", 0),
        ("2024-01", 0),
        ("2024-02", Decimal(f"{10**24}.00000001")),
    ]


def test_exported_records_match_reports(spark, tables):
    exported_df = reporting.export_reports_json(spark, tables)
    assert_matches_sql(
        exported_df.drop("record"), tables, reporting_sql.EXPORTED_VALUES
    )
    for report, _, record, item, value in collect_tuples(exported_df):
        columns = getattr(reporting, report)(spark, tables).columns
        assert json.loads(record) == dict(zip(columns, (item, value)))


def test_export_overwrites_previous_export_and_preserves_other_files(spark, tmp_path):
    (tmp_path / "_notes.txt").write_text("kept")
    export_reports(
        report_bundle(make_sales_df(spark, [('é"\n', "7", 1, 2, "2024-01-01")])),
        str(tmp_path),
    )
    items = collect_tuples(read_exported_reports(spark, str(tmp_path)), "item")
    assert {item for (item,) in items} == {'é"\n', "7", "2024-01"}
    export_reports(report_bundle(make_sales_df(spark, [])), str(tmp_path))
    documents = [
        json.loads(part_file.read_text())
        for part_file in tmp_path.glob("report=*/*.json")
    ]
    assert documents == [{"records": []}] * 5
    assert (tmp_path / "_notes.txt").exists()


@pytest.mark.parametrize("min_customers", [1, 3])
def test_pair_counts_are_exact_with_many_large_baskets(spark, min_customers):
    rng = Random(6)
    basket_sizes = [1, 3, 4, 9, 20, 38]
    baskets = [
        set(rng.sample(range(10, 50), rng.choice(basket_sizes))) for _ in range(16)
    ]
    rows = [
        (f"c{c}", str(p), 1, 1, None)
        for c, basket in enumerate(baskets)
        for p in basket
    ]
    pairs_df = products_bought_together(
        make_sales_df(spark, rows * 2), min_customers, tile_size=4
    )
    pair_counts = (
        (a, b, sum({a, b} <= s for s in baskets))
        for a, b in combinations(range(10, 50), 2)
    )
    expected = [(str(a), str(b), n) for a, b, n in pair_counts if n >= min_customers]
    assert collect_sorted(pairs_df.drop("lift")) == expected


def test_full_catalog_baskets_do_not_cause_pair_explosion(spark):
    """Enumerating all 5 billion product pairs would take hours."""
    large_baskets_df = spark.range(100_000).selectExpr(
        "explode(array('x', 'y')) AS customer_id", "string(id) AS product_id"
    )
    small_basket_df = spark.range(2).selectExpr(
        "'z' AS customer_id", "string(id) AS product_id"
    )
    assert collect_tuples(
        products_bought_together(large_baskets_df.union(small_basket_df))
    ) == [("0", "1", 3, 1.0)]


def test_active_customer_estimates_are_within_five_percent(spark, tables):
    _, exact_rows = run_sql(
        tables,
        f"""SELECT month, count(*) FILTER (order_date >= first_day),
                   count(DISTINCT customer_id) FILTER (order_date >= first_day),
                   count(DISTINCT customer_id)
            FROM {reporting_sql.monthly_totals()}
            LEFT JOIN order_facts ON date_diff('month', order_date, first_day) BETWEEN 0 AND 11
            GROUP BY month ORDER BY month""",
    )
    estimates = collect_sorted(analysis.approx_active_customers(spark, tables))
    for actual, expected in zip(estimates, exact_rows, strict=True):
        assert actual[:2] == expected[:2]
        assert actual[2:] == pytest.approx(expected[2:], rel=0.05)


def test_order_value_quantile_rank_error_is_within_half_a_percent(spark, tables):
    _, exact_rows = run_sql(
        tables,
        """SELECT strftime(order_date, '%Y-%m') AS month, list(amount ORDER BY amount)
           FROM (SELECT order_date, (price * quantity)::VARCHAR::DOUBLE AS amount FROM order_facts)
           WHERE COLUMNS(*) IS NOT NULL GROUP BY month ORDER BY month""",
    )
    estimates = collect_sorted(analysis.approx_order_value_quantiles(spark, tables))
    for (month, n, *quantiles), (expected_month, values) in zip(
        estimates, exact_rows, strict=True
    ):
        assert (month, n) == (expected_month, len(values))
        for q, estimate in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = max(math.floor((q - 0.005) * n), 1)
            max_rank = min(math.ceil((q + 0.005) * n) + 1, n)
            assert values[min_rank - 1] <= estimate <= values[max_rank - 1]


def test_all_heavy_hitters_are_found_with_counts_within_tolerance(spark, tables):
    _, exact_rows = run_sql(
        tables,
        """SELECT dimension[:-4], item, count(*), sum(count(*)) OVER (PARTITION BY dimension)
           FROM (UNPIVOT order_facts ON customer_id, product_id INTO NAME dimension VALUE item)
           GROUP BY dimension, item""",
    )
    estimates = {
        (d, item): n
        for d, item, n in collect_tuples(analysis.approx_heavy_hitters(spark, tables))
    }
    for dimension, item, order_count, total in exact_rows:
        if (estimate := estimates.pop((dimension, item), None)) is None:
            assert order_count < 0.005 * total
        else:
            assert (
                order_count >= 0.004 * total
                and abs(estimate - order_count) <= 0.001 * total
            )
    assert not estimates


def test_commentary_matches_report_values(spark):
    rows = [
        ("ann", "tea", 90, 1, "2024-01-05"),
        ("bob", "pot", 1, 30, "2024-03-05"),
        (None, "pot", 1, 80, "2024-09-05"),
    ]
    commentary_df = sales_commentary(make_sales_df(spark, rows), date(2024, 4, 1))
    by_topic = {
        row[0]: row[1:]
        for row in collect_tuples(
            commentary_df, "topic", "subject", "value", "takeaway"
        )
    }
    assert by_topic["customer_dependence"][:2] == ("ann", 0.45)
    assert by_topic["months_without_revenue"][:2] == ("2024-02", 1)
    assert by_topic["future_revenue"][:2] == ("2024-09", 80)
    assert by_topic["missing_customer_id"][:2] == (None, 80)
    assert by_topic["top_product_by_revenue"][:2] == ("pot", 110)
    assert by_topic["steepest_fall"][:2] == ("2024-02", -1)
    expected_takeaway = (
        "Customer ann leads on revenue with 90.00, 3.0 times as much as bob."
    )
    assert by_topic["top_customer_by_revenue"] == ("ann", 90, expected_takeaway)


def test_customer_share_includes_undated_orders_in_numerator_and_denominator(spark):
    rows = [("ann", "tea", 1, 90, None), ("bob", "tea", 1, 10, "2024-01-05")]
    commentary_df = sales_commentary(make_sales_df(spark, rows), date(2024, 4, 1))
    assert (
        dict(collect_tuples(commentary_df, "topic", "value"))["customer_dependence"]
        == 0.9
    )


def test_commentary_has_five_headings_and_is_empty_without_orders(
    spark, data_dir, empty_dir
):
    assert (
        len(
            set(
                collect_tuples(
                    reporting.sales_insights_commentary(spark, data_dir), "heading"
                )
            )
        )
        == 5
    )
    assert reporting.sales_insights_commentary(spark, empty_dir).isEmpty()
