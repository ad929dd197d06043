"""DuckDB SQL equivalents of the queries in ``queries.reporting``."""

_RANKINGS = {
    "top_customers_by_revenue": ("customer_id", "price * quantity", "total_revenue"),
    "top_products_by_quantity": ("product_id", "quantity", "total_quantity_sold"),
    "top_products_by_revenue": ("product_id", "price * quantity", "total_revenue"),
    "top_customers_by_quantity": (
        "customer_id",
        "quantity",
        "total_quantity_purchased",
    ),
}


def _top_k_query(name: str) -> str:
    key, measure, total_alias = _RANKINGS[name]
    return f"""
    SELECT {key}, sum({measure})::DOUBLE AS {total_alias} FROM order_facts GROUP BY {key}
    ORDER BY sum({measure}) DESC NULLS LAST, {key} NULLS FIRST LIMIT 5"""


def rankings(orders: str, period: str = "'all'") -> str:
    """Build a subquery for the four rankings of ``orders``, partitioned by ``period``."""
    subqueries = (
        f"""SELECT {period} AS period, {section} AS section, '{name}' AS report,
                   (row_number() OVER (PARTITION BY {period}
                        ORDER BY sum({measure}) DESC NULLS LAST, {key} NULLS FIRST))::INT
                       AS position,
                   {key} AS item, sum({measure})::DOUBLE AS value
            FROM {orders} GROUP BY period, {key} QUALIFY position <= 5"""
        for section, (name, (key, measure, _)) in enumerate(_RANKINGS.items(), start=1)
    )
    return f"({' UNION ALL '.join(subqueries)})"


def monthly_totals(orders: str = "order_facts") -> str:
    """Build a subquery for the exact monthly revenue of ``orders``, with gaps zero-filled."""
    return f"""(
    WITH sold AS (
        SELECT date_trunc('month', order_date) AS first_day, sum(price * quantity) AS total
        FROM {orders} WHERE order_date IS NOT NULL GROUP BY first_day
    ), calendar AS (
        SELECT unnest(generate_series(min(first_day), max(first_day), INTERVAL 1 MONTH))
                   AS first_day
        FROM sold
    )
    SELECT first_day, strftime(first_day, '%Y-%m') AS month, coalesce(total, 0) AS total
    FROM calendar LEFT JOIN sold USING (first_day))"""


def _reports(orders: str) -> str:
    return f"""(
    SELECT section, report, position, item, value FROM {rankings(orders)}
    UNION ALL
    SELECT 5, 'monthly_revenue', (row_number() OVER (ORDER BY month))::INT, month, total::DOUBLE
    FROM {monthly_totals(orders)})"""


def bundle_query(orders: str) -> str:
    """Build the report bundle query for ``orders``."""
    return f"""
    SELECT section,
           ['Top 5 Customers by Revenue', 'Top 5 Best-Selling Products by Quantity',
            'Top 5 Products by Revenue', 'Top 5 Customers by Quantity Purchased',
            'Monthly Revenue'][section] AS report,
           position, item, value
    FROM {_reports(orders)} ORDER BY section, position"""


TOP_CUSTOMERS_BY_REVENUE = _top_k_query("top_customers_by_revenue")
TOP_PRODUCTS_BY_QUANTITY = _top_k_query("top_products_by_quantity")
TOP_PRODUCTS_BY_REVENUE = _top_k_query("top_products_by_revenue")
TOP_CUSTOMERS_BY_QUANTITY = _top_k_query("top_customers_by_quantity")

MONTHLY_REVENUE = f"SELECT month, total::DOUBLE AS total_revenue FROM {monthly_totals()} ORDER BY month"

REPORT_BUNDLE = bundle_query("order_facts")

# Exported records without the raw JSON text, whose formatting depends on the writer.
EXPORTED_VALUES = f"SELECT report, position, item, value FROM {_reports('order_facts')}"

DASHBOARD_SERIES = f"""
SELECT ['Top 5 Customers by Revenue', 'Top 5 Best-Selling Products', 'Top 5 Products by Revenue',
        'Top 5 Customers by Quantity Purchased', 'Monthly Revenue'][section] AS chart,
       if(section = 5, count(*) OVER (PARTITION BY section) + 1 - position, position)::INT
           AS position,
       ['Customer ', 'Product ', 'Product ', 'Customer ', ''][section] || coalesce(item, 'null')
           AS label,
       value
FROM {_reports("order_facts")}"""

TOP_PRODUCT_SHARE = f"""
SELECT *, total_quantity_sold / nullif(sum(total_quantity_sold) OVER (), 0) AS share
FROM ({TOP_PRODUCTS_BY_QUANTITY})"""

MONTHLY_TOP_RANKINGS = f"""
WITH dated AS (
    SELECT *, strftime(order_date, '%Y-%m') AS month FROM order_facts WHERE order_date IS NOT NULL
)
SELECT period AS month, report, position, item, value FROM {rankings("dated", "month")}"""
