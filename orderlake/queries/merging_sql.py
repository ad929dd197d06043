"""DuckDB SQL equivalents of the queries in ``queries.merging``."""

from orderlake.queries.cleaning_sql import ORDER_VALUES
from orderlake.queries.reporting_sql import monthly_totals, rankings
from orderlake.schema import VALUE_COLUMNS

_VALUES = f"struct_pack({', '.join(VALUE_COLUMNS)})"
_IN_ARRIVAL_ORDER = (
    "PARTITION BY order_id ORDER BY arrived_at NULLS FIRST, file_name, row_no"
)
_WRITES = "(FROM order_updates UNION ALL BY NAME FROM order_facts)"
_WITH_PREVIOUS = f"""(
    SELECT *, {_VALUES} AS own, lag(own) OVER ({_IN_ARRIVAL_ORDER}) AS previous FROM {_WRITES})"""


def _latest_writes(source: str) -> str:
    return f"(FROM {source} QUALIFY lead(order_id) OVER ({_IN_ARRIVAL_ORDER}) IS NULL)"


def _column_names_where(condition: str) -> str:
    name_exprs = (f"if({condition.format(c)}, '{c}', NULL)" for c in VALUE_COLUMNS)
    return f"concat_ws(',', {', '.join(name_exprs)})"


_MERGED = _latest_writes(_WRITES)

UPSERT_ORDERS = f"SELECT {ORDER_VALUES} FROM {_MERGED}"

MONTHLY_REVENUE_AFTER_UPSERT = f"""
SELECT month, total::DOUBLE AS total_revenue FROM {monthly_totals(_MERGED)} ORDER BY month"""

RANKINGS_AFTER_UPSERT = f"SELECT report, position, item, value FROM {rankings(_MERGED)}"

LATEST_PER_ORDER = f"""
WITH counted AS (SELECT *, count(*) OVER (PARTITION BY order_id) AS writes FROM order_updates)
SELECT {ORDER_VALUES}, file_name, row_no, arrived_at, writes FROM {_latest_writes("counted")}"""

UPSERT_AUDIT = f"""
SELECT file_name, row_no, {ORDER_VALUES}, if(previous IS NULL, 'insert', 'update') AS action,
       if(previous IS NULL, NULL, {_column_names_where("own.{0} IS DISTINCT FROM previous.{0}")})
           AS changed_columns
FROM {_WITH_PREVIOUS} WHERE file_name IS NOT NULL"""

ORDER_VERSION_HISTORY = f"""
SELECT {ORDER_VALUES}, row_number() OVER arrival AS version, arrived_at AS valid_from,
       lead(arrived_at) OVER arrival AS valid_to, lead(order_id) OVER arrival IS NULL AS is_current
FROM {_WITH_PREVIOUS} WHERE own IS DISTINCT FROM previous
WINDOW arrival AS ({_IN_ARRIVAL_ORDER})"""

ORDERS_AS_OF = f"""
WITH early AS (
    FROM {_WITH_PREVIOUS} WHERE arrived_at IS NULL OR arrived_at <= '2024-12-01 06:00:00'
), final AS (SELECT order_id, {_VALUES} AS latest FROM {_MERGED})
SELECT {ORDER_VALUES}, own IS DISTINCT FROM latest AS changed_since
FROM {_latest_writes("early")} JOIN final USING (order_id)"""

UPSERT_BY_MONTH = f"""
WITH places AS (
    SELECT coalesce(strftime(m.order_date, '%Y-%m'), 'unknown') AS now,
           if(f.order_id IS NULL, NULL, coalesce(strftime(f.order_date, '%Y-%m'), 'unknown')) AS was
    FROM {_MERGED} m LEFT JOIN order_facts f USING (order_id)
)
SELECT month, count(*) FILTER (was = month) AS orders_before,
       count(*) FILTER (was IS NULL) AS inserted, count(*) FILTER (was <> month) AS moved_in,
       count(*) FILTER (now <> month) AS moved_out, count(*) FILTER (now = month) AS orders_after
FROM (SELECT *, unnest(list_distinct([now, was])) AS month FROM places) GROUP BY month"""

REFRESH_CUSTOMER_TOTALS = f"""
SELECT customer_id, count(*) AS order_count,
       coalesce(sum(quantity), 0)::DOUBLE AS total_quantity_purchased,
       coalesce(sum(price * quantity), 0)::DOUBLE AS total_revenue
FROM {_MERGED} GROUP BY customer_id"""

MONTHLY_REVENUE_RESTATEMENT = f"""
WITH applied AS (FROM {_WITH_PREVIOUS} WHERE file_name IS NOT NULL),
bookings AS (
    SELECT order_date, arrived_at, previous IS NULL AS is_new, price * quantity AS amount
    FROM applied
    UNION ALL
    SELECT previous.order_date, arrived_at, false, -coalesce(previous.price * previous.quantity, 0)
    FROM applied WHERE previous.order_date IS NOT NULL
), days AS (
    SELECT strftime(order_date, '%Y-%m') AS month, arrived_at::DATE AS arrival_date,
           sum(if(is_new, amount, 0)) AS added, sum(if(is_new, 0, amount)) AS corrected
    FROM bookings GROUP BY ALL
)
SELECT month, arrival_date, added::DOUBLE AS new_revenue, corrected::DOUBLE AS corrected_revenue,
       (coalesce(total, 0)
        + sum(added + corrected) OVER (PARTITION BY month ORDER BY arrival_date))::DOUBLE
           AS revenue_after
FROM days LEFT JOIN {monthly_totals()} USING (month)"""

CROSS_FILE_CONFLICTS = f"""
WITH last_words AS (
    FROM order_updates QUALIFY row_no = max(row_no) OVER (PARTITION BY order_id, file_name)
)
SELECT order_id, count(*) AS file_count, count(DISTINCT {_VALUES}) AS variant_count,
       {_column_names_where("count(DISTINCT {0}) > 1")} AS differing_columns,
       last(file_name ORDER BY arrived_at, file_name) AS winning_file
FROM last_words GROUP BY order_id HAVING variant_count > 1"""

LATE_ORDER_PROFILE = """
SELECT arrived_at::DATE AS arrival_date, count(*) AS row_count,
       count(*) FILTER (days < 0) AS future_rows,
       count(*) FILTER (order_date < date_trunc('month', arrived_at)) AS earlier_month_rows,
       list(days ORDER BY days)[(count(*) * 50 + 99) // 100] AS median_lag,
       list(days ORDER BY days)[(count(*) * 95 + 99) // 100] AS p95_lag, max(days) AS max_lag
FROM (SELECT *, (arrived_at::DATE - order_date::DATE)::INT AS days FROM order_updates)
GROUP BY arrival_date"""

LINKED_CUSTOMER_IDS = f"""
WITH RECURSIVE owners AS (SELECT DISTINCT order_id, customer_id FROM {_WRITES}),
links AS (
    SELECT DISTINCT x.customer_id AS a, y.customer_id AS b
    FROM owners x JOIN owners y USING (order_id) WHERE x.customer_id <> y.customer_id
), reached AS (
    SELECT a AS origin, a AS customer_id FROM links GROUP BY a HAVING a < min(b)
    UNION
    SELECT origin, b FROM reached JOIN links ON a = customer_id WHERE b > origin
)
SELECT customer_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached GROUP BY customer_id"""
