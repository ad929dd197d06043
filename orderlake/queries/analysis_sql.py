"""DuckDB reference SQL for the exact (non-approximate) queries in ``queries.analysis``."""

from orderlake.queries.reporting_sql import monthly_totals

CUSTOMER_TOTALS = """
SELECT customer_id, count(*) AS order_count, sum(price * quantity)::DOUBLE AS total_revenue,
       sum(quantity)::DOUBLE AS total_quantity_purchased,
       count(DISTINCT product_id) AS product_count,
       min(order_date) AS first_order, max(order_date) AS last_order
FROM order_facts GROUP BY customer_id"""

PRODUCT_TOTALS = """
SELECT product_id, count(*) AS order_count, sum(price * quantity)::DOUBLE AS total_revenue,
       sum(quantity)::DOUBLE AS total_quantity_sold, count(DISTINCT customer_id) AS customer_count,
       min(order_date) AS first_order, max(order_date) AS last_order
FROM order_facts GROUP BY product_id"""

CUSTOMER_REVENUE_CONCENTRATION = """
WITH totals AS (
    SELECT customer_id, sum(price * quantity) AS total FROM order_facts
    WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING total > 0
)
SELECT customer_id, total::DOUBLE AS total_revenue, row_number() OVER ranked AS position,
       total::DOUBLE / (sum(total) OVER ())::DOUBLE AS share,
       (sum(total) OVER ranked)::DOUBLE / (sum(total) OVER ())::DOUBLE AS cumulative_share
FROM totals WINDOW ranked AS (ORDER BY total DESC, customer_id)"""

CUSTOMER_RFM_SCORES = """
WITH measures AS (
    SELECT customer_id, (DATE '2025-01-15' - max(order_date)::DATE)::INT AS recency_days,
           count(*) AS order_count, coalesce(sum(price * quantity), 0) AS total,
           count(*) OVER () AS n
    FROM order_facts WHERE customer_id IS NOT NULL AND order_date < '2025-01-15'
    GROUP BY customer_id
)
SELECT customer_id, recency_days, order_count, total::DOUBLE AS total_revenue,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // n)::INT AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // n)::INT AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY total) - 1) // n)::INT AS revenue_score
FROM measures"""

COHORT_RETENTION = """
WITH placed AS (
    SELECT customer_id, price * quantity AS amount, order_date,
           date_trunc('month', min(order_date) OVER (PARTITION BY customer_id)) AS cohort
    FROM order_facts WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
), grid AS (
    SELECT cohort, count(DISTINCT customer_id) AS cohort_size,
           unnest(range(date_diff('month', cohort, (SELECT max(order_date) FROM placed)) + 1))
               AS age
    FROM placed GROUP BY cohort
)
SELECT strftime(g.cohort, '%Y-%m') AS cohort_month, age::INT AS months_since, cohort_size,
       count(DISTINCT customer_id) AS active_customers, active_customers / cohort_size AS retention,
       coalesce(sum(amount), 0)::DOUBLE AS total_revenue
FROM grid g
LEFT JOIN placed p ON p.cohort = g.cohort AND date_diff('month', p.cohort, order_date) = age
GROUP BY g.cohort, age, cohort_size"""

PRODUCT_MONTHLY_SERIES = """
WITH sold AS (
    SELECT *, date_trunc('month', order_date) AS first_day FROM order_facts
    WHERE product_id IS NOT NULL AND order_date IS NOT NULL
), grid AS (
    SELECT product_id,
           unnest(generate_series(min(first_day), max(first_day), INTERVAL 1 MONTH)) AS first_day
    FROM sold GROUP BY product_id
)
SELECT product_id, strftime(first_day, '%Y-%m') AS month, count(order_id) AS order_count,
       coalesce(sum(quantity), 0)::DOUBLE AS total_quantity_sold,
       coalesce(sum(price * quantity), 0)::DOUBLE AS total_revenue,
       coalesce(sum(sum(price * quantity)) OVER (PARTITION BY product_id ORDER BY first_day), 0)
           ::DOUBLE AS cumulative_revenue
FROM grid LEFT JOIN sold USING (product_id, first_day) GROUP BY product_id, first_day"""

PRODUCT_MOVERS = """
WITH totals AS (
    SELECT product_id,
           coalesce(sum(price * quantity) FILTER (year(order_date) = 2023), 0) AS earlier,
           coalesce(sum(price * quantity) FILTER (year(order_date) = 2024), 0) AS later
    FROM order_facts WHERE product_id IS NOT NULL AND year(order_date) IN (2023, 2024)
    GROUP BY product_id
)
SELECT product_id, earlier::DOUBLE AS revenue_before, later::DOUBLE AS revenue_after,
       (later - earlier)::DOUBLE AS revenue_change,
       if(earlier > 0, revenue_change / revenue_before, NULL) AS growth,
       row_number() OVER (ORDER BY later - earlier DESC, product_id) AS position
FROM totals"""

PRODUCTS_BOUGHT_TOGETHER = """
WITH bought AS (
    SELECT customer_id, product_id, count(*) OVER (PARTITION BY product_id) AS buyers
    FROM order_facts WHERE customer_id IS NOT NULL AND product_id IS NOT NULL
    GROUP BY customer_id, product_id
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS shared_customers,
       count(*) * (SELECT count(DISTINCT customer_id) FROM bought) / (a.buyers * b.buyers) AS lift
FROM bought a JOIN bought b ON a.customer_id = b.customer_id AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.buyers, b.buyers HAVING count(*) >= 3"""

MONTHLY_REVENUE_GROWTH = f"""
WITH series AS (
    SELECT month, total, lag(total) OVER (ORDER BY month) AS last_month,
           lag(total, 12) OVER (ORDER BY month) AS last_year,
           sum(total) OVER (PARTITION BY year(first_day) ORDER BY month) AS so_far
    FROM {monthly_totals()}
)
SELECT month, total::DOUBLE AS total_revenue,
       (total - last_month)::DOUBLE / nullif(abs(last_month), 0)::DOUBLE AS month_growth,
       (total - last_year)::DOUBLE / nullif(abs(last_year), 0)::DOUBLE AS year_growth,
       so_far::DOUBLE AS year_to_date
FROM series ORDER BY month"""

DAILY_REVENUE_ALERTS = """
WITH calendar AS (
    SELECT unnest(generate_series(min(order_date)::DATE, max(order_date)::DATE, INTERVAL 1 DAY))
               ::DATE AS order_day
    FROM order_facts
), days AS (
    SELECT order_day, coalesce(sum(price * quantity), 0)::DECIMAL(38,9) AS total
    FROM calendar LEFT JOIN order_facts ON order_date::DATE = order_day GROUP BY order_day
), compared AS (
    SELECT *, if(count(*) OVER weekday = 8, median(total) OVER weekday, NULL) AS usual FROM days
    WINDOW weekday AS (
        PARTITION BY isodow(order_day) ORDER BY order_day ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING)
)
SELECT order_day, total::DOUBLE AS total_revenue, usual::DOUBLE AS baseline,
       CASE WHEN usual > 0 AND total > 2 * usual THEN 'high'
            WHEN usual > 0 AND 2 * total < usual THEN 'low' ELSE 'none' END AS alert
FROM compared"""

DUPLICATE_ORDERS = """
SELECT order_id, min(order_id) OVER same AS original_order_id, count(*) OVER same AS group_size,
       (price * quantity)::DOUBLE AS excess_revenue
FROM order_facts WHERE COLUMNS(*) IS NOT NULL
WINDOW same AS (PARTITION BY customer_id, product_id, quantity, price, order_date)
QUALIFY order_id <> original_order_id"""

PRICE_OUTLIERS = """
SELECT order_id, product_id, price::DOUBLE AS price, usual::DOUBLE AS median_price,
       if(price > usual, 'high', 'low') AS direction
FROM (SELECT *, median(price::DECIMAL(22,5)) OVER (PARTITION BY product_id) AS usual
      FROM order_facts WHERE product_id IS NOT NULL AND price > 0)
WHERE price >= 10 * usual OR 10 * price <= usual"""

RECOVER_ZERO_PRICES = """
WITH donors AS (
    SELECT product_id, order_date, max(order_id) AS order_id, arg_max(price, order_id) AS price
    FROM order_facts WHERE price > 0 AND order_date IS NOT NULL GROUP BY product_id, order_date
), unpriced AS (FROM order_facts WHERE coalesce(price, 0) = 0)
SELECT o.order_id, o.product_id, d.order_id AS donor_order_id, d.price::DOUBLE AS suggested_price,
       (d.price * o.quantity)::DOUBLE AS lost_revenue
FROM unpriced o
ASOF LEFT JOIN donors d ON o.product_id = d.product_id AND o.order_date >= d.order_date"""
