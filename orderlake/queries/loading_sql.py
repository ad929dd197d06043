"""DuckDB SQL equivalents of the queries in ``queries.loading``."""

from orderlake.queries.cleaning_sql import ORDER_VALUES, cleaned, latest_valid_orders
from orderlake.queries.extraction_sql import (
    IS_LOADED,
    NEW_FILES,
    extracted,
    parsed_lines,
    file_profiles,
)
from orderlake.queries.reporting_sql import bundle_query


def _merged(source: str) -> str:
    return f"""(
    WITH winners AS {latest_valid_orders(source)}
    SELECT order_id, customer_id, product_id, quantity, price, order_date, file_name AS source_file
    FROM winners
    UNION ALL BY NAME
    SELECT * FROM order_facts ANTI JOIN winners USING (order_id))"""


_AFTER_LOAD = _merged(extracted(NEW_FILES))
_DAY_NAME = "'sales_data_' || strftime(uploaded_at, '%Y-%m-%d') || '.csv'"

INITIAL_LOAD = f"SELECT {ORDER_VALUES} FROM {latest_valid_orders(extracted())}"

LOAD_NEW_FILES = f"SELECT {ORDER_VALUES} FROM {_AFTER_LOAD}"

LOADED_ORDERS_WITH_SOURCE = f"SELECT {ORDER_VALUES}, source_file FROM {_AFTER_LOAD}"

LOAD_EXTRACTED_ORDERS = (
    f"SELECT {ORDER_VALUES}, source_file FROM {_merged('extracted_orders')}"
)

STARTUP_TO_REPORTS = (
    f"WITH loaded AS MATERIALIZED {_AFTER_LOAD} {bundle_query('loaded')}"
)

RESUME_STOPPED_LOAD = f"""
WITH current AS (
    SELECT file_name, count(*) AS orders, sum(price * quantity) AS revenue
    FROM {latest_valid_orders(extracted(NEW_FILES))} GROUP BY file_name
)
SELECT file_name,
       CASE WHEN is_loaded THEN 'skipped' WHEN status = 'ok' THEN 'loaded'
            ELSE 'failed' END AS outcome,
       (outcome <> 'failed')::BIGINT AS load_markers,
       coalesce(orders, 0) AS current_orders, coalesce(revenue, 0)::DOUBLE AS current_revenue
FROM (SELECT *, {IS_LOADED} AS is_loaded FROM {file_profiles()}) LEFT JOIN current USING (file_name)"""

_SPLIT_LINES = """(
    SELECT file_name, line, row_number() OVER (PARTITION BY file_name ORDER BY n, piece) AS line_no
    FROM (SELECT file_name, line_no AS n, unnest(string_split(line, chr(13))) AS line,
                 generate_subscripts(string_split(line, chr(13)), 1) AS piece
          FROM landing_lines))"""

LOAD_JOURNAL = f"""
WITH attempts AS (
    SELECT file_name, status,
           unnest(CASE WHEN modified_at >= '2024-12-01' THEN [2] WHEN status = 'ok' THEN [1]
                       ELSE [1, 2] END) AS run
    FROM {file_profiles(NEW_FILES, _SPLIT_LINES)} JOIN landing_files USING (file_name)
), lines AS (
    SELECT file_name, count(*) AS data_lines, count(*) FILTER (NOT is_good) AS malformed_lines
    FROM {parsed_lines(NEW_FILES, _SPLIT_LINES)} GROUP BY file_name
), applied AS (
    SELECT *, order_id NOT IN (SELECT order_id FROM order_facts)
              AND row_number() OVER (PARTITION BY order_id, complete
                                     ORDER BY run, file_name, row_no) = 1 AS is_new
    FROM {cleaned(extracted(NEW_FILES, _SPLIT_LINES))} JOIN attempts USING (file_name)
), counted AS (
    SELECT file_name, count(*) FILTER (NOT complete) AS rows_dropped,
           count(*) FILTER (complete AND date_imputed) AS dates_imputed,
           count(*) FILTER (complete AND is_new) AS rows_inserted,
           count(*) FILTER (complete AND NOT is_new) AS rows_updated
    FROM applied GROUP BY file_name
)
SELECT run, file_name, if(status = 'ok', 'loaded', status) AS outcome,
       coalesce(COLUMNS('_lines|rows_|_imputed'), 0) AS '\\0'
FROM attempts LEFT JOIN lines USING (file_name) LEFT JOIN counted USING (file_name)"""

STORED_AND_QUARANTINED_ROWS = f"""
WITH typed AS MATERIALIZED {cleaned("extracted_orders")}, winners AS (
    FROM typed WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY file_name DESC, row_no DESC) = 1
)
SELECT 'stored' AS status, {ORDER_VALUES}, file_name, row_no FROM winners
UNION ALL
SELECT 'stored', {ORDER_VALUES}, NULL, NULL FROM order_facts ANTI JOIN winners USING (order_id)
UNION ALL
SELECT 'quarantined', {ORDER_VALUES}, file_name, row_no FROM typed WHERE order_id IS NULL"""

LAND_DAILY_UPLOADS = f"""
WITH last_uploads AS (
    FROM uploads QUALIFY row_number() OVER (
        PARTITION BY uploaded_at::DATE ORDER BY uploaded_at DESC, upload_id DESC) = 1
)
SELECT {_DAY_NAME} AS file_name, uploaded_at::DATE AS ingest_date, upload_id, line_no, line
FROM last_uploads JOIN upload_lines USING (upload_id)"""

LOAD_LANDED_UPLOADS = f"""
WITH landed AS ({LAND_DAILY_UPLOADS})
SELECT {ORDER_VALUES}
FROM {latest_valid_orders(extracted("(SELECT DISTINCT file_name FROM landed)", "landed"))}"""

SCHEDULED_UPLOAD_LOAD = f"""
WITH runs AS (
    SELECT unnest(generate_series(min(uploaded_at)::DATE + INTERVAL 12 HOUR,
                                  max(uploaded_at)::DATE + INTERVAL 36 HOUR, INTERVAL 1 DAY)) AS run
    FROM uploads
), seen AS (
    SELECT run, {_DAY_NAME} AS file_name, upload_id FROM runs JOIN uploads ON uploaded_at <= run
    QUALIFY row_number() OVER (
        PARTITION BY run, file_name ORDER BY uploaded_at DESC, upload_id DESC) = 1
), by_upload AS (SELECT upload_id AS file_name, line_no, line FROM upload_lines),
readable AS (
    SELECT file_name AS upload_id
    FROM {file_profiles("(SELECT upload_id AS file_name FROM uploads)", "by_upload")} WHERE status = 'ok'
), loaded AS (
    SELECT file_name, arg_min(upload_id, run) AS upload_id
    FROM seen JOIN readable USING (upload_id) GROUP BY file_name
), loaded_lines AS (SELECT file_name, line_no, line FROM loaded JOIN upload_lines USING (upload_id))
SELECT {ORDER_VALUES}, upload_id
FROM {latest_valid_orders(extracted("loaded", "loaded_lines"))} JOIN loaded USING (file_name)"""
