"""DuckDB reference SQL for ``queries.cleaning``."""

from orderlake.functions.text import NULL_TOKENS

NULL_TOKENS_SQL = "(" + ", ".join(f"'{token}'" for token in NULL_TOKENS) + ")"

_SPACE = r"[\pZ\t-\r\x1c-\x1f\x{85}]"
_ISO_PARTS = (
    r"^(\d{4}-\d\d?-\d\d?)(?:[ T]((?:[01]\d|2[0-3]):[0-5]\d)(:[0-5]\d(?:\.\d{1,6})?)?"
    r"(?:Z|([+-])([01]\d|2[0-3]):([0-5]\d))?)?$"
)
_DATE_FORMS = (
    (r"\d{8}", "%Y%m%d"),
    (r"\d{4}/\d\d?/\d\d?", "%Y/%m/%d"),
    (r"\d\d?/\d\d?/\d{4}", "%m/%d/%Y"),
    (r"\d\d?/\d\d?/\d{4}", "%d/%m/%Y"),
    (r"[A-Za-z]{3} \d\d?, \d{4}", "%b %d, %Y"),
    (r"\d\d? [A-Za-z]{3} \d{4}", "%d %b %Y"),
)


def _remove_whitespace(column: str) -> str:
    return f"regexp_replace({column}, '{_SPACE}', '', 'g')"


def _trim_whitespace(column: str) -> str:
    return f"regexp_replace({column}, '^{_SPACE}+|{_SPACE}+$', '', 'g')"


def _clean_id(column: str) -> str:
    stripped = _remove_whitespace(column)
    return f"CASE WHEN {column} NOT IN {NULL_TOKENS_SQL} AND {stripped} NOT IN {NULL_TOKENS_SQL} THEN {stripped} END"


def _parse_number(column: str, decimal_type: str) -> str:
    normalized = f"replace(replace({_trim_whitespace(column)}, ',', '.'), ' ', '')"
    is_number = (
        rf"regexp_full_match({normalized}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')"
    )
    return f"CASE WHEN {is_number} THEN try_cast({normalized} AS {decimal_type}) END"


def cleaned(source: str) -> str:
    """Build a subquery that cleans and flags ``source``, keeping each original row in ``raw``."""
    date_fallbacks = ", ".join(
        f"CASE WHEN regexp_full_match(written, '{pattern}') THEN try_strptime(written, '{fmt}') END"
        for pattern, fmt in _DATE_FORMS
    )
    return f"""(
    WITH texts AS (
        SELECT raw, file_name, row_no, {_clean_id("raw.order_id")} AS order_id,
               {_clean_id("raw.customer_id")} AS customer_id, {_clean_id("raw.product_id")} AS product_id,
               {_parse_number("raw.quantity", "DECIMAL(14,4)")} AS read_quantity,
               {_parse_number("raw.price", "DECIMAL(20,4)")} AS read_price,
               {_trim_whitespace("raw.order_date")} AS written,
               regexp_extract(written, '{_ISO_PARTS}', ['d', 'hm', 's', 'sign', 'oh', 'om']) AS iso
        FROM {source} AS raw
    ), dated AS (
        SELECT *,
               coalesce(
                   try_cast(iso.d || ' ' || coalesce(nullif(iso.hm, ''), '00:00')
                            || coalesce(nullif(iso.s, ''), ':00') AS TIMESTAMP),
                   {date_fallbacks}) AS wall_time,
               coalesce(try_cast(iso.sign || '1' AS INT)
                        * (try_cast(iso.oh AS INT) * 60 + try_cast(iso.om AS INT)), 0) AS shift,
               CASE WHEN year(wall_time) BETWEEN 1678 AND 2261
                    THEN wall_time - to_minutes(shift) END AS read_date
        FROM texts
    )
    SELECT raw, file_name, row_no, order_id, customer_id, product_id,
           coalesce(read_quantity, 0) AS quantity, coalesce(read_price, 0) AS price,
           coalesce(read_date, TIMESTAMP '2025-01-15') AS order_date,
           read_quantity IS NULL AS quantity_filled, read_price IS NULL AS price_filled,
           read_date IS NULL AS date_imputed,
           concat_ws(',', if(order_id IS NULL, 'order_id', NULL),
                     if(customer_id IS NULL, 'customer_id', NULL),
                     if(product_id IS NULL, 'product_id', NULL)) AS missing_ids,
           missing_ids = '' AS complete
    FROM dated)"""


def latest_valid_orders(source: str) -> str:
    """Build a subquery that cleans ``source`` and keeps the latest complete row per order."""
    return f"""(
    SELECT * FROM {cleaned(source)} WHERE complete
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY file_name DESC, row_no DESC) = 1)"""


ORDER_VALUES = (
    "order_id, customer_id, product_id, "
    "quantity::DOUBLE AS quantity, price::DOUBLE AS price, order_date"
)
_CLEANED = cleaned("extracted_orders")

CLEAN_IDS = f"""
SELECT file_name, row_no, order_id, customer_id, product_id, complete FROM {_CLEANED}"""

CLEAN_NUMBERS = f"""
SELECT file_name, row_no, quantity::DOUBLE AS quantity, price::DOUBLE AS price,
       quantity_filled, price_filled
FROM {_CLEANED}"""

CLEAN_DATES = f"SELECT file_name, row_no, order_date, date_imputed FROM {_CLEANED}"

CLEAN_ORDERS = (
    f"SELECT file_name, row_no, {ORDER_VALUES} FROM {_CLEANED} WHERE complete"
)

REJECTED_ORDERS = f"SELECT raw.*, missing_ids FROM {_CLEANED} WHERE NOT complete"

KEPT_AND_REJECTED_ROWS = f"""
WITH checked AS {_CLEANED}
SELECT file_name, row_no, 'kept' AS status, {ORDER_VALUES} FROM checked WHERE complete
UNION ALL BY NAME
SELECT file_name, row_no, 'rejected' AS status, missing_ids FROM checked WHERE NOT complete"""

QUALITY_COUNTS = f"""
SELECT file_name, count(*) AS rows_in,
       count(*) FILTER (NOT complete) AS rows_dropped, count(*) FILTER (complete) AS rows_kept,
       count(*) FILTER (complete AND quantity_filled) AS quantities_filled,
       count(*) FILTER (complete AND price_filled) AS prices_filled,
       count(*) FILTER (complete AND date_imputed) AS dates_imputed
FROM {_CLEANED} GROUP BY file_name"""

COLUMN_QUALITY_PROFILE = f"""
WITH cells AS (
    SELECT file_name,
           unnest(['order_id', 'customer_id', 'product_id', 'quantity', 'price', 'order_date'])
               AS column_name,
           unnest([raw.order_id, raw.customer_id, raw.product_id,
                   raw.quantity, raw.price, raw.order_date]) AS cell,
           unnest([false, false, false, quantity_filled, price_filled, date_imputed]) AS filled
    FROM {_CLEANED}
), classed AS (
    SELECT *, cell IN {NULL_TOKENS_SQL} OR {_remove_whitespace("cell")} IN {NULL_TOKENS_SQL} AS is_token FROM cells
)
SELECT file_name, column_name, count(*) FILTER (cell IS NULL) AS null_values,
       count(*) FILTER (is_token) AS token_values,
       count(*) FILTER (NOT is_token AND filled) AS unreadable_values,
       count(*) FILTER (NOT is_token AND NOT filled) AS usable_values
FROM classed GROUP BY ALL"""

IMPUTATION_IMPACT = f"""
SELECT product_id, count(*) AS order_count, sum(price * quantity)::DOUBLE AS total_revenue,
       count(*) FILTER (quantity_filled OR price_filled) AS zero_filled_orders,
       count(*) FILTER (date_imputed) AS imputed_date_orders,
       coalesce(sum(price * quantity) FILTER (date_imputed), 0)::DOUBLE AS imputed_date_revenue
FROM {latest_valid_orders("extracted_orders")} GROUP BY product_id"""
