"""DuckDB reference SQL for ``queries.extraction``."""

from orderlake.queries.cleaning_sql import NULL_TOKENS_SQL, cleaned, latest_valid_orders
from orderlake.schema import ORDER_COLUMNS

ORDER_FILES = (
    "(FROM landing_files WHERE file_name LIKE '%.csv' AND file_name NOT LIKE '%/%')"
)
IS_LOADED = "'LoadData_' || file_name IN (SELECT task_name FROM task_ledger)"
NEW_FILES = f"(FROM {ORDER_FILES} WHERE NOT {IS_LOADED})"

_PADDING = r"[,; \t-\r]+$"
_LINE_END = r"^[ \t-\r]+$|\r$"
_REQUIRED = str(list(ORDER_COLUMNS))


def _split_fields(text: str) -> str:
    """Build SQL to split ``text`` into unquoted fields on the ``delimiter`` column.

    The expression is null if the quoting is malformed.
    """
    field_pattern = """format('[{0}]("(?:[^"]|"")*"|[^"{0}][^{0}]*|)', delimiter)"""
    return f"""CASE WHEN regexp_full_match(delimiter || {text}, '(?:' || {field_pattern} || ')+')
        THEN [if(f LIKE '"%', replace(f[2:-2], '""', '"'), f)
              FOR f IN regexp_extract_all(delimiter || {text}, {field_pattern}, 1)] END"""


def _repair_lines(lines: str, padding: str) -> str:
    return rf"""(
    SELECT *, regexp_replace(line, '^\x{{FEFF}}', '') AS unmarked,
           regexp_replace(unmarked, '{padding}', '') AS text
    FROM {lines})"""


def file_profiles(
    files: str = ORDER_FILES, lines: str = "landing_lines", padding: str = _PADDING
) -> str:
    """Build a subquery that detects the CSV layout of each file in ``files``."""
    return rf"""(
    WITH headers AS (
        SELECT file_name, line_no AS header_line_no, text AS header,
               unmarked[length(text) + 1:] AS removed,
               [d FOR d IN [',', chr(9), ';', ' ', ':', '|']
                IF contains(regexp_replace(text, '"[^"]*"', '', 'g'), d)][1] AS delimiter
        FROM {_repair_lines(lines, padding)} WHERE text <> ''
        QUALIFY line_no = min(line_no) OVER (PARTITION BY file_name)
    ), named AS (
        SELECT *, [lower(regexp_replace(n, '^[\pZ\t-\r]+|[\pZ\t-\r]+$', '', 'g'))
                   FOR n IN {_split_fields("header")}] AS names
        FROM headers
    )
    SELECT file_name, header, header_line_no, names,
           CASE WHEN header IS NULL THEN 'empty' WHEN names IS NULL THEN 'unreadable'
                ELSE 'ok' END AS status,
           if(names IS NULL, NULL, delimiter) AS delimiter,
           (len(names) + len(string_split(removed, named.delimiter)) - 1)::INT AS width
    FROM {files} LEFT JOIN named USING (file_name))"""


def parsed_lines(
    files: str = ORDER_FILES, lines: str = "landing_lines", padding: str = _PADDING
) -> str:
    """Build a subquery returning each data line of ``files``, its fields and a validity flag."""
    return f"""(
    SELECT file_name, line_no, line, names, {_split_fields("text")} AS fields,
           coalesce(len(fields) <= width, false) AS is_good
    FROM {file_profiles(files, lines, padding)} JOIN {_repair_lines(lines, padding)} USING (file_name)
    WHERE status = 'ok' AND line_no > header_line_no AND text <> '')"""


def extracted(
    files: str = ORDER_FILES, lines: str = "landing_lines", padding: str = _PADDING
) -> str:
    """Build a subquery that extracts the order rows from ``files``."""
    field_exprs = {
        name: f"fields[list_position(names, '{name}')]" for name in ORDER_COLUMNS
    }
    select_list = ", ".join(
        f"if({expr} IN {NULL_TOKENS_SQL}, NULL, {expr}) AS {name}"
        for name, expr in field_exprs.items()
    )
    return f"""(
    SELECT file_name, row_number() OVER (PARTITION BY file_name ORDER BY line_no) AS row_no,
           {select_list}
    FROM {parsed_lines(files, lines, padding)} WHERE is_good)"""


FILE_PROFILE = (
    f"SELECT file_name, status, header, delimiter, width FROM {file_profiles()}"
)

EXTRACT_ORDERS = f"SELECT * FROM {extracted()}"

BAD_LINES = f"""
SELECT file_name, line_no, if(fields IS NULL, 'broken_quote', 'too_wide') AS reason,
       len(fields)::INT AS field_count, line
FROM {parsed_lines()} WHERE NOT is_good"""

SCHEMA_DRIFT = f"""
WITH mentioned AS (
    SELECT DISTINCT file_name, names, unnest(names || {_REQUIRED}) AS column_name
    FROM {file_profiles()} WHERE status = 'ok'
)
SELECT file_name, column_name, list_position(names, column_name)::INT AS position,
       len([n FOR n IN names IF n = column_name])::INT AS occurrences,
       if(column_name IN {_REQUIRED},
          ['missing', 'present', 'repeated'][least(occurrences, 2) + 1], 'extra') AS finding
FROM mentioned WHERE column_name <> ''"""

FILE_QUALITY_SUMMARY = f"""
WITH lines AS (
    SELECT file_name, count(*) AS data_lines, count(*) FILTER (NOT is_good) AS malformed_lines
    FROM {parsed_lines()} GROUP BY file_name
), checked AS (
    SELECT file_name, count(*) FILTER (NOT complete) AS rows_dropped,
           count(*) FILTER (complete) AS rows_kept,
           count(*) FILTER (complete AND quantity_filled) AS quantities_filled,
           count(*) FILTER (complete AND price_filled) AS prices_filled,
           count(*) FILTER (complete AND date_imputed) AS dates_imputed,
           count(DISTINCT order_id) FILTER (complete) AS distinct_orders
    FROM {cleaned(extracted())} GROUP BY file_name
)
SELECT file_name, coalesce(COLUMNS('_lines|rows_|_filled|_imputed|_orders'), 0) AS '\\0',
       coalesce(array_to_string(list_sort([c FOR c IN {_REQUIRED} IF c NOT IN names]), ','), '')
           AS missing_columns
FROM {file_profiles()} LEFT JOIN lines USING (file_name) LEFT JOIN checked USING (file_name)
WHERE status = 'ok'"""

PADDING_REPAIR_EFFECT = f"""
WITH kept AS (
    SELECT file_name, date_imputed, true AS repaired FROM {cleaned(extracted())} WHERE complete
    UNION ALL
    SELECT file_name, date_imputed, false FROM {cleaned(extracted(padding=_LINE_END))}
    WHERE complete
)
SELECT file_name, count(*) FILTER (repaired) AS rows_repaired,
       count(*) FILTER (repaired AND date_imputed) AS imputed_repaired,
       count(*) FILTER (NOT repaired) AS rows_unrepaired,
       count(*) FILTER (NOT repaired AND date_imputed) AS imputed_unrepaired,
       (rows_repaired, imputed_repaired) <> (rows_unrepaired, imputed_unrepaired) AS affected
FROM {ORDER_FILES} LEFT JOIN kept USING (file_name) GROUP BY file_name"""

RESENT_FILES = f"""
WITH contents AS (
    SELECT file_name, list(line ORDER BY line_no) AS content
    FROM {ORDER_FILES} JOIN landing_lines USING (file_name) GROUP BY file_name
)
SELECT file_name, min(file_name) OVER (PARTITION BY content) AS original_name,
       len(content) AS line_count, count(*) OVER (PARTITION BY content) AS copies
FROM contents QUALIFY file_name <> original_name"""

PENDING_FILES = f"""
SELECT file_name, modified_at,
       CASE WHEN 'TransformData_' || file_name IN (SELECT task_name FROM task_ledger) THEN 'load'
            WHEN 'ExtractData_' || file_name IN (SELECT task_name FROM task_ledger) THEN 'clean'
            ELSE 'extract' END AS next_stage
FROM {NEW_FILES}"""

LEDGER_AUDIT = """
WITH loads AS (
    SELECT task_name[10:] AS file_name, completed_at AS loaded_at
    FROM task_ledger WHERE starts_with(task_name, 'LoadData_')
)
SELECT file_name, loaded_at,
       CASE WHEN modified_at IS NULL THEN 'removed' WHEN modified_at > loaded_at THEN 'rewritten'
            ELSE 'unchanged' END AS state,
       (epoch_us(t.completed_at) - epoch_us(e.completed_at)) / 1e6 AS clean_seconds,
       (epoch_us(loaded_at) - epoch_us(t.completed_at)) / 1e6 AS load_seconds
FROM loads LEFT JOIN landing_files USING (file_name)
LEFT JOIN task_ledger e ON e.task_name = 'ExtractData_' || file_name
LEFT JOIN task_ledger t ON t.task_name = 'TransformData_' || file_name"""

RECONCILE_LOADED_FILES = f"""
WITH sent AS (
    SELECT * FROM {cleaned(extracted())} WHERE complete
    QUALIFY row_no = max(row_no) OVER (PARTITION BY file_name, order_id)
)
SELECT file_name, count(s.order_id) AS file_orders,
       count(s.order_id) - count(f.order_id) AS missing_orders,
       count(f.order_id) FILTER (
           (s.customer_id, s.product_id, s.quantity, s.price)
               IS DISTINCT FROM (f.customer_id, f.product_id, f.quantity, f.price)
           OR NOT date_imputed AND s.order_date IS DISTINCT FROM f.order_date) AS differing_orders,
       count(f.order_id) - differing_orders AS matching_orders
FROM {ORDER_FILES} LEFT JOIN sent s USING (file_name)
LEFT JOIN order_facts f ON f.order_id = s.order_id
WHERE {IS_LOADED} GROUP BY file_name"""

LOAD_RUN_TOTALS = f"""
WITH files AS (SELECT status, {IS_LOADED} AS is_loaded FROM {file_profiles()}),
summary AS (SELECT * FROM ({FILE_QUALITY_SUMMARY}) WHERE NOT {IS_LOADED}),
winners AS (
    SELECT order_id IN (SELECT order_id FROM order_facts) AS is_known
    FROM {latest_valid_orders(extracted(NEW_FILES))}
)
SELECT (SELECT count(*) FROM files WHERE is_loaded) AS files_skipped,
       count(*) AS files_loaded,
       (SELECT count(*) FROM files WHERE NOT is_loaded AND status <> 'ok') AS files_failed,
       coalesce(sum(data_lines), 0)::BIGINT AS data_lines,
       coalesce(sum(malformed_lines), 0)::BIGINT AS malformed_lines,
       coalesce(sum(rows_dropped), 0)::BIGINT AS rows_dropped,
       coalesce(sum(rows_kept), 0)::BIGINT - (SELECT count(*) FROM winners) AS rows_superseded,
       (SELECT count(*) FROM winners WHERE NOT is_known) AS orders_inserted,
       (SELECT count(*) FROM winners WHERE is_known) AS orders_updated,
       (SELECT count(*) FROM order_facts)
           + (SELECT count(*) FROM winners WHERE NOT is_known) AS orders_after
FROM summary"""
