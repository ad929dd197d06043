"""Column names and schemas for each pipeline stage, from raw CSV to the orders table."""

ID_COLUMNS = ("order_id", "customer_id", "product_id")
ORDER_COLUMNS = (*ID_COLUMNS, "quantity", "price", "order_date")

# Columns overwritten by an upsert.
VALUE_COLUMNS = ORDER_COLUMNS[1:]

# Lineage columns. Together with the arrival time, they define the order in which rows are applied.
SOURCE_COLUMNS = ("file_name", "row_no")
ARRIVAL_COLUMNS = ("arrived_at", *SOURCE_COLUMNS)

# Decimals keep totals exact, so results do not depend on partitioning.
QUANTITY_TYPE = "decimal(14,4)"
PRICE_TYPE = "decimal(20,4)"

# A sum of amounts has precision 38, and Spark reduces the scale of any result that needs more.
# Totals are cast to this narrower type before further arithmetic.
AMOUNT_TYPE = "decimal(36,8)"

ORDERS = (
    "order_id string, customer_id string, product_id string, "
    f"quantity {QUANTITY_TYPE}, price {PRICE_TYPE}, order_date timestamp_ntz"
)
_RAW_ORDER_FIELDS = ", ".join(f"{c} string" for c in ORDER_COLUMNS)
EXTRACTED = f"file_name string, row_no bigint, {_RAW_ORDER_FIELDS}"
CLEANED = (
    f"file_name string, row_no bigint, {ORDERS}, "
    "quantity_filled boolean, price_filled boolean, date_imputed boolean"
)
REJECTED = f"{EXTRACTED}, missing_ids string"
VALIDATED = f"{CLEANED}, complete boolean, missing_ids string, given struct<{_RAW_ORDER_FIELDS}>"
UPDATES = f"{ORDERS}, arrived_at timestamp_ntz, file_name string, row_no bigint"
AUDIT_TRAIL = f"{UPDATES}, action string, changed_columns string"

FILES = "file_name string, modified_at timestamp_ntz"
FILE_STATUS = "file_name string, status string, missing_columns string"
CLEANING_COUNTS = (
    "file_name string, rows_in bigint, rows_dropped bigint, rows_kept bigint, "
    "quantities_filled bigint, prices_filled bigint, dates_imputed bigint"
)
JOURNAL = (
    "run int, file_name string, outcome string, data_lines bigint, malformed_lines bigint, "
    "rows_dropped bigint, dates_imputed bigint, rows_inserted bigint, rows_updated bigint"
)
LINES = "file_name string, line_no bigint, line string"
BAD_LINES = (
    "file_name string, line_no bigint, reason string, field_count int, line string"
)
LEDGER = "task_name string, completed_at timestamp_ntz"
UPLOADS = "upload_id bigint, uploaded_at timestamp_ntz, sent_name string"
UPLOAD_LINES = "upload_id bigint, line_no bigint, line string"
