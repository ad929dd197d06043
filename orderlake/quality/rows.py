"""Data quality checks on extracted rows: cleaning outcomes and their impact on sales."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions.numbers import revenue, sum_or_zero
from orderlake.functions.text import is_null_token, remove_white_space
from orderlake.operators.clean import (
    FILL_FLAGS,
    clean_dates,
    clean_numbers,
    clean_orders,
)
from orderlake.operators.merge import deduplicate_by_key
from orderlake.operators.tuning import add_codegen_barrier, repartition_small_input
from orderlake.schema import ORDER_COLUMNS, SOURCE_COLUMNS

_VALUE_CLASSES = ("null", "token", "unreadable", "usable")


def column_quality_profile(extracted: DataFrame, run_time: datetime) -> DataFrame:
    """Count null, null-token, unparseable and usable values per file and order column."""
    missing_classes = {
        f"{c}_absence": _classify_missing(F.col(c)) for c in ORDER_COLUMNS
    }
    flagged = add_codegen_barrier(
        repartition_small_input(extracted).withColumns(missing_classes)
    )
    cleaned = clean_dates(clean_numbers(flagged), run_time)

    def classify_value(column: str) -> Column:
        is_filled = F.col(FILL_FLAGS[column]) if column in FILL_FLAGS else F.lit(False)
        return F.coalesce(
            f"{column}_absence", F.when(is_filled, "unreadable").otherwise("usable")
        )

    # Each file has few distinct class combinations, so pre-aggregating shrinks the unpivot.
    return (
        cleaned.groupBy(
            "file_name", *(classify_value(c).alias(c) for c in ORDER_COLUMNS)
        )
        .agg(F.count("*").alias("rows"))
        .unpivot(["file_name", "rows"], list(ORDER_COLUMNS), "column_name", "class")
        .groupBy("file_name", "column_name")
        .agg(
            *(
                sum_or_zero(F.when(F.col("class") == name, F.col("rows"))).alias(
                    f"{name}_values"
                )
                for name in _VALUE_CLASSES
            )
        )
    )


def imputation_impact(extracted: DataFrame, run_time: datetime) -> DataFrame:
    """Summarize the loaded sales affected by zero-filled numbers or imputed dates, per product.

    Orders are deduplicated to their latest row, so values corrected by a later row are not counted.
    """
    cleaned = clean_orders(repartition_small_input(extracted), run_time)
    orders = deduplicate_by_key(cleaned, ["order_id"], SOURCE_COLUMNS)
    return orders.groupBy("product_id").agg(
        F.count("*").alias("order_count"),
        F.sum(revenue()).alias("total_revenue"),
        F.count_if(F.col("quantity_filled") | F.col("price_filled")).alias(
            "zero_filled_orders"
        ),
        F.count_if("date_imputed").alias("imputed_date_orders"),
        sum_or_zero(F.when(F.col("date_imputed"), revenue())).alias(
            "imputed_date_revenue"
        ),
    )


def _classify_missing(raw: Column) -> Column:
    """Classify a missing value as ``"null"`` or ``"token"``; return null for any other value."""
    is_token = is_null_token(raw) | is_null_token(remove_white_space(raw))
    return F.when(raw.isNull(), "null").when(is_token, "token")
