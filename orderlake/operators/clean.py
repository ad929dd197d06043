"""Convert the six raw string columns into typed, valid orders without failing on bad values.

Rows are cleaned independently, except for free-form dates, which are parsed per file.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions import dates, numbers, text
from orderlake.functions.periods import timestamp_literal
from orderlake.operators.free_dates import parse_dates_by_file
from orderlake.operators.tuning import add_codegen_barrier, filter_without_pushdown
from orderlake.schema import ID_COLUMNS, ORDER_COLUMNS, PRICE_TYPE, QUANTITY_TYPE

_NUMBER_TYPES = {"quantity": QUANTITY_TYPE, "price": PRICE_TYPE}

# Maps each column that may be imputed to its imputation flag column.
FILL_FLAGS = {
    "quantity": "quantity_filled",
    "price": "price_filled",
    "order_date": "date_imputed",
}


def clean_ids(df: DataFrame) -> DataFrame:
    """Remove all whitespace from IDs, converting null tokens to null both before and after.

    Preserves case and leading zeros. Adds ``missing_ids``, a comma-separated list of the null ID
    columns, and ``complete``, which is true if there are none.
    """
    stripped = {
        c: text.remove_white_space(text.null_if_token(F.col(c))) for c in ID_COLUMNS
    }
    missing_ids = text.join_matching_names({c: F.col(c).isNull() for c in ID_COLUMNS})
    return (
        df.withColumns(stripped)
        .withColumns({c: text.null_if_token(F.col(c)) for c in ID_COLUMNS})
        .withColumns({"missing_ids": missing_ids, "complete": missing_ids == ""})
    )


def clean_numbers(df: DataFrame) -> DataFrame:
    """Parse quantity and price, accepting decimal commas. Set invalid values to 0 and flag them."""
    normalized = {c: numbers.normalize_number_text(F.col(c)) for c in _NUMBER_TYPES}
    parsed = {
        c: numbers.parse_number(F.col(c), dtype) for c, dtype in _NUMBER_TYPES.items()
    }
    zeros = {c: F.lit(0).cast(dtype) for c, dtype in _NUMBER_TYPES.items()}
    return _fill_and_flag_nulls(df.withColumns(normalized).withColumns(parsed), zeros)


def clean_dates(
    df: DataFrame, run_time: datetime, free_form_dates: bool = False
) -> DataFrame:
    """Parse the order date. Set unparseable values to ``run_time`` and flag them."""
    if free_form_dates:
        parsed = parse_dates_by_file(df, "order_date").withColumn(
            "order_date", F.col("reading")
        )
        df = parsed.select(*df.columns)
    else:
        for step in (dates.year_first, dates.number_the_month, dates.parse_iso):
            df = df.withColumn("order_date", step(F.col("order_date")))
    return _fill_and_flag_nulls(df, {"order_date": timestamp_literal(run_time)})


def clean_values(
    df: DataFrame, run_time: datetime, free_form_dates: bool = False
) -> DataFrame:
    """Clean all six columns and add all flags, keeping every row."""
    return clean_dates(clean_numbers(clean_ids(df)), run_time, free_form_dates)


def clean_orders(
    df: DataFrame, run_time: datetime, free_form_dates: bool = False
) -> DataFrame:
    """Return the cleaned rows that have all three IDs, with the ``FILL_FLAGS`` columns."""
    if free_form_dates:
        # Filter after parsing, since rejected rows still help infer their file's date format.
        valid_df = clean_values(df, run_time, free_form_dates).filter("complete")
    else:
        complete_df = filter_without_pushdown(clean_ids(df), F.col("complete"))
        valid_df = clean_dates(clean_numbers(complete_df), run_time)
    return valid_df.drop("missing_ids", "complete")


def check_orders(
    df: DataFrame, run_time: datetime, free_form_dates: bool = False
) -> DataFrame:
    """Clean like ``clean_values``, preserving the raw values of incomplete rows in ``given``."""
    with_raw = df.withColumn("given", F.struct(*ORDER_COLUMNS))
    validated = clean_ids(with_raw).withColumn(
        "given", F.when(~F.col("complete"), F.col("given"))
    )
    return clean_dates(
        clean_numbers(add_codegen_barrier(validated)), run_time, free_form_dates
    )


def rejected_orders(df: DataFrame) -> DataFrame:
    """Return the raw rows that ``clean_orders`` drops, with their ``missing_ids``."""
    validated = clean_ids(df.withColumn("given", F.struct(*df.columns)))
    return filter_without_pushdown(validated, ~F.col("complete")).select(
        "given.*", "missing_ids"
    )


def clean_lines(
    lines: DataFrame, run_time: datetime, free_form_dates: bool = False
) -> DataFrame:
    """Apply ``clean_values`` to ``CsvFiles.parsed_lines``; ``complete`` is null if malformed."""
    is_well_formed = F.col("reason").isNull()
    df = lines.withColumn("order_date", F.when(is_well_formed, F.col("order_date")))
    cleaned = clean_values(add_codegen_barrier(df), run_time, free_form_dates)
    return cleaned.withColumn("complete", F.when(is_well_formed, F.col("complete")))


def line_counts() -> list[Column]:
    """Return aggregate expressions over ``clean_lines`` that account for every data line."""
    counts = [
        F.count("*").alias("data_lines"),
        F.count("reason").alias("malformed_lines"),
    ]
    return counts + cleaning_counts()


def cleaning_counts() -> list[Column]:
    """Return counts over ``clean_values``: rows dropped and kept, and values imputed in kept rows."""
    is_complete = F.col("complete")
    return [
        F.count_if(~is_complete).alias("rows_dropped"),
        F.count_if(is_complete).alias("rows_kept"),
        F.count_if(is_complete & F.col("quantity_filled")).alias("quantities_filled"),
        F.count_if(is_complete & F.col("price_filled")).alias("prices_filled"),
        F.count_if(is_complete & F.col("date_imputed")).alias("dates_imputed"),
    ]


def counts_per_file(cleaned: DataFrame) -> DataFrame:
    """Compute ``rows_in`` and ``cleaning_counts`` per file, for batch or streaming input."""
    return cleaned.groupBy("file_name").agg(
        F.count("*").alias("rows_in"), *cleaning_counts()
    )


def _fill_and_flag_nulls(df: DataFrame, defaults: dict[str, Column]) -> DataFrame:
    flags = {FILL_FLAGS[c]: F.col(c).isNull() for c in defaults}
    return df.withColumns(
        {**flags, **{c: F.coalesce(c, v) for c, v in defaults.items()}}
    )
