"""Infer each file's CSV layout from its header line."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions import csv_lines
from orderlake.functions.text import trim_white_space
from orderlake.operators.frames import union_all
from orderlake.schema import ORDER_COLUMNS
from orderlake.sources.scratch import materialize_with_metrics

OK = "ok"
EMPTY = "empty"
UNREADABLE = "unreadable"


def profile_files(
    files_df: DataFrame, lines_df: DataFrame, repair_padding: bool = True
) -> DataFrame:
    """Return one profile row per file in ``files_df``, including files with no lines.

    ``header`` is the first line that is non-empty after repair, located at ``header_line_no``.
    ``status`` is ``unreadable`` if the file could not be read as UTF-8 or its header has malformed
    quotes or no known delimiter, ``empty`` if it has no header, and otherwise ``ok``. These columns
    are set only for ``ok`` files:

    - ``delimiter``
    - ``width``: the maximum number of fields per line. Unnamed trailing columns are included, even
      though repair treats them as padding, because data lines may have values in them.
    - ``names``: the header's column names, trimmed and lowercased
    - ``missing_columns``: the order columns absent from the header, sorted and comma-separated

    No multiline record starts before ``first_open_line_no``; if it is null, the file has none.
    ``filled_lines`` is the number of non-empty lines, the last of which is at ``last_line_no``.
    """
    line = F.col("line")
    header = F.col("header")
    delimiter = F.col("delimiter")
    repaired_line = csv_lines.repair_line(line, repair_padding)
    first_lines_df = _with_first_lines(files_df, lines_df, repaired_line != "")
    column_names = F.transform(
        csv_lines.split_fields(header, delimiter),
        lambda field: F.lower(trim_white_space(csv_lines.unquote(field))),
    )
    headers_df = (
        first_lines_df.withColumn("header", repaired_line)
        .withColumn("delimiter", csv_lines.detect_delimiter(header))
        .withColumn("names", F.when(F.col("is_utf8"), column_names))
    )
    is_readable = F.col("names").isNotNull()
    raw_delimiter_count, repaired_delimiter_count = (
        csv_lines.count_delimiters(text, delimiter) for text in (line, header)
    )
    missing_columns = F.array_except(F.lit(sorted(ORDER_COLUMNS)), "names")
    is_empty = header.isNull() & F.col("is_utf8")
    return headers_df.select(
        "file_name",
        F.when(is_empty, EMPTY)
        .when(is_readable, OK)
        .otherwise(UNREADABLE)
        .alias("status"),
        "header",
        F.when(is_readable, delimiter).alias("delimiter"),
        (F.array_size("names") + raw_delimiter_count - repaired_delimiter_count).alias(
            "width"
        ),
        "header_line_no",
        "first_open_line_no",
        "last_line_no",
        "filled_lines",
        "names",
        F.array_join(missing_columns, ",").alias("missing_columns"),
    )


def _with_first_lines(
    files_df: DataFrame, lines_df: DataFrame, is_non_empty: Column
) -> DataFrame:
    """Return each file's line statistics and its first non-empty ``line``.

    Aggregating strings would force a sort-based aggregation over all lines. Instead, only numbers
    and flags are aggregated, and the headers are joined back from the first few lines of each file.
    """
    line = F.col("line")
    is_listing_row = F.col("listed").isNotNull()
    may_open_quote = csv_lines.may_end_inside_quotes(line)
    listing_df = files_df.select("file_name", F.lit(True).alias("listed"))
    file_stats_df = (
        union_all([lines_df.filter(line.isNull() | is_non_empty), listing_df])
        .groupBy("file_name")
        .agg(
            F.bool_or(is_listing_row).alias("is_listed"),
            F.min("line_no").alias("header_line_no"),
            F.max("line_no").alias("last_line_no"),
            F.count("line_no").alias("filled_lines"),
            F.min(F.when(may_open_quote, F.col("line_no"))).alias("first_open_line_no"),
            F.bool_and(F.coalesce(F.is_valid_utf8(line), is_listing_row)).alias(
                "is_utf8"
            ),
        )
        .filter("is_listed")
    )
    file_stats_df, metrics = materialize_with_metrics(
        file_stats_df, "extents", deepest=F.max("header_line_no")
    )
    header_candidates_df = lines_df.filter(
        F.col("line_no") <= F.lit(metrics["deepest"])
    )
    header_candidates_df = header_candidates_df.select(
        "file_name", F.col("line_no").alias("header_line_no"), "line"
    )
    return file_stats_df.join(
        header_candidates_df, ["file_name", "header_line_no"], "left"
    )
