"""Reassemble CSV records with line breaks in quoted fields, without a sequential read.

A line starts either inside or outside a quoted field. Its text determines the end state in both
cases, so each line preserves the quote state, toggles it, or resets it to a fixed value. The state
before any line therefore follows from the last reset and the number of toggles since. Both are
running aggregates, so even a single huge file can be processed in parallel.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions import csv_lines
from orderlake.operators.lookup import LookupTable
from orderlake.operators.ordered import NearestNonNull, OrderedGroups, CumulativeSum
from orderlake.sources.scratch import materialize


def join_quoted_lines(
    lines_df: DataFrame, by_file: OrderedGroups, repair_padding: bool
) -> DataFrame:
    """Return one row per record, numbered by its first line, with its lines joined by line feeds.

    ``lines_df`` has ``file_name``, ``line_no``, ``line``, ``delimiter`` and any other columns that
    are constant within a file, including ``width``, the number of fields per record. A record that
    is not properly terminated, or has too many fields, is truncated to its first line, which is
    malformed on its own. Its other lines are not collected, so unbalanced quotes cannot pull the
    rest of a file into one row.
    """
    marked_df = materialize(
        _mark_record_boundaries(lines_df, by_file, repair_padding), "marked-lines"
    )
    marked_df = _truncate_wide_records(marked_df)
    file_columns = [c for c in lines_df.columns if c not in ("line_no", "line")]
    sorted_lines = F.sort_array(F.collect_list(F.struct("line_no", "line")))
    multiline_df = (
        marked_df.filter(F.col("last_line_no").isNotNull())
        .groupBy(*file_columns, "last_line_no")
        .agg(
            F.min("line_no").alias("line_no"),
            F.array_join(sorted_lines["line"], "\n").alias("line"),
        )
    )
    return (
        marked_df.filter(F.col("last_line_no").isNull())
        .unionByName(multiline_df)
        .drop("last_line_no")
    )


def _truncate_wide_records(marked_df: DataFrame) -> DataFrame:
    """Keep only the first line of each multiline record that has more than ``width`` fields."""
    record_keys = ["file_name", "last_line_no"]
    wide_records_df = (
        marked_df.filter(F.col("last_line_no").isNotNull())
        .groupBy(*record_keys, "width")
        .agg(
            F.sum("separators").alias("separators"), F.min("line_no").alias("wide_from")
        )
        .filter(F.col("separators") >= F.col("width"))
    )
    wide_from = F.col("wide_from")
    return (
        LookupTable(wide_records_df.select(*record_keys, wide_from), "wide-records")
        .attach_to(
            marked_df.fillna(0, "last_line_no"), record_keys, ["line_no"], "left"
        )
        .filter(wide_from.isNull() | (F.col("line_no") == wide_from))
        .withColumn(
            "last_line_no", F.when(wide_from.isNull(), F.nullifzero("last_line_no"))
        )
        .drop("separators", "wide_from")
    )


def _mark_record_boundaries(
    lines_df: DataFrame, by_file: OrderedGroups, repair_padding: bool
) -> DataFrame:
    """Tag each line of a multiline record with the record's ``last_line_no``.

    These lines also get ``separators``, their count of unquoted delimiters. Continuation lines of
    records that are not properly terminated are dropped.
    """
    line = F.col("line")
    delimiter = F.col("delimiter")
    as_record_start = csv_lines.repair_line(line, repair_padding)
    as_continuation = csv_lines.repair_line(F.concat(F.lit('"'), line), repair_padding)
    has_quote = line.contains('"')
    quote_flags_df = lines_df.withColumns(
        {
            "opens": has_quote
            & csv_lines.ends_inside_quotes(as_record_start, delimiter),
            "closes": has_quote
            & ~csv_lines.ends_inside_quotes(as_continuation, delimiter),
        }
    )
    opens, closes = F.col("opens"), F.col("closes")
    end_marker = F.struct(
        "line_no",
        csv_lines.is_well_formed(as_continuation, delimiter).alias("is_proper"),
    )
    toggle_counts_df = by_file.scan(
        quote_flags_df.withColumn("ending", F.when(closes, end_marker)),
        flips=CumulativeSum((opens & closes).cast("int")),
        next_ending=NearestNonNull(F.col("ending"), later=True),
    )
    # Add the running toggle count at each reset so earlier toggles cancel out in the parity check.
    quote_state_df = by_file.scan(
        toggle_counts_df,
        anchor=NearestNonNull(
            F.when(opens != closes, opens.cast("int") + F.col("flips"))
        ),
    )
    starts_in_quotes = (F.coalesce("anchor", F.lit(0)) + F.col("flips")).bitwiseAND(
        1
    ) == 1
    record_end = F.when(starts_in_quotes & closes, F.col("ending")).when(
        starts_in_quotes | opens, F.col("next_ending")
    )
    last_line_no = F.when(record_end["is_proper"], record_end["line_no"])
    filtered_df = quote_state_df.filter(~starts_in_quotes | last_line_no.isNotNull())
    closing_quote = F.when(F.col("line_no") < last_line_no, '"').when(
        last_line_no.isNotNull(), ""
    )
    balanced_line = F.concat(
        F.when(starts_in_quotes, as_continuation).otherwise(as_record_start),
        closing_quote,
    )
    fields = csv_lines.split_fields(F.col("text"), delimiter)
    return (
        filtered_df.select(
            *lines_df.columns,
            last_line_no.alias("last_line_no"),
            balanced_line.alias("text")
        )
        .withColumn("separators", F.array_size(fields) - 1)
        .drop("text")
    )
