"""Parse CSV files with varying layouts into the six order columns, as strings."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions import csv_lines
from orderlake.functions.text import null_if_token
from orderlake.operators.lookup import LookupTable
from orderlake.operators.multiline import join_quoted_lines
from orderlake.operators.ordered import OrderedGroups, CumulativeSum
from orderlake.operators.profile import OK, profile_files
from orderlake.operators.tuning import filter_without_pushdown, repartition_small_input
from orderlake.schema import ORDER_COLUMNS

BROKEN_QUOTE = "broken_quote"
TOO_WIDE = "too_wide"


class CsvFiles:
    """Reader for a set of CSV files that infers each file's layout.

    Each line is joined to its file's layout and parsed independently, so a large file is read in
    parallel with one task per split. ``lines`` may also contain lines from other files.

    With ``multiline``, quoted fields may contain line breaks. This requires shuffling files that
    have an unclosed quote, and a single stray quote can pull subsequent lines into its record.
    """

    def __init__(
        self,
        files: DataFrame,
        lines: DataFrame,
        repair_padding: bool = True,
        multiline: bool = False,
    ):
        self._lines = lines
        self._repair_padding = repair_padding
        self._multiline = multiline
        column_indices = F.array(
            *(F.array_position("names", c).cast("int") - 1 for c in ORDER_COLUMNS)
        )
        profile = profile_files(files, lines, repair_padding)
        if not multiline:
            profile = profile.drop("first_open_line_no")
        self._layouts = LookupTable(
            profile.withColumn("places", column_indices).drop("header", "names"),
            "layouts",
            readable=F.count_if(F.col("status") == OK),
            failed=F.count_if(F.col("status") != OK),
            incomplete=F.count_if(F.col("missing_columns") != ""),
        )
        self.readable_count: int = self._layouts.measured["readable"]
        self.failed_count: int = self._layouts.measured["failed"]
        self.incomplete_count: int = self._layouts.measured["incomplete"]

    @property
    def files(self) -> DataFrame:
        """Every file with its ``status`` and ``missing_columns``."""
        return self._layouts.rows.select("file_name", "status", "missing_columns")

    @property
    def readable_files(self) -> DataFrame:
        """The subset of ``files`` with a usable header."""
        return self.files.filter(F.col("status") == OK)

    def parsed_lines(self) -> DataFrame:
        """Parse every data line into the order columns, setting ``reason`` if it is malformed.

        Lines with too few fields are not malformed. Missing fields, columns absent from the header
        and null tokens all become null.
        """
        text = csv_lines.repair_line(F.col("line"), self._repair_padding)
        non_empty_lines = filter_without_pushdown(
            self._body.withColumn("text", text), F.col("text") != ""
        )
        field_count = F.array_size("fields")
        reason = F.when(field_count.isNull(), BROKEN_QUOTE).when(
            field_count > F.col("width"), TOO_WIDE
        )
        order_cols = (
            F.get("fields", F.col("places")[i]).alias(c)
            for i, c in enumerate(ORDER_COLUMNS)
        )
        return (
            non_empty_lines.withColumn(
                "fields", csv_lines.split_fields(F.col("text"), F.col("delimiter"))
            )
            .select(
                "file_name",
                "line_no",
                reason.alias("reason"),
                field_count.alias("field_count"),
                "line",
                *order_cols,
            )
            .withColumns({c: csv_lines.unquote(F.col(c)) for c in ORDER_COLUMNS})
            .withColumns({c: null_if_token(F.col(c)) for c in ORDER_COLUMNS})
        )

    def bad_lines(self) -> DataFrame:
        """Return the raw malformed lines with their ``reason`` and ``field_count``."""
        return filter_without_pushdown(
            self.parsed_lines(), F.col("reason").isNotNull()
        ).drop(*ORDER_COLUMNS)

    def rows(self) -> DataFrame:
        """Return the well-formed rows, using the line number as ``row_no`` to avoid a shuffle."""
        valid_lines = filter_without_pushdown(
            self.parsed_lines(), F.col("reason").isNull()
        )
        return valid_lines.select(
            "file_name", F.col("line_no").alias("row_no"), *ORDER_COLUMNS
        )

    def numbered_rows(self) -> DataFrame:
        """Return ``rows`` with ``row_no`` numbered consecutively from 1 within each file."""
        df = self.rows().withColumnRenamed("row_no", "line_no")
        df = self._by_file.computed_once(df, "parsed-rows")
        with_counts = self._by_file.scan(df, earlier=CumulativeSum(F.lit(1)))
        return with_counts.select(
            "file_name", (F.col("earlier") + 1).alias("row_no"), *ORDER_COLUMNS
        )

    @cached_property
    def _by_file(self) -> OrderedGroups:
        line_ranges = self._layouts.rows.selectExpr(
            "file_name",
            "filled_lines AS rows",
            "header_line_no AS first",
            "last_line_no AS last",
        )
        return OrderedGroups(self._lines, "file_name", ["line_no"], line_ranges)

    @cached_property
    def _body(self) -> DataFrame:
        """The records after the header of each readable file, joined to that file's layout."""
        unused_cols = ["status", "missing_columns", "last_line_no", "filled_lines"]
        layouts = self._layouts.rows.filter(F.col("status") == OK).drop(*unused_cols)
        lines = repartition_small_input(self._lines)
        lines = self._layouts.attach_to(
            lines, ["file_name"], ["line_no"], using=layouts
        )
        body = lines.filter(F.col("line_no") > F.col("header_line_no")).drop(
            "header_line_no"
        )
        if not self._multiline:
            return body
        may_be_multiline = (F.col("line_no") >= F.col("first_open_line_no")).eqNullSafe(
            True
        )
        joined = join_quoted_lines(
            body.filter(may_be_multiline), self._by_file, self._repair_padding
        )
        return body.filter(~may_be_multiline).unionByName(joined)
