"""Configuration options for load jobs."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from orderlake.functions.periods import utc_now
from orderlake.operators import clean
from orderlake.operators.extract import CsvFiles
from orderlake.operators.line_ends import split_at_carriage_returns
from orderlake.sources.landing import Landing


@dataclass(frozen=True)
class LoadOptions:
    """Options for reading and cleaning files.

    - ``run_time`` replaces unparseable dates. It defaults to the current time.
    - ``repair_padding`` strips repeated delimiters from the ends of lines.
    - ``multiline`` allows line breaks in quoted fields.
    - ``free_form_dates`` parses dates in any format, inferring the day/month order per file.
      This requires whole files and is slower than using the fixed list of formats.
    - ``split_carriage_returns`` treats every carriage return as a line terminator for lines read
      from a table. Files in a directory are always read that way.
    """

    run_time: datetime | None = None
    repair_padding: bool = True
    multiline: bool = False
    free_form_dates: bool = False
    split_carriage_returns: bool = False

    def open(self, landing: Landing, files: DataFrame) -> CsvFiles:
        """Infer the CSV layouts of the given landing zone files."""
        return self.csv_files(files, landing.lines_of(files))

    def csv_files(self, files: DataFrame, lines: DataFrame) -> CsvFiles:
        lines = (
            split_at_carriage_returns(lines) if self.split_carriage_returns else lines
        )
        return CsvFiles(files, lines, self.repair_padding, self.multiline)

    def check_orders(self, rows: DataFrame) -> DataFrame:
        return clean.check_orders(
            rows, self.run_time or utc_now(), self.free_form_dates
        )

    def clean_orders(self, rows: DataFrame) -> DataFrame:
        return clean.clean_orders(
            rows, self.run_time or utc_now(), self.free_form_dates
        )

    def clean_lines(self, lines: DataFrame) -> DataFrame:
        return clean.clean_lines(
            lines, self.run_time or utc_now(), self.free_form_dates
        )

    def clean_values(self, rows: DataFrame) -> DataFrame:
        return clean.clean_values(
            rows, self.run_time or utc_now(), self.free_form_dates
        )


DEFAULTS = LoadOptions()
