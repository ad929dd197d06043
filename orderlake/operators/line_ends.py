"""Handle carriage return (CR) line endings in text that was split only on line feeds (LF)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.operators.lookup import LookupTable
from orderlake.operators.ordered import OrderedGroups, CumulativeSum

# Ignore a trailing carriage return, which is part of a CRLF line ending.
_EMBEDDED_CR_PATTERN = r"\r(?!\z)"


def split_at_carriage_returns(lines_df: DataFrame) -> DataFrame:
    """Split lines on embedded CRs and renumber them. Only affected files are shuffled."""
    affected_files_df = (
        lines_df.filter(F.col("line").rlike(_EMBEDDED_CR_PATTERN))
        .select("file_name")
        .distinct()
    )
    file_lookup = LookupTable(
        affected_files_df, "carriage-return-files", count=F.count("*")
    )
    if not file_lookup.measured["count"]:
        return lines_df
    unaffected_df, affected_df = (
        file_lookup.attach_to(lines_df, ["file_name"], ["line_no"], how)
        for how in ("anti", "semi")
    )
    segments = F.split("line", _EMBEDDED_CR_PATTERN)
    by_file = OrderedGroups(affected_df, "file_name", ["line_no"])
    with_offsets_df = by_file.scan(
        affected_df, added=CumulativeSum(F.array_size(segments) - 1)
    )
    exploded_df = with_offsets_df.select(
        "file_name", "line_no", "added", F.posexplode(segments).alias("n", "line")
    )
    line_no = (F.col("line_no") + F.col("added") + F.col("n")).alias("line_no")
    return unaffected_df.unionByName(exploded_df.select("file_name", line_no, "line"))
