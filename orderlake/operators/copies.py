"""Exact duplicate detection."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.operators.lookup import LookupTable


def find_duplicates(
    df: DataFrame, id_col: str, content_cols: Sequence[str]
) -> DataFrame:
    """Return rows whose ``content_cols`` match those of a row with a smaller ``id_col``.

    Adds ``original``, the smallest ID in the group, and ``group_size``. Each duplicate is paired
    only with its original, so cost is linear in group size. Nulls never match.
    """
    df = df.dropna(subset=list(content_cols))
    duplicate_groups = (
        df.groupBy(*content_cols)
        .agg(F.min(id_col).alias("original"), F.count("*").alias("group_size"))
        .filter(F.col("group_size") > 1)
    )
    joined = LookupTable(duplicate_groups, "originals").attach_to(
        df, content_cols, [id_col]
    )
    return joined.filter(F.col(id_col) != F.col("original"))
