"""Boilerplate removal: drop lines that appear on many distinct sites.

Raw line frequency is a poor signal because one site can repeat its own text any number of times.
Instead, distinct sites per line hash are estimated with a HyperLogLog sketch. Sketches are merged
map-side, so even a line found in every document shuffles only one bounded row per task. Exact
distinct counts are computed only for lines whose estimate is too close to the threshold to trust.

Boilerplate detection shuffles only hashes and line numbers.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.llm.columns import let, lines_of, trim_line
from orderlake.llm.tables import releasing_shuffles, unpack_row
from orderlake.operators.lookup import LookupTable
from orderlake.sources.scratch import materialize

# Estimates at least this many standard errors from the threshold skip the exact count.
_SKETCH_ERROR_MARGIN = 6

_ROW_KEY = ["id_hash", "text_hash"]


def remove_boilerplate(
    docs: DataFrame,
    site: Column | str = "source",
    min_sites: int = 5,
    keep_first: bool = False,
    sketch_bits: int = 12,
) -> DataFrame:
    """Remove lines that appear on at least ``min_sites`` distinct sites from each ``text``.

    With ``keep_first``, each such line is kept in the document with the lowest ``doc_id``, which
    preserves one copy of widely mirrored text. Each sketch has ``2 ** sketch_bits`` registers.

    Returns all input rows and columns, with the cleaned ``text`` and ``n_removed_lines``
    (overwritten if present). Lines are split on line feeds, trimmed and compared by 64-bit hash.
    Blank lines and null texts are preserved, and a text containing only boilerplate becomes empty.
    Null sites count as one site. Duplicate rows do not affect site counts and are cleaned
    identically. A row with a null id is never treated as the first occurrence.
    """
    lines = docs.select(
        "doc_id",
        *_row_key(),
        F.xxhash64(site).alias("site"),
        F.posexplode(F.transform(lines_of(F.col("text")), _line_hash)).alias(
            "number", "line"
        ),
    )
    with releasing_shuffles(docs.sparkSession):
        lines = materialize(lines.dropna(subset="line"), "lines")
        boilerplate = _find_boilerplate_lines(lines, min_sites, sketch_bits)
        to_drop = boilerplate.attach_to(lines, ["line"], [*_ROW_KEY, "number"])
        if keep_first:
            to_drop = to_drop.filter(
                F.coalesce(F.col("doc_id") != F.col("first_id"), F.lit(True))
            )
        line_numbers = to_drop.groupBy(*_ROW_KEY).agg(
            F.collect_set("number").alias("removed")
        )
        removals = LookupTable(line_numbers, "removed-lines")
    rows = docs.select(F.struct("*").alias("row"), *_row_key())
    text = F.col("row.text")
    removed = F.col("removed")

    def rebuild_text(lines: Column) -> Column:
        retained_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), removed
        )
        return F.concat_ws("\n", F.transform(retained_indices, lambda i: lines[i]))

    return unpack_row(
        removals.attach_to(rows, _ROW_KEY, _ROW_KEY, "left"),
        text=F.when(removed.isNull(), text).otherwise(
            let(lines_of(text), rebuild_text)
        ),
        n_removed_lines=F.coalesce(F.array_size(removed), F.lit(0)).cast("long"),
    )


def _row_key() -> list[Column]:
    """Return a non-null join key that distinguishes different texts with the same id."""
    return [
        F.xxhash64(column).alias(name)
        for column, name in zip(("doc_id", "text"), _ROW_KEY)
    ]


def _line_hash(line: Column) -> Column:
    return let(
        trim_line(line), lambda trimmed: F.when(trimmed != "", F.xxhash64(trimmed))
    )


def _find_boilerplate_lines(
    lines: DataFrame, min_sites: int, sketch_bits: int
) -> LookupTable:
    """Return each ``line`` on at least ``min_sites`` sites, with its lowest id as ``first_id``."""
    margin = math.ceil(
        _SKETCH_ERROR_MARGIN * 1.04 / math.sqrt(2**sketch_bits) * min_sites
    )
    estimates = lines.groupBy("line").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("site", sketch_bits)).alias("sites"),
        F.min("doc_id").alias("first_id"),
    )
    candidates = LookupTable(
        estimates.filter(F.col("sites") >= min_sites - margin), "spread-estimates"
    )
    is_certain = F.col("sites") >= min_sites + margin
    borderline = candidates.rows.filter(~is_certain)
    verified = (
        candidates.attach_to(lines, ["line"], [*_ROW_KEY, "number"], using=borderline)
        .groupBy("line", "first_id")
        .agg(F.count_distinct("site").alias("sites"))
        .filter(F.col("sites") >= min_sites)
    )
    return LookupTable(
        candidates.rows.filter(is_certain).unionByName(verified).drop("sites"),
        "boilerplate",
    )
