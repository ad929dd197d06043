"""Native Spark expressions for splitting text into words and lines."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Words are delimited by ASCII whitespace.
WHITE_SPACE = " \t\n\v\f\r"
WORD = r"[^\x20\x09-\x0D]+"


def split_words(text: Column) -> Column:
    """Return all matches of ``WORD``, or an empty array for null.

    Splits on a single character, which is faster than regex extraction.
    """
    normalized = F.coalesce(text, F.lit(""))
    for char in WHITE_SPACE.replace(" ", ""):
        normalized = F.replace(normalized, F.lit(char), F.lit(" "))
    return F.array_remove(F.split(normalized, " "), "")


def lines_of(text: Column) -> Column:
    return F.split(text, "\n")


def trim_line(line: Column) -> Column:
    return F.btrim(line, F.lit(WHITE_SPACE))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once per row.

    Spark would otherwise re-evaluate it for every array element in any lambda that references it.
    """
    return F.transform(F.array(value), lambda bound_value: body(bound_value))[0]
