"""Expressions for leniently parsing quantities and prices and computing derived amounts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderlake.functions.text import WHITE_SPACE

_NUMBER = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"

# Special cases handled before the cast, which would try to expand them digit by digit: zero with
# any exponent, and any number with an exponent of six or more digits.
_ZERO_OR_UNDERFLOW = r"[+-]?[0.]++[eE].*|.*[eE]-0*+\d{6,}"
_OVERFLOW = r".*[eE]\+?0*+\d{6,}"


def normalize_number_text(raw: Column) -> Column:
    """Convert decimal commas to points and remove spaces. Return an empty string if not numeric."""
    normalized = F.replace(F.replace(raw, F.lit(","), F.lit(".")), F.lit(" "))
    return F.regexp_extract(
        normalized, rf"\A{WHITE_SPACE}*+({_NUMBER}){WHITE_SPACE}*+\z", 1
    )


def parse_number(text: Column, decimal_type: str) -> Column:
    """Cast ``normalize_number_text`` output to a decimal, rounding half away from zero.

    Returns null for empty input or on overflow.
    """
    zeroed = F.regexp_replace(text, rf"\A(?:{_ZERO_OR_UNDERFLOW})", "0")
    sanitized = F.regexp_replace(zeroed, rf"\A{_OVERFLOW}", "")
    castable = F.when(text.contains("e") | text.contains("E"), sanitized).when(
        text != "", text
    )
    return castable.try_cast(decimal_type)


def revenue() -> Column:
    """Return the exact order amount, or null if the price or quantity is null."""
    return F.col("price") * F.col("quantity")


def sum_or_zero(value: Column | str) -> Column:
    """Sum a column, returning 0 if it has no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0))


def ratio(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles to avoid decimal precision loss. Return null on division by zero."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))
