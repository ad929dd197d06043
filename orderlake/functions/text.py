"""Expressions for normalizing whitespace and null tokens in string columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Case-sensitive strings that spreadsheets and DataFrame libraries write for missing values.
NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "n/a",
    "nan",
    "null",
)

# Unicode whitespace (including non-breaking spaces) and the four ASCII separator control characters.
WHITE_SPACE = r"[\p{IsWhite_Space}\x1c-\x1f]"


def is_null_token(text: Column) -> Column:
    """Check whether the text exactly matches one of ``NULL_TOKENS``."""
    return text.isin(*NULL_TOKENS)


def null_if_token(text: Column) -> Column:
    """Replace null tokens with null, leaving other values unchanged."""
    return F.when(~is_null_token(text), text)


def remove_white_space(text: Column) -> Column:
    """Remove all whitespace, including internal whitespace."""
    return F.regexp_replace(text, f"{WHITE_SPACE}+", "")


def trim_white_space(text: Column) -> Column:
    """Trim surrounding whitespace. The lookbehind keeps matching linear on long internal runs."""
    space = WHITE_SPACE
    return F.regexp_replace(text, rf"\A{space}++|(?<!{space}){space}++\z", "")


def collapse_white_space(text: Column) -> Column:
    """Collapse each run of whitespace to a single space and trim the result."""
    return F.trim(F.regexp_replace(text, f"{WHITE_SPACE}+", " "))


def join_matching_names(conditions: dict[str, Column]) -> Column:
    """Return the comma-separated names of the true conditions, in order, or an empty string."""
    return F.concat_ws(
        ",", *(F.when(condition, name) for name, condition in conditions.items())
    )
