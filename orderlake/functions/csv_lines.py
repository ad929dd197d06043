"""Expressions for parsing CSV lines with a per-row delimiter column.

Spark's CSV reader uses one delimiter for all files and cannot distinguish too many fields from too
few. These expressions let a single scan read files with different layouts.

A field that starts with a double quote extends to its closing quote, and a doubled quote inside it
is an escaped quote. Quotes anywhere else are literal characters.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Candidate delimiters, in order of preference.
DELIMITERS = (",", "\t", ";", " ", ":", "|")

# The byte-order mark.
_BOM = r"\x{FEFF}"

# These patterns expect the delimiter to be prepended to the line. Group 1 captures it, so one
# compiled pattern handles all delimiters. Possessive quantifiers avoid stack overflow on long lines.
_OPEN_QUOTED_FIELD = r'"(?:[^"]++|"")*+'
_UNQUOTED_FIELD = r"(?:(?!\1).)*+"
_FIELD = rf'(?:{_OPEN_QUOTED_FIELD}"|(?!"){_UNQUOTED_FIELD})'
_WELL_FORMED = rf"(?s)\A(.){_FIELD}(?:\1{_FIELD})*+\z"
_ENDS_INSIDE_QUOTES = rf"(?s)\A(.)(?:{_FIELD}\1)*+{_OPEN_QUOTED_FIELD}\z"
_NEXT_FIELD = rf'(?s)(.)({_OPEN_QUOTED_FIELD}"|{_UNQUOTED_FIELD})'


def repair_line(line: Column, repair_padding: bool = True) -> Column:
    """Strip the byte-order mark and padding from a raw line. Blank lines become empty strings.

    Padding is the trailing commas, semicolons and whitespace left by spreadsheet exports, which
    may not match the file's delimiter. If ``repair_padding`` is false, padding is kept and only a
    carriage return is stripped from the end.
    """
    if repair_padding:
        return F.regexp_extract(line, rf"(?s)\A{_BOM}?+(.*[^,;\s])?", 1)
    return F.regexp_replace(line, rf"\A{_BOM}?+\s++\z|\A{_BOM}|\r\z", "")


def count_delimiters(text: Column, delimiter: Column) -> Column:
    """Count occurrences of the delimiter, including those inside quotes."""
    return F.length(text) - F.length(F.replace(text, delimiter))


def detect_delimiter(header: Column) -> Column:
    """Return the first of ``DELIMITERS`` found outside quotes, regardless of frequency, or null."""
    unquoted_text = F.regexp_replace(header, '"[^"]*"', "")
    return F.coalesce(*(F.when(unquoted_text.contains(d), d) for d in DELIMITERS))


def ends_inside_quotes(text: Column, delimiter: Column) -> Column:
    """Check whether otherwise well-formed text ends in an unclosed quoted field."""
    return text.contains('"') & F.concat(delimiter, text).rlike(_ENDS_INSIDE_QUOTES)


def may_end_inside_quotes(line: Column) -> Column:
    """Check whether a raw line could end inside a quoted field for any candidate delimiter."""
    open_quote_pattern = rf"(?<![^{''.join(DELIMITERS)}{_BOM}]){_OPEN_QUOTED_FIELD}\z"
    return line.contains('"') & line.rlike(open_quote_pattern)


def is_well_formed(text: Column, delimiter: Column) -> Column:
    """Check that every quoted field closes immediately before a delimiter or the end of the line."""
    return F.concat(delimiter, text).rlike(_WELL_FORMED)


def split_fields(text: Column, delimiter: Column) -> Column:
    """Split a line into fields, preserving quotes. Return null if the line is malformed."""
    escaped_delimiter = F.when(delimiter == "|", r"\|").otherwise(delimiter)
    quote_aware_fields = F.regexp_extract_all(
        F.concat(delimiter, text), F.lit(_NEXT_FIELD), 2
    )
    plain_fields = F.when(~text.contains('"'), F.split(text, escaped_delimiter))
    return plain_fields.when(is_well_formed(text, delimiter), quote_aware_fields)


def unquote(field: Column) -> Column:
    """Strip the enclosing quotes from a ``split_fields`` field and unescape its doubled quotes."""
    unescaped = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unescaped).otherwise(field)
