"""Expressions for parsing order dates in a fixed set of formats.

A single regex normalizes any supported format to year-month-day, which is then cast. Trying each
format in turn would raise and catch an exception on every mismatch, and would depend on the
session time zone.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderlake.functions.text import WHITE_SPACE

# Formats in priority order. Months above 12 do not match, so 13/04/2024 is parsed as day-first.
DATE_FORMS = (
    "{yyyy}-{M}-{d}{time}",
    "{yyyy}{MM}{dd}",
    "{yyyy}/{M}/{d}",
    "{M}/{d}/{yyyy}",
    "{d}/{M}/{yyyy}",
    "{MMM} {d}, {yyyy}",
    "{d} {MMM} {yyyy}",
)

MONTH_ABBREVIATIONS = "jan,feb,mar,apr,may,jun,jul,aug,sep,oct,nov,dec"

# Years outside this range are sentinel values such as 0001 or 9999, not real order dates.
FIRST_YEAR = 1678
LAST_YEAR = 2261

_HOUR_MINUTE = r"(?:[01]\d|2[0-3]):[0-5]\d"
_TIME = (
    rf"(?:[ T]{_HOUR_MINUTE}(?::[0-5]\d(?:\.\d{{1,6}})?)?(?:Z|[+-]{_HOUR_MINUTE})?)?"
)

# Maps each format placeholder to its date component and regex.
_PLACEHOLDERS = {
    "yyyy": ("year", r"\d{4}"),
    "y": ("year", r"\d{4}|\d\d"),
    "M": ("month", r"1[0-2]|0?\d"),
    "MM": ("month", r"\d\d"),
    "MMM": ("month", r"[A-Za-z]{3}"),
    "d": ("day", r"\d\d?"),
    "dd": ("day", r"\d\d"),
    "time": ("time", _TIME),
}


def form_pattern(date_format: str) -> str:
    """Build the regex for a date format, with one capture group per placeholder."""
    return date_format.format(
        **{name: f"({pattern})" for name, (_, pattern) in _PLACEHOLDERS.items()}
    )


def year_first(raw: Column, formats: Sequence[str] = DATE_FORMS) -> Column:
    """Normalize a date to year-month-day, keeping any time. Return ``--`` if no format matches."""
    formats_pattern = "|".join(map(form_pattern, formats))
    components = [
        _PLACEHOLDERS[name][0] for name in re.findall(r"{(\w+)}", "".join(formats))
    ]

    # Groups from unmatched formats are empty, so concatenating a component's groups gives its value.
    def build_group_refs(component: str) -> str:
        return "".join(
            f"${group}"
            for group, name in enumerate(components, start=1)
            if name == component
        )

    pattern = rf"(?s)\A(?:{WHITE_SPACE}*+(?:{formats_pattern}){WHITE_SPACE}*+\z|.*)"
    replacement = f"{build_group_refs('year')}-{build_group_refs('month')}-{build_group_refs('day')}{build_group_refs('time')}"
    return F.regexp_replace(raw, pattern, replacement)


def has_plausible_year(text: Column) -> Column:
    """Check whether ``year_first`` output has a year from ``FIRST_YEAR`` to ``LAST_YEAR``."""
    return (text >= str(FIRST_YEAR)) & (text < str(LAST_YEAR + 1))


def number_the_month(text: Column) -> Column:
    """Replace a month name in ``year_first`` output with its number, or 0 if unrecognized."""
    month_name = F.substring(text, 6, 3)
    month_number = F.find_in_set(F.lower(month_name), F.lit(MONTH_ABBREVIATIONS))
    return F.when(
        month_name >= "A", F.replace(text, month_name, month_number.cast("string"))
    ).otherwise(text)


def parse_iso(iso: Column) -> Column:
    """Parse ``year_first`` output with a numeric month as UTC ``timestamp_ntz``; null if invalid."""
    suffix = F.substring(iso, -6, 6)
    has_offset = (F.octet_length(iso) > len("yyyy-MM-dd")) & F.substring(
        suffix, 1, 1
    ).isin("+", "-")
    local_ts = F.substring(iso, 1, F.length(iso) - 6).try_cast("timestamp_ntz")
    offset_adjusted_ts = local_ts - suffix.try_cast("interval hour to minute")
    # Strip Z: the cast only accepts a time zone after seconds, and UTC needs no adjustment.
    utc_ts = F.rtrim(iso, F.lit("Z")).try_cast("timestamp_ntz")
    parsed_ts = F.when(has_offset, offset_adjusted_ts).otherwise(utc_ts)
    return F.when(has_plausible_year(iso), parsed_ts)
