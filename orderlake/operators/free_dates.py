"""Parse free-form dates written in mixed formats.

Values are tokenized instead of matched against complete formats. The time, time zone and stop words
are stripped, leaving at most one month name and up to three numbers, which are identified by their
digit counts. Any other word makes the value unparseable, so free text is not mistaken for a date.
"""

import json
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions.dates import form_pattern, has_plausible_year, year_first
from orderlake.functions.periods import timestamp_literal
from orderlake.functions.text import collapse_white_space
from orderlake.operators.lookup import LookupTable
from orderlake.operators.tuning import add_codegen_barrier, repartition_small_input
from orderlake.sources.scratch import materialize

# Month names and abbreviations in English, German, French, Spanish, Portuguese and Italian.
MONTH_NAMES = (
    "january jan januar janvier janv enero ene janeiro gennaio gen",
    "february feb februar février févr febrero fevereiro fev febbraio",
    "march mar märz mär mars marzo março",
    "april apr avril avr abril abr aprile",
    "may mai mayo maio maggio mag",
    "june jun juni juin junio junho giugno giu",
    "july jul juli juillet juil julio julho luglio lug",
    "august aug août agosto ago",
    "september sep sept septembre septiembre setembro settembre set",
    "october oct oktober okt octobre octubre outubro out ottobre ott",
    "november nov novembre noviembre novembro",
    "december dec dezember dez décembre déc diciembre dic dezembro dicembre",
)

# UTC offset in hours by time zone abbreviation. Ambiguous ones, such as CST, are North American.
ZONE_HOURS = {
    "z": 0,
    "utc": 0,
    "gmt": 0,
    "cet": 1,
    "cest": 2,
    "eet": 2,
    "eest": 3,
    "jst": 9,
    "brt": -3,
    "edt": -4,
    "est": -5,
    "cdt": -5,
    "cst": -6,
    "mdt": -6,
    "mst": -7,
    "pdt": -7,
    "pst": -8,
}

MONTH_FIRST = "month_first"
DAY_FIRST = "day_first"

# Candidate formats in priority order. A month name becomes a leading month number prefixed by "m".
_STYLE_OF_FORM = {
    "m{M} {d} {y}": "month_name",
    "m{M} {yyyy} {d}": "month_name",
    "m{M} {yyyy}": "month_only",
    "{yyyy} {M} {d}": "year_first",
    "{M} {d} {y}": MONTH_FIRST,
    "{d} {M} {y}": DAY_FIRST,
    "{yyyy}{MM}{dd}": "compact",
    "{yyyy} {M}": "month_only",
    "{M} {yyyy}": "month_only",
}

# A date and time without separators, such as 20240203T143000.
_BASIC_TIME = r"\A(\d{8})[t _]?(\d\d)(\d\d)(\d\d)(?!\d)"

# A time of day is an hour with minutes, AM/PM, or both. Its eight capture groups are the hour,
# minute, second, AM/PM marker, zone name, and the sign, hours and minutes of the offset.
_HOUR = r"(?:(?<=\d)t|(?<![\d:]))(\d\d?)"
_MINUTE_SECOND = r"[:h](\d\d)(?::([0-5]\d(?:\.\d{1,6})?)(?:(?<=\.\d{6})\d+)?)?"
_AM_PM = r" ?([ap])\.?m\b\.?"
_ZONE = rf" ?({'|'.join(ZONE_HOURS)})\b"
_OFFSET = r" ?([+-])([01]\d|2[0-3]|\d)(?::?([0-5]\d))?(?!\d)"
_TIME = (
    rf"{_HOUR}(?:{_MINUTE_SECOND}|(?= ?[ap]\.?m\b))(?!\d)"
    rf"(?:{_AM_PM})?(?:{_ZONE})?(?:{_OFFSET})?"
)

# Tokens to ignore: ordinal suffixes, CJK year/month/day markers, and stop words.
_ORDINAL = r"(?<=\d)(?:st|nd|rd|th|er|º)"
_WEEKDAY = r"(?:mon|tues?|wed(?:nes)?|thu(?:rs?)?|fri|sat(?:ur)?|sun)(?:day)?"
_STOP_WORD = rf"(?<!\p{{L}})(?:the|of|at|on|de|del|{_WEEKDAY})"
_FILLERS = rf"(?:{_ORDINAL}|{_STOP_WORD})(?!\p{{L}})|[年月日년월일]"

_PARTS_ONLY = r"\A[ ,.]*+(?:[\d\p{L}]++[ ,./'_-]*+){1,3}\z"
_SPREADSHEET_SERIAL_DATE = r"\A[2-6]\d{4}(?:\.\d{1,12})?\z"
_UNIX_TIME = r"\A1\d{9}(?:\d{3})?\z"
_DAY_COULD_BE_MONTH = r"\A(\d{4})-(\d++)-(1[0-2]|0?\d)\z"

# Two-digit years at or above the pivot map to the 1900s, and those below it to the 2000s.
_CENTURY_PIVOT = "70"


def parse_mixed_format_dates(df: DataFrame, column: str) -> DataFrame:
    """Parse each date string in ``column`` independently of the other rows.

    Adds ``reading``, the UTC timestamp or null, and ``style``, the detected format. An ambiguous
    value such as 03/04/2024 is parsed month-first, with the day-first result in ``other_reading``.
    """
    text, date, parts, iso = map(F.col, ("_text", "_date", "_parts", "_iso"))
    normalized = F.lower(collapse_white_space(F.col(column)))
    # Fast path: most values contain no time or words, so they skip those expensive regexes.
    is_numeric_date = ~text.rlike(r"[:\p{L}]")
    without_time = F.regexp_replace(F.regexp_replace(text, _TIME, " "), _FILLERS, " ")
    time = F.when(is_numeric_date, "").otherwise(F.regexp_extract(text, _TIME, 0))
    time_parts = F.regexp_replace(time, f"t?{_TIME}", "$1,$2,$3,$4,$5,$6,$7,$8")
    styles = (
        F.when(parts.rlike(rf"\A{form_pattern(f)}\z"), s)
        for f, s in _STYLE_OF_FORM.items()
    )
    is_swappable = (F.col("_style") == MONTH_FIRST) & iso.rlike(_DAY_COULD_BE_MONTH)
    day_first_iso = F.regexp_replace(iso, _DAY_COULD_BE_MONTH, "$1-$3-$2")

    def build_timestamp(iso_date: Column) -> Column:
        return F.when(
            has_plausible_year(iso), iso_date.try_cast("timestamp_ntz") + F.col("_time")
        )

    tokenized_df = (
        add_codegen_barrier(df)
        .withColumn("_text", F.regexp_replace(normalized, _BASIC_TIME, "$1 $2:$3:$4"))
        .withColumn("_clock", F.split(time_parts, ","))
        .withColumn("_date", F.when(is_numeric_date, text).otherwise(without_time))
        .withColumn(
            "_parts", F.when(date.rlike(_PARTS_ONLY), _extract_date_parts(date))
        )
        .withColumn("_iso", year_first(parts, list(_STYLE_OF_FORM)))
        .withColumns(
            {
                "_iso": _complete_partial_date(iso),
                "_counted": _parse_numeric_timestamp(text),
            }
        )
    )
    with_time_df = add_codegen_barrier(tokenized_df).withColumn(
        "_time", _utc_time_interval(F.col("_clock"))
    )
    parsed_df = (
        add_codegen_barrier(with_time_df)
        .withColumn("_style", F.coalesce("_counted.style", *styles))
        .withColumn("reading", F.coalesce("_counted.moment", build_timestamp(iso)))
    )
    return parsed_df.select(
        *df.columns,
        "reading",
        F.when(is_swappable, build_timestamp(day_first_iso)).alias("other_reading"),
        F.when(F.col("reading").isNotNull(), F.col("_style")).alias("style"),
    )


def parse_dates_by_file(df: DataFrame, column: str) -> DataFrame:
    """Parse the dates in ``column``, adding ``reading``, ``style`` and ``is_ambiguous``.

    Ambiguous dates are resolved by majority vote per ``file_name``: they are parsed day-first if
    the file has more unambiguous day-first dates than month-first ones. ``df`` should therefore
    contain complete files.
    """
    parsed_df = materialize(parse_mixed_format_dates(df, column), "date-readings")
    style = F.col("style")
    day_first_timestamp = F.col("other_reading")
    is_ambiguous = F.coalesce(day_first_timestamp != F.col("reading"), F.lit(False))
    day_first_files_df = (
        parsed_df.filter(
            style.isin(DAY_FIRST, MONTH_FIRST) & day_first_timestamp.isNull()
        )
        .groupBy("file_name")
        .agg(
            (F.count_if(style == DAY_FIRST) > F.count_if(style == MONTH_FIRST)).alias(
                "swaps"
            )
        )
        .filter("swaps")
    )
    use_day_first = is_ambiguous & F.col("swaps")
    return (
        LookupTable(day_first_files_df, "day-first-files")
        .attach_to(parsed_df, ["file_name"], df.columns, "left")
        .select(
            *df.columns,
            F.when(use_day_first, day_first_timestamp)
            .otherwise(F.col("reading"))
            .alias("reading"),
            F.when(use_day_first, DAY_FIRST).otherwise(style).alias("style"),
            is_ambiguous.alias("is_ambiguous"),
        )
    )


def parse_free_form_dates(extracted_df: DataFrame, run_time: datetime) -> DataFrame:
    """Parse order dates with ``parse_dates_by_file``, falling back to ``run_time``.

    The raw string is kept in ``written``.
    """
    raw_dates_df = extracted_df.select(
        "file_name", "row_no", F.col("order_date").alias("written")
    )
    return parse_dates_by_file(repartition_small_input(raw_dates_df), "written").select(
        *raw_dates_df.columns,
        F.coalesce("reading", timestamp_literal(run_time)).alias("order_date"),
        "style",
        "is_ambiguous",
        F.col("reading").isNull().alias("date_imputed"),
    )


def _utc_time_interval(time_parts: Column) -> Column:
    """Return the interval from midnight UTC on the input date, or null if the time is invalid."""
    hour, minute, second, am_pm, zone, sign, offset_hour, offset_minute = (
        F.get(time_parts, index) for index in range(8)
    )

    def to_number(digits: Column, data_type: str = "int") -> Column:
        return F.concat_ws("", F.lit("0"), digits).cast(data_type)

    pm_offset = F.when(am_pm == "p", 12).otherwise(0)
    hour_24 = F.when(
        to_number(hour).between(1, 12), F.pmod(to_number(hour), 12) + pm_offset
    )
    hours = F.when(am_pm != "", hour_24).otherwise(to_number(hour))
    zone_offset = F.coalesce(_map_lookup(ZONE_HOURS, zone), F.lit(0)) * 60
    explicit_offset = (to_number(offset_hour) * 60 + to_number(offset_minute)) * F.when(
        sign == "-", -1
    ).otherwise(1)
    minutes = to_number(minute) - zone_offset - explicit_offset
    interval = F.make_dt_interval(
        F.lit(0), hours, minutes, to_number(second, "decimal(8,6)")
    )
    return F.when((hours < 24) & (to_number(minute) < 60), interval)


def _extract_date_parts(date: Column) -> Column:
    """Extract a date's numbers, prefixed by any named month; return null for any other word."""
    months = {
        name: n
        for n, names in enumerate(MONTH_NAMES, start=1)
        for name in names.split()
    }
    words = F.trim(F.regexp_replace(date, r"\P{L}+", " "))
    month = F.when(words == "", "").otherwise(
        F.concat(F.lit("m"), _map_lookup(months, words))
    )
    return F.trim(
        F.concat(month, F.lit(" "), F.trim(F.regexp_replace(date, r"\D+", " ")))
    )


def _complete_partial_date(iso: Column) -> Column:
    """Fill in a missing century or day in a year-month-day string."""
    century = F.when(iso < _CENTURY_PIVOT, "20").otherwise("19")
    has_two_digit_year = F.substring(iso, 3, 1) == "-"
    return F.concat_ws(
        "", F.when(has_two_digit_year, century), iso, F.when(iso.endswith("-"), "1")
    )


def _parse_numeric_timestamp(text: Column) -> Column:
    """Parse a spreadsheet serial date or Unix time into a struct of ``style`` and ``moment``."""

    def from_epoch(style: str, epoch: datetime, milliseconds: Column) -> Column:
        timestamp = F.timestamp_add(
            "MILLISECOND", milliseconds.cast("bigint"), timestamp_literal(epoch)
        )
        return F.struct(F.lit(style).alias("style"), timestamp.alias("moment"))

    whole_seconds = F.round(text.cast("double") * 86_400)
    spreadsheet = from_epoch(
        "spreadsheet_day", datetime(1899, 12, 30), whole_seconds * 1000
    )
    unix = from_epoch("unix_time", datetime(1970, 1, 1), F.rpad(text, 13, "0"))
    return F.when(text.rlike(_SPREADSHEET_SERIAL_DATE), spreadsheet).when(
        text.rlike(_UNIX_TIME), unix
    )


def _map_lookup(mapping: dict[str, int], key: Column) -> Column:
    """Look up ``key`` in ``mapping``. Spark constant-folds the JSON into a single map literal."""
    return F.try_element_at(
        F.from_json(F.lit(json.dumps(mapping)), "map<string,int>"), key
    )
