"""Tests for free-form date parsing, using synthetic date strings."""

from datetime import datetime, timedelta
from random import Random

from pyspark.sql import functions as F

from orderlake.operators.free_dates import (
    parse_free_form_dates,
    parse_mixed_format_dates,
)
from orderlake.queries import cleaning
from tests import brute_force
from tests.helpers import RUN_TIME, make_df, collect_tuples

FEB_THIRD = datetime(2024, 2, 3)


def parse_free_dates(spark, values):
    df = make_df(spark, [(value,) for value in values], "written string")
    return dict(
        collect_tuples(parse_mixed_format_dates(df, "written"), "written", "reading")
    )


def test_parses_mixed_date_formats(spark):
    values = [
        "February 3, 2024",
        "Saturday, the 3rd of February 2024",
        "03-Feb-24",
        "3FEB2024",
        "Feb. 3 '24",
        "2024 Feb 3",
        "2024.02.03",
        "2/3/24",
        "3. Februar 2024",
        "3 de febrero de 2024",
        "3\u00a0février\u00a02024",
        "2024年2月3日",
        "45325",
        "1706918400",
        "1706918400000",
    ]
    assert parse_free_dates(spark, values) == dict.fromkeys(values, FEB_THIRD)


def test_parses_times_and_time_zones(spark):
    expected_hours = {
        "Sat, 03 Feb 2024 14:30:00 +0100": 13.5,
        "Sat Feb  3 14:30:00 UTC 2024": 14.5,
        "Feb 3, 2024 at 2:30 p.m.": 14.5,
        "2/3/2024 12 AM": 0,
        "2/3/2024 12:00pm EST": 17,
        "2024-02-03 9:00 GMT-3": 12,
        "2024-02-03T14:30:00.000000999+05:30": 9,
        "20240203T143000Z": 14.5,
        "20240203143000": 14.5,
        "3 février 2024 14h30": 14.5,
        "45325.5": 12,
    }
    assert parse_free_dates(spark, expected_hours) == {
        v: FEB_THIRD + timedelta(hours=h) for v, h in expected_hours.items()
    }


def test_year_month_defaults_to_first_day(spark):
    values = ["Feb 2024", "2024-02", "2/2024"]
    assert parse_free_dates(spark, values) == dict.fromkeys(
        values, datetime(2024, 2, 1)
    )


def test_free_text_and_invalid_dates_parse_to_null(spark):
    values = [
        None,
        "",
        "soon",
        "may",
        "2024-02-03 late",
        "Feb 30 2024",
        "31/31/2024",
        "9999-12-31",
    ]
    values += [
        "2024-02-03 25:00",
        "2024-02-03 10:61",
        "2024-02-03 13pm",
        "12",
        "-1.#IND",
        "14:30",
    ]
    values += ["1 2 3 4", "99999999999999999999", "2024-02-03 10:00:61", "Feb Mar 2024"]
    assert parse_free_dates(spark, values) == dict.fromkeys(values)


def test_timestamps_round_trip_and_fixed_formats_match_reference_parser(spark):
    rng = Random(1)
    formats = [
        "%c",
        "%A %d %B %Y, %I:%M:%S %p",
        "%m-%d-%y %X",
        "%Y%m%d_%H%M%S",
        "%Y-%m-%dT%X",
    ]
    earliest = datetime(1990, 1, 1)
    timestamps = [
        earliest + timedelta(seconds=rng.randrange(2**31)) for _ in range(500)
    ]
    expected = {f"{ts:{fmt}}": ts for ts in timestamps for fmt in formats}
    fixed_formats = [
        "%d/%m/%Y",
        "%Y/%m/%d",
        "%Y%m%d",
        "%b %d, %Y",
        "%d %b %Y",
        "%Y-%m-%d %H:%M-09:30",
    ]
    date_strings = [f"{ts:{fmt}}" for ts in timestamps for fmt in fixed_formats]
    expected |= {text: brute_force.parse_date(text) for text in date_strings}
    assert parse_free_dates(spark, expected) == expected


def test_fuzzed_input_does_not_raise(spark):
    rng = Random(2)
    tokens = [
        *"0123456789٣-/:.,+ tzh'",
        "99",
        "2024",
        "feb",
        "pm",
        "utc",
        "10:30",
        "12345678901",
    ]
    values = {"".join(rng.choices(tokens, k=rng.randint(1, 9))) for _ in range(5000)}
    assert parse_free_dates(spark, values).keys() == values


def test_ambiguous_date_uses_day_month_order_inferred_from_file(spark):
    rows = [
        ("european", 1, "03.04.2024"),
        ("european", 2, "25.04.2024"),
        ("european", 3, "05.05.2024"),
        ("american", 1, "03/04/2024"),
        ("american", 2, "04/25/2024"),
        ("unknown", 1, "03/04/2024"),
    ]
    parsed_df = parse_free_form_dates(
        make_df(spark, rows, "file_name string, row_no bigint, order_date string"),
        RUN_TIME,
    )
    months = dict(
        collect_tuples(
            parsed_df.filter("is_ambiguous"), "file_name", F.month("order_date")
        )
    )
    assert months == {"european": 4, "american": 3, "unknown": 3}


def test_free_form_parser_preserves_unambiguous_sample_dates_and_imputes_fewer(
    spark, data_dir
):
    fixed_format_dates = {
        row[:2]: row[2:]
        for row in collect_tuples(cleaning.clean_dates(spark, data_dir))
    }
    free_form_rows = collect_tuples(cleaning.parse_free_form_dates(spark, data_dir))
    assert len(free_form_rows) == len(fixed_format_dates)
    for (
        file_name,
        row_no,
        raw_date,
        order_date,
        _,
        is_ambiguous,
        imputed,
    ) in free_form_rows:
        fixed_date, fixed_imputed = fixed_format_dates[file_name, row_no]
        if not fixed_imputed and not is_ambiguous:
            assert (order_date, imputed) == (fixed_date, False), raw_date
    assert sum(row[-1] for row in free_form_rows) < sum(
        imputed for _, imputed in fixed_format_dates.values()
    )
