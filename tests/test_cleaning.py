"""Tests for cleaning individual field values. The malformed inputs are synthetic."""

from datetime import datetime, timedelta, timezone
from decimal import Decimal
from itertools import product
from random import Random

from orderlake import schema
from orderlake.operators import clean
from tests import brute_force
from tests.helpers import RUN_TIME, configured, make_df, collect_tuples


def extracted(spark, values):
    """Build a DataFrame with one row per value, repeating it in all six order columns."""
    return make_df(
        spark, [("f", n, *[v] * 6) for n, v in enumerate(values)], schema.EXTRACTED
    )


def generate_mutations(samples, alphabet, count=4000):
    random = Random(0)
    for _ in range(count):
        text = random.choice(samples)
        for _ in range(random.randint(0, 2)):
            pos = random.randint(0, len(text))
            text = (
                text[:pos]
                + random.choice(alphabet)
                + text[pos + random.randint(0, 1) :]
            )
        yield text


def parse_prices(spark, values):
    cleaned_df = clean.clean_numbers(extracted(spark, values)).orderBy("row_no")
    return [
        None if imputed else price
        for price, imputed in collect_tuples(cleaned_df, "price", "price_filled")
    ]


def parse_dates(spark, values):
    cleaned_df = clean.clean_dates(extracted(spark, values), RUN_TIME).orderBy("row_no")
    return [
        None if imputed else date
        for date, imputed in collect_tuples(cleaned_df, "order_date", "date_imputed")
    ]


def test_clean_ids_removes_only_whitespace(spark):
    expected = {
        "A 1": "A1",
        "\tA\u00a01\u3000\x1f\x85": "A1",
        "007": "007",
        "None": "None",
        "a\u200bb": "a\u200bb",
        "Null": "Null",
        "N U L L": None,
        "#N/A N/A": None,
        "  ": None,
        None: None,
    }
    cleaned_df = clean.clean_ids(extracted(spark, expected)).orderBy("row_no")
    assert collect_tuples(cleaned_df, "order_id", "complete") == [
        (v, bool(v)) for v in expected.values()
    ]


def test_clean_ids_matches_python_whitespace_definition(spark):
    values = [f"a{chr(code_point)}b" for code_point in range(0x3100)]
    cleaned_df = clean.clean_ids(extracted(spark, values)).orderBy("row_no")
    assert collect_tuples(cleaned_df, "product_id") == [
        (brute_force.clean_id(v),) for v in values
    ]


def test_numbers_are_parsed_leniently(spark):
    expected = {
        "12,5": "12.5",
        "1 234,5": "1234.5",
        "1,234": "1.234",
        "\u00a0- 2\t": "-2",
        "1e3": "1000",
        "5.": "5",
        "0": "0",
        "0.00005": "0.0001",
        "-0.00005": "-0.0001",
        "0.0000" + "4" * 60: "0",
        "0" * 60 + "7": "7",
        "9999999999999999.99994": "9999999999999999.9999",
        "0e77": "0",
        "0e99999999999": "0",
        "1e-99999999999": "0",
        "1e0000000002": "100",
    }
    assert parse_prices(spark, expected) == [Decimal(v) for v in expected.values()]


def test_invalid_numbers_default_to_zero_and_are_flagged(spark):
    values = [
        None,
        "",
        "1,234.56",
        "$5",
        "1d",
        "inf",
        "NaN",
        "1\u00a0000",
        "１２",
        ".",
        "1e",
        "1e16",
    ]
    values += ["9999999999999999.99995", "1e2147483647", "1e99999999999"]
    cleaned_df = clean.clean_numbers(extracted(spark, values))
    assert collect_tuples(cleaned_df, "price", "price_filled") == [(0, True)] * len(
        values
    )


def test_numbers_match_decimal_arithmetic(spark):
    samples = [
        "12.5",
        "-0,00005",
        "9999999999.99994",
        "1.5e9",
        "4E-5",
        " 1 000,25 ",
        ".5",
    ]
    values = list(generate_mutations(samples, [*"0159.,+-eE \t\n\u00a0x", ""]))
    cleaned_df = clean.clean_numbers(extracted(spark, values)).orderBy("row_no")
    for value, (quantity, imputed) in zip(
        values, collect_tuples(cleaned_df, "quantity", "quantity_filled")
    ):
        expected = brute_force.parse_number(value, 10**10)
        assert (quantity, imputed) == (expected or 0, expected is None), value


def test_parses_supported_date_formats(spark):
    feb_3 = datetime(2024, 2, 3)
    expected = {
        **dict.fromkeys(["2024-2-3", "20240203", "2024/02/03"], feb_3),
        **dict.fromkeys(["Feb 3, 2024", " 3 fEB 2024\t"], feb_3),
        "03/04/2024": datetime(2024, 3, 4),
        "13/04/2024": datetime(2024, 4, 13),
        "2024-03-10 02:30": datetime(2024, 3, 10, 2, 30),
        "2024-02-03T00:00:00.000001Z": feb_3 + timedelta(microseconds=1),
        "2024-02-03T05:30+05:30": feb_3,
        "2024-02-02 23:30:00-00:30": feb_3,
        "1678-01-01T00:00+01:00": datetime(1677, 12, 31, 23),
        **dict.fromkeys(["2024-02-30", "1677-12-31", "2262-01-01", "2024-02-03 24:00"]),
        **dict.fromkeys(["2024", "x"]),
        **dict.fromkeys(
            ["February 3, 2024", "2024-02-03Z", "2024-02-03 1:00", "3 Foo 2024", None]
        ),
    }
    assert dict(zip(expected, parse_dates(spark, expected))) == expected


def test_date_parsing_matches_python_reference(spark):
    samples = [
        "2024-02-29",
        "2024-1-5 23:59:59.5",
        "2023-12-31T10:00-11:30",
        "20240229",
    ]
    samples += [
        "1/13/2024",
        "2261/12/31",
        "30/11/1678",
        "12/11/2024",
        "Sep 30, 2024",
        "1 may 2024",
    ]
    values = list(generate_mutations(samples, [*"0012369-/:.,+TZ \n\u2009a", ""]))
    expected = {value: brute_force.parse_date(value) for value in values}
    assert dict(zip(values, parse_dates(spark, values))) == expected


def test_parses_supported_time_formats(spark):
    formats = product(
        " T", ["", ":07", ":07.5", ":07.123456"], ["", "Z", "+02:00", "-11:30"]
    )
    values = [
        f"2024-01-01{separator}10:00{seconds}{zone}"
        for separator, seconds, zone in formats
    ]
    expected = [brute_force.parse_date(value) for value in values]
    assert all(expected) and parse_dates(spark, values) == expected


def test_timezone_aware_run_time_is_converted_to_utc(spark):
    run_time = datetime(2025, 1, 15, 2, tzinfo=timezone(timedelta(hours=2)))
    cleaned_df = clean.clean_dates(extracted(spark, ["?"]), run_time)
    assert collect_tuples(cleaned_df, "order_date") == [(RUN_TIME,)]


def test_each_row_is_cleaned_or_rejected_with_raw_values(spark):
    rows = [
        ("f", 1, " 1", "c", "p", "x", None, "never"),
        ("f", 2, "", "c", " NA ", " 1 ", "", None),
        ("f", 3, "1", None, "p", "1", "1", "2024-01-01"),
    ]
    raw_df = make_df(spark, rows, schema.EXTRACTED)
    valid_df = clean.clean_orders(raw_df, RUN_TIME)
    assert collect_tuples(valid_df, *schema.ORDER_COLUMNS) == [
        ("1", "c", "p", 0, 0, RUN_TIME)
    ]
    rejected = collect_tuples(clean.rejected_orders(raw_df).orderBy("row_no"))
    assert rejected == [(*rows[1], "order_id,product_id"), (*rows[2], "customer_id")]


def test_cleaning_does_not_depend_on_ansi_mode(spark):
    values = ["1e99", "x", "2024-13-01", "2024-01-01T00:00+23:59", "7,5", None]
    ansi_rows = collect_tuples(
        clean.clean_values(extracted(spark, values), RUN_TIME).orderBy("row_no")
    )
    with configured(spark, {"spark.sql.ansi.enabled": "false"}):
        non_ansi_rows = collect_tuples(
            clean.clean_values(extracted(spark, values), RUN_TIME).orderBy("row_no")
        )
    assert non_ansi_rows == ansi_rows
