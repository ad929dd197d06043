"""Tests for CSV extraction. The malformed lines are synthetic."""

from random import Random

import pytest

from orderlake.operators.extract import CsvFiles
from orderlake.operators.profile import profile_files
from orderlake.quality.files import resent_files
from orderlake.queries import extraction, inputs
from tests import brute_force
from tests.helpers import (
    HEADER,
    sort_rows,
    make_landing_zone,
    collect_sorted,
    collect_tuples,
)
from tests.odd_tables import random_malformed_file


def csv_files(spark, files, multiline=False):
    landing = make_landing_zone(spark, files)
    return CsvFiles(landing.files, landing.lines, multiline=multiline)


def expected_rows(files, multiline):
    return sort_rows(
        (name, row_no, *row)
        for name, lines in files.items()
        for row_no, row in enumerate(
            brute_force.extract_records(lines, multiline), start=1
        )
    )


def test_profile_detects_header_delimiter_and_column_count(spark):
    landing = make_landing_zone(
        spark,
        {
            "padded.csv": ["", ";;\r", "\ufeffa;b,,,\r", "1;2"],
            "unnamed.csv": ["a,b,,"],
            "rare.csv": ["a;b;c;d, e"],
            "quoted.csv": ['"a, b"|c'],
            "one.csv": ["a~b"],
            "broken.csv": ['"a"x,b'],
            "blank.csv": [" ", ",,"],
            "zero.csv": [],
            "upper.CSV": ["a,b"],
            "sub/deep.csv": ["a,b"],
        },
    )
    profile = profile_files(landing.files, landing.lines)
    assert collect_sorted(
        profile, "file_name", "status", "header", "delimiter", "width"
    ) == [
        ("blank.csv", "empty", None, None, None),
        ("broken.csv", "unreadable", '"a"x,b', None, None),
        ("one.csv", "unreadable", "a~b", None, None),
        ("padded.csv", "ok", "a;b", ";", 2),
        ("quoted.csv", "ok", '"a, b"|c', "|", 2),
        ("rare.csv", "ok", "a;b;c;d, e", ",", 2),
        ("unnamed.csv", "ok", "a,b", ",", 4),
        ("zero.csv", "empty", None, None, None),
    ]


def test_accepts_missing_fields_and_rejects_extra_fields_or_bad_quoting(spark):
    header = " PRICE ,note,Order_Id,price"
    lines = [header, '"12,5",x,"a""b",9', "1", 'NULL,,3"', "1,2,3,4,5", '"1"x']
    csv = csv_files(spark, {"f.csv": lines})
    assert collect_sorted(
        csv.numbered_rows(), "row_no", "order_id", "price", "quantity"
    ) == [
        (1, 'a"b', "12,5", None),
        (2, None, "1", None),
        (3, '3"', None, None),
    ]
    assert collect_sorted(csv.bad_lines()) == [
        ("f.csv", 5, "too_wide", 5, "1,2,3,4,5"),
        ("f.csv", 6, "broken_quote", None, '"1"x'),
    ]


@pytest.mark.parametrize("multiline", [False, True])
def test_malformed_files_match_sequential_reader(spark, at_any_size, multiline):
    random = Random(3)
    files = {f"odd{n}.csv": random_malformed_file(random, 30) for n in range(40)}
    for n, delimiter in enumerate(",\t; :|" * 10):
        fragments = [
            '"',
            '"',
            '""',
            delimiter,
            delimiter,
            "a",
            "b",
            ";",
            " ",
            "\r",
            "\ufeff",
        ]
        n_lines = 30 if n else 3000
        fuzzed_lines = [
            "".join(random.choices(fragments, k=random.randint(0, 6)))
            for _ in range(n_lines)
        ]
        files[f"noise{n}.csv"] = [HEADER.replace(",", delimiter), *fuzzed_lines]
    rows = csv_files(spark, files, multiline=multiline).numbered_rows()
    assert collect_sorted(rows) == expected_rows(files, multiline)


def test_multiline_fields_keep_blank_lines_and_padding(spark):
    lines = ["order_id;price", '"a;;\r', "", 'b";2;;\r', '"never closed;3', "c;4"]
    rows = csv_files(spark, {"f.csv": lines}, multiline=True).numbered_rows()
    assert collect_tuples(rows, "row_no", "order_id", "price") == [
        (1, "a;;\r\n\nb", "2")
    ]


def test_multiline_record_with_extra_fields_is_rejected_without_reassembly(spark):
    lines = ["order_id,price", '"stray', *["a,1"] * 50, 'closed",2,3', "b,4"]
    csv = csv_files(spark, {"f.csv": lines}, multiline=True)
    assert collect_tuples(csv.rows(), "order_id") == [("b",)]
    assert collect_tuples(csv.bad_lines(), "line_no", "line") == [(2, '"stray')]


def test_multiline_sample_files_match_sequential_reader(spark, data_dir):
    landing = inputs.landing(spark, data_dir)
    files = {name: [] for (name,) in collect_tuples(landing.files, "file_name")}
    for name, _, line in collect_sorted(landing.lines):
        files.get(name, []).append(line)
    rows = extraction.extract_multiline_orders(spark, data_dir)
    assert collect_sorted(rows) == expected_rows(files, multiline=True)


def test_very_long_lines_are_not_truncated(spark):
    value_with_quotes = 'x"' * 200_000
    plain_value = "y" * 400_000
    lines = [
        HEADER,
        '"' + value_with_quotes.replace('"', '""') + f'",{plain_value}',
        '"a",' * 100_000 + "b",
    ]
    csv = csv_files(spark, {"f.csv": lines})
    assert collect_tuples(csv.rows(), "order_id", "customer_id") == [
        (value_with_quotes, plain_value)
    ]
    assert collect_tuples(csv.bad_lines(), "field_count") == [(100_001,)]


def test_duplicate_file_detection_requires_identical_lines_in_same_order(spark):
    contents = {
        "a": "xyy",
        "b": "xyy",
        "c": "yxy",
        "d": "xzz",
        "e": "x",
        "f": "",
        "g": "",
    }
    landing = make_landing_zone(
        spark, {f"{name}.csv": list(lines) for name, lines in contents.items()}
    )
    assert collect_tuples(resent_files(landing.files, landing.lines)) == [
        ("b.csv", "a.csv", 3, 2)
    ]
