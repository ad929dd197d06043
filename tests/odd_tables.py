"""Generators for small edge-case input tables. All text is synthetic and deliberately corrupted."""

from datetime import datetime, timedelta
from random import Random

import pyarrow.parquet as pq

from orderlake.schema import ORDER_COLUMNS
from orderlake.sources.tables import TABLE_SCHEMAS
from tests.helpers import make_arrow_table

ORDER_IDS = (
    ["hot"] * 40
    + [f"o{n}" for n in range(80)]
    + ["007", "7", "O1", "ö", "\U0001f600", "～"]
)
CUSTOMERS = (
    ["big"] * 8
    + [f"c{n}" for n in range(12)]
    + ["C1", "01", "1", 'say "a"', "x,y", "é"]
)
PRODUCTS = (
    ["best"] * 4 + [f"p{n}" for n in range(8)] + ["P1", "\U0001f600", "～", 'tube-3"']
)
QUANTITIES = ["1", "1", "2", "3", "0", "-1", "2.5", "0.0001"]
PRICES = ["10", "10", "9.99", "12.5", "0", "-3", "0.0001", "100", "1", "123456.7891"]

RAW_IDS = [
    None,
    "",
    " ",
    "NULL",
    "N A",
    "#N/A N/A",
    "None",
    "o 1",
    "\xa0o2\t",
    "o\u200b3",
    "\x1f7",
]
RAW_NUMBERS = [
    None,
    "",
    "nan",
    "1,5",
    "1 234,5",
    "1,234.5",
    "$5",
    "1e2",
    "5.",
    ".5",
    "1e30",
    "\t2",
]
RAW_DATES = [
    None,
    "n/a",
    "soon",
    "2024-02-30",
    "2024-2-3",
    "20240203",
    "03/04/2024",
    "13/04/2024",
    "Feb 3, 2024",
    "3 FEB 2024",
    "2024-03-10 02:30",
    "2024-01-01T10:00Z",
    "2024-11-03T01:30:00.25",
    "2024-12-31T23:30:00-03:00",
    " 2024/1/9 ",
    "9999-12-31",
]


def write_edge_case_tables(output_dir, seed=7):
    random = Random(seed)
    file_names = [f"f{n:02}.csv" for n in range(24)] + [
        "B.csv",
        "ü (1).csv",
        "x.CSV",
        "sub/y.csv",
    ]
    files = {
        name: random_malformed_file(random, 150 if name == "f03.csv" else 12)
        for name in file_names
    }
    files |= {"blank.csv": ["", " ;,\r"], "none.csv": [], "one.csv": ["order_id", "1"]}
    files |= {f"copy{n}.csv": files["f05.csv"] for n in range(3)}
    files["mixed.csv"] = files["f05.csv"][::-1]
    files["returns.csv"] = [
        "\r".join([",".join(ORDER_COLUMNS), "r1,c,p", "r2,c,p"]),
        "r1,c,q\rr3",
    ]
    ledger_tasks = [
        (p, name)
        for name in [*files, "gone.csv"]
        for p in ("Extract", "Transform", "Load")
    ]
    timestamps = [
        None,
        "2024-03-10 01:59:59.5",
        "2024-03-10 03:00:01",
        "2024-11-03 01:30",
        "2025-01-02",
    ]
    uploads = [
        (
            n,
            datetime(2025, 1, random.randint(1, 5), random.choice([0, 9, 12, 15, 23])),
            None,
        )
        for n in range(14)
    ]
    tables = {
        "landing_files": [(name, random.choice(timestamps[1:])) for name in files],
        "landing_lines": _number_lines(
            random, {**files, "unlisted.csv": files["f05.csv"]}
        ),
        "task_ledger": [
            (f"{prefix}Data_{name}", random.choice(timestamps))
            for prefix, name in ledger_tasks
            if name != "f03.csv" and random.random() < 0.3
        ]
        + [("Tidy", None), ("loaddata_f01.csv", None)],
        "uploads": uploads,
        "upload_lines": _number_lines(
            random,
            {n: random_malformed_file(random, 10) if n % 3 else [] for n in range(15)},
        ),
        "extracted_orders": [
            (
                random.choice(file_names[:6] + ["f00.csv"] * 3),
                n,
                *random_raw_order(random),
            )
            for n in range(300)
        ],
        "order_updates": _random_update_rows(random, file_names[:9]),
        "order_facts": _random_fact_rows(random),
    }
    tables["free_form_orders"] = list(tables["extracted_orders"])
    for name, rows in tables.items():
        random.shuffle(rows)
        pq.write_table(
            make_arrow_table(rows, TABLE_SCHEMAS[name]), f"{output_dir}/{name}.parquet"
        )


def write_empty_tables(output_dir):
    for name, ddl in TABLE_SCHEMAS.items():
        pq.write_table(make_arrow_table([], ddl), f"{output_dir}/{name}.parquet")


def random_raw_order(random):
    def sample_value(clean_values, dirty_values):
        return random.choice(clean_values if random.random() < 0.85 else dirty_values)

    ids = [
        sample_value(clean_values, RAW_IDS)
        for clean_values in (ORDER_IDS, CUSTOMERS, PRODUCTS)
    ]
    numbers = [
        sample_value(clean_values, RAW_NUMBERS) for clean_values in (QUANTITIES, PRICES)
    ]
    return [*ids, *numbers, random.choice(RAW_DATES)]


def random_malformed_file(random, max_records):
    """Return CSV lines with a random dialect and column order, including malformed records."""
    delimiter = random.choice(",,,;;\t |:~")
    padding = random.choice(["", "", "\r", ";;;", ",,", " \t\r"])
    columns = random.sample(ORDER_COLUMNS, random.choice([6, 6, 6, 5]))
    columns += random.choice([[], [], ["note"], ["price"], ["", "note"]])

    def format_field(value):
        value = value or ""
        should_quote = delimiter in value or random.random() < 0.15
        return '"' + value.replace('"', '""') + '"' if should_quote else value

    header_names = [random.choice([c, c.upper(), f"{c.title()} "]) for c in columns]
    header = random.choice(["", "\ufeff"]) + delimiter.join(
        map(format_field, header_names)
    )
    lines = random.choice([[], [], ["", ";;"]]) + [header]
    for _ in range(random.randint(max_records // 2, max_records)):
        values = dict(
            zip(ORDER_COLUMNS, random_raw_order(random)),
            note=random.choice(["ok", "a\n\nb;"]),
        )
        line = delimiter.join(format_field(values.get(c)) for c in columns)
        malformed_lines = [
            "",
            header,
            line[: len(line) // 2],
            line + f"{delimiter}x" * 3,
            f'"a"b{line}',
        ]
        lines += (
            line if random.random() < 0.8 else random.choice(malformed_lines)
        ).split("\n")
    return [line + padding for line in lines]


def _number_lines(random, files):
    """Number each file's lines from 1, leaving gaps in about half of the files."""
    rows = []
    for key, lines in files.items():
        line_no = 1
        increments = random.choice([[1], [1, 2, 1000]])
        for line in lines:
            rows.append((key, line_no, line))
            line_no += random.choice(increments)
    return rows


def _random_order_values(random):
    day = datetime(2023, 10, 1) + timedelta(
        days=random.choice([0, 0, *range(0, 500, 3)])
    )
    timestamp = day + random.choice(
        [timedelta(0), timedelta(hours=2.5), timedelta(microseconds=-1)]
    )
    return [
        random.choice(pool) for pool in (CUSTOMERS, PRODUCTS, QUANTITIES, PRICES)
    ] + [timestamp]


def _random_fact_rows(random):
    ids = sorted(set(ORDER_IDS))[::2] + [f"s{n}" for n in range(260)] + [""]
    duplicate_values = [_random_order_values(random) for _ in range(4)]
    rows = []
    for order_id in ids:
        values = (
            random.choice(duplicate_values)
            if random.random() < 0.1
            else _random_order_values(random)
        )
        rows.append(
            (order_id, *(None if random.random() < 0.07 else v for v in values))
        )
    return [
        *rows,
        ("void", None, None, None, None, None),
        ("early", "", "", 1, None, "2023-01-31"),
    ]


def _random_update_rows(random, file_names):
    timestamps = [
        "2024-11-03 01:30",
        "2024-12-01 06:00",
        "2024-12-01 06:00:00.000001",
        "2025-01-10",
    ]
    duplicate_values = [_random_order_values(random) for _ in range(2)]
    rows = []
    for row_no in range(200):
        values = (
            random.choice(duplicate_values)
            if random.random() < 0.5
            else _random_order_values(random)
        )
        source_metadata = (random.choice(timestamps), random.choice(file_names), row_no)
        rows.append((random.choice(ORDER_IDS), *values, *source_metadata))
    account_chain = random.sample(range(30), 30)
    for edge_index, edge in enumerate(zip(account_chain, account_chain[1:])):
        for side, account in enumerate(edge):
            values = [f"account{account}", *duplicate_values[0][1:]]
            rows.append(
                (
                    f"link{edge_index}",
                    *values,
                    timestamps[0],
                    f"link{side}.csv",
                    edge_index,
                )
            )
    return rows
