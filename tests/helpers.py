"""Helpers for building small test inputs and comparing results."""

import io
import math
from contextlib import contextmanager, redirect_stdout
from datetime import datetime
from decimal import Decimal
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from orderlake import schema, settings
from orderlake.sources.landing import LandingTables

RUN_TIME = datetime(2025, 1, 15)
HEADER = ",".join(schema.ORDER_COLUMNS)

# Forces tiny inputs through the large-scale code paths: salted joins and sliced groups.
LARGE_SCALE_CONF = {settings.BROADCAST_BYTES.name: -1, settings.MIN_SLICE_ROWS.name: 3}


@contextmanager
def configured(spark, config):
    original_config = {name: spark.conf.get(name, None) for name in config}
    for name, value in config.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_config.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def make_arrow_table(rows, ddl):
    """Build an Arrow table from tuples. Decimals may be numbers or strings; timestamps may be strings."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(ddl))

    def convert(value, data_type):
        if value is not None and pa.types.is_decimal(data_type):
            return Decimal(str(value))
        if isinstance(value, str) and pa.types.is_timestamp(data_type):
            return datetime.fromisoformat(value)
        return value

    records = [
        {c.name: convert(v, c.type) for c, v in zip(arrow_schema, r, strict=True)}
        for r in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(spark, rows, ddl):
    return spark.createDataFrame(make_arrow_table(rows, ddl), StructType.fromDDL(ddl))


def make_orders_df(spark, rows):
    return make_df(spark, rows, schema.ORDERS)


def make_updates_df(spark, rows):
    return make_df(spark, rows, schema.UPDATES)


def make_landing_zone(spark, files):
    """Build landing tables from a mapping of file names to lines."""
    file_rows = [(name, RUN_TIME) for name in files]
    line_rows = [
        (name, n, line)
        for name, lines in files.items()
        for n, line in enumerate(lines, 1)
    ]
    return LandingTables(
        make_df(spark, file_rows, schema.FILES), make_df(spark, line_rows, schema.LINES)
    )


def collect_tuples(df, *columns):
    """Collect a DataFrame as tuples, preserving row order."""
    table = (df.select(*columns) if columns else df).toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def sort_rows(rows):
    """Sort tuples in a deterministic, null-safe order, using floats only as tiebreakers."""

    def sort_key(row):
        floats_last = sorted(
            enumerate(row), key=lambda cell: isinstance(cell[1], float)
        )
        return [(index, value is not None, value) for index, value in floats_last]

    return sorted(rows, key=sort_key)


def collect_sorted(df, *columns):
    return sort_rows(collect_tuples(df, *columns))


def explain_plan(df, mode="simple"):
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def run_sql(data_dir, sql):
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(table_path)).create_view(table_path.stem)
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def assert_same_rows(actual, expected):
    def values_match(a, b):
        if isinstance(a, float) and isinstance(b, float):
            return math.isclose(a, b, rel_tol=1e-12, abs_tol=1e-12)
        return a == b

    for actual_row, expected_row in zip(sort_rows(actual), sort_rows(expected)):
        assert all(
            map(values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(result, data_dir, sql):
    columns, expected = run_sql(data_dir, sql)
    assert result.columns == columns
    assert_same_rows(collect_tuples(result), expected)


def write_files(folder, files):
    """Write text files under ``folder`` from a mapping of file names to lines."""
    for name, lines in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes("\n".join(lines).encode())


def update(order_id, price, arrived_at, day="2024-01-01", customer="c", row_no=1):
    """Build a cleaned update row for one unit of product ``p``."""
    return (order_id, customer, "p", 1, price, day, arrived_at, "f.csv", row_no)


def make_many_orders(spark):
    """Generate one order per customer, enough that a few updates are small relative to the table."""
    order_id = F.col("id").cast("string")
    return spark.range(50_000).select(
        order_id.alias("order_id"), F.md5(order_id).alias("customer_id")
    )


def list_data_files(folder):
    return sorted(Path(folder).rglob("part-*"))


def collect_prices(table):
    return dict(collect_tuples(table.read(), "order_id", "price"))


class SimulatedCrash(Exception):
    """Raised to simulate a crash in tests."""


def stop(*_):
    raise SimulatedCrash


def crash_after(max_calls, func):
    """Wrap ``func`` to raise ``SimulatedCrash`` after ``max_calls`` calls."""
    call_counter = count()
    return lambda *args, **kwargs: (
        func(*args, **kwargs) if next(call_counter) < max_calls else stop()
    )
