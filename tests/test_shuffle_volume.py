"""Updates too large to broadcast must not trigger a full shuffle of the order table."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from orderlake import settings
from orderlake.operators.merge import merge_rows
from orderlake.queries import loading, merging, streams
from orderlake.sources.tables import TABLE_SCHEMAS
from tests.helpers import HEADER, make_arrow_table, configured, update

STORED_ROW_COUNT = 10_000

LARGE_TABLE_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "2",
    settings.PART_BYTES.name: "10000",
}


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Write synthetic orders, plus updates to 1% of them in every input format."""
    tables_dir = tmp_path_factory.mktemp("corrected-tables")
    day = "2024-01-01"
    order_ids = [str(n) for n in range(STORED_ROW_COUNT)]
    updated_ids = list(enumerate(order_ids[::100], 2))
    raw_rows = [
        ("f.csv", n, order_id, "c", "p", "1", "2", day) for n, order_id in updated_ids
    ]
    rows_by_table = {
        "order_facts": [(order_id, "c", "p", 1, 1, day) for order_id in order_ids],
        "order_updates": [
            update(order_id, 2, day, row_no=n) for n, order_id in updated_ids
        ],
        "extracted_orders": raw_rows,
        "free_form_orders": raw_rows,
        "landing_files": [("f.csv", "2025-01-01")],
        "landing_lines": [
            ("f.csv", 1, HEADER),
            *((*row[:2], ",".join(row[2:])) for row in raw_rows),
        ],
        "task_ledger": [],
    }
    for name, rows in rows_by_table.items():
        pq.write_table(
            make_arrow_table(rows, TABLE_SCHEMAS[name]), tables_dir / f"{name}.parquet"
        )
    return str(tables_dir)


def measure_shuffle_rows(df):
    """Execute a DataFrame and yield the number of records written by each shuffle."""
    execution = df._jdf.queryExecution()
    execution.toRdd().count()
    nodes = [execution.executedPlan()]
    for node in nodes:
        nodes.extend(map(node.children().apply, range(node.children().size())))
        if node.nodeName() == "Exchange":
            yield node.metrics().apply("shuffleRecordsWritten").value()


@pytest.fixture
def total_with_small_shuffles(spark, tables, monkeypatch):
    """Return a function that runs a query and sums a column of its result.

    The function also asserts that every shuffle is small, including those in intermediate writes.
    """
    shuffle_sizes = []

    def track_shuffles(write):
        return lambda writer, path: shuffle_sizes.extend(
            measure_shuffle_rows(writer._df)
        ) or write(writer, path)

    for name in ("save", "parquet"):
        monkeypatch.setattr(
            DataFrameWriter, name, track_shuffles(getattr(DataFrameWriter, name))
        )

    def run_and_sum(query, column):
        with configured(spark, LARGE_TABLE_CONF):
            result_df = query(spark, tables)
            assert (
                max(*shuffle_sizes, *measure_shuffle_rows(result_df))
                < STORED_ROW_COUNT / 4
            )
            return result_df.agg(F.sum(column)).first()[0]

    return run_and_sum


@pytest.mark.parametrize("filter_bytes", [0, 4096, 2**26])
def test_merge_is_exact_for_any_key_filter_size(spark, filter_bytes):
    stored_df = spark.range(5000).select(
        F.nullifzero("id").alias("key"), F.lit(0).alias("at")
    )
    updates_df = spark.range(0, 6000, 5).select(
        F.nullifzero("id").alias("key"), F.lit(1).alias("at")
    )
    with configured(
        spark, LARGE_TABLE_CONF | {settings.BROADCAST_BYTES.name: filter_bytes}
    ):
        merged_df = merge_rows(stored_df, updates_df.union(updates_df), "key", ["at"])
        assert tuple(merged_df.agg(F.count("*"), F.sum("at")).first()) == (5200, 1200)


def test_load_with_journal_avoids_full_shuffle(total_with_small_shuffles):
    assert total_with_small_shuffles(loading.load_with_journal, "rows_updated") == 100


def test_load_free_form_orders_avoids_full_shuffle(total_with_small_shuffles):
    assert (
        total_with_small_shuffles(loading.load_free_form_orders, "price")
        == STORED_ROW_COUNT + 100
    )


def test_load_in_stages_avoids_full_shuffle(total_with_small_shuffles):
    assert (
        total_with_small_shuffles(loading.load_in_stages, "price")
        == STORED_ROW_COUNT + 100
    )


def test_stream_top_rankings_avoids_full_shuffle(total_with_small_shuffles):
    assert (
        total_with_small_shuffles(streams.stream_top_rankings, "value")
        == 4 * STORED_ROW_COUNT + 200
    )


def test_startup_to_reports_avoids_full_shuffle(total_with_small_shuffles):
    assert (
        total_with_small_shuffles(loading.startup_to_reports, "value")
        == 5 * STORED_ROW_COUNT + 300
    )


def test_load_extracted_orders_avoids_full_shuffle(total_with_small_shuffles):
    assert (
        total_with_small_shuffles(loading.load_extracted_orders, "price")
        == STORED_ROW_COUNT + 100
    )


def test_upsert_orders_avoids_full_shuffle(total_with_small_shuffles):
    assert (
        total_with_small_shuffles(merging.upsert_orders, "price")
        == STORED_ROW_COUNT + 100
    )


def test_load_new_files_avoids_full_shuffle(total_with_small_shuffles):
    assert (
        total_with_small_shuffles(loading.load_new_files, "price")
        == STORED_ROW_COUNT + 100
    )


def test_resume_stopped_load_avoids_full_shuffle(total_with_small_shuffles):
    assert (
        total_with_small_shuffles(loading.resume_stopped_load, "current_revenue") == 200
    )
