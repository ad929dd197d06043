"""Test batch stores, keyed tables, the monthly table, landing zones and scratch space."""

from datetime import date, datetime, timezone
from pathlib import Path
from random import Random
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from orderlake import schema
from orderlake.operators.frames import decimals_as_doubles
from orderlake.operators.merge import merge_rows
from orderlake.queries import inputs, merging_sql
from orderlake.sources.batches import LOSSLESS_CSV, BatchStore, ConcurrentWriteError
from orderlake.sources.filesystem import Folder
from orderlake.sources.landing import LandingFolder
from orderlake.sources.monthly_orders import MonthlyOrders
from orderlake.sources.scratch import checkpoint_root, materialize, scratch_scope
from orderlake.sources.uploads import DailyLanding
from orderlake.sources.warehouse import open_order_table
from orderlake.streaming.runner import StreamRun
from tests.helpers import (
    SimulatedCrash,
    assert_matches_sql,
    configured,
    list_data_files,
    make_df,
    make_many_orders,
    make_orders_df,
    collect_prices,
    collect_sorted,
    crash_after,
    collect_tuples,
    update,
    make_updates_df,
    write_files,
)


def test_staged_csv_round_trips_arbitrary_text(spark, tmp_path):
    rng = Random(5)
    fragments = [
        *"a,;\"\\#' \t\r\n\x00\ufeffé",
        "\r\n",
        '""',
        "null",
        "\\N",
        "x" * 5000,
    ]

    def make_text():
        return rng.choice([None, "".join(rng.choices(fragments, k=rng.randint(1, 4)))])

    rows = [
        (make_text() or "#f", n, *(make_text() for _ in schema.ORDER_COLUMNS))
        for n in range(3000)
    ]
    store = BatchStore(spark, str(tmp_path), schema.EXTRACTED, "csv", LOSSLESS_CSV)
    store.add(make_df(spark, rows, schema.EXTRACTED))
    assert collect_tuples(store.read().orderBy("row_no")) == rows


def test_add_once_is_idempotent_per_batch_id(spark, tmp_path):
    store = BatchStore(spark, str(tmp_path / "odd [name] 100%"), "id bigint")
    store.add_once(spark.range(2), 7)
    store.add_once(spark.range(5), 7)
    assert store.add(spark.range(9, 10)) == 8
    assert collect_sorted(store.read()) == [(0,), (1,), (9,)]
    assert collect_tuples(store.read_latest()) == [(9,)]


def test_concurrent_writes_raise_error(spark, tmp_path):
    store = BatchStore(spark, str(tmp_path), "id bigint")
    store.add(spark.range(1), 1)
    with pytest.raises(ConcurrentWriteError):
        store.add(spark.range(5), 1)
    assert collect_tuples(store.read()) == [(0,)]
    spark.range(5).write.parquet(str(tmp_path / "0000000001-overlapping"))
    with pytest.raises(ConcurrentWriteError):
        store.read()


def test_failed_upsert_leaves_table_unchanged(spark, tmp_path):
    table = open_order_table(spark, str(tmp_path))
    table.upsert(make_updates_df(spark, [update("a", 1, "2024-01-01")]))
    updates_df = make_updates_df(
        spark, [update("a", 2, "2024-01-02"), update("b", 3, "2024-01-02")]
    )
    failing_price = F.when(F.col("order_id") == "b", F.raise_error("lost")).otherwise(
        F.col("price")
    )
    with pytest.raises(Exception, match="lost"):
        table.upsert(updates_df.repartition(2).withColumn("price", failing_price))
    assert collect_prices(table) == {"a": 1}
    table.upsert(updates_df)
    assert collect_prices(table) == {"a": 2, "b": 3}


def test_upsert_rejects_missing_column_or_null_key(spark, tmp_path):
    table = open_order_table(spark, str(tmp_path))
    with pytest.raises(AnalysisException, match="price"):
        table.upsert(
            make_updates_df(spark, [update("a", 1, "2024-01-01")]).drop("price")
        )
    with pytest.raises(Exception, match="no order_id"):
        table.upsert(make_updates_df(spark, [update(None, 1, "2024-01-01")]))
    assert not table.exists()


@pytest.mark.parametrize("ids", [["a", None], ["a", "b", "a"]])
def test_initial_rows_with_null_or_duplicate_keys_are_rejected(spark, tmp_path, ids):
    with pytest.raises(ValueError, match="opening rows"):
        open_order_table(
            spark, str(tmp_path), make_df(spark, [(i,) for i in ids], "order_id string")
        )
    assert not open_order_table(spark, str(tmp_path)).exists()


@pytest.mark.parametrize("size", [3, 50_000])
def test_merge_preserves_all_stored_rows_at_any_size(spark, size):
    stored_df = spark.range(size).select(
        F.nullifzero("id").alias("key"), F.lit(0).alias("at")
    )
    merged_df = merge_rows(
        stored_df, make_df(spark, [(1, 1), (1, 2)], "key long, at int"), "key", ["at"]
    )
    assert tuple(merged_df.agg(F.count("*"), F.sum("at")).first()) == (size, 2)


def test_small_upsert_does_not_rewrite_large_table(spark, tmp_path):
    table = open_order_table(spark, str(tmp_path), make_many_orders(spark))
    snapshot_files = list_data_files(tmp_path / "snapshots")
    for day, prices in (
        ("2024-01-02", {"1": 5, "new": 6}),
        ("2024-01-01", {"1": 4, "2": 7}),
    ):
        table.upsert(
            make_updates_df(
                spark,
                [update(order_id, price, day) for order_id, price in prices.items()],
            )
        )
    table.compact_if_worthwhile()
    assert list_data_files(tmp_path / "snapshots") == snapshot_files
    reopened_df = open_order_table(spark, str(tmp_path)).read()
    assert dict(collect_tuples(reopened_df.dropna(), "order_id", "price")) == {
        "1": 5,
        "new": 6,
        "2": 7,
    }
    assert collect_sorted(table.changes_between(1, 2), "order_id", "sign", "price") == [
        ("1", -1, 5),
        ("1", 1, 5),
        ("2", -1, None),
        ("2", 1, 7),
    ]
    table.compact()
    assert collect_sorted(table.read()) == collect_sorted(reopened_df)
    assert len(table.superseded_folders()) == 3


def test_upsert_moves_order_across_partitions_and_can_empty_source_month(
    spark, tmp_path
):
    table = MonthlyOrders(spark, str(tmp_path))
    dates = {
        "jan": "2024-01-31",
        "feb": "2024-02-01",
        "mar": "2024-03-01",
        "undated": None,
    }
    table.store(
        make_orders_df(
            spark, [(order_id, "c", "p", 1, 1, day) for order_id, day in dates.items()]
        )
    )
    march_files = list_data_files(tmp_path / "month=2024-03")
    rows = [
        update(order_id, 9, "2025-01-01", day="2024-02-10")
        for order_id in ("jan", "new")
    ]
    updates_df = make_updates_df(spark, rows)
    assert collect_sorted(table.upsert(updates_df)) == [
        ("2024-01", 1, 0, 0, 1, 0),
        ("2024-02", 1, 1, 1, 0, 3),
        ("2024-03", 1, 0, 0, 0, 1),
        ("unknown", 1, 0, 0, 0, 1),
    ]
    table.upsert(updates_df)
    table.upsert(
        make_updates_df(spark, [update("jan", 4, "2024-12-31", day="2024-03-10")])
    )
    assert collect_sorted(
        spark.read.parquet(str(tmp_path)), "month", "order_id", "price"
    ) == [
        ("2024-02", "feb", 1),
        ("2024-02", "jan", 9),
        ("2024-02", "new", 9),
        ("2024-03", "mar", 1),
        ("unknown", "undated", 1),
    ]
    assert list_data_files(tmp_path / "month=2024-03") == march_files


@pytest.mark.parametrize("moves", range(5))
def test_interrupted_monthly_upsert_does_not_lose_orders(
    spark, tmp_path, monkeypatch, moves
):
    table = MonthlyOrders(spark, str(tmp_path))
    dates = {"a": "2024-01-31", "b": "2024-02-01"}
    table.store(
        make_orders_df(
            spark, [(order_id, "c", "p", 1, 1, day) for order_id, day in dates.items()]
        )
    )
    updates_df = make_updates_df(
        spark, [update("a", 9, "2025-01-01", day="2024-02-10")]
    )
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Folder, "move", crash_after(moves, Folder.move))
        table.upsert(updates_df)
    assert collect_sorted(table.read(), "order_id", "price") == [
        ("a", 9 if moves else 1),
        ("b", 1),
    ]
    table.upsert(updates_df)
    stored_rows = collect_sorted(
        spark.read.parquet(str(tmp_path)), "month", "order_id", "price"
    )
    assert stored_rows == [("2024-02", "a", 9), ("2024-02", "b", 1)]


def test_monthly_upsert_matches_unpartitioned_upsert(spark, tmp_path, odd_dir):
    table = MonthlyOrders(spark, str(tmp_path))
    table.store(inputs.orders(spark, odd_dir))
    table.upsert(inputs.updates(spark, odd_dir))
    with pytest.raises(FileExistsError):
        table.store(inputs.orders(spark, odd_dir))
    stored_df = decimals_as_doubles(table.read().select(*schema.ORDER_COLUMNS))
    assert_matches_sql(stored_df, odd_dir, merging_sql.UPSERT_ORDERS)


def test_later_upload_overwrites_only_its_date_partition(spark, tmp_path):
    landing = DailyLanding(spark, str(tmp_path))
    rows = [(1, 1, "one"), (1, 5, ""), (2, 1, "two"), (4, 1, "four")]
    lines_df = make_df(spark, rows, schema.UPLOAD_LINES)

    def land_upload(upload_id, uploaded_at):
        landing.land(
            make_df(spark, [(upload_id, uploaded_at, "sent.txt")], schema.UPLOADS),
            lines_df,
        )
        return collect_sorted(landing.read(), "upload_id", "line")

    assert land_upload(1, "2025-01-01 09:00") == [(1, ""), (1, "one")]
    assert land_upload(2, "2025-01-02 00:00") == [(1, ""), (1, "one"), (2, "two")]
    second_day_files = list_data_files(tmp_path / "ingest_date=2025-01-02")
    assert land_upload(3, "2025-01-01 09:00") == [(2, "two")]
    assert land_upload(4, "2025-01-01 08:00") == [(2, "two")]
    assert land_upload(2, "2025-01-02 00:00") == [(2, "two")]
    assert list_data_files(tmp_path / "ingest_date=2025-01-02") == second_day_files
    file_metadata = collect_tuples(landing.read(), "file_name", "ingest_date")
    assert file_metadata == [("sales_data_2025-01-02.csv", date(2025, 1, 2))]
    assert landing.files.count() == 2


def test_landing_folder_lists_top_level_csv_files_with_exact_names(spark, tmp_path):
    folder = tmp_path / "in [box] + 5%"
    expected_names = ["a.csv", "b (1) [x]{y}.csv", "c+d%20e#?.csv", "ü,*.csv"]
    ignored_names = ["e.CSV", "f.csv.bak", "archive/g.csv", "day=1/h.csv"]
    write_files(
        folder,
        {name: [name] for name in expected_names + ignored_names} | {"zero.csv": []},
    )
    landing = LandingFolder(spark, str(folder))
    mtime_by_name = dict(collect_tuples(landing.files))
    assert mtime_by_name.keys() == {*expected_names, "zero.csv"}
    expected_mtime = datetime.fromtimestamp(
        (folder / "a.csv").stat().st_mtime, timezone.utc
    )
    assert (
        abs(
            mtime_by_name["a.csv"] - expected_mtime.replace(tzinfo=None)
        ).total_seconds()
        < 1
    )
    assert all(mtime_by_name[name] for name in expected_names)
    assert collect_sorted(landing.lines_of(landing.files)) == [
        (name, 1, name) for name in expected_names
    ]

    streamed_files = []
    run = StreamRun(str(tmp_path / "checkpoint"))
    run.start(
        landing.watch(),
        lambda batch_df, _: streamed_files.extend(collect_tuples(batch_df)),
    ).awaitTermination()
    assert dict(streamed_files) == {
        name: mtime_by_name[name] for name in expected_names
    }


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path, at_any_size):
    line_endings = {"lf.csv": "\n", "crlf.csv": "\r\n", "cr.csv": "\r"}
    files = {
        name: [str(i) if i % 7 else "" for i in range(1, 2000)] for name in line_endings
    }
    write_files(
        tmp_path,
        {name: [newline.join(files[name])] for name, newline in line_endings.items()},
    )
    landing = LandingFolder(spark, str(tmp_path))
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        lines_df = landing.lines_of(landing.files)
    expected = sorted(
        (name, n, line) for name in files for n, line in enumerate(files[name], 1)
    )
    assert collect_sorted(lines_df) == expected


def test_scratch_tables_are_written_to_session_checkpoint_dir(spark):
    paths = materialize(spark.range(3), "numbers").inputFiles()
    assert all(spark.conf.get("spark.checkpoint.dir") in path for path in paths)


def test_scratch_scope_deletes_only_its_own_tables(spark):
    outer_df = materialize(spark.range(3), "lasting")
    with scratch_scope(spark):
        assert materialize(outer_df, "passing").count() == 3
    assert not list(Path(spark.conf.get("spark.checkpoint.dir")).glob("*/*/passing-*"))
    assert outer_df.count() == 3


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        checkpoint_root(SimpleNamespace(conf={}, sparkContext=context))
