"""Test streaming queries with failures, restarts and out-of-order input."""

import pytest
from pyspark.errors import StreamingQueryException

from orderlake import schema
from orderlake.plans.load import load_new_files
from orderlake.plans.totals import totals_by_customer
from orderlake.sources.keyed_table import KeyedTable
from orderlake.sources.landing import LandingFolder
from orderlake.sources.warehouse import (
    Warehouse,
    open_order_table,
    open_quarantine_table,
    upsert_or_quarantine,
)
from orderlake.streaming import rows as row_streams
from orderlake.streaming.files import load_arriving_files
from orderlake.streaming.orders import (
    LiveReport,
    live_monthly_revenue,
    live_rankings,
    upsert_stream,
    upsert_unchecked_stream,
)
from orderlake.streaming.runner import StreamRun, replay_as_stream
from tests.helpers import (
    HEADER,
    list_data_files,
    make_df,
    make_many_orders,
    make_orders_df,
    collect_prices,
    collect_sorted,
    stop,
    collect_tuples,
    update,
    make_updates_df,
    write_files,
)


@pytest.fixture
def run(tmp_path):
    return StreamRun(str(tmp_path / "checkpoint"))


@pytest.fixture
def send(spark, tmp_path):
    """Return a function that appends rows to a directory and reads the directory as a stream."""

    def append_and_read_stream(rows, ddl):
        make_df(spark, rows, ddl).coalesce(1).write.mode("append").parquet(
            str(tmp_path / "inbox")
        )
        reader = spark.readStream.schema(ddl).option("maxFilesPerTrigger", 1)
        return reader.parquet(str(tmp_path / "inbox"))

    return append_and_read_stream


def make_extracted_row(file_name, row_no, order_id, price="1"):
    return (file_name, row_no, order_id, "c", "p", "1", price, "2024-01-01")


def test_replay_emits_each_row_once_across_micro_batches(spark, run):
    batches = []
    stream_df = replay_as_stream(spark.range(90, numPartitions=1), batches=3)
    run.start(
        stream_df, lambda batch_df, _: batches.append(collect_tuples(batch_df))
    ).awaitTermination()
    assert len(batches) == 3
    assert sorted(sum(batches, [])) == [(n,) for n in range(90)]


def test_file_stream_loads_each_file_once_across_restarts(
    spark, tmp_path, warehouse, run, monkeypatch
):
    landing = LandingFolder(spark, str(tmp_path / "landing"))

    def write_and_load(files):
        write_files(tmp_path / "landing", files)
        load_arriving_files(landing.watch(), landing, warehouse, run).awaitTermination()

    skipped_files = {"junk.csv": ["?"], "old/z.csv": [HEADER, "x,c,p,1,9,"]}
    write_and_load({"m (1).csv": [HEADER, "x,c,p,1,2,"], **skipped_files})
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Warehouse, "record", stop)
        write_and_load(
            {"a.csv": [HEADER.replace(",", ";"), "x;c;p;1;1;", "y;c;p;1;1,5;"]}
        )
    write_and_load({"m (1).csv": [HEADER, "x,c,p,1,8,"]})
    assert collect_prices(warehouse.orders) == {"x": 2, "y": 1.5}
    assert collect_tuples(warehouse.pending(landing.files), "file_name") == [
        ("junk.csv",)
    ]


def test_latest_update_overrides_earlier_batch_and_streaming_loads(
    spark, tmp_path, warehouse, run
):
    landing = LandingFolder(spark, str(tmp_path / "landing"))
    for price, name in enumerate(["z.csv", "y.csv", "x.csv", "w.csv"]):
        write_files(tmp_path / "landing", {name: [HEADER, f"a,c,p,1,{price},"]})
        if price % 2:
            load_arriving_files(
                landing.watch(), landing, warehouse, run
            ).awaitTermination()
        else:
            load_new_files(landing, warehouse)
        assert collect_prices(warehouse.orders) == {"a": price}


def test_row_with_missing_key_is_quarantined_once(
    spark, tmp_path, run, send, monkeypatch
):
    table = open_order_table(spark, str(tmp_path / "orders"))
    rows = [
        make_extracted_row("g", 1, "a", "2"),
        make_extracted_row("g", 2, " "),
        make_extracted_row("g", 3, " "),
    ]
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch_target = "orderlake.streaming.orders.upsert_or_quarantine"
        patch.setattr(patch_target, lambda *args: stop(upsert_or_quarantine(*args)))
        upsert_unchecked_stream(
            send(rows, schema.EXTRACTED), table, run
        ).awaitTermination()
    stream_df = send([make_extracted_row("f", 9, "a", "1")], schema.EXTRACTED)
    upsert_unchecked_stream(stream_df, table, run).awaitTermination()
    assert collect_prices(table) == {"a": 2}
    assert collect_sorted(open_quarantine_table(table).read(), "row_no") == [(2,), (3,)]


def test_retried_cleaning_batch_does_not_duplicate_rows(
    spark, tmp_path, run, send, monkeypatch
):
    stream = row_streams.CleaningStream(spark, str(tmp_path / "out"))
    stream_df = send(
        [make_extracted_row("f", 1, "a"), make_extracted_row("f", 2, " ")],
        schema.EXTRACTED,
    )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(row_streams, "rejected_orders", stop)
        stream.start(stream_df, run).awaitTermination()
    stream.start(
        send([make_extracted_row("f", 3, "a")], schema.EXTRACTED), run
    ).awaitTermination()
    assert collect_sorted(stream.cleaned.read(), "row_no") == [(1,), (3,)]
    assert collect_tuples(stream.quarantine.read(), "row_no", "order_id") == [(2, " ")]


def test_quality_counts_resume_after_failure(spark, tmp_path, run, send, monkeypatch):
    stream = row_streams.QualityCountStream(spark, str(tmp_path / "out"))
    first_batch = [
        make_extracted_row("f", 1, "a", "?"),
        make_extracted_row("g", 1, None),
    ]
    stream.start(send(first_batch, schema.EXTRACTED), run).awaitTermination()
    stream_df = send([make_extracted_row("f", 2, "b")], schema.EXTRACTED)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        original_upsert = KeyedTable.upsert
        patch.setattr(KeyedTable, "upsert", lambda *args: stop(original_upsert(*args)))
        stream.start(stream_df, run).awaitTermination()
    stream.start(stream_df, run).awaitTermination()
    assert collect_sorted(stream.counts.read()) == [
        ("f", 2, 0, 2, 0, 1, 0),
        ("g", 1, 1, 0, 0, 0, 0),
    ]


def test_new_reader_sees_complete_table_after_each_batch(spark, tmp_path, send):
    path = str(tmp_path / "orders")
    table = open_order_table(
        spark, path, make_orders_df(spark, [("old", "c", "p", 1, 7, None)])
    )
    run = StreamRun(str(tmp_path / "checkpoint"), every="100 milliseconds")
    query = upsert_stream(
        send([update("a", 0, "2024-12-31")], schema.UPDATES), table, run
    )
    try:
        for day in (1, 2, 3):
            send([update("a", day, f"2025-01-0{day}")], schema.UPDATES)
            query.processAllAvailable()
            assert collect_prices(open_order_table(spark, path)) == {"old": 7, "a": day}
    finally:
        query.stop()


def test_many_small_batches_do_not_rewrite_snapshots_or_unaffected_totals(
    spark, tmp_path
):
    table = open_order_table(spark, str(tmp_path / "orders"), make_many_orders(spark))
    totals = totals_by_customer(table, str(tmp_path / "totals"))
    totals.refresh()
    snapshot_files = list_data_files(tmp_path)
    for n in range(1, 41):
        table.upsert(
            make_updates_df(spark, [update(str(n % 30), n, "2025-01-01", row_no=n)])
        )
        if n in (1, 16, 18, 40):
            totals.refresh()
    assert [
        file for file in list_data_files(tmp_path) if "snapshots" in file.parts
    ] == snapshot_files
    assert len(table.read().inputFiles()) < 20
    assert sorted(collect_tuples(table.read().dropna(), "price")) == [
        (n,) for n in range(11, 41)
    ]
    assert spark.read.parquet(f"{tmp_path}/totals/changes/*").count() == 30 + 4
    assert collect_tuples(totals.read().dropna()) == [("c", 30, 30, sum(range(11, 41)))]
    assert totals.read().count() == 50_000 - 30 + 1


def test_live_reports_handle_out_of_order_updates(
    spark, tmp_path, run, send, monkeypatch
):
    initial_rows = [
        ("a", "ann", "p", 1, 50, "2023-11-05"),
        ("b", "bob", "p", 1, 20, "2024-01-05"),
    ]
    table = open_order_table(
        spark, str(tmp_path / "orders"), make_orders_df(spark, initial_rows)
    )
    revenue = live_monthly_revenue(table, str(tmp_path / "series"))
    rankings = live_rankings(table, str(tmp_path / "rankings"), k=1)

    def apply_updates(*rows):
        upsert_stream(
            send(rows, schema.UPDATES), table, run, [revenue, rankings]
        ).awaitTermination()
        top_customer_df = rankings.read().filter("report = 'top_customers_by_revenue'")
        return collect_sorted(revenue.read()), collect_tuples(
            top_customer_df, "item", "value"
        )

    latest_update = update("a", 5, "2025-01-02", "2024-03-01", "ann")
    assert apply_updates(latest_update) == (
        [("2024-01", 20), ("2024-02", 0), ("2024-03", 5)],
        [("bob", 20)],
    )

    stale_update = update("a", 99, "2025-01-01", "2020-01-01", "cy")
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(LiveReport, "refresh", lambda _: table.version < 2 or stop())
        apply_updates(stale_update, update("b", 1, "2025-01-01", "2024-03-09", "ann"))
    assert apply_updates(latest_update) == ([("2024-03", 6)], [("ann", 6)])


def test_totals_retract_superseded_orders_once(spark, tmp_path):
    initial_rows = [
        ("a", "ann", "p", 1, 5, None),
        ("b", "ann", "p", 2, None, None),
        ("c", None, "p", 1, 1, None),
    ]
    updates = [update(order_id, 7, "2025-01-01", customer="bob") for order_id in "ac"]
    table = open_order_table(
        spark, str(tmp_path / "orders"), make_orders_df(spark, initial_rows)
    )
    totals = totals_by_customer(table, str(tmp_path / "totals"))
    totals.refresh()
    for _ in range(2):
        table.upsert(make_updates_df(spark, updates))
        totals.refresh()
        assert collect_sorted(totals.read()) == [("ann", 1, 2, None), ("bob", 2, 2, 14)]
