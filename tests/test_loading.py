"""Integration tests for loading CSV landing folders, from initial load to crash recovery."""

from datetime import datetime

import pytest

from orderlake import schema, settings
from orderlake.functions.periods import utc_now
from orderlake.operators.free_dates import parse_free_form_dates
from orderlake.plans.backfill import load_upload_history
from orderlake.plans.journal import load_with_journal
from orderlake.plans.load import load_new_files, upsert_updates
from orderlake.plans.options import LoadOptions
from orderlake.plans.stages import extract_stage, run_stages
from orderlake.plans.startup import start_up
from orderlake.quality.ledger import pending_files
from orderlake.queries import inputs, loading
from orderlake.queries.cleaning_sql import ORDER_VALUES, latest_valid_orders
from orderlake.queries.loading_sql import LOAD_NEW_FILES
from orderlake.sources.batches import BatchStore
from orderlake.sources.landing import LandingFolder
from orderlake.sources.ledger import Stage, marked_files
from orderlake.sources.warehouse import StageOutput, Warehouse, open_quarantine_table
from orderlake.streaming.files import load_arriving_files
from orderlake.streaming.runner import StreamRun
from tests.helpers import (
    HEADER,
    RUN_TIME,
    SimulatedCrash,
    assert_matches_sql,
    assert_same_rows,
    configured,
    make_df,
    make_landing_zone,
    make_orders_df,
    collect_prices,
    collect_sorted,
    run_sql,
    stop,
    crash_after,
    collect_tuples,
    update,
    make_updates_df,
    write_files,
)

OPTIONS = LoadOptions(RUN_TIME)

# Synthetic exports in four common spreadsheet CSV dialects, two padded with trailing delimiters.
EXPORTS = {
    "day1.csv": [
        HEADER.replace(",", ";"),
        "1;ann;tea;2;2,5;2024-01-10",
        "2;bob;jam;1;40,0;2024-01-11",
    ],
    "day2.csv": [HEADER + ";;;;", "3,ann,jam,1,40.0,2024-02-11;;;;"],
    "day3.csv": [HEADER, "4,cy,tea,9,00.0,2024-04-02", "1,ann,tea,4,2.5,2024-01-10"],
    "day4.csv": [HEADER.replace(",", ";") + ",,,", "5;di;pot;3;20.0;2024-04-18,,,"],
}


def make_order_file(*orders):
    return [
        HEADER,
        *(f"{order_id},c,p,1,{price},2024-01-01" for order_id, price in orders),
    ]


def loaded_file_names(warehouse):
    return [
        name
        for (name,) in collect_sorted(marked_files(warehouse.ledger.read(), Stage.LOAD))
    ]


@pytest.fixture
def land(spark, tmp_path):
    def write_landing_files(files):
        write_files(tmp_path / "landing", files)
        return LandingFolder(spark, str(tmp_path / "landing"))

    return write_landing_files


def test_startup_loads_files_and_builds_reports(land, warehouse):
    load_report, reports_df = start_up(land(EXPORTS), warehouse, OPTIONS)
    assert load_report.succeeded and load_report.files_loaded == 4
    sections = {}
    for section, item, value in collect_tuples(reports_df, "section", "item", "value"):
        sections.setdefault(section, []).append((item, value))
    assert sections == {
        1: [("di", 60), ("ann", 50), ("bob", 40), ("cy", 0)],
        2: [("tea", 13), ("pot", 3), ("jam", 2)],
        3: [("jam", 80), ("pot", 60), ("tea", 10)],
        4: [("cy", 9), ("ann", 5), ("di", 3), ("bob", 1)],
        5: [("2024-01", 50), ("2024-02", 40), ("2024-03", 0), ("2024-04", 60)],
    }


def test_large_initial_load_creates_partitioned_table(spark, land, warehouse):
    with configured(spark, {settings.PART_BYTES.name: 20}):
        report = load_new_files(land(EXPORTS), warehouse, OPTIONS)
    assert report.line_counts["rows_kept"] == 6
    assert all("/part=" in name for name in warehouse.orders.read().inputFiles())
    assert collect_prices(warehouse.orders) == {
        "1": 2.5,
        "2": 40,
        "3": 40,
        "4": 0,
        "5": 20,
    }


def test_disabling_padding_repair_loses_dates_and_rows(land, warehouse):
    load_new_files(
        land(EXPORTS), warehouse, LoadOptions(RUN_TIME, repair_padding=False)
    )
    dates = dict(collect_tuples(warehouse.orders.read(), "order_id", "order_date"))
    assert dates.keys() == {"1", "2", "3", "4"}
    assert dates["3"] == RUN_TIME


def test_parses_multiline_fields_and_free_form_dates_when_enabled(land, warehouse):
    lines = ["note," + HEADER, '"two', 'lines",1,c,p,1,5,"March 3rd, 2024 1pm"']
    options = LoadOptions(RUN_TIME, multiline=True, free_form_dates=True)
    load_new_files(land({"a.csv": lines}), warehouse, options)
    stored_rows = collect_tuples(warehouse.orders.read(), "order_id", "order_date")
    assert stored_rows == [("1", datetime(2024, 3, 3, 13))]


def test_incremental_load_skips_loaded_file_names_and_retries_failed_files(
    land, warehouse, caplog
):
    started_at = utc_now()
    first_files = {
        "m.csv": [
            *make_order_file(("a", 1), ("b", 1), ("a", 2)),
            "a,,p,1,9,x",
            "a,c,p,1,9,x,wide",
        ],
        "empty.csv": [],
        "words.csv": ["nonsense"],
        "short.csv": ["order_id,customer_id,product_id,quantity", "s,c,p,1"],
    }
    first_report = load_new_files(land(first_files), warehouse, OPTIONS)
    assert (
        first_report.succeeded,
        first_report.files_loaded,
        first_report.files_failed,
    ) == (False, 2, 2)
    assert first_report.line_counts == {
        "data_lines": 6,
        "malformed_lines": 1,
        "rows_dropped": 1,
        "rows_kept": 4,
        "quantities_filled": 0,
        "prices_filled": 1,
        "dates_imputed": 1,
    }
    assert collect_sorted(warehouse.file_problems.read()) == [
        ("empty.csv", "empty", None),
        ("short.csv", "ok", "order_date,price"),
        ("words.csv", "unreadable", None),
    ]
    assert "short.csv (lacks order_date,price)" in caplog.text
    assert all(
        started_at < loaded_at < utc_now()
        for _, loaded_at in collect_tuples(warehouse.ledger.read())
    )

    second_files = {
        "m.csv": make_order_file(("a", 7)),
        "empty.csv": make_order_file(("b", 3)),
    }
    second_report = load_new_files(land(second_files), warehouse, OPTIONS)
    assert (second_report.files_loaded, second_report.files_failed) == (1, 1)
    assert collect_prices(warehouse.orders) == {"a": 2, "b": 3, "s": 0}
    assert loaded_file_names(warehouse) == ["empty.csv", "m.csv", "short.csv"]

    versions = warehouse.orders.version, warehouse.ledger.version
    load_new_files(land({}), warehouse, OPTIONS)
    assert (warehouse.orders.version, warehouse.ledger.version) == versions


def test_open_and_decode_failures_do_not_block_other_files(land, warehouse, tmp_path):
    bom_lines = ["\ufeff" + HEADER, "a,c,p,1,1,", ""]
    unopenable_files = dict.fromkeys(
        ["no 10:30 in paths.csv", "_b.csv", ".c.csv"], make_order_file(("b", 1))
    )
    landing = land({"marked.csv": bom_lines, **unopenable_files})
    (tmp_path / "landing/latin.csv").write_bytes(
        "\n".join(make_order_file(("é", 1))).encode("latin-1")
    )
    assert load_new_files(landing, warehouse, OPTIONS).files_failed == 4
    assert (collect_prices(warehouse.orders), loaded_file_names(warehouse)) == (
        {"a": 1},
        ["marked.csv"],
    )
    problems = dict(
        collect_tuples(warehouse.file_problems.read(), "file_name", "status")
    )
    assert problems == dict.fromkeys([*unopenable_files, "latin.csv"], "unreadable")


@pytest.mark.parametrize("watched", [False, True])
def test_loads_sample_files_from_landing_folder(
    spark, data_dir, land, tmp_path, watched
):
    tables = inputs.landing(spark, data_dir)
    warehouse = inputs.create_seeded_warehouse(spark, data_dir)
    files = {name: [] for (name,) in collect_tuples(tables.listing, "file_name")}
    for name, _, line in collect_sorted(tables.lines):
        files[name].append(line)
    landing = land(files)
    run = StreamRun(str(tmp_path / "checkpoint"))
    if watched:
        load_arriving_files(
            landing.watch(70), landing, warehouse, run, OPTIONS
        ).awaitTermination()
    else:
        load_new_files(landing, warehouse, OPTIONS)
    assert_matches_sql(inputs.stored_orders(warehouse.orders), data_dir, LOAD_NEW_FILES)


def test_supports_carriage_return_line_endings(land, warehouse):
    load_new_files(
        land({"a.csv": ["\r".join(make_order_file(("a", 1), ("b", 2)))]}),
        warehouse,
        OPTIONS,
    )
    assert collect_prices(warehouse.orders) == {"a": 1, "b": 2}


def test_load_infers_day_month_order_per_file(land, warehouse):
    files = {
        "day first.csv": [HEADER, "a,c,p,1,1,03/04/2024", ",c,p,1,1,13/04/2024"],
        "month first.csv": [
            HEADER,
            "b,c,p,1,1,03/04/2024",
            "x,c,p,1,1,13/04/2024,too wide",
        ],
    }
    load_new_files(land(files), warehouse, LoadOptions(RUN_TIME, free_form_dates=True))
    dates = dict(collect_tuples(warehouse.orders.read(), "order_id", "order_date"))
    assert dates == {"a": datetime(2024, 4, 3), "b": datetime(2024, 3, 4)}


def test_free_form_load_stores_parsed_dates(spark, data_dir):
    raw_df = inputs.free_form_orders(spark, data_dir)
    parsed_df = parse_free_form_dates(raw_df, RUN_TIME).drop(
        "written", "style", "is_ambiguous"
    )
    dates = {row[:2]: row[2:] for row in collect_tuples(parsed_df)}
    _, stored_rows = run_sql(data_dir, f"SELECT {ORDER_VALUES} FROM order_facts")
    expected = {row[0]: (*row, None, None, None) for row in stored_rows}
    latest_orders_sql = f"SELECT {ORDER_VALUES}, file_name, row_no FROM {latest_valid_orders('free_form_orders')}"
    for row in run_sql(data_dir, latest_orders_sql)[1]:
        order_date, imputed = dates[row[6:]]
        expected[row[0]] = (*row[:5], order_date, *row[6:], imputed)
    assert_same_rows(
        collect_tuples(loading.load_free_form_orders(spark, data_dir)),
        expected.values(),
    )


@pytest.mark.parametrize("lines", [None, [HEADER], [HEADER, ",c,p,1,1,x"]])
def test_load_without_valid_orders_creates_empty_table(land, warehouse, lines):
    files = {"a.csv": lines} if lines else {"notes.txt": ["x"]}
    report = load_new_files(land(files), warehouse, OPTIONS)
    assert (
        report.succeeded
        and warehouse.orders.exists()
        and collect_prices(warehouse.orders) == {}
    )
    assert loaded_file_names(warehouse) == (["a.csv"] if lines else [])
    assert report.line_counts.get("rows_dropped", 0) == len((lines or [])[1:])


def test_load_recovers_from_crash_before_ledger_write(spark, warehouse, monkeypatch):
    initial_files = {"b.csv": make_order_file(("x", 2), ("y", 2))}
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Warehouse, "record", stop)
        load_new_files(make_landing_zone(spark, initial_files), warehouse, OPTIONS)
    assert (collect_prices(warehouse.orders), loaded_file_names(warehouse)) == (
        {"x": 2, "y": 2},
        [],
    )

    restarted = Warehouse(spark, warehouse.path)
    all_files = initial_files | {
        "a.csv": make_order_file(("x", 1)),
        "c.csv": make_order_file(("y", 3)),
    }
    load_new_files(make_landing_zone(spark, all_files), restarted, OPTIONS)
    assert collect_prices(restarted.orders) == {"x": 2, "y": 3}
    assert loaded_file_names(restarted) == ["a.csv", "b.csv", "c.csv"]


@pytest.mark.parametrize(
    "load, writes",
    [(load_new_files, n) for n in range(4)]
    + [(load_with_journal, n) for n in range(1, 5)],
)
def test_load_into_seeded_warehouse_recovers_from_crash_at_any_write(
    spark, warehouse, monkeypatch, load, writes
):
    files = {
        "old.csv": make_order_file(("x", 9)),
        "new.csv": make_order_file(("y", 2), ("z", 3)),
    }
    files["bad.csv"] = []
    seed_df = make_orders_df(
        spark, [(order_id, "c", "p", 1, 1, None) for order_id in "xy"]
    )
    warehouse.create(
        seed_df, make_df(spark, [("LoadData_old.csv", None)], schema.LEDGER)
    )
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(BatchStore, "add", crash_after(writes, BatchStore.add))
        load(make_landing_zone(spark, files), warehouse, OPTIONS)
    restarted = Warehouse(spark, warehouse.path)
    load(make_landing_zone(spark, files), restarted, OPTIONS)
    assert collect_prices(restarted.orders) == {"x": 1, "y": 2, "z": 3}
    assert loaded_file_names(restarted) == ["new.csv", "old.csv"]
    if load is load_with_journal:
        journal_rows = collect_sorted(
            restarted.journal.read_rows(), "order_id", "action"
        )
        assert journal_rows == [("y", "update"), ("z", "insert")]
        assert collect_sorted(restarted.journal.files.read().drop("batch")) == [
            (1, "bad.csv", "empty", 0, 0, 0, 0, 0, 0),
            (1, "new.csv", "loaded", 2, 0, 0, 0, 1, 1),
        ]


def test_load_raises_when_ledger_exists_without_orders_table(spark, warehouse):
    warehouse.ledger.create(make_df(spark, [("LoadData_old.csv", None)], schema.LEDGER))
    with pytest.raises(FileNotFoundError, match="no orders"):
        load_new_files(
            make_landing_zone(spark, {"new.csv": make_order_file(("y", 2))}),
            warehouse,
            OPTIONS,
        )
    assert not warehouse.orders.exists()


def test_stages_recover_from_crashes_and_process_each_file_once(
    spark, warehouse, monkeypatch
):
    files = {
        "a.csv": [*make_order_file(("x", 1), ("", 5)), '"open'],
        "head.csv": [HEADER],
    }
    landing = make_landing_zone(spark, files)
    for target_class, method_name in ((StageOutput, "finish"), (Warehouse, "record")):
        with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
            patch.setattr(target_class, method_name, stop)
            extract_stage(landing, warehouse)
    extract_stage(landing, warehouse)
    pending_df = pending_files(landing.files, warehouse.ledger.read())
    assert collect_tuples(pending_df, "next_stage") == [("clean",), ("clean",)]

    run_stages(
        make_landing_zone(spark, files | {"b.csv": make_order_file(("x", 2))}),
        warehouse,
        OPTIONS,
    )
    assert collect_prices(warehouse.orders) == {"x": 2}
    assert warehouse.extracted.read_rows().count() == 3
    assert collect_tuples(warehouse.extracted.read_quarantine(), "line") == [('"open',)]
    rejected_rows = collect_tuples(
        warehouse.cleaned.read_quarantine(), "price", "missing_ids"
    )
    assert rejected_rows == [("5", "order_id")]
    assert collect_sorted(
        warehouse.cleaned.files.read(), "file_name", "rows_dropped", "rows_kept"
    ) == [
        ("a.csv", 1, 1),
        ("b.csv", 0, 1),
        ("head.csv", 0, 0),
    ]
    assert warehouse.ledger.read().count() == 9


def test_incremental_and_replayed_upserts_match_single_batch(spark, warehouse):
    earlier_update = update("x", 1, "2024-05-01", day="2024-04-30")
    later_update = update("x", 2, "2024-05-02", day="2020-01-01")
    null_key_updates = [update(None, price, "2024-05-03") for price in (3, 4)]
    for batch in (
        [earlier_update],
        [later_update, null_key_updates[0]],
        [earlier_update, later_update],
        [earlier_update],
        null_key_updates,
    ):
        upsert_updates(make_updates_df(spark, batch), warehouse)
    quarantined_rows = collect_sorted(
        open_quarantine_table(warehouse.orders).read(), "price", "reason"
    )
    assert quarantined_rows == [(3, "no order_id"), (4, "no order_id")]
    assert (collect_prices(warehouse.orders), loaded_file_names(warehouse)) == (
        {"x": 2},
        ["f.csv"],
    )


def test_backfill_loads_afternoon_upload_only_if_no_readable_file_at_noon(
    spark, warehouse
):
    uploads_by_id = {
        1: ("2025-01-01 12:00:00", make_order_file(("a", 1))),
        2: ("2025-01-01 12:00:01", make_order_file(("a", 2))),
        3: ("2025-01-02 08:00:00", make_order_file(("b", 3))),
        4: ("2025-01-02 09:00:00", []),
        5: ("2025-01-02 20:00:00", make_order_file(("b", 5))),
    }
    uploads_df = make_df(
        spark,
        [
            (upload_id, uploaded_at, None)
            for upload_id, (uploaded_at, _) in uploads_by_id.items()
        ],
        schema.UPLOADS,
    )
    lines = [
        (upload_id, i, line)
        for upload_id, (_, file_lines) in uploads_by_id.items()
        for i, line in enumerate(file_lines, 1)
    ]
    load_upload_history(
        uploads_df, make_df(spark, lines, schema.UPLOAD_LINES), warehouse, OPTIONS
    )
    assert collect_prices(warehouse.orders) == {"a": 1, "b": 5}
    assert loaded_file_names(warehouse) == [
        "sales_data_2025-01-01.csv",
        "sales_data_2025-01-02.csv",
    ]
