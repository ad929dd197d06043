"""Tests for landing folders with many small files, where per-file overhead adds up."""

from py4j.java_gateway import JavaMember

from orderlake.sources.filesystem import Folder
from orderlake.sources.landing import LandingFolder
from orderlake.sources.warehouse import Warehouse
from orderlake.streaming.files import load_arriving_files
from orderlake.streaming.runner import StreamRun
from tests.helpers import (
    HEADER,
    configured,
    make_df,
    collect_prices,
    collect_sorted,
    stop,
    write_files,
)

FILES = {f"{number}.csv": [str(number)] for number in range(600)}


def test_folder_listing_avoids_per_file_jvm_calls(spark, tmp_path, monkeypatch):
    folder = Folder(spark, str(tmp_path))
    jvm_calls = []
    original_call = JavaMember.__call__
    assert not list(folder.files())
    write_files(tmp_path, FILES | {"archive/old.csv": []})
    monkeypatch.setattr(
        JavaMember,
        "__call__",
        lambda *args: jvm_calls.append(1) or original_call(*args),
    )
    assert dict(folder.files()).keys() == FILES.keys()
    assert len(jvm_calls) < 30


def test_small_files_share_tasks_and_are_opened_only_on_executors(
    spark, tmp_path, monkeypatch
):
    write_files(tmp_path, FILES)
    landing = LandingFolder(spark, str(tmp_path))
    original_conf = spark.conf.getAll
    monkeypatch.setattr(Folder, "can_open", stop)
    lines_df = landing.lines_of(landing.files)
    assert collect_sorted(lines_df) == sorted(
        (name, 1, line) for name, (line,) in FILES.items()
    )
    assert len(lines_df.inputFiles()) <= spark.sparkContext.defaultParallelism + 2
    assert spark.conf.getAll == original_conf


def test_missing_file_does_not_block_other_files(spark, tmp_path):
    write_files(tmp_path, {"a.csv": ["a"], "empty.csv": []})
    files_df = make_df(
        spark, [("a.csv",), ("empty.csv",), ("gone.csv",)], "file_name string"
    )
    lines_df = LandingFolder(spark, str(tmp_path)).lines_of(files_df)
    assert collect_sorted(lines_df) == [("a.csv", 1, "a"), ("gone.csv", None, None)]


def test_micro_batch_file_names_are_read_in_at_most_one_task_per_core(
    spark, tmp_path, warehouse, monkeypatch
):
    cores = spark.sparkContext.defaultParallelism
    expected_prices = {str(number): number for number in range(5 * cores)}
    write_files(
        tmp_path / "in",
        {f"{n}.csv": [HEADER, f"{n},c,p,1,{n},2024-01-01"] for n in expected_prices},
    )
    landing = LandingFolder(spark, str(tmp_path / "in"))
    task_counts = []
    original_pending = Warehouse.pending

    def spy_pending(self, files):
        task_counts.append(files.rdd.getNumPartitions())
        return original_pending(self, files)

    monkeypatch.setattr(Warehouse, "pending", spy_pending)
    run = StreamRun(str(tmp_path / "checkpoint"))
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "4m"}):
        load_arriving_files(landing.watch(), landing, warehouse, run).awaitTermination()
    assert collect_prices(warehouse.orders) == expected_prices
    assert max(task_counts) <= cores
