"""Tests for the physical plan properties that determine whether queries scale to large inputs."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from orderlake import settings
from orderlake.operators.clean import (
    clean_lines,
    clean_orders,
    clean_values,
    counts_per_file,
)
from orderlake.operators.history import version_history
from orderlake.queries import analysis, cleaning, extraction, inputs, reporting
from orderlake.sources.warehouse import open_order_table
from tests.helpers import (
    RUN_TIME,
    configured,
    make_many_orders,
    explain_plan,
    collect_tuples,
    update,
    make_updates_df,
)

# The JVM does not JIT-compile methods whose bytecode exceeds this size.
JIT_LIMIT_BYTES = 8000


@pytest.fixture(autouse=True)
def static_plans(spark):
    with configured(spark, {"spark.sql.adaptive.enabled": "false"}):
        yield


def count_shuffles(df):
    return len(re.findall(r"\bExchange ", explain_plan(df)))


def test_ranking_prunes_columns_and_avoids_global_sort(spark, data_dir):
    ranking_df = reporting.top_products_by_quantity(spark, data_dir)
    assert (
        "TakeOrderedAndProject" in explain_plan(ranking_df)
        and count_shuffles(ranking_df) == 1
    )
    assert (
        "ReadSchema: struct<product_id:string,quantity:decimal(14,4)>"
        in explain_plan(ranking_df)
    )


@pytest.mark.parametrize(
    "query", [reporting.report_bundle, reporting.monthly_top_rankings]
)
def test_combined_reports_scan_once_and_limit_rankings_before_shuffle(
    spark, data_dir, query
):
    plan = explain_plan(query(spark, data_dir))
    assert plan.count("FileScan") == 1
    assert re.search(r"WindowGroupLimit .* Partial", plan)


@pytest.mark.parametrize(
    "query",
    [
        reporting.monthly_revenue,
        analysis.cohort_retention,
        analysis.product_monthly_series,
    ],
)
def test_gaps_are_filled_without_a_join(spark, data_dir, query):
    assert "Join" not in explain_plan(query(spark, data_dir))


def test_lines_are_parsed_once_and_cleaned_without_shuffles_or_python_udfs(
    spark, data_dir
):
    orders_df = clean_orders(inputs.csv_files(spark, data_dir).rows(), RUN_TIME)
    assert count_shuffles(orders_df) == 0 and "Python" not in explain_plan(orders_df)
    assert explain_plan(orders_df).count("regexp_extract_all") == 1


def test_codegen_methods_stay_under_jit_limit(spark, data_dir):
    csv = inputs.csv_files(spark, data_dir)
    dataframes = {
        "load": clean_lines(csv.parsed_lines(), RUN_TIME),
        "load with free-form dates": clean_lines(csv.parsed_lines(), RUN_TIME, True),
        "orders": clean_orders(csv.rows(), RUN_TIME),
        "counts": counts_per_file(
            clean_values(inputs.extracted(spark, data_dir), RUN_TIME)
        ),
        "file summary": extraction.file_quality_summary(spark, data_dir),
        "column profile": cleaning.column_quality_profile(spark, data_dir),
    }
    max_method_sizes = {
        name: max(
            map(
                int, re.findall(r"maxMethodCodeSize:(\d+)", explain_plan(df, "codegen"))
            )
        )
        for name, df in dataframes.items()
    }
    assert max(max_method_sizes.values()) < JIT_LIMIT_BYTES, str(max_method_sizes)


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the physical plan of each scratch table written during the test."""
    plans = []
    original_parquet = DataFrameWriter.parquet

    def spy_parquet(writer, path):
        plans.append(explain_plan(writer._df, "formatted"))
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    return plans


def test_sliced_file_is_parsed_once_and_header_is_found_without_sorting(
    spark, data_dir, written_plans
):
    with configured(spark, {settings.MIN_SLICE_ROWS.name: 100}):
        final_plan = explain_plan(
            inputs.csv_files(spark, data_dir).numbered_rows(), "formatted"
        )
    extents_plan, _, parse_plan = [
        plan for plan in written_plans if "landing_lines" in plan
    ]
    assert "Sort" not in extents_plan and parse_plan.count("regexp_extract_all") == 1
    assert "landing_lines" not in final_plan and "BroadcastHashJoin" in final_plan


def test_sliced_version_history_scans_stored_orders_twice(
    spark, odd_dir, written_plans
):
    with configured(spark, {settings.MIN_SLICE_ROWS.name: 3}):
        versions_df = version_history(
            inputs.orders(spark, odd_dir), inputs.updates(spark, odd_dir)
        )
    plans = "".join([*written_plans, explain_plan(versions_df, "formatted")])
    assert written_plans and plans.count("order_facts") == 2


def test_small_upsert_is_merged_without_shuffling_table(spark, tmp_path):
    table = open_order_table(spark, str(tmp_path), make_many_orders(spark))
    table.upsert(make_updates_df(spark, [update("1", 5, "2024-01-02")]))
    assert (
        explain_plan(table.read()).count("BroadcastHashJoin") == 2
        and count_shuffles(table.read()) == 1
    )


def test_changes_between_prunes_unaffected_partitions(spark, tmp_path):
    with configured(spark, {settings.PART_BYTES.name: 50_000}):
        table = open_order_table(
            spark, str(tmp_path / "it's [here]"), make_many_orders(spark)
        )
        for price, day in ((5, "2024-01-02"), (6, "2024-01-03")):
            table.compact()
            table.upsert(
                make_updates_df(
                    spark, [update("1", price, day), update(day, price, day)]
                )
            )
    changes_df = table.changes_between(1, 2)
    assert re.search(
        r"PartitionFilters: \[part#\d+ IN \(\d+,\d+\)",
        explain_plan(changes_df, "formatted"),
    )
    assert sorted(collect_tuples(changes_df, "sign", "price")) == [
        (-1, 5),
        (1, 6),
        (1, 6),
    ]
    assert table.read().count() == 50_002


def test_monthly_rankings_scan_orders_once(spark, data_dir, written_plans):
    final_plan = explain_plan(
        reporting.monthly_top_rankings(spark, data_dir), "formatted"
    )
    assert "".join([*written_plans, final_plan]).count("order_facts") == 1
