"""Test that jobs with row fan-out scale their task count with input size, with the same results."""

from datetime import date

import pytest
from pyspark.sql import DataFrameWriter

from orderlake import settings
from orderlake.models.recommendations import product_recommendations
from orderlake.reports.baskets import products_bought_together
from orderlake.reports.rankings import monthly_top_rankings
from tests.helpers import configured, collect_sorted


@pytest.fixture(scope="module")
def orders(spark):
    """Return synthetic orders for 1,000 customers over two years."""
    return spark.range(6000, numPartitions=2).selectExpr(
        "string(id % 1000) AS customer_id",
        "string(pmod(hash(id), 200)) AS product_id",
        "decimal(id % 3) AS quantity",
        "decimal(id % 7) AS price",
        "make_timestamp_ntz(2022 + id % 2, 1 + id % 11, 1, 0, 0, 0) AS order_date",
    )


@pytest.fixture
def largest_share(spark, monkeypatch):
    """Return a function that measures the largest fraction of a scratch table written by one task.

    The function reruns the job with a small target task size and checks that the results and
    session config are unchanged.
    """
    paths = []
    original_write = DataFrameWriter.parquet
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda writer, path: paths.append(path) or original_write(writer, path),
    )

    def measure_largest_share(job, label):
        expected = collect_sorted(job())
        original_conf = spark.conf.getAll
        with configured(spark, {settings.TASK_BYTES.name: 16_000}):
            assert collect_sorted(job()) == expected
        assert spark.conf.getAll == original_conf
        scratch_df = spark.read.parquet(
            [path for path in paths if f"/{label}-" in path][-1]
        )
        row_counts = [
            count
            for _, count in scratch_df.groupBy("_metadata.file_name").count().collect()
        ]
        return max(row_counts) / sum(row_counts)

    return measure_largest_share


def test_recommendations_are_selected_in_small_tasks(orders, largest_share):
    as_of = date(2024, 1, 1)
    assert (
        largest_share(
            lambda: product_recommendations(orders, as_of, passes=1), "chosen"
        )
        < 0.2
    )


def test_pairs_are_counted_in_small_tasks(orders, largest_share):
    assert largest_share(lambda: products_bought_together(orders), "pairs") < 0.2


def test_monthly_totals_are_aggregated_in_small_tasks(orders, largest_share):
    assert largest_share(lambda: monthly_top_rankings(orders), "totals") < 0.2
