"""Test that skew-aware operators match the built-in ones and spread hot keys across tasks."""

from decimal import Decimal
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from orderlake import settings
from orderlake.operators.components import connected_components
from orderlake.operators.lookup import LookupTable
from orderlake.operators.ordered import NearestNonNull, OrderedGroups, CumulativeSum
from orderlake.schema import AMOUNT_TYPE
from tests.helpers import configured, make_df, collect_sorted, collect_tuples

ROW_COUNT = 30_000


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where 60% of rows share one key and most values are null."""
    row_id = F.col("id")
    key = (
        F.when(row_id % 5 < 3, "hot")
        .when(row_id % 5 < 4, (row_id % 997).cast("string"))
        .otherwise("warm")
    )
    value = F.when(F.xxhash64(row_id) % 700 == 0, row_id)
    return spark.range(ROW_COUNT).select(key.alias("key"), row_id, value.alias("value"))


@pytest.fixture
def fixed_partitions(spark):
    config = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "16",
        settings.BROADCAST_BYTES.name: "0",
        settings.MIN_SLICE_ROWS.name: "100",
    }
    with configured(spark, config):
        yield


def max_partition_rows(df, column):
    counts_df = df.groupBy(F.spark_partition_id()).agg(
        F.count("*").alias("n"), F.count(column)
    )
    return max(row.n for row in counts_df.collect())


@pytest.mark.parametrize("key", ["key", None])
def test_scan_matches_window_functions(skewed, at_any_size, key):
    value = F.col("value")
    scanned_df = OrderedGroups(skewed, key, ["id"]).scan(
        skewed,
        before=CumulativeSum(value),
        after=CumulativeSum(value, later=True),
        previous=NearestNonNull(value),
        following=NearestNonNull(value, later=True),
    )
    window = Window.partitionBy(*[key] if key else []).rowsBetween(
        Window.unboundedPreceding, -1
    )
    asc_window = window.orderBy("id")
    desc_window = window.orderBy(F.desc("id"))
    sums = [
        F.coalesce(F.sum(value).over(w), F.lit(0)) for w in (asc_window, desc_window)
    ]
    expected_df = skewed.select(
        "id", *sums, *(F.last(value, True).over(w) for w in (asc_window, desc_window))
    )
    assert collect_sorted(
        scanned_df, "id", "before", "after", "previous", "following"
    ) == collect_sorted(expected_df)


def test_scans_with_different_sort_orders_can_be_chained(spark, as_if_huge):
    df = spark.range(200).withColumn("reverse", -F.col("id"))
    first_scan_df = OrderedGroups(df, None, ["id"]).scan(
        df, below=CumulativeSum(F.lit(1))
    )
    second_scan_df = OrderedGroups(df, None, ["reverse"]).scan(
        first_scan_df, above=CumulativeSum(F.lit(1))
    )
    assert collect_sorted(second_scan_df, "id", "below", "above") == [
        (n, n, 199 - n) for n in range(200)
    ]


def test_scan_spreads_hot_key_across_partitions(skewed, fixed_partitions):
    scanned_df = OrderedGroups(skewed, "key", ["id"]).scan(
        skewed, before=NearestNonNull(F.col("value"))
    )
    assert max_partition_rows(scanned_df, "before") < ROW_COUNT / 5


def test_cumulative_sum_preserves_decimal_scale(spark, as_if_huge):
    df = spark.range(50).withColumn(
        "amount", F.lit(Decimal("0.00000001")).cast(AMOUNT_TYPE)
    )
    running_total = CumulativeSum(F.col("amount"), sum_type=AMOUNT_TYPE)
    scanned_df = OrderedGroups(df, None, ["id"]).scan(df, before=running_total)
    assert collect_sorted(scanned_df, "id", "before") == [
        (n, Decimal(n) / 10**8) for n in range(50)
    ]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_salted_lookup_matches_unsalted_join_and_spreads_hot_key(
    skewed, fixed_partitions, how
):
    lookup_df = skewed.filter("key != '4'").groupBy("key").count()
    joined_df = LookupTable(lookup_df, "counts").attach_to(skewed, ["key"], ["id"], how)
    assert collect_sorted(joined_df) == collect_sorted(
        skewed.join(lookup_df, "key", how)
    )
    assert max_partition_rows(joined_df, joined_df.columns[-1]) < ROW_COUNT / 3


def test_lookup_is_broadcast_only_within_size_limit(spark, skewed):
    lookup_df = skewed.select("key").distinct().filter("key != 'hot'")
    assert LookupTable(lookup_df, "keys").narrow(skewed).count() == ROW_COUNT * 2 / 5
    with configured(spark, {settings.BROADCAST_BYTES.name: "1000"}):
        assert LookupTable(lookup_df, "keys").narrow(skewed) is skewed


def test_connected_components_handles_long_chains_stars_and_pairs(spark):
    rng = Random(4)
    nodes = rng.sample(range(10_000, 20_000), 1500)
    components = [nodes[:500], sorted(nodes[500:1000]), nodes[1000:1002]]
    edges = [edge for chain in components for edge in zip(chain, chain[1:])]
    components.append(nodes[1002:])
    edges += [(max(components[-1]), leaf) for leaf in components[-1]]
    labels = dict(
        collect_tuples(connected_components(make_df(spark, edges, "a int, b int")))
    )
    assert labels == {
        node: min(component) for component in components for node in component
    }
