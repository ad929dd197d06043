"""Tests that incrementally maintained rankings match a full recomputation."""

from random import Random
from unittest.mock import patch

import pytest

from orderlake.plans.leaderboard import Leaderboard
from orderlake.plans.totals import totals_by_item
from orderlake.reports.rankings import (
    RANKED_DIMENSIONS,
    RANKINGS,
    item_totals,
    top_k_per_report,
    report_entries,
)
from orderlake.sources.warehouse import open_order_table
from tests.helpers import make_df, collect_sorted

COLUMNS = ["report", "position", "item", "value"]
WRITES_SCHEMA = """order_id string, customer_id string, product_id string, quantity decimal(14,4),
    price decimal(20,4), order_date timestamp_ntz, arrived_at timestamp_ntz, file_name string,
    row_no long"""


@pytest.fixture
def write(spark, tmp_path):
    """Return a function that upserts (order_id, item_id, quantity) rows and verifies the top two.

    The function returns whether the refresh needed a full scan of the totals.
    """
    table = open_order_table(spark, str(tmp_path / "orders"))
    totals = totals_by_item(table, str(tmp_path / "totals"))

    def upsert_and_verify(*orders):
        common_fields = (None, "2025-01-01", "f", table.version + table.exists())
        table.upsert(
            make_df(
                spark,
                [
                    (order_id, item_id, item_id, qty, 1, *common_fields)
                    for order_id, item_id, qty in orders
                ],
                WRITES_SCHEMA,
            )
        )
        leaderboard = Leaderboard(
            spark, totals, str(tmp_path / "heads"), k=2, reserve=1
        )
        with patch.object(totals, "read", wraps=totals.read) as spy_read:
            actual = collect_sorted(leaderboard.catch_up(totals.refresh()), *COLUMNS)
        recomputed_df = report_entries(
            item_totals(table.read(), RANKED_DIMENSIONS), RANKINGS
        )
        assert actual == collect_sorted(top_k_per_report(recomputed_df, 2), *COLUMNS)
        return spy_read.called

    return upsert_and_verify


def test_totals_are_rescanned_only_when_reserve_is_exhausted(write):
    assert write(*((name, name, n) for n, name in enumerate("abcdef", 1)))
    assert not write(("a", "a", 9))
    assert not write(("a", "a", 0))
    assert write(("f", "f", 0))


def test_ties_nulls_and_removed_ids_are_ranked_against_cutoff(write):
    assert write(
        ("1", "b", 5), ("2", "c", 5), ("3", "d", 5), ("4", "e", 5), ("5", "f", None)
    )
    assert not write(("1", None, 5))
    assert not write(("2", "z", 5))
    assert write(("3", "d", None))


def test_rankings_stay_exact_after_random_upserts(write):
    rng = Random(0)

    def make_random_order(order_id):
        return (
            str(order_id),
            rng.choice([None, *"abcdefg"]),
            rng.choice([None, -1, 0, 1, 2]),
        )

    write(*map(make_random_order, range(10)))
    assert not all(
        [write(*map(make_random_order, rng.sample(range(12), 2))) for _ in range(5)]
    )
