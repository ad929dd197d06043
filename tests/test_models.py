"""Tests that validate the models against exact solutions, holdout data and invariants."""

from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from orderlake.functions.periods import start_of_day
from orderlake.models.forecast import product_demand_forecast
from orderlake.models.price_index import monthly_price_index
from orderlake.models.recommendations import product_recommendations
from orderlake.models.repeat_purchase import repeat_purchase_model
from orderlake.models.segments import customer_segments
from orderlake.queries import inputs, modelling
from orderlake.queries.modelling import HOLDOUT_END, HOLDOUT_START
from tests.helpers import (
    assert_same_rows,
    make_orders_df,
    collect_sorted,
    run_sql,
    collect_tuples,
)

TRAIN_FILTER = "order_date < '2024-10-01'"
HOLDOUT_FILTER = "order_date >= '2024-10-01' AND order_date < '2025-01-01'"


@pytest.fixture(params=["data_dir", "odd_dir"])
def tables(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def history(spark, data_dir):
    """Return the sample orders before the holdout quarter, repartitioned."""
    orders_df = inputs.orders(spark, data_dir)
    return orders_df.where(
        F.col("order_date") < start_of_day(HOLDOUT_START)
    ).repartition(5)


def purchases_by_customer(data_dir, date_filter):
    non_null_filter = "customer_id IS NOT NULL AND product_id IS NOT NULL"
    sql = f"SELECT DISTINCT customer_id, product_id FROM order_facts WHERE {non_null_filter} AND {date_filter}"
    purchases = defaultdict(set)
    for customer, product in run_sql(data_dir, sql)[1]:
        purchases[customer].add(product)
    return purchases


def test_price_index_matches_least_squares_fit(spark, tables):
    _, rows = run_sql(
        tables,
        """SELECT product_id, strftime(order_date, '%Y-%m'), ln(price) FROM order_facts
           WHERE price > 0 AND product_id IS NOT NULL AND order_date IS NOT NULL""",
    )
    products, months, log_prices = map(pd.Series, zip(*rows))
    counts = months.value_counts().sort_index()
    design_matrix = np.hstack(
        [pd.get_dummies(months), pd.get_dummies(products)]
    ).astype(float)
    month_effects = np.linalg.lstsq(design_matrix, log_prices, rcond=None)[0][
        : len(counts)
    ]
    price_index = collect_sorted(modelling.monthly_price_index(spark, tables))
    assert [row[:2] for row in price_index] == list(counts.items())
    expected = 100 * np.exp(month_effects - month_effects[counts.argmax()])
    assert [row[2] for row in price_index] == pytest.approx(expected, rel=1e-9)


def test_price_index_covers_only_months_linked_by_shared_products(spark):
    linked_sales = [("a", 1, 10), ("a", 1, 10), ("a", 2, 20), ("b", 2, 3), ("b", 3, 9)]
    sales = [*linked_sales, ("c", 4, 1), ("c", 5, 2)]
    rows = [
        (str(n), "c", p, 1, price, f"2024-0{m}-01")
        for n, (p, m, price) in enumerate(sales)
    ]
    price_index = [
        row[2]
        for row in collect_sorted(monthly_price_index(make_orders_df(spark, rows)))
    ]
    assert price_index == [100, pytest.approx(200), pytest.approx(600), None, None]


def test_segments_are_compact_converged_and_reproducible(spark, data_dir):
    rows = collect_sorted(modelling.customer_segments(spark, data_dir))
    features = np.log1p(np.maximum([row[1:4] for row in rows], 0))
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    segments = np.array([row[4] for row in rows])
    centroids = np.array([features[segments == n].mean(axis=0) for n in range(5)])
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == segments).mean() >= 0.99
    assert ((features - centroids[segments]) ** 2).sum() <= 0.3 * (features**2).sum()
    rerun_df = customer_segments(
        inputs.orders(spark, data_dir).repartition(7), date(2025, 1, 15)
    )
    assert collect_sorted(rerun_df, "customer_id", "segment") == [
        (row[0], row[4]) for row in rows
    ]


@pytest.mark.parametrize(
    "prices",
    [[5, 5, 5], [1, 2, 2, 3], [0, *[1000] * 50, "1000.0001", "1000.0002", "1000.0003"]],
)
def test_segment_count_matches_distinct_feature_vectors(spark, prices):
    rows = [
        (str(n), str(n), "p", 1, price, "2024-01-01") for n, price in enumerate(prices)
    ]
    segments_df = customer_segments(make_orders_df(spark, rows), date(2025, 1, 1))
    revenue_segment_pairs = set(collect_tuples(segments_df, "total_revenue", "segment"))
    assert (
        len(revenue_segment_pairs)
        == len({segment for _, segment in revenue_segment_pairs})
        == len(set(prices))
    )


def test_segmentation_raises_when_not_converged(spark, data_dir, monkeypatch):
    monkeypatch.setattr("orderlake.models.segments._MAX_PASSES", 1)
    with pytest.raises(RuntimeError, match="not settled"):
        modelling.customer_segments(spark, data_dir)


def test_forecast_covers_every_known_product_and_month(spark, tables):
    _, expected = run_sql(
        tables,
        f"""WITH sold AS (SELECT *, strftime(order_date, '%Y-%m') AS sold_in FROM order_facts)
            SELECT product_id, month, coalesce(sum(quantity) FILTER (sold_in = month), 0)::DOUBLE,
                   coalesce(sum(quantity) FILTER (sold_in = '2024-09'), 0)::DOUBLE
            FROM (SELECT *, unnest(['2024-10', '2024-11', '2024-12']) AS month FROM sold)
            WHERE product_id IS NOT NULL GROUP BY product_id, month HAVING bool_or({TRAIN_FILTER})""",
    )
    rows = collect_tuples(modelling.product_demand_forecast(spark, tables))
    assert_same_rows([row[:2] + row[3:] for row in rows], expected)
    assert all(0 <= row[2] < np.inf for row in rows)


def test_forecast_beats_naive_baseline_without_data_leakage(spark, data_dir, history):
    rows = collect_sorted(modelling.product_demand_forecast(spark, data_dir))
    forecast, actual, naive = np.array([row[2:] for row in rows]).T
    assert abs(forecast - actual).sum() < 0.9 * abs(naive - actual).sum()
    train_only_forecast_df = product_demand_forecast(history, HOLDOUT_START)
    assert collect_sorted(
        train_only_forecast_df, *train_only_forecast_df.columns[:3]
    ) == [row[:3] for row in rows]


def test_repeat_model_scores_every_known_customer(spark, tables):
    _, expected = run_sql(
        tables,
        f"""SELECT customer_id, bool_or({HOLDOUT_FILTER}) FROM order_facts WHERE customer_id IS NOT NULL
            GROUP BY customer_id HAVING bool_or({TRAIN_FILTER})""",
    )
    rows = collect_tuples(modelling.repeat_purchase_model(spark, tables))
    assert_same_rows([(customer, label) for customer, _, label in rows], expected)
    assert all(0 <= probability <= 1 for _, probability, _ in rows)


def test_repeat_model_meets_auc_and_brier_thresholds_without_data_leakage(
    spark, data_dir, history
):
    rows = collect_sorted(modelling.repeat_purchase_model(spark, data_dir))
    probabilities, labels = np.array([row[1:] for row in rows]).T
    assert (probabilities[labels == 1, None] > probabilities[labels == 0]).mean() > 0.9
    assert ((probabilities - labels) ** 2).mean() < 0.6 * labels.var()
    train_only_scores_df = repeat_purchase_model(history, HOLDOUT_START, HOLDOUT_END)
    assert collect_sorted(train_only_scores_df, "customer_id", "probability") == [
        row[:2] for row in rows
    ]


@pytest.mark.parametrize(
    "days",
    [
        {"a": ["09-01"]},
        {"a": ["01-01"], "b": ["01-01", "08-01"]},
        {"a": ["01-01"], "b": ["06-01", "08-01"]},
    ],
)
def test_repeat_model_handles_sparse_history(spark, days):
    rows = [(c + day, c, "p", 1, 1, f"2024-{day}") for c in days for day in days[c]]
    scored_rows = collect_tuples(
        repeat_purchase_model(make_orders_df(spark, rows), HOLDOUT_START, HOLDOUT_END)
    )
    assert len(scored_rows) == len(days) and all(
        0 <= row[1] <= 1 for row in scored_rows
    )


def recommendations_by_customer(rows):
    recommendations = defaultdict(list)
    for customer, position, product in rows:
        recommendations[customer].append(product)
        assert position == len(recommendations[customer])
    return recommendations


def assert_five_new_products_each(recommendations, purchases):
    catalogue = set().union(*purchases.values())
    assert recommendations.keys() <= purchases.keys()
    for customer, purchased in purchases.items():
        assert len(recommendations[customer]) == min(5, len(catalogue - purchased))
        assert len(set(recommendations[customer]) & (catalogue - purchased)) == len(
            recommendations[customer]
        )


def test_recommendations_fall_back_to_remaining_products(spark, odd_dir, at_any_size):
    recommendations = recommendations_by_customer(
        collect_sorted(modelling.product_recommendations(spark, odd_dir))
    )
    assert_five_new_products_each(
        recommendations, purchases_by_customer(odd_dir, TRAIN_FILTER)
    )


def test_recommendations_beat_popularity_baseline_without_data_leakage(
    spark, data_dir, history
):
    rows = collect_sorted(modelling.product_recommendations(spark, data_dir))
    recommendations = recommendations_by_customer(rows)
    train_purchases = purchases_by_customer(data_dir, TRAIN_FILTER)
    holdout_purchases = purchases_by_customer(data_dir, HOLDOUT_FILTER)
    assert_five_new_products_each(recommendations, train_purchases)
    buyer_counts = Counter(
        product for purchased in train_purchases.values() for product in purchased
    )
    popular_products = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    best_sellers = {
        c: [p for p in popular_products if p not in purchased][:5]
        for c, purchased in train_purchases.items()
    }
    baseline_hits = sum(
        len(holdout_purchases[c] & set(best_sellers[c])) for c in train_purchases
    )
    assert (
        sum(
            len(holdout_purchases[c] & set(recommendations[c])) for c in train_purchases
        )
        > 1.5 * baseline_hits
    )
    assert collect_sorted(product_recommendations(history, HOLDOUT_START)) == rows


@pytest.mark.parametrize(
    "query",
    [
        modelling.monthly_price_index,
        modelling.customer_segments,
        modelling.product_demand_forecast,
        modelling.repeat_purchase_model,
        modelling.product_recommendations,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert collect_tuples(query(spark, empty_dir)) == []
