"""Monthly like-for-like price index using the time-product dummy method."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions.periods import month_label, month_number

_TERMS_SCHEMA = "month int, other int, weight double, target double, orders bigint"
_INDEX_SCHEMA = "month int, order_count bigint, price_index double"
_PRODUCTS_PER_BLOCK = 1024


def monthly_price_index(orders: DataFrame) -> DataFrame:
    """Regress log price on product and month fixed effects and return month effects as an index.

    The month with the most orders is the base (100). Months not connected to it through shared
    products get a null index. Product effects are eliminated by demeaning within each product, so
    Spark reduces any number of orders to one equation per month, which the driver then solves.
    """
    price_histories = (
        orders.dropna(subset=["product_id", "order_date"])
        .filter(F.col("price") > 0)
        .groupBy("product_id", month_number().alias("month"))
        .agg(F.count("*").alias("orders"), F.sum(F.log("price")).alias("log_sum"))
        .groupBy("product_id")
        .agg(F.collect_list(F.struct("month", "orders", "log_sum")).alias("cells"))
    )
    equations = (
        _equation_terms(price_histories.select("cells"))
        .groupBy("month", "other")
        .agg(*(F.sum(name).alias(name) for name in ("weight", "target", "orders")))
    )
    index = orders.sparkSession.createDataFrame(
        _solve_normal_equations(equations.toArrow()), _INDEX_SCHEMA
    )
    return index.withColumn("month", month_label())


def _equation_terms(price_histories: DataFrame) -> DataFrame:
    """Compute each product block's contribution to the normal equations for the month effects."""

    # Nested so that it is serialized with the job and executors don't need this package installed.
    def compute_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, _PRODUCTS_PER_BLOCK):
                block = batch["cells"].slice(start, _PRODUCTS_PER_BLOCK)
                month, orders, log_sum = (
                    c.to_numpy() for c in block.flatten().flatten()
                )
                product_idx = block.value_parent_indices().to_numpy()
                months, month_idx = np.unique(month, return_inverse=True)
                counts = np.zeros((len(block), len(months)))
                counts[product_idx, month_idx] = orders
                product_counts = counts.sum(axis=1)
                month_counts = counts.sum(axis=0)
                residual = (
                    log_sum
                    - orders
                    * (np.bincount(product_idx, log_sum) / product_counts)[product_idx]
                )
                overlap = counts.T @ (counts / product_counts[:, None])
                row, col = np.nonzero(overlap)
                is_diagonal = row == col
                yield pa.record_batch(
                    {
                        "month": months[row],
                        "other": months[col],
                        "weight": is_diagonal * month_counts[row] - overlap[row, col],
                        "target": is_diagonal * np.bincount(month_idx, residual)[row],
                        "orders": is_diagonal * month_counts[row].astype(np.int64),
                    }
                )

    return price_histories.mapInArrow(compute_terms, _TERMS_SCHEMA)


def _solve_normal_equations(equations: pa.Table) -> pa.Table:
    month, other_month, weight, target, orders = (
        column.to_numpy() for column in equations.columns
    )
    months, row = np.unique(month, return_inverse=True)
    order_counts = np.bincount(row, orders).astype(np.int64)
    effects = np.full(len(months), np.nan)
    if len(months):
        matrix = np.zeros((len(months), len(months)))
        matrix[row, np.searchsorted(months, other_month)] = weight
        base_idx = int(order_counts.argmax())
        free_idx = sorted(_find_connected_months(base_idx, matrix) - {base_idx})
        effects[base_idx] = 0
        effects[free_idx] = np.linalg.solve(
            matrix[np.ix_(free_idx, free_idx)], np.bincount(row, target)[free_idx]
        )
    index = pa.array(100 * np.exp(effects), mask=np.isnan(effects))
    return pa.table(
        {"month": months, "order_count": order_counts, "price_index": index}
    )


def _find_connected_months(start: int, matrix: np.ndarray) -> set[int]:
    visited, frontier = {start}, {start}
    while frontier:
        frontier = (
            set(np.flatnonzero(matrix[list(frontier)].any(axis=0)).tolist()) - visited
        )
        visited |= frontier
    return visited
