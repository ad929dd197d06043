"""Customer segmentation using k-means on recency, frequency and revenue (RFM).

Segments feed campaigns, so results must be deterministic. Spark's k-means initialization depends on
partitioning, and it takes dozens of passes. Here centroids are initialized from a coarse grid that
summarises all customers, leaving only two or three passes over the full dataset.
"""

from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.reports.customers import customer_measures
from orderlake.sources.scratch import materialize_with_metrics

_MEASURES = ("recency_days", "order_count", "total_revenue")
_AXES = ("x", "y", "z")

# In standard deviations. The grid has at most 33 cells per axis, regardless of customer count.
_CELL_WIDTH = 0.25
_GRID_EXTENT = 4

_SEEDING_ATTEMPTS = 8
_MAX_PASSES = 100
_CONVERGENCE_FRACTION = 0.01

# Floating-point sums vary slightly with row order, so round to this many decimal places.
_CENTROID_DIGITS = 10


def customer_segments(
    orders: DataFrame, as_of: date, num_segments: int = 5
) -> DataFrame:
    """Return ``customer_measures`` with a ``segment``, numbered from 0 by descending revenue.

    Measures are log-transformed and standardized before clustering.
    """
    log_features = {
        a: F.log1p(F.greatest(F.col(m), F.lit(0))) for a, m in zip(_AXES, _MEASURES)
    }
    customers, moments = materialize_with_metrics(
        customer_measures(orders, as_of).withColumns(log_features),
        "customer-points",
        **{f"mean_{axis}": F.avg(axis) for axis in _AXES},
        **{f"deviation_{axis}": F.stddev_pop(axis) for axis in _AXES},
    )

    def standardize(axis: str) -> Column:
        mean = round(moments[f"mean_{axis}"] or 0, _CENTROID_DIGITS)
        stddev = round(moments[f"deviation_{axis}"] or 0, _CENTROID_DIGITS)
        return (F.col(axis) - mean) / stddev if stddev else F.lit(0.0)

    points = customers.withColumns({axis: standardize(axis) for axis in _AXES})
    centroids = _refine_centroids(
        points, _init_centroids(points, num_segments), num_segments
    )
    return points.withColumn("segment", _nearest_centroid(centroids)["segment"]).drop(
        *_AXES
    )


def _nearest_centroid(centroids: np.ndarray) -> Column:
    """Return a struct of the nearest centroid's squared ``distance`` and index (``segment``)."""
    candidates = []
    for index, centroid in enumerate(centroids.tolist()):
        distance = sum(
            F.pow(F.col(axis) - coord, 2) for axis, coord in zip(_AXES, centroid)
        )
        candidates.append(
            F.struct(distance.alias("distance"), F.lit(index).alias("segment"))
        )
    return F.array_min(F.array(*candidates))


def _sort_centroids_by_revenue(centroids: np.ndarray) -> np.ndarray:
    return centroids[np.lexsort(-centroids.T)].round(_CENTROID_DIGITS)


def _init_centroids(points: DataFrame, num_segments: int) -> np.ndarray:
    """Return the best centroids of several k-means runs on grid cells weighted by customer count."""
    extent = F.lit(_GRID_EXTENT)
    cell_keys = [
        F.floor(F.least(F.greatest(a, -extent), extent) / _CELL_WIDTH) for a in _AXES
    ]
    grid = points.groupBy(*cell_keys).agg(F.count("*"), *map(F.avg, _AXES)).collect()
    if not grid:
        return np.zeros((1, len(_AXES)))
    summary = np.array(sorted(grid))[:, len(cell_keys) :]
    weights = summary[:, 0]
    cells = summary[:, 1:].round(_CENTROID_DIGITS)
    rng = np.random.default_rng(0)
    num_clusters = min(num_segments, len(cells))
    seeds = (
        rng.choice(cells, num_clusters, replace=False, p=weights / weights.sum())
        for _ in range(_SEEDING_ATTEMPTS)
    )
    _, best_centroids = min(
        (_cluster_cells(cells, weights, s) for s in seeds), key=lambda fit: fit[0]
    )
    return _sort_centroids_by_revenue(best_centroids)


def _cluster_cells(
    cells: np.ndarray, weights: np.ndarray, centroids: np.ndarray
) -> tuple[float, np.ndarray]:
    for _ in range(_MAX_PASSES):
        distances = ((cells[:, None] - centroids) ** 2).sum(axis=2)
        labels = distances.argmin(axis=1)
        cluster_masks = (labels == label for label in np.unique(labels))
        means = np.array(
            [np.average(cells[m], axis=0, weights=weights[m]) for m in cluster_masks]
        )
        if np.array_equal(means, centroids):
            break
        centroids = means
    return float(weights @ distances.min(axis=1)), centroids


def _refine_centroids(
    points: DataFrame, centroids: np.ndarray, num_segments: int
) -> np.ndarray:
    """Run k-means iterations until the fraction of reassigned customers is within tolerance.

    Empty clusters are reseeded with the point farthest from its centroid, considering only
    clusters with more than one distinct point.
    """
    point, nearest = F.array(*_AXES), F.col("nearest")
    for _ in range(_MAX_PASSES):
        assigned = points.withColumn("nearest", _nearest_centroid(centroids))
        clusters = (
            assigned.groupBy(nearest["segment"])
            .agg(
                F.count("*").alias("size"),
                F.array(*map(F.avg, _AXES)).alias("mean"),
                (F.min(point) != F.max(point)).alias("is_mixed"),
                F.max(F.array_prepend(point, nearest["distance"])).alias("farthest"),
            )
            .collect()
        )
        if not clusters:
            return centroids
        means = [cluster.mean for cluster in clusters]
        outliers = [cluster.farthest for cluster in clusters if cluster.is_mixed]
        if len(clusters) < num_segments and outliers:
            centroids = _sort_centroids_by_revenue(
                np.array([*means, max(outliers)[1:]])
            )
            continue
        new_centroids = _sort_centroids_by_revenue(np.array(means))
        num_reassigned = assigned.filter(
            _nearest_centroid(new_centroids)["segment"] != nearest["segment"]
        ).count()
        if num_reassigned <= _CONVERGENCE_FRACTION * sum(
            cluster.size for cluster in clusters
        ):
            return centroids
        centroids = new_centroids
    raise RuntimeError(f"The segments have not settled after {_MAX_PASSES} passes.")
