"""Segments customers by purchase frequency, average price and average discount using k-means."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.session import run_concurrently
from forecourt.sources.scratch import materialize
from forecourt.warehouse import Warehouse

log = logging.getLogger(__name__)

Centroids = Sequence[Sequence[float]]

# Clustering features and their SQL expressions. Segments are numbered in order of the first.
_FEATURES = {
    "paid": "log_price_avg",
    "bought": "ln(sale_count)",
    "saved": "discount_avg",
}

# Grid cell size in standard deviations. k-means runs on cells weighted by customer count, so the
# cost of an iteration does not grow with the number of customers.
_GRID_STEP = 1 / 16

# Clustering has converged when at most this fraction of customers would be reassigned.
_CONVERGENCE_TOLERANCE = 0.02
_MAX_ITERATIONS = 100


def _standardise_features(profiles: DataFrame) -> DataFrame:
    """Add feature columns scaled to zero mean and unit variance. Constant features become 0."""
    stats = profiles.selectExpr(
        *(f"(avg({expr}), stddev_pop({expr}))" for expr in _FEATURES.values())
    ).first()
    return profiles.withColumns(
        {
            name: (F.expr(expr) - mean) / stddev if stddev > 1e-12 else F.lit(0.0)
            for (name, expr), (mean, stddev) in zip(_FEATURES.items(), stats)
        }
    )


def _squared_distances(centroids: Centroids) -> Column:
    def build_distance_sql(centroid: Sequence[float]) -> str:
        return " + ".join(
            f"pow({name} - ({value!r}D), 2)" for name, value in zip(_FEATURES, centroid)
        )

    return F.expr(f"array({', '.join(map(build_distance_sql, centroids))})")


def _nearest_centroid(centroids: Centroids) -> Column:
    distances = _squared_distances(centroids)
    return F.array_position(distances, F.array_min(distances)).cast("int")


def _compute_centroids(points: DataFrame, cluster_id: Column) -> Centroids:
    means = points.groupBy(cluster_id).agg(*(F.avg(name) for name in _FEATURES))
    return [row[1:] for row in sorted(means.collect())]


def _fit_grid_centroids(points: DataFrame, k: int) -> Centroids:
    binned_features = (
        f"rint({name} / {_GRID_STEP}) * {_GRID_STEP} AS {name}" for name in _FEATURES
    )
    # Sort so that the seeded initialisation is deterministic regardless of input partitioning.
    cells = materialize(
        points.selectExpr(*binned_features)
        .groupBy(*_FEATURES)
        .count()
        .orderBy(*_FEATURES)
    )
    training_data = VectorAssembler(
        inputCols=list(_FEATURES), outputCol="features"
    ).transform(cells)
    kmeans = KMeans(
        k=k, weightCol="count", maxIter=_MAX_ITERATIONS, tol=_GRID_STEP / 6, seed=0
    )
    # The block solver fails when there are fewer distinct points than centroids.
    return [
        centroid.tolist()
        for centroid in kmeans.setSolver("row").fit(training_data).clusterCenters()
    ]


def _compute_price_band_centroids(points: DataFrame, k: int) -> Centroids:
    quantiles = points.approxQuantile("paid", [band / k for band in range(1, k)], 1e-4)
    return _compute_centroids(
        points, sum((F.col("paid") > q).cast("int") for q in quantiles)
    )


def _add_farthest_centroids(
    points: DataFrame, centroids: Centroids, k: int
) -> Centroids:
    """Repeatedly add the point farthest from its nearest centroid, up to `k` centroids."""
    while len(centroids) < k:
        distance = F.array_min(_squared_distances(centroids))
        max_distance, *point = points.agg(
            F.max(F.struct(distance, *_FEATURES))
        ).first()[0]
        if max_distance == 0:
            break
        centroids = [*centroids, tuple(point)]
    return centroids


def _initialise_centroids(points: DataFrame, k: int) -> Centroids:
    """Return the grid or price-band centroids, whichever have the lower sum of squared distances.

    k-means can converge to a poor local optimum. Including equal-frequency price bands as an
    alternative initialisation ensures that the result is never worse than that baseline.
    """
    candidates = run_concurrently(
        points.sparkSession,
        lambda: _fit_grid_centroids(points, k),
        lambda: _compute_price_band_centroids(points, k),
    )
    costs = points.agg(
        *(F.sum(F.array_min(_squared_distances(c))) for c in candidates)
    ).first()
    return candidates[costs.index(min(costs))]


def _run_kmeans(points: DataFrame, k: int) -> Column:
    """Run k-means on the unbinned points, reseeding empty clusters, and return the assignments."""
    centroids = _add_farthest_centroids(points, _initialise_centroids(points, k), k)
    for _ in range(_MAX_ITERATIONS):
        segment = _nearest_centroid(sorted(map(tuple, centroids)))
        new_centroids = _compute_centroids(points, segment)
        if len(new_centroids) == len(centroids):
            reassigned_fraction = points.agg(
                F.avg((_nearest_centroid(new_centroids) != segment).cast("int"))
            ).first()[0]
            if reassigned_fraction <= _CONVERGENCE_TOLERANCE:
                return segment
        centroids = _add_farthest_centroids(points, new_centroids, k)
    log.warning("The segments have not settled after %d steps", _MAX_ITERATIONS)
    return segment


def segment_customers(warehouse: Warehouse, num_segments: int = 5) -> DataFrame:
    """Return each customer's sale count, mean log price, mean discount and segment.

    Segments are numbered from 1 in ascending order of price. Only sales with a positive price and
    a discount between 0 and 100 are included.
    """
    profiles = materialize(
        warehouse.distinct_sales("customer_id", "price", "discount")
        .filter("customer_id IS NOT NULL AND price > 0 AND discount BETWEEN 0 AND 100")
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("sale_count"),
            F.avg(F.ln("price")).alias("log_price_avg"),
            F.avg("discount").alias("discount_avg"),
        )
    )
    if profiles.isEmpty():
        return profiles.withColumn("segment", F.lit(1))
    points = _standardise_features(profiles)
    return points.select(
        *profiles.columns, _run_kmeans(points, num_segments).alias("segment")
    )
