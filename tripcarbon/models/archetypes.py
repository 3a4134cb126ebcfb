"""Cluster trips into archetypes using k-means on log distance and log duration."""

import math

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    col,
    count,
    greatest,
    lit,
    log,
)

from tripcarbon.functions.clock import has_pickup_and_dropoff, trip_duration_seconds
from tripcarbon.models.regression import MIN_MILES, log_bin
from tripcarbon.sources.literals import create_literal_df
from tripcarbon.sources.scratch import materialize

Point = tuple[float, float]

_RESULT_DDL = "archetype int, center_log_miles double, center_log_seconds double, trip_count bigint, total_miles double"
_NUM_RESTARTS = 5


def cluster_trips(
    trips: DataFrame, num_clusters: int = 5, tolerance: float = 0.02, seed: int = 0
) -> DataFrame:
    """Cluster clean trips and return one row per cluster with its centre and totals, by ascending trip distance.

    Each k-means iteration is a pass over the trips, repeated until every centre is within
    ``tolerance`` of its cluster mean. Centres are initialized from a fit on a fine grid of the trips,
    so one pass is usually enough.
    """
    points_df = materialize(
        trips.where(has_pickup_and_dropoff())
        .groupBy("trip_distance", trip_duration_seconds().alias("seconds"))
        .agg(count("*").alias("trips"), F.sum("trip_distance").alias("miles"))
        .select(
            log("trip_distance").alias("x"), log("seconds").alias("y"), "trips", "miles"
        )
    )
    initial_centers = _fit_grid_centers(points_df, num_clusters, seed)
    centers, cluster_stats = (
        _refine_centers(points_df, initial_centers, tolerance)
        if initial_centers
        else ([], {})
    )
    rows = [
        (n, *centers[i], cluster_stats[i].trips, cluster_stats[i].miles)
        for n, i in enumerate(sorted(cluster_stats), 1)
    ]
    return create_literal_df(trips.sparkSession, rows, _RESULT_DDL)


def _refine_centers(
    points_df: DataFrame, centers: list[Point], tolerance: float
) -> tuple[list[Point], dict[int, Row]]:
    """Run k-means iterations until convergence. Return the centres and per-cluster aggregates."""
    while True:
        centers = sorted(centers)
        offsets = [(col("x") - x, col("y") - y) for x, y in centers]
        distances = array(*(dx * dx + dy * dy for dx, dy in offsets))
        nearest = (array_position(distances, array_min(distances)) - 1).alias("center")
        cluster_stats = {
            row.center: row for row in _aggregate_points(points_df, nearest).collect()
        }
        if all(
            math.dist(centers[i], (row.x, row.y)) <= tolerance
            for i, row in cluster_stats.items()
        ):
            return centers, cluster_stats
        centers = [
            (cluster_stats[i].x, cluster_stats[i].y) if i in cluster_stats else old
            for i, old in enumerate(centers)
        ]


def _aggregate_points(points_df: DataFrame, *keys: Column) -> DataFrame:
    weighted_means = [
        (F.sum(col(axis) * col("trips")) / F.sum("trips")).alias(axis)
        for axis in ("x", "y")
    ]
    return points_df.groupBy(*keys).agg(
        *weighted_means, F.sum("trips").alias("trips"), F.sum("miles").alias("miles")
    )


def _fit_grid_centers(
    points_df: DataFrame, num_clusters: int, seed: int
) -> list[Point]:
    """Return the best centres from several k-means restarts on a grid. Default cleaning limits keep it under 45,000 cells."""
    x_bin = log_bin(greatest("x", lit(math.log(MIN_MILES))))
    grid = _aggregate_points(
        points_df, x_bin.alias("column"), log_bin("y").alias("row")
    ).toArrow()
    cells = grid.to_pandas().sort_values(["column", "row"])
    if cells.empty:
        return []
    points = cells[["x", "y"]].to_numpy()
    weights = cells["trips"].to_numpy()
    rng = np.random.default_rng(seed)
    fits = [
        _fit_weighted_kmeans(points, weights, min(num_clusters, len(cells)), rng)
        for _ in range(_NUM_RESTARTS)
    ]
    _, best_centers = min(fits, key=lambda fit: fit[0])
    return [(x, y) for x, y in best_centers.tolist()]


def _fit_weighted_kmeans(
    points: np.ndarray, weights: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> tuple[float, np.ndarray]:
    """Fit weighted k-means with k-means++ initialization. Return the sum of squared distances and the centres."""

    def squared_distances_to(centers: np.ndarray) -> np.ndarray:
        return ((points[:, None] - centers) ** 2).sum(axis=2)

    centers = points[[rng.choice(len(points), p=weights / weights.sum())]]
    while len(centers) < num_clusters:
        sampling_weights = weights * squared_distances_to(centers).min(axis=1)
        centers = np.vstack(
            [
                centers,
                points[
                    rng.choice(len(points), p=sampling_weights / sampling_weights.sum())
                ],
            ]
        )
    cost = math.inf
    while True:
        distances = squared_distances_to(centers)
        previous_cost = cost
        cost = weights @ distances.min(axis=1)
        if cost >= previous_cost * (1 - 1e-6):
            return cost, centers
        labels = distances.argmin(axis=1)
        for cluster in np.unique(labels):
            centers[cluster] = np.average(
                points[labels == cluster], weights=weights[labels == cluster], axis=0
            )
