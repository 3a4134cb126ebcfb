"""Near-duplicate detection for trips re-sent with clock drift, without an all-pairs comparison.

Sorted by pickup, trips that agree on the exact-match columns form runs with no gap above the tolerance.
Links never cross runs. Nearly all runs are short and are clustered within their sorted partition, which
avoids another shuffle.

In the remaining runs, each trip is a point with (pickup, dropoff) coordinates. On a grid whose cell size is
the tolerance, all trips in one cell are linked, and links between cells require them to be adjacent. The
clusters are therefore the connected components of a graph of cells, however many trips each cell holds.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bool_or, col, floor, inline, lit, struct, when

from tripcarbon.domain import TRIP_KEY
from tripcarbon.functions.clock import (
    to_epoch_seconds,
    from_epoch_seconds,
    has_pickup_and_dropoff,
)
from tripcarbon.operators.cleaning import deduplicate_trips
from tripcarbon.operators.components import (
    find_component_roots,
    replace_by_root,
    union_find_roots,
)
from tripcarbon.operators.salting import join_salted
from tripcarbon.sources.scratch import materialize
from tripcarbon.sources.task_size import bounded_tasks
from tripcarbon.tasks import runs_in_tasks

_EXACT_MATCH_COLUMNS = ["trip_distance", "passenger_count", "fleet"]

# A run falls back to grid clustering if more trips than this follow one of its pickups within the tolerance.
_DENSE_RUN_THRESHOLD = 32

# Offsets to adjacent cells in x (pickup) and y (dropoff); the other four are covered by symmetry.
_NEIGHBOUR_OFFSETS = [(0, 1), (1, 0), (1, 1), (1, -1)]

# A border is identified by its source cell ("behind") and the offset to its target cell ("ahead").
_BORDER_KEY = ["x", "y", *_EXACT_MATCH_COLUMNS, "dx", "dy"]


def find_near_duplicate_clusters(
    trips: DataFrame, tolerance_seconds: int = 60
) -> DataFrame:
    """Return one row per cluster of two or more clean trips, with its overcounted miles.

    Trips are linked if fleet, passenger count and distance are equal and both timestamps are within the
    tolerance. A cluster is a connected component of these links. ``trips`` must be valid but
    may still contain exact duplicates, which are removed before any join.
    """
    sorted_trips = deduplicate_trips(trips.filter(has_pickup_and_dropoff())).orderBy(
        *_EXACT_MATCH_COLUMNS, "pickup_ts", "dropoff_ts"
    )
    cluster_runs = partial(_cluster_sorted_runs, tolerance_seconds=tolerance_seconds)
    schema = (
        f"{sorted_trips.schema.toDDL()}, last_pickup_ts timestamp_ntz, trip_count long"
    )
    with bounded_tasks(sorted_trips):
        local_clusters = materialize(sorted_trips.mapInArrow(cluster_runs, schema))
    trip_count = col("trip_count")
    grid_clusters = _cluster_on_grid(
        local_clusters.filter(trip_count == 1).select(TRIP_KEY), tolerance_seconds
    )
    clusters = grid_clusters.unionByName(local_clusters.drop("source_year")).filter(
        trip_count > 1
    )
    return clusters.withColumn("excess_miles", col("trip_distance") * (trip_count - 1))


@runs_in_tasks
def _cluster_sorted_runs(
    batches: Iterator[pa.RecordBatch], tolerance_seconds: int
) -> Iterator[pa.RecordBatch]:
    """Reduce sorted trips to the first of each cluster, with its ``last_pickup_ts`` and ``trip_count``.

    Runs that are dense or may span a batch boundary pass through unclustered, each trip with a count of one.
    """
    tolerance_micros = tolerance_seconds * 1_000_000
    for batch in filter(len, batches):
        pickup, dropoff = (
            batch[name].cast(pa.int64()).to_numpy()
            for name in ("pickup_ts", "dropoff_ts")
        )
        is_run_boundary = np.diff(pickup) > tolerance_micros
        for name in _EXACT_MATCH_COLUMNS:
            is_run_boundary |= pc.not_equal(batch[name][1:], batch[name][:-1]).to_numpy(
                zero_copy_only=False
            )
        run_ids = np.concatenate([[0], np.cumsum(is_run_boundary)])

        left_idx, edge_chunks = np.arange(len(batch)), []
        for offset in range(1, _DENSE_RUN_THRESHOLD + 2):
            left_idx = left_idx[left_idx + offset < len(batch)]
            right_idx = left_idx + offset
            left_idx = left_idx[
                (run_ids[right_idx] == run_ids[left_idx])
                & (pickup[right_idx] - pickup[left_idx] <= tolerance_micros)
            ]
            linked_idx = left_idx[
                np.abs(dropoff[left_idx + offset] - dropoff[left_idx])
                <= tolerance_micros
            ]
            edge_chunks.append([linked_idx, linked_idx + offset])
        is_deferred = np.isin(run_ids, np.append(run_ids[left_idx], [0, run_ids[-1]]))
        edges = np.concatenate(edge_chunks, axis=1)

        roots = union_find_roots(edges[:, ~is_deferred[edges[0]]], len(batch))
        trip_count = np.bincount(roots, minlength=len(batch))
        last_pickup = pickup.copy()
        np.maximum.at(last_pickup, roots, pickup)
        output_batch = batch.append_column(
            "last_pickup_ts", pa.array(last_pickup, pa.timestamp("us"))
        )
        yield output_batch.append_column("trip_count", pa.array(trip_count)).filter(
            is_deferred | (trip_count > 1)
        )


def _cluster_on_grid(trips: DataFrame, tolerance_seconds: int) -> DataFrame:
    """Cluster distinct trips from runs of any length or density. Single-trip clusters are included."""
    x, y = (
        floor(to_epoch_seconds(name) / tolerance_seconds)
        for name in ("pickup_ts", "dropoff_ts")
    )
    points = trips.withColumns({"x": x, "y": y})
    roots = find_component_roots(
        _find_grid_cell_edges(_at_borders(points, tolerance_seconds))
    )
    singleton_clusters = points.select(
        _grid_cell_key(col("x"), col("y")).alias("square"),
        struct("pickup_ts", "dropoff_ts").alias("first"),
        col("pickup_ts").alias("last_pickup_ts"),
        lit(1).alias("trip_count"),
    )
    # Aggregate per cell before joining to the roots, so a dense cell does not become a hot join key.
    clusters = _aggregate_by_grid_cell(
        replace_by_root(_aggregate_by_grid_cell(singleton_clusters), "square", roots)
    )
    return clusters.select(
        "square.fleet",
        "first.*",
        "square.passenger_count",
        "square.trip_distance",
        "last_pickup_ts",
        "trip_count",
    )


def _grid_cell_key(x: Column, y: Column) -> Column:
    """Build the cell key struct, with fields ordered so that adjacent cells sort close together."""
    return struct(*_EXACT_MATCH_COLUMNS, x.alias("x"), y.alias("y"))


def _aggregate_by_grid_cell(partial_clusters: DataFrame) -> DataFrame:
    return partial_clusters.groupBy("square").agg(
        F.min("first").alias("first"),
        F.max("last_pickup_ts").alias("last_pickup_ts"),
        F.sum("trip_count").alias("trip_count"),
    )


def _at_borders(points: DataFrame, tolerance_seconds: int) -> DataFrame:
    """Return one row per point and border of its cell, with the point's side and its depth in the cell.

    Depth is the position within the cell along the direction of the border's offset. Two trips on opposite
    sides are within the tolerance if and only if neither depth of the one ``ahead`` exceeds that of the one
    behind. An axis-aligned offset needs only one depth, so its first depth is zero. Borders with an empty
    cell are excluded.
    """
    x, y, dx, dy, ahead = (col(name) for name in ("x", "y", "dx", "dy", "ahead"))
    depth_x = col("pickup_ts") - from_epoch_seconds(x * tolerance_seconds)
    depth_y = col("dropoff_ts") - from_epoch_seconds(y * tolerance_seconds)
    border_sides = [
        struct(
            lit(offset_x).alias("dx"),
            lit(offset_y).alias("dy"),
            lit(is_ahead).alias("ahead"),
        )
        for offset_x, offset_y in _NEIGHBOUR_OFFSETS
        for is_ahead in (0, 1)
    ]
    direction = 1 - 2 * ahead
    cells = points.select(*_EXACT_MATCH_COLUMNS, x, y).distinct()
    borders = (
        cells.select("*", inline(array(*border_sides)))
        .withColumn("neighbour", _grid_cell_key(x + direction * dx, y + direction * dy))
        .join(
            cells.select(_grid_cell_key(x, y).alias("neighbour")),
            "neighbour",
            "left_semi",
        )
        .drop("neighbour")
    )
    points_with_depths = points.withColumns({"depth_x": depth_x, "depth_y": depth_y})
    return join_salted(
        points_with_depths,
        borders,
        [*_EXACT_MATCH_COLUMNS, "x", "y"],
        struct(*TRIP_KEY),
    ).withColumns(
        {
            "x": x - ahead * dx,
            "y": y - ahead * dy,
            "first_depth": col("depth_x") * F.abs(dx * dy),
            "second_depth": when(dy == 0, col("depth_x")).otherwise(
                col("depth_y") * dy
            ),
        }
    )


def _find_grid_cell_edges(border_points: DataFrame) -> DataFrame:
    """Return the edges between adjacent cells that share a pair of linked trips.

    Such a pair is detected with a running minimum of ``second_depth``, ordered by ``first_depth``. It is
    computed within one-second buckets and then across them, so no single task sorts an entire dense cell.
    """
    ahead = col("ahead")
    depth = col("second_depth")
    min_depth_ahead = col("shallowest_ahead")
    max_depth_behind = col("deepest_behind")
    bucket_window = Window.partitionBy(*_BORDER_KEY, "second").orderBy("first_depth")
    preceding_buckets_window = (
        Window.partitionBy(_BORDER_KEY)
        .orderBy("second")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    buckets = (
        border_points.groupBy(*_BORDER_KEY, "first_depth")
        .agg(
            F.min(when(ahead == 1, depth)).alias("shallowest_ahead"),
            F.max(when(ahead == 0, depth)).alias("deepest_behind"),
        )
        .withColumn("second", col("first_depth").cast("long"))
        .withColumn(
            "linked", F.min(min_depth_ahead).over(bucket_window) <= max_depth_behind
        )
        .groupBy(*_BORDER_KEY, "second")
        .agg(
            bool_or("linked").alias("linked"),
            F.min(min_depth_ahead).alias("shallowest_ahead"),
            F.max(max_depth_behind).alias("deepest_behind"),
        )
    )
    x, y = col("x"), col("y")
    return (
        buckets.withColumn(
            "linked",
            col("linked")
            | (
                F.min(min_depth_ahead).over(preceding_buckets_window)
                <= max_depth_behind
            ),
        )
        .filter("linked")
        .select(
            _grid_cell_key(x, y).alias("a"),
            _grid_cell_key(x + col("dx"), y + col("dy")).alias("b"),
        )
        .distinct()
    )
