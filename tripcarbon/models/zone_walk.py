"""Estimate the stationary distribution of cabs over zones with PageRank on the observed trips."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, try_divide, when

from tripcarbon.domain import ROUTE_KEY
from tripcarbon.operators.lookup import join_lookup
from tripcarbon.sources.scratch import ScratchSpace, materialize

_ITERATIONS_PER_JOB = 8


def compute_zone_pagerank(
    trips: DataFrame, damping: float = 0.85, tolerance: float = 1e-11
) -> DataFrame:
    """Return each zone's pickup count, dropoff count and PageRank in the graph of clean trips.

    The random walk follows an outgoing trip with probability ``damping``. Otherwise, or from a zone with
    no pickups, it teleports to a random zone. A zone's rank is therefore its share of the visits made
    before the first teleport by walks starting from every zone. Once their distribution has converged, each
    iteration only scales it by a constant ratio, so the remaining visits are summed as a geometric series.
    """
    with ScratchSpace(trips.sparkSession) as scratch:
        routes = scratch.keep(
            trips.dropna(subset=ROUTE_KEY)
            .groupBy(ROUTE_KEY)
            .count()
            .toDF("location_id", "target", "trips")
        )
        endpoints = routes.toDF("pickup_count", "dropoff_count", "n").unpivot(
            "n", None, "end", "location_id"
        )
        counts = (
            endpoints.groupBy("location_id")
            .pivot("end", ["pickup_count", "dropoff_count"])
            .sum("n")
        )
        zones = scratch.keep(counts.fillna(0))
        transition_prob = (damping * col("trips") / col("pickup_count")).alias("chance")
        edges = join_lookup(routes, zones, ["location_id"]).select(
            "location_id", "target", transition_prob
        )
        # A self-loop with a null ``chance`` carries each zone's accumulated visits into the next iteration.
        self_loops = zones.select("location_id", col("location_id").alias("target"))
        edges = scratch.keep(edges.unionByName(self_loops, allowMissingColumns=True))

        state, error = (
            zones.select(
                "location_id", lit(1.0).alias("walkers"), lit(0.0).alias("visits")
            ),
            1.0,
        )
        while error > tolerance:
            for _ in range(_ITERATIONS_PER_JOB):
                state = _run_pagerank_iteration(state, edges)
            state = scratch.keep(state)
            ratio = (
                state.agg(try_divide(F.sum("walkers"), F.sum("earlier"))).first()[0]
                or 0.0
            )
            visits = col("visits") + col("walkers") / (1 - ratio)
            total, residual = state.agg(
                F.sum(visits), F.sum(F.abs(col("walkers") - ratio * col("earlier")))
            ).first()
            error = residual / total / (1 - damping) ** 2 if total else 0.0
        ranks = state.select(
            "location_id", (visits / (total or 1.0)).alias("long_run_share")
        )
        return materialize(zones.join(ranks, "location_id"))


def _run_pagerank_iteration(state: DataFrame, edges: DataFrame) -> DataFrame:
    def sum_over_self_loops(value: Column) -> Column:
        return F.sum(when(isnull("chance"), value))

    walkers = col("walkers")
    return (
        join_lookup(state, edges, ["location_id"], "inner")
        .groupBy(col("target").alias("location_id"))
        .agg(
            F.sum(walkers * coalesce("chance", lit(0.0))).alias("walkers"),
            sum_over_self_loops(walkers).alias("earlier"),
            sum_over_self_loops(col("visits") + walkers).alias("visits"),
        )
    )
