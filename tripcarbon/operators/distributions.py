"""Distribution statistics for trip distance and CO2. All results are exact."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    sequence,
    try_divide,
    when,
)

from tripcarbon.domain import (
    DEFAULT_LIMITS,
    FLEET_YEAR_KEY,
    PICKUP_YEAR_KEY,
    VEHICLE_TYPES,
    Limits,
)
from tripcarbon.operators.enrichment import aggregate_co2
from tripcarbon.operators.grids import densify, integer_axis
from tripcarbon.operators.histograms import compute_exact_percentiles
from tripcarbon.operators.ranks import rank_distinct_values, with_running_totals
from tripcarbon.sources.scratch import ScratchSpace


def aggregate_by_distance_band(
    trips: DataFrame, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Compute the count, total CO2 and cumulative CO2 share of reported trips per fleet and one-mile band."""
    axes = {
        "vehicle_type": lit(VEHICLE_TYPES),
        "band_max_miles": integer_axis(1, math.ceil(limits.max_miles)),
    }
    banded = trips.withColumn("band_max_miles", ceil("trip_distance_mi").cast("int"))
    fleet_window = Window.partitionBy("vehicle_type")
    co2_sum = F.sum("total_co2_kgs")
    cumulative_share = try_divide(
        co2_sum.over(fleet_window.orderBy("band_max_miles")), co2_sum.over(fleet_window)
    )
    bands = densify(aggregate_co2(banded, *axes), axes, trip_count=0, total_co2_kgs=0.0)
    return bands.withColumn("cumulative_co2_share", cumulative_share)


def compute_co2_percentiles(trips: DataFrame) -> DataFrame:
    """Compute the p50, p90 and p99 of trip CO2, and the median speed, per fleet and pickup year."""
    metrics = ["trip_co2_kgs", "avg_mph"]
    with ScratchSpace(trips.sparkSession) as scratch:
        values = scratch.keep(trips.select(*PICKUP_YEAR_KEY, *metrics)).unpivot(
            PICKUP_YEAR_KEY, metrics, "metric", "value"
        )
        percentiles = compute_exact_percentiles(
            values,
            [*PICKUP_YEAR_KEY, "metric"],
            "value",
            {"p50": 50, "p90": 90, "p99": 99},
        )

    def get_metric_stat(metric: str, column: str) -> Column:
        return F.max(when(col("metric") == metric, col(column)))

    return percentiles.groupBy(PICKUP_YEAR_KEY).agg(
        get_metric_stat("trip_co2_kgs", "value_count").alias("trip_count"),
        *(
            get_metric_stat("trip_co2_kgs", name).alias(f"{name}_kgs")
            for name in ("p50", "p90", "p99")
        ),
        get_metric_stat("avg_mph", "p50").alias("median_mph"),
    )


def compute_co2_deciles(trips: DataFrame) -> DataFrame:
    """Split each fleet's trips into deciles by CO2 and compute each decile's share of the total.

    Trips with equal CO2 occupy a contiguous range of ranks, which is split across the deciles it overlaps.
    """
    co2 = col("trip_co2_kgs")
    total_rows = col("rows_total")
    decile = col("decile")
    rank_start = col("rows_before")
    rank_end = col("rows_before") + col("rows")

    def rank_to_decile(rank: Column) -> Column:
        return (call_function("div", 10 * rank, total_rows) + 1).cast("int")

    def get_first_rank(decile_number: Column) -> Column:
        return call_function("div", (decile_number - 1) * total_rows + 9, lit(10))

    overlap = least(rank_end, get_first_rank(decile + 1)) - greatest(
        rank_start, get_first_rank(decile)
    )
    fleet_co2 = F.sum("total_co2_kgs").over(Window.partitionBy("vehicle_type"))
    return (
        rank_distinct_values(trips, ["vehicle_type"], "trip_co2_kgs")
        .withColumn(
            "decile",
            explode(sequence(rank_to_decile(rank_start), rank_to_decile(rank_end - 1))),
        )
        .withColumn("trips", overlap)
        .filter(col("trips") > 0)
        .groupBy("vehicle_type", decile)
        .agg(
            F.sum("trips").alias("trip_count"),
            F.min(co2).alias("min_co2_kgs"),
            F.max(co2).alias("max_co2_kgs"),
            F.sum(co2 * col("trips")).alias("total_co2_kgs"),
        )
        .withColumn("co2_share", try_divide("total_co2_kgs", fleet_co2))
    )


def compute_distance_drift(trips: DataFrame) -> DataFrame:
    """Compute the Kolmogorov-Smirnov statistic of each fleet's clean trip distances between consecutive source years."""
    miles = col("trip_distance")
    year_offsets = {"current": 0, "previous": 1}
    # Each histogram is used twice: as "current" for its own year and as "previous" for the next.
    histograms = (
        trips.groupBy(miles, *FLEET_YEAR_KEY)
        .agg(count("*").alias("trips"))
        .withColumn("years_on", explode(lit(list(year_offsets.values()))))
        .groupBy(
            miles, "fleet", (col("source_year") + col("years_on")).alias("source_year")
        )
        .agg(
            *(
                F.sum(when(col("years_on") == offset, col("trips")).otherwise(0)).alias(
                    period
                )
                for period, offset in year_offsets.items()
            )
        )
    )

    def empirical_cdf(period: str) -> Column:
        return (col(f"{period}_before") + col(period)) / col(f"{period}_total")

    def mean_miles(period: str) -> Column:
        return F.sum(miles * col(period)) / F.sum(period)

    return (
        with_running_totals(
            histograms, FLEET_YEAR_KEY, "trip_distance", list(year_offsets)
        )
        .filter((col("current_total") > 0) & (col("previous_total") > 0))
        .groupBy(FLEET_YEAR_KEY)
        .agg(
            F.sum("current").alias("trip_count"),
            F.sum("previous").alias("previous_trip_count"),
            F.max(F.abs(empirical_cdf("current") - empirical_cdf("previous"))).alias(
                "ks_distance"
            ),
            (mean_miles("current") / mean_miles("previous")).alias("mean_miles_ratio"),
        )
    )
