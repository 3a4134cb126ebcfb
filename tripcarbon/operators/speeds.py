"""Speed statistics and outlier detection for clean trips, per fleet and hour of day."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, hour, when

from tripcarbon.domain import TRIP_KEY
from tripcarbon.functions.clock import (
    has_pickup_and_dropoff,
    miles_per_hour,
    trip_duration_seconds,
)
from tripcarbon.operators.histograms import (
    compute_exact_percentiles,
    build_adaptive_histogram,
)
from tripcarbon.sources.scratch import ScratchSpace, materialize
from tripcarbon.tasks import runs_in_tasks

_GROUPING_KEY = ["fleet", "hour_of_day"]

# Prevents floating-point error from excluding a speed that lies exactly on a clipping bound.
_CLIP_TOLERANCE = 1e-12


def find_speed_outliers(trips: DataFrame, iqr_multiplier: float = 3) -> DataFrame:
    """Return trips whose speed exceeds their group's upper Tukey fence, ``Q3 + iqr_multiplier * IQR``."""
    upper_fence = col("q3") + iqr_multiplier * (col("q3") - col("q1"))
    with ScratchSpace(trips.sparkSession) as scratch:
        trips_with_speed = scratch.keep(_with_speed(trips))
        quartiles = compute_exact_percentiles(
            trips_with_speed, _GROUPING_KEY, "avg_mph", {"q1": 25, "q3": 75}
        )
        # Safe to broadcast: there are at most 24 rows per fleet.
        fences = broadcast(
            quartiles.select(*_GROUPING_KEY, upper_fence.alias("fence_mph"))
        )
        outliers = trips_with_speed.join(fences, _GROUPING_KEY).where(
            "avg_mph > fence_mph"
        )
        return materialize(outliers.select(*TRIP_KEY, "avg_mph", "fence_mph"))


def sigma_clip_speeds(trips: DataFrame, deviations: float = 3) -> DataFrame:
    """Compute speed statistics per group after iterating sigma clipping to convergence.

    Clipping takes dozens of iterations, so it runs on a histogram instead of on the trips. Any bin
    that straddles a clipping bound is split and clipping is rerun, which makes the result exact.
    """
    if deviations < 1:
        raise ValueError(
            f"Clipping at {deviations} standard deviations could remove every speed"
        )

    def clip_histogram(bins: DataFrame) -> DataFrame:
        schema = f"{bins.schema.toDDL()}, kept boolean, too_coarse boolean"
        return bins.groupBy(_GROUPING_KEY).applyInPandas(
            lambda group: _clip_bins(group, deviations), schema
        )

    with ScratchSpace(trips.sparkSession) as scratch:
        speeds = scratch.keep(_with_speed(trips).select(*_GROUPING_KEY, "avg_mph"))
        bins = build_adaptive_histogram(
            speeds, _GROUPING_KEY, "avg_mph", clip_histogram
        )
    inlier_count = when(col("kept"), col("rows"))
    return bins.groupBy(_GROUPING_KEY).agg(
        F.sum("rows").alias("trip_count"),
        F.sum(inlier_count).alias("kept_count"),
        (F.sum(inlier_count * col("mean")) / F.sum(inlier_count)).alias("mean_mph"),
        F.max(when(col("kept"), col("high"))).alias("max_mph"),
    )


def _with_speed(trips: DataFrame) -> DataFrame:
    return trips.where(has_pickup_and_dropoff()).withColumns(
        {
            "hour_of_day": hour("pickup_ts").cast("long"),
            "avg_mph": miles_per_hour(col("trip_distance"), trip_duration_seconds()),
        }
    )


@runs_in_tasks
def _clip_bins(bins: pd.DataFrame, deviations: float) -> pd.DataFrame:
    """Sigma-clip one group's histogram bins.

    A bin that straddles a clipping bound is flagged ``too_coarse`` and provisionally classified by its mean.
    """
    bins = bins.sort_values("low")
    low, high, counts, variance = (
        bins[name].to_numpy() for name in ("low", "high", "rows", "variance")
    )
    bin_means = np.clip(bins["mean"].to_numpy(), low, high)
    is_inlier = np.ones(len(bins), dtype=bool)
    needs_split = np.zeros(len(bins), dtype=bool)
    while True:
        group_mean = np.average(bin_means, weights=counts * is_inlier)
        stddev = np.sqrt(
            np.average(
                variance + (bin_means - group_mean) ** 2, weights=counts * is_inlier
            )
        )
        max_deviation = deviations * stddev + _CLIP_TOLERANCE * high[is_inlier].max()
        min_mph = group_mean - max_deviation
        max_mph = group_mean + max_deviation
        needs_split |= is_inlier & (
            ((low < min_mph) & (min_mph <= high))
            | ((low <= max_mph) & (max_mph < high))
        )
        is_outlier = is_inlier & ((bin_means < min_mph) | (bin_means > max_mph))
        if not is_outlier.any():
            return bins.assign(kept=is_inlier, too_coarse=needs_split)
        is_inlier &= ~is_outlier
