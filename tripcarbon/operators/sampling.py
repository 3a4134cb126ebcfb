"""Deterministic sampling of clean trips."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    least,
    lit,
    pmod,
    row_number,
    xxhash64,
)

from tripcarbon.domain import FLEET_YEAR_KEY, TRIP_KEY, TRIP_VALUE_COLUMNS

_NUM_HASH_BUCKETS = 2**20


def stratified_sample(trips: DataFrame, one_in: int = 100, seed: int = 0) -> DataFrame:
    """Sample exactly one in ``one_in`` trips per fleet and source year, rounded up, with sample weights.

    Trips are ranked by a seeded hash of their values and the lowest-ranked are selected, so input order
    and partitioning do not matter. To avoid sorting a whole stratum, trips are counted per hash bucket:
    buckets below the cutoff are selected in full, and only the one that fills the quota needs sorting.
    """
    # A large stratum fills its quota well before twice the expected number of buckets, so all later
    # buckets are merged into one. Any stratum that does reach that bucket is small.
    overflow_bucket = math.ceil(2 * _NUM_HASH_BUCKETS / one_in)
    hashed_trips = trips.withColumn("ticket", xxhash64(lit(seed), *TRIP_KEY))
    hashed_trips = hashed_trips.withColumn(
        "lot", least(pmod("ticket", lit(_NUM_HASH_BUCKETS)), lit(overflow_bucket))
    )
    # There is one cutoff bucket per fleet and year. Counting and selection reuse the shuffle that produces ``trips``.
    trips_with_cutoffs = hashed_trips.join(
        broadcast(_find_cutoff_buckets(hashed_trips, one_in)), FLEET_YEAR_KEY
    )
    bucket_window = Window.partitionBy(*FLEET_YEAR_KEY, "lot").orderBy(
        "ticket", *TRIP_VALUE_COLUMNS
    )
    return (
        trips_with_cutoffs.filter(col("lot") <= col("closing_lot"))
        .withColumn("place", row_number().over(bucket_window))
        .filter(
            (col("lot") < col("closing_lot")) | (col("place") <= col("places_left"))
        )
        .select(*TRIP_KEY, "sample_weight")
    )


def _find_cutoff_buckets(hashed_trips: DataFrame, one_in: int) -> DataFrame:
    """Return the hash bucket that fills each stratum's quota and the number of rows to take from it."""
    stratum_window = Window.partitionBy(FLEET_YEAR_KEY)
    quota = col("quota")
    trips_before = col("before")
    return (
        hashed_trips.groupBy(*FLEET_YEAR_KEY, "lot")
        .agg(count("*").alias("trips"))
        .withColumn("total", F.sum("trips").over(stratum_window))
        .withColumn(
            "before", F.sum("trips").over(stratum_window.orderBy("lot")) - col("trips")
        )
        .withColumn("quota", ceil(col("total") / one_in))
        .filter((trips_before < quota) & (quota <= trips_before + col("trips")))
        .select(
            *FLEET_YEAR_KEY,
            col("lot").alias("closing_lot"),
            (quota - trips_before).alias("places_left"),
            (col("total") / quota).alias("sample_weight"),
        )
    )
