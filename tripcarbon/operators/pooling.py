"""Estimated CO2 savings from ride pooling."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    floor,
    isnotnull,
    monotonically_increasing_id,
    spark_partition_id,
    when,
)

from tripcarbon.domain import PICKUP_YEAR_KEY, ROUTE_KEY
from tripcarbon.functions.clock import to_epoch_seconds

QUARTER_HOUR_SECONDS = 900

_POOLING_KEY = ["quarter_hour", *ROUTE_KEY, *PICKUP_YEAR_KEY]


def estimate_pooling_savings(trips: DataFrame) -> DataFrame:
    """Estimate yearly pair counts and CO2 saved by pooling solo trips with the same route and quarter-hour.

    Trips in each group are paired in descending CO2 order, and the second trip's CO2 counts as saved.
    Groups can be very large, so pairing is done per partition. If earlier partitions hold an odd number
    of a group's trips, the parity flips and the partition's other trips count as saved instead. The input
    must be reported trips that include their zone IDs.
    """
    riders = col("riders")
    emitted_co2 = col("emitted")
    saved_co2 = col("saved")
    running_window = (
        Window.partitionBy(_POOLING_KEY)
        .orderBy("slice")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    is_poolable = isnotnull("quarter_hour")
    unpaired_before = col("waiting")
    return (
        _pair_trips_within_slices(trips)
        .withColumn("waiting", (F.sum(riders).over(running_window) - riders) % 2)
        .withColumn(
            "saved",
            when(unpaired_before == 0, saved_co2).otherwise(emitted_co2 - saved_co2),
        )
        .groupBy(PICKUP_YEAR_KEY)
        .agg(
            F.sum(riders).alias("trip_count"),
            F.sum(emitted_co2).alias("total_co2_kgs"),
            F.sum(
                when(is_poolable, floor((unpaired_before + riders) / 2)).otherwise(0)
            ).alias("pair_count"),
            F.sum(when(is_poolable, saved_co2).otherwise(0.0)).alias("saved_co2_kgs"),
        )
    )


def _pair_trips_within_slices(trips: DataFrame) -> DataFrame:
    """Sort trips into evenly sized range partitions (slices) and pair them per group and partition.

    The salt lets a partition boundary fall between trips with equal CO2. Non-poolable trips get null
    keys, so they aggregate into one row of totals per partition and year.
    """
    is_poolable = (
        (col("passenger_count") == 1)
        & isnotnull("pu_location_id")
        & isnotnull("do_location_id")
    )
    quarter_hour = floor(to_epoch_seconds("pickup_ts") / QUARTER_HOUR_SECONDS)
    key_exprs = {
        "quarter_hour": quarter_hour,
        **{zone: col(zone) for zone in ROUTE_KEY},
    }
    co2, row_id = col("trip_co2_kgs"), col("row")
    even_rows_co2, odd_rows_co2 = (
        F.sum(when(row_id % 2 == parity, co2).otherwise(0.0)) for parity in (0, 1)
    )
    return (
        trips.withColumns(
            {name: when(is_poolable, value) for name, value in key_exprs.items()}
        )
        .select(
            *_POOLING_KEY,
            co2,
            F.hash(
                "pickup_ts", "dropoff_ts", "passenger_count", "trip_distance_mi"
            ).alias("salt")
        )
        .orderBy(*_POOLING_KEY, co2.desc(), "salt")
        .withColumns(
            {"slice": spark_partition_id(), "row": monotonically_increasing_id()}
        )
        .groupBy(*_POOLING_KEY, "slice")
        .agg(
            count("*").alias("riders"),
            F.sum(co2).alias("emitted"),
            when(F.min(row_id) % 2 == 0, odd_rows_co2)
            .otherwise(even_rows_co2)
            .alias("saved"),
        )
    )
