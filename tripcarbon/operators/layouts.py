"""Projections and casts that conform trips to the clean and analysis table schemas."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tripcarbon.domain import TRIP_KEY
from tripcarbon.functions.casts import nearest_int
from tripcarbon.functions.labels import fleet_to_vehicle_type


def with_integer_passenger_count(trips: DataFrame) -> DataFrame:
    """Round the manually entered passenger count to an int, or null if it cannot be represented as one."""
    return trips.withColumn("passenger_count", nearest_int(col("passenger_count")))


def select_trip_columns(raw: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the trip key and any ``extra_cols``, rounding the passenger count to an integer."""
    return with_integer_passenger_count(raw.select(*TRIP_KEY, *extra_cols))


def stage(trips: DataFrame) -> DataFrame:
    """Rename and cast the columns of raw or clean trips to match the analysis table schema.

    Values that fail to cast become null. Columns outside the trip key pass through unchanged.
    """
    return trips.select(
        fleet_to_vehicle_type(col("fleet")).alias("taxi_color"),
        "source_year",
        col("pickup_ts").try_cast("timestamp_ntz").alias("pickup_ts"),
        col("dropoff_ts").try_cast("timestamp_ntz").alias("dropoff_ts"),
        col("trip_distance").try_cast("double").alias("trip_distance_mi"),
        nearest_int(col("passenger_count").try_cast("double")).alias("passenger_count"),
        *(name for name in trips.columns if name not in TRIP_KEY),
    )
