"""Find exact duplicate trips, both within a fleet-year (removed by cleaning) and across fleet-years (not removed)."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    array_min,
    col,
    collect_set,
    floor,
    lit,
    pmod,
    size,
    transform,
)

from tripcarbon.domain import FLEETS, TRIP_KEY, TRIP_VALUE_COLUMNS
from tripcarbon.functions.clock import has_pickup_and_dropoff
from tripcarbon.functions.labels import fleet_to_index
from tripcarbon.functions.small_sets import bitset_agg, bitset_size
from tripcarbon.operators.cleaning import count_copies
from tripcarbon.operators.layouts import select_trip_columns


def duplicate_groups(raw: DataFrame) -> DataFrame:
    """Find raw trips duplicated within a fleet-year, with the number of source files each appears in."""
    file_count = (
        bitset_size(bitset_agg(col("source_month"))).cast("long").alias("file_count")
    )
    return (
        count_copies(select_trip_columns(raw, "source_month"), file_count)
        .filter(col("copies") > 1)
        .select(*TRIP_KEY, "copies", "file_count")
    )


def find_cross_partition_duplicates(trips: DataFrame) -> DataFrame:
    """Find duplicates that remain after cleaning because they span multiple source years or fleets.

    ``trips`` must be valid but need not be distinct, so deduplication and comparison share one shuffle.
    The set collected for each trip has at most one entry per fleet-year, regardless of the duplicate count.
    """
    fleet_year_id = col("source_year").cast("long") * len(FLEETS) + fleet_to_index(
        col("fleet")
    )
    fleets = transform("filings", lambda encoded: pmod(encoded, lit(len(FLEETS))))
    years = transform(
        "filings", lambda encoded: floor(encoded / len(FLEETS)).cast("int")
    )
    partition_count = size("filings").cast("long")
    return (
        trips.filter(has_pickup_and_dropoff())
        .groupBy(TRIP_VALUE_COLUMNS)
        .agg(collect_set(fleet_year_id).alias("filings"))
        .filter(partition_count > 1)
        .select(
            *TRIP_VALUE_COLUMNS,
            partition_count.alias("copies"),
            size(array_distinct(fleets)).alias("fleet_count"),
            array_min(years).alias("first_source_year"),
            array_max(years).alias("last_source_year"),
            (col("trip_distance") * (partition_count - 1)).alias("excess_miles"),
        )
    )
