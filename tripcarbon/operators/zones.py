"""CO2 aggregations by zone, borough and route. Expects reported trips with pickup and dropoff zone IDs."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, row_number

from tripcarbon.domain import ROUTE_KEY
from tripcarbon.operators.enrichment import aggregate_co2
from tripcarbon.operators.lookup import join_lookup

UNKNOWN_BOROUGH = "Unknown"

# Round totals to this many decimals when ranking, so floating-point summation order cannot change a rank.
RANK_DECIMALS = 6


def _co2_descending() -> Column:
    return F.round("total_co2_kgs", RANK_DECIMALS).desc()


def with_borough(
    rows: DataFrame, zones: DataFrame, zone_id: str, name: str
) -> DataFrame:
    """Look up the borough for the ``zone_id`` column and add it as ``name``, defaulting to "Unknown"."""
    borough_lookup = zones.select(
        col("location_id").alias(zone_id), col("borough").alias(name)
    )
    return join_lookup(rows, borough_lookup, [zone_id]).fillna({name: UNKNOWN_BOROUGH})


def rank_zones(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Rank each fleet's pickup zones by CO2 and add zone names. Trips with a null zone are grouped into one row."""
    totals = aggregate_co2(trips, "vehicle_type", "pu_location_id")
    zone_lookup = zones.select(
        col("location_id").alias("pu_location_id"), "borough", "zone_name"
    )
    rank = F.rank().over(Window.partitionBy("vehicle_type").orderBy(_co2_descending()))
    return join_lookup(totals, zone_lookup, ["pu_location_id"]).select(
        "vehicle_type",
        *zone_lookup.columns,
        "trip_count",
        "total_co2_kgs",
        rank.alias("zone_rank")
    )


def compute_borough_flows(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Aggregate yearly trip count, miles and CO2 by origin and destination borough, across both fleets.

    Trips are pre-aggregated by route before the lookups, so a busy zone never becomes a hot join key.
    """
    measures = {
        "trip_count": lit(1),
        "total_miles": "trip_distance_mi",
        "total_co2_kgs": "trip_co2_kgs",
    }
    return (
        trips.groupBy("trip_year", *ROUTE_KEY)
        .agg(*(F.sum(column).alias(name) for name, column in measures.items()))
        .transform(with_borough, zones, "pu_location_id", "from_borough")
        .transform(with_borough, zones, "do_location_id", "to_borough")
        .groupBy("trip_year", "from_borough", "to_borough")
        .agg(*(F.sum(name).alias(name) for name in measures))
    )


def get_top_routes(trips: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the ``top_n`` destinations by total CO2 for each pickup zone."""
    rank = row_number().over(
        Window.partitionBy("pu_location_id").orderBy(
            _co2_descending(), "do_location_id"
        )
    )
    return (
        aggregate_co2(trips.dropna(subset=ROUTE_KEY), *ROUTE_KEY)
        .select(
            "pu_location_id",
            rank.alias("route_rank"),
            "do_location_id",
            "trip_count",
            "total_co2_kgs",
        )
        .filter(col("route_rank") <= top_n)
    )
