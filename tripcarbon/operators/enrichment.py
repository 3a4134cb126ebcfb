"""Enrich clean trips with CO2, speed and calendar features."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    equal_null,
    hour,
    isnotnull,
    month,
    try_divide,
    weekofyear,
    year,
)

from tripcarbon.domain import ENRICHED_COLUMNS, REPORT_YEARS, TRIP_KEY, Years
from tripcarbon.functions.clock import (
    miles_per_hour,
    is_pickup_in_years,
    trip_duration_seconds,
)
from tripcarbon.functions.labels import (
    vehicle_type_to_fleet,
    known_vehicle_type,
    weekday_name,
)
from tripcarbon.operators.factors import get_fleet_factors
from tripcarbon.operators.layouts import stage
from tripcarbon.operators.lookup import join_lookup


def with_speed(staged: DataFrame) -> DataFrame:
    """Add ``avg_mph``, which is null for a trip of unknown duration."""
    return staged.withColumn(
        "avg_mph", miles_per_hour(col("trip_distance_mi"), trip_duration_seconds())
    )


def with_calendar(staged: DataFrame) -> DataFrame:
    """Add the pickup's calendar year, hour (0-23), weekday name, ISO week number and month."""
    pickup = col("pickup_ts")
    return staged.withColumns(
        {
            "trip_year": year(pickup).cast("long"),
            "hour_of_day": hour(pickup).cast("long"),
            "day_of_week": weekday_name(pickup),
            "week_of_year": weekofyear(pickup),
            "month_of_year": month(pickup).cast("long"),
        }
    )


def with_emissions(staged: DataFrame, factors: DataFrame) -> DataFrame:
    """Add each trip's CO2 by joining emission factors on vehicle type.

    A trip appears once per distinct matching factor row, or once with null CO2 if there is no match.
    The factor checks warn about vehicle types that cause join fan-out.
    """
    trips = staged.withColumn("vehicle_type", known_vehicle_type(col("taxi_color")))
    return (
        join_lookup(trips, get_fleet_factors(factors), ["vehicle_type"])
        .withColumn("trip_co2_kgs", col("trip_distance_mi") * col("co2_kg_per_mile"))
        .drop("taxi_color", "co2_kg_per_mile")
    )


def enrich(trips: DataFrame, factors: DataFrame) -> DataFrame:
    """Enrich clean trips, returning ``ENRICHED_COLUMNS`` followed by any remaining columns.

    The remaining columns include the stored table's two partition columns: ``source_year`` and
    ``is_stray``, which flags trips whose pickup year is null or differs from the source year.
    """
    enriched = (
        with_emissions(stage(trips), factors)
        .transform(with_speed)
        .transform(with_calendar)
        .withColumn("is_stray", ~equal_null("trip_year", "source_year"))
    )
    return enriched.select(
        *ENRICHED_COLUMNS,
        *(name for name in enriched.columns if name not in ENRICHED_COLUMNS)
    )


def to_clean_trips(enriched: DataFrame) -> DataFrame:
    """Convert enriched rows back to the clean trip schema."""
    clean_columns = {
        "fleet": vehicle_type_to_fleet(col("vehicle_type")),
        "trip_distance": col("trip_distance_mi"),
    }
    return enriched.withColumns(clean_columns).select(TRIP_KEY)


def is_reported(years: Years = REPORT_YEARS) -> Column:
    """Return a predicate for enriched trips that are included in reports for ``years``."""
    return is_pickup_in_years(years) & isnotnull("trip_co2_kgs")


def reported(enriched: DataFrame, years: Years = REPORT_YEARS) -> DataFrame:
    """Filter to the trips included in reports: those picked up in ``years`` with non-null CO2."""
    return enriched.filter(is_reported(years))


def aggregate_co2(trips: DataFrame, *keys: str | Column) -> DataFrame:
    """Aggregate enriched trips into ``trip_count`` and ``total_co2_kgs`` per key."""
    return trips.groupBy(*keys).agg(
        count("*").alias("trip_count"), F.sum("trip_co2_kgs").alias("total_co2_kgs")
    )


def mean_co2() -> Column:
    """Return the mean CO2 per trip for a row from ``aggregate_co2``, or null if it has no trips."""
    return try_divide("total_co2_kgs", "trip_count").alias("mean_co2_kgs")
