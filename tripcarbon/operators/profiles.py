"""CO2 per trip by hour, weekday, week and month, aggregated across years.

Unless noted, the input is reported trips. Empty buckets are omitted, because a mean of zero
would be mistaken for the lowest-emission bucket.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_or,
    col,
    count,
    dayofweek,
    isnotnull,
    lit,
    when,
)

from tripcarbon.domain import PICKUP_YEAR_KEY, REPORT_YEARS, VEHICLE_TYPES, Years
from tripcarbon.functions.clock import (
    miles_per_hour,
    is_pickup_in_years,
    trip_duration_seconds,
)
from tripcarbon.functions.labels import (
    MONTHS,
    WEEKDAYS,
    month_label,
    weekday_label,
    weekday_order,
)
from tripcarbon.functions.small_sets import bitset_agg, bitset_size
from tripcarbon.operators.enrichment import aggregate_co2, mean_co2
from tripcarbon.operators.grids import densify, year_axis, integer_axis

# Only some years have an ISO week 53, so multi-year reports exclude it.
LAST_COMMON_WEEK = 52


def is_common_week() -> Column:
    """Return whether a trip falls in an ISO week that exists in every year."""
    return col("week_of_year") <= LAST_COMMON_WEEK


def build_hour_profile(trips: DataFrame) -> DataFrame:
    """Return trip count and mean CO2 per fleet and pickup hour, ordered by fleet and hour."""
    keys = ["vehicle_type", "hour_of_day"]
    return (
        aggregate_co2(trips, *keys)
        .select(*keys, "trip_count", mean_co2())
        .orderBy(keys)
    )


def build_weekday_profile(
    enriched: DataFrame, years: Years = REPORT_YEARS
) -> DataFrame:
    """Return trip count and mean CO2 per fleet and weekday, both within ``years`` and overall.

    The input is all enriched trips. Trips with a null pickup form an eighth row with a null label.
    """
    co2 = col("trip_co2_kgs")
    day = col("day_of_week")
    co2_in_years = when(is_pickup_in_years(years), co2)
    measures = {
        "trip_count": count(co2_in_years),
        "mean_co2_kgs": avg(co2_in_years),
        "all_trip_count": count(co2),
        "all_mean_co2_kgs": avg(co2),
    }
    return (
        enriched.filter(co2.isNotNull())
        .groupBy("vehicle_type", day)
        .agg(*(measure.alias(name) for name, measure in measures.items()))
        .withColumns(
            {"weekday_order": weekday_order(day), "weekday_label": weekday_label(day)}
        )
        .select("vehicle_type", "weekday_order", "weekday_label", *measures)
        .orderBy("vehicle_type", "weekday_order")
    )


def build_week_profile(trips: DataFrame) -> DataFrame:
    """Return trip count and mean CO2 per fleet and ISO week, flagging week 53 as not in the ten-year report."""
    keys = ["vehicle_type", "week_of_year"]
    return (
        aggregate_co2(trips, *keys)
        .select(
            *keys,
            "trip_count",
            mean_co2(),
            is_common_week().alias("in_ten_year_report")
        )
        .orderBy(keys)
    )


def build_month_profile(trips: DataFrame) -> DataFrame:
    """Return trip count, total CO2 and mean CO2 per fleet and month, ordered by fleet and month."""
    keys = ["vehicle_type", "month_of_year"]
    label = month_label(col("month_of_year")).alias("month_label")
    totals = aggregate_co2(trips, *keys)
    return totals.select(
        *keys, label, "trip_count", "total_co2_kgs", mean_co2()
    ).orderBy(keys)


def build_weekday_hour_grid(trips: DataFrame) -> DataFrame:
    """Return CO2 and overall speed per fleet for all 168 hours of the week, including empty ones."""
    axes = {
        "vehicle_type": lit(VEHICLE_TYPES),
        "day_of_week": lit(WEEKDAYS),
        "hour_of_day": integer_axis(0, 23),
    }
    cells = (
        trips.withColumn("seconds", trip_duration_seconds())
        .groupBy(*axes)
        .agg(
            count("*").alias("trip_count"),
            F.sum("trip_co2_kgs").alias("total_co2_kgs"),
            F.sum(when(isnotnull("seconds"), col("trip_distance_mi"))).alias(
                "timed_miles"
            ),
            F.sum("seconds").alias("seconds"),
        )
    )
    speed = miles_per_hour(col("timed_miles"), col("seconds")).alias("overall_mph")
    grid = densify(cells, axes, trip_count=0, total_co2_kgs=0.0)
    return grid.select(*axes, "trip_count", "total_co2_kgs", mean_co2(), speed)


def compute_calendar_coverage(
    trips: DataFrame, years: Years = REPORT_YEARS
) -> DataFrame:
    """Count the distinct hours, weekdays, weeks and months with trips, per year and overall (null year).

    A row is ``incomplete`` when it lacks a weekday or a month, which makes its extremes misleading.
    Duplicate trips do not affect the result.
    """
    buckets = {
        "hours_seen": col("hour_of_day"),
        "weekdays_seen": dayofweek("pickup_ts"),
        "weeks_seen": when(is_common_week(), col("week_of_year")),
        "months_seen": col("month_of_year"),
    }
    yearly_bitsets = trips.groupBy(PICKUP_YEAR_KEY).agg(
        *(bitset_agg(bucket).alias(name) for name, bucket in buckets.items())
    )
    is_incomplete = (col("weekdays_seen") < len(WEEKDAYS)) | (
        col("months_seen") < len(MONTHS)
    )
    return (
        densify(
            yearly_bitsets,
            {"vehicle_type": lit(VEHICLE_TYPES), "trip_year": year_axis(years)},
        )
        .groupingSets([PICKUP_YEAR_KEY, ["vehicle_type"]], *PICKUP_YEAR_KEY)
        .agg(*(bitset_size(bit_or(name)).alias(name) for name in buckets))
        .withColumn("incomplete", is_incomplete)
    )
