"""Time series of CO2 emissions for reported trips, by pickup hour, day, month and year."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    coalesce,
    col,
    concat_ws,
    count,
    dayofmonth,
    explode,
    floor,
    get,
    greatest,
    grouping_id,
    lag,
    least,
    lit,
    sequence,
    try_divide,
    when,
)

from tripcarbon.domain import (
    PICKUP_MONTH_KEY,
    PICKUP_YEAR_KEY,
    REPORT_YEARS,
    VEHICLE_TYPE_BY_FLEET,
    VEHICLE_TYPES,
    Years,
)
from tripcarbon.functions.clock import (
    SECONDS_PER_HOUR,
    to_epoch_seconds,
    from_epoch_seconds,
)
from tripcarbon.functions.labels import month_label
from tripcarbon.operators.enrichment import aggregate_co2, mean_co2
from tripcarbon.operators.grids import densify, date_axis, year_axis, integer_axis


def monthly_totals(trips: DataFrame, years: Years = REPORT_YEARS) -> DataFrame:
    """Aggregate trip count and CO2 per fleet and month in ``years``, zero-filling missing months."""
    axes = {
        "vehicle_type": lit(VEHICLE_TYPES),
        "trip_year": year_axis(years),
        "month_of_year": integer_axis(1, 12),
    }
    return densify(aggregate_co2(trips, *axes), axes, trip_count=0, total_co2_kgs=0.0)


def daily_totals(trips: DataFrame, years: Years = REPORT_YEARS) -> DataFrame:
    """Aggregate trip count and CO2 per fleet and ``pickup_date`` in ``years``, zero-filling missing dates."""
    axes = {"vehicle_type": lit(VEHICLE_TYPES), "pickup_date": date_axis(years)}
    trips_with_date = trips.withColumn("pickup_date", col("pickup_ts").cast("date"))
    return densify(
        aggregate_co2(trips_with_date, *axes), axes, trip_count=0, total_co2_kgs=0.0
    )


def monthly_series(trips: DataFrame, years: Years = REPORT_YEARS) -> DataFrame:
    """Return sorted monthly totals for charting, with labels like ``2024-Jan`` and a zero-based index."""
    year = col("trip_year")
    month = col("month_of_year")
    return (
        monthly_totals(trips, years)
        .select(
            *PICKUP_MONTH_KEY,
            concat_ws("-", year, month_label(month)).alias("period_label"),
            ((year - years.first) * 12 + month - 1).cast("int").alias("period_index"),
            "total_co2_kgs",
        )
        .orderBy(PICKUP_MONTH_KEY)
    )


def build_month_of_year_series(trips: DataFrame) -> DataFrame:
    """Return total CO2 per fleet and calendar month, aggregated across all years in ``trips``."""
    axes = {"vehicle_type": lit(VEHICLE_TYPES), "month_of_year": integer_axis(1, 12)}
    return (
        densify(aggregate_co2(trips, *axes), axes, total_co2_kgs=0.0)
        .select(
            *axes,
            month_label(col("month_of_year")).alias("month_label"),
            "total_co2_kgs",
        )
        .orderBy(*axes)
    )


def compare_fleets(trips: DataFrame, years: Years = REPORT_YEARS) -> DataFrame:
    """Pivot monthly CO2 by fleet, and add the green fleet's share and year-over-year ratios."""
    fleet_totals = [
        F.sum(when(col("vehicle_type") == vehicle_type, col("total_co2_kgs"))).alias(
            f"{fleet}_co2_kgs"
        )
        for fleet, vehicle_type in VEHICLE_TYPE_BY_FLEET.items()
    ]
    yellow = col("yellow_co2_kgs")
    green = col("green_co2_kgs")
    yoy_window = Window.partitionBy("month_of_year").orderBy("trip_year")
    return (
        monthly_totals(trips, years)
        .repartition("month_of_year")
        .groupBy("trip_year", "month_of_year")
        .agg(*fleet_totals)
        .withColumns(
            {
                "green_share": try_divide(green, yellow + green),
                "yellow_year_ratio": try_divide(yellow, lag(yellow).over(yoy_window)),
                "green_year_ratio": try_divide(green, lag(green).over(yoy_window)),
            }
        )
    )


def compute_daily_trend(trips: DataFrame, years: Years = REPORT_YEARS) -> DataFrame:
    """Return daily CO2 with its 7-day moving average, year-to-date total and ratio to a baseline.

    The baseline is the mean for the same weekday over the previous four weeks.
    """
    daily_co2 = col("total_co2_kgs")
    daily_window = Window.partitionBy("vehicle_type").orderBy("pickup_date")
    ytd_window = Window.partitionBy("vehicle_type", F.year("pickup_date")).orderBy(
        "pickup_date"
    )
    baseline = (
        sum(lag(daily_co2, 7 * weeks).over(daily_window) for weeks in (1, 2, 3, 4)) / 4
    )
    return daily_totals(trips, years).select(
        "vehicle_type",
        "pickup_date",
        daily_co2,
        avg(daily_co2).over(daily_window.rowsBetween(-6, 0)).alias("mean_7d_kgs"),
        F.sum(daily_co2).over(ytd_window).alias("year_to_date_kgs"),
        try_divide(daily_co2, baseline).alias("ratio_to_usual"),
    )


def build_calendar_rollup(trips: DataFrame) -> DataFrame:
    """Build a daily emissions inventory with subtotals by month, year and fleet, and a grand total.

    Trips are pre-aggregated by day because the rollup replicates each input row for all five grains.
    """
    keys = [*PICKUP_MONTH_KEY, "day_of_month"]
    measures = {
        "trip_count": lit(1),
        "total_miles": "trip_distance_mi",
        "total_co2_kgs": "trip_co2_kgs",
    }
    grain = get(lit(["day", "month", "year", "fleet", "all"]), bit_count(grouping_id()))
    return (
        trips.withColumn("day_of_month", dayofmonth("pickup_ts"))
        .groupBy(keys)
        .agg(*(F.sum(column).alias(name) for name, column in measures.items()))
        .rollup(keys)
        .agg(grain.alias("grain"), *(F.sum(name).alias(name) for name in measures))
        .select("grain", *keys, *measures, mean_co2())
    )


def compute_passenger_intensity(trips: DataFrame) -> DataFrame:
    """Compute grams of CO2 per passenger mile and CO2 from single-passenger trips, per fleet and year."""
    co2 = col("trip_co2_kgs")
    passengers = col("passenger_count")
    passenger_miles = F.sum(passengers * col("trip_distance_mi"))
    return trips.groupBy(PICKUP_YEAR_KEY).agg(
        F.sum(co2).alias("total_co2_kgs"),
        passenger_miles.alias("passenger_miles"),
        (1000 * F.sum(co2) / passenger_miles).alias("grams_per_passenger_mile"),
        F.sum(when(passengers == 1, co2).otherwise(0.0)).alias("solo_co2_kgs"),
    )


def allocate_co2_by_driving_hour(trips: DataFrame) -> DataFrame:
    """Compute hourly CO2 by prorating each trip across the clock hours it overlaps.

    A trip with a null dropoff is assumed to last one second, so all its CO2 goes to the pickup hour.
    Cleaning enforces a maximum duration, which bounds the number of exploded rows per trip.
    """
    start = col("start")
    end = col("end")
    hour = col("hour")
    hours = sequence(
        floor(start / SECONDS_PER_HOUR), floor((end - 1) / SECONDS_PER_HOUR)
    )
    overlap_seconds = least(end, (hour + 1) * SECONDS_PER_HOUR) - greatest(
        start, hour * SECONDS_PER_HOUR
    )
    return (
        trips.withColumn("start", to_epoch_seconds("pickup_ts"))
        .withColumn("end", coalesce(to_epoch_seconds("dropoff_ts"), start + 1))
        .withColumn("hour", explode(hours))
        .groupBy("vehicle_type", hour)
        .agg(
            count("*").alias("active_trips"),
            F.sum(col("trip_co2_kgs") * (overlap_seconds / (end - start))).alias(
                "co2_kgs"
            ),
        )
        .withColumn("hour_start", from_epoch_seconds(hour * SECONDS_PER_HOUR))
        .select("vehicle_type", "hour_start", "active_trips", "co2_kgs")
    )
