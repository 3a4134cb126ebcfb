"""Key findings: the highest-emitting trips, and the time buckets with the lowest and highest mean CO2."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    desc,
    format_string,
    inline,
    isnull,
    lit,
    min_by,
    row_number,
    struct,
    substring_index,
    year,
)

from tripcarbon.domain import (
    ENRICHED_COLUMNS,
    PICKUP_YEAR_KEY,
    REPORT_YEARS,
    VEHICLE_TYPES,
    Years,
)
from tripcarbon.functions.clock import is_pickup_in_years
from tripcarbon.functions.labels import (
    month_label,
    fleet_to_vehicle_type,
    weekday_label,
    weekday_order,
)
from tripcarbon.operators.enrichment import aggregate_co2, with_calendar, with_speed
from tripcarbon.operators.factors import get_fleet_factors
from tripcarbon.operators.lookup import join_lookup
from tripcarbon.operators.profiles import LAST_COMMON_WEEK

QUESTION_COLUMNS = {
    "hour": "hour_of_day",
    "weekday": "day_of_week",
    "week": "week_of_year",
    "month": "month_of_year",
}
TRIP_DETAIL_COLUMNS = [
    "pickup_ts",
    "dropoff_ts",
    "trip_distance_mi",
    "passenger_count",
    "trip_co2_kgs",
]
TOP_TRIPS = 10

# Means equal to this many decimals are treated as ties, so summation order cannot affect the ranking.
TIE_DECIMALS = 9


def _largest_trip_sort_keys() -> list[Column]:
    """Return ascending sort keys: most CO2, most miles, earliest non-null dropoff, earliest pickup, fewest passengers."""
    return [
        -col("trip_co2_kgs"),
        -col("trip_distance_mi"),
        isnull("dropoff_ts"),
        col("dropoff_ts"),
        col("pickup_ts"),
        col("passenger_count"),
    ]


def get_largest_trip_per_group(trips: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the ``TRIP_DETAIL_COLUMNS`` of each group's highest-emitting trip. Supports batch and streaming."""
    trip_structs = trips.select(
        *by,
        struct(*_largest_trip_sort_keys(), "trip_distance_mi", "trip_co2_kgs").alias(
            "trip"
        ),
    )
    return (
        trip_structs.groupBy(*by)
        .agg(F.min("trip").alias("trip"))
        .select(*by, *(f"trip.{name}" for name in TRIP_DETAIL_COLUMNS))
    )


def largest_trips(trips: DataFrame) -> DataFrame:
    """Return each fleet's highest-emitting trip. Duplicates do not affect the result.

    Each task emits only its top row, avoiding a full sort. Speed and calendar features are recomputed
    on the result so that those columns can be pruned from the scan.
    """
    details = trips.select("vehicle_type", *TRIP_DETAIL_COLUMNS)
    top_trips = (
        details.filter(col("vehicle_type") == vehicle_type)
        .orderBy(_largest_trip_sort_keys())
        .limit(1)
        for vehicle_type in VEHICLE_TYPES
    )
    return with_calendar(with_speed(reduce(DataFrame.unionByName, top_trips))).select(
        ENRICHED_COLUMNS
    )


def get_top_trip_candidates(
    trips: DataFrame,
    factors: DataFrame,
    years: Years = REPORT_YEARS,
    top_n: int = TOP_TRIPS,
) -> DataFrame:
    """Return the valid trips, including duplicates, that could rank in the ``top_n`` for their fleet and year.

    CO2 is derived from distance, so only a year's ``top_n`` highest-emitting distances can qualify.
    Filtering on those first leaves very few rows to deduplicate and sort.
    """
    join_keys = [*PICKUP_YEAR_KEY, "trip_distance"]
    keyed_trips = trips.filter(is_pickup_in_years(years)).withColumns(
        {
            "vehicle_type": fleet_to_vehicle_type(col("fleet")),
            "trip_year": year("pickup_ts"),
        }
    )
    co2 = col("trip_distance") * col("co2_kg_per_mile")
    rank_window = Window.partitionBy(PICKUP_YEAR_KEY).orderBy(
        co2.desc_nulls_last(), desc("trip_distance")
    )
    top_distances = (
        join_lookup(
            keyed_trips.select(join_keys).distinct(),
            get_fleet_factors(factors),
            ["vehicle_type"],
            "inner",
        )
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
    )
    # Safe to broadcast: at most ``top_n`` rows per fleet and year.
    return keyed_trips.join(broadcast(top_distances), join_keys, "left_semi").select(
        trips.columns
    )


def get_top_trips_per_year(trips: DataFrame, top_n: int = TOP_TRIPS) -> DataFrame:
    """Return the ``top_n`` trips by CO2 per fleet and pickup year. Each task shuffles only its local top rows."""
    rank = row_number().over(
        Window.partitionBy(PICKUP_YEAR_KEY).orderBy(_largest_trip_sort_keys())
    )
    return trips.select(
        *PICKUP_YEAR_KEY, rank.alias("trip_rank"), *TRIP_DETAIL_COLUMNS
    ).filter(col("trip_rank") <= top_n)


def find_co2_extremes(
    trips: DataFrame, by: Sequence[str] = ("vehicle_type",)
) -> DataFrame:
    """Find each group's hour, weekday, week and month with the lowest and highest mean CO2 per trip."""
    return find_extremes_from_means(compute_bucket_means(trips, by), by)


def compute_bucket_means(
    trips: DataFrame,
    by: Sequence[str] = ("vehicle_type",),
    questions: Sequence[str] = tuple(QUESTION_COLUMNS),
    keep_week_53: bool = False,
) -> DataFrame:
    """Compute trip count and mean CO2 per group, ``question`` and ``bucket``, with its calendar ``position``.

    Each question is a calendar dimension. Trips are pre-aggregated by all requested dimensions in one pass,
    and each dimension is then rolled up from those few thousand rows.
    """
    totals = aggregate_co2(
        trips, *by, *(QUESTION_COLUMNS[question] for question in questions)
    )
    return compute_bucket_means_from_totals(totals, by, questions, keep_week_53)


def compute_bucket_means_from_totals(
    totals: DataFrame,
    by: Sequence[str] = ("vehicle_type",),
    questions: Sequence[str] = tuple(QUESTION_COLUMNS),
    keep_week_53: bool = False,
) -> DataFrame:
    """Compute bucket means from ``aggregate_co2`` output grouped by the calendar columns and optionally others."""
    buckets = totals.select("*", inline(array(*map(_bucket_struct, questions))))
    if not keep_week_53:
        buckets = buckets.filter(
            (col("question") != "week") | (col("position") <= LAST_COMMON_WEEK)
        )
    trip_count = F.sum("trip_count")
    return buckets.groupBy(*by, "question", "position", "bucket").agg(
        trip_count.alias("trip_count"),
        (F.sum("total_co2_kgs") / trip_count).alias("mean_co2_kgs"),
    )


def find_extremes_from_means(means: DataFrame, by: Sequence[str]) -> DataFrame:
    """Find the lowest and highest ``compute_bucket_means`` buckets per group and question. Ties go to the earliest."""
    mean = col("mean_co2_kgs")

    def select_extreme(extreme: str, sort_key: Column) -> Column:
        bucket = struct(
            col("bucket").alias(f"{extreme}_bucket"), mean.alias(f"{extreme}_mean_kgs")
        )
        return min_by(bucket, struct(sort_key, "position")).alias(extreme)

    rounded_mean = F.round(mean, TIE_DECIMALS)
    return (
        means.groupBy(*by, "question")
        .agg(
            select_extreme("lightest", rounded_mean),
            select_extreme("heaviest", -rounded_mean),
        )
        .select(*by, "question", "lightest.*", "heaviest.*")
    )


def _bucket_struct(question: str) -> Column:
    value = col(QUESTION_COLUMNS[question])
    position, label = value, value.cast("string")
    if question == "weekday":
        position = weekday_order(value)
        label = weekday_label(value)
    elif question == "month":
        label = month_label(value)
    return struct(
        lit(question).alias("question"),
        position.cast("int").alias("position"),
        label.alias("bucket"),
    )


def describe_extremes(extremes: DataFrame) -> DataFrame:
    """Unpivot each row of ``extremes`` into two labeled findings. Its ``period`` column names the reporting period."""
    extreme_structs = [
        struct(
            lit(extreme).alias("extreme"),
            col(f"{extreme}_bucket").alias("answer"),
            col(f"{extreme}_mean_kgs").alias("co2_kgs"),
        )
        for extreme in ("lightest", "heaviest")
    ]
    label = format_string(
        "%s, %s: the %s %s is %s, with a mean of %.5f kg CO2 per trip",
        "vehicle_type",
        "period",
        "extreme",
        "question",
        coalesce("answer", lit("that of trips without a pickup time")),
        F.round("co2_kgs", TIE_DECIMALS),
    )
    findings = extremes.select(
        "vehicle_type", "question", inline(array(*extreme_structs)), "period"
    )
    return findings.withColumn("label", label).drop("period")


def describe_largest(largest_trips: DataFrame, period: str) -> DataFrame:
    """Build a labeled finding for each row from ``largest_trips``.

    The ``answer`` column holds the pickup timestamp, truncated to the second.
    """
    pickup = substring_index(col("pickup_ts").cast("string"), ".", 1)
    label = format_string(
        "%s, %s: the heaviest trip began at %s and emitted %.5f kg CO2 over %.2f miles",
        "vehicle_type",
        lit(period),
        pickup,
        F.round("trip_co2_kgs", TIE_DECIMALS),
        F.round("trip_distance_mi", TIE_DECIMALS),
    )
    return largest_trips.select(
        "vehicle_type",
        lit("trip").alias("question"),
        lit("heaviest").alias("extreme"),
        pickup.alias("answer"),
        col("trip_co2_kgs").alias("co2_kgs"),
        label.alias("label"),
    )
