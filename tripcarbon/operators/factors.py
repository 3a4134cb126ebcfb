"""Emission factor unit conversion, revision handling, and CO2 under historical or what-if factors."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    isnull,
    last,
    max_by,
    month,
    struct,
    when,
    year,
)

from tripcarbon.domain import PICKUP_MONTH_KEY, REPORT_YEARS, VEHICLE_TYPES, Years
from tripcarbon.functions.clock import is_pickup_in_years
from tripcarbon.functions.labels import fleet_to_vehicle_type
from tripcarbon.operators.grids import year_axis
from tripcarbon.sources import schemas

FACTOR_COLUMNS = schemas.FACTORS.names


def kg_per_mile() -> Column:
    """Convert the factor to kg per mile. Apply before multiplying by miles, as the order can change the last bit."""
    return col("co2_grams_per_mile") / 1000.0


def is_fleet_type() -> Column:
    """Return a predicate for rows with a fleet's vehicle type. Matching is case- and whitespace-sensitive."""
    return col("vehicle_type").isin(VEHICLE_TYPES)


def deduplicate_factors(factors: DataFrame) -> DataFrame:
    """Deduplicate on all six factor columns. Conflicting rows for the same vehicle type are all kept."""
    return factors.select(FACTOR_COLUMNS).distinct()


def get_fleet_factors(factors: DataFrame) -> DataFrame:
    """Return kg of CO2 per mile for each distinct factor row with a fleet's vehicle type."""
    fleet_factors = deduplicate_factors(factors.filter(is_fleet_type()))
    return fleet_factors.select("vehicle_type", kg_per_mile().alias("co2_kg_per_mile"))


def list_factors(factors: DataFrame) -> DataFrame:
    """List distinct factor rows with their occurrence count and, for fleet vehicle types, kg per mile."""
    factor_counts = factors.groupBy(FACTOR_COLUMNS).agg(count("*").alias("copies"))
    return factor_counts.withColumn(
        "co2_kg_per_mile", when(is_fleet_type(), kg_per_mile())
    )


def get_effective_revisions(revisions: DataFrame, as_of: date) -> DataFrame:
    """Return each vehicle type's latest valid revision as of a date, breaking ties by highest ``revision_id``."""
    valid_revisions = revisions.dropna(subset=["vehicle_type", "co2_grams_per_mile"])
    latest = max_by(struct(*revisions.columns), struct("effective_from", "revision_id"))
    return (
        valid_revisions.filter(col("effective_from") <= as_of.isoformat())
        .groupBy("vehicle_type")
        .agg(latest.alias("latest"))
        .select("latest.*")
    )


def merge_revisions(factors: DataFrame, effective_revisions: DataFrame) -> DataFrame:
    """Upsert revisions into the deduplicated factors, replacing all rows of each revised vehicle type."""
    unchanged = deduplicate_factors(factors).join(
        effective_revisions, "vehicle_type", "left_anti"
    )
    return unchanged.unionByName(effective_revisions.select(FACTOR_COLUMNS))


def join_daily_factors_as_of(
    trips: DataFrame, revisions: DataFrame, years: Years = REPORT_YEARS
) -> DataFrame:
    """Aggregate clean ``trips`` and ``miles`` per fleet and pickup ``day``, with the effective ``factor``, if any.

    The as-of join runs on daily totals instead of individual trips: pickup days are outer-joined with
    revision dates, then the factor (kg per mile) is forward-filled within each fleet.
    """
    daily_totals = (
        trips.filter(is_pickup_in_years(years))
        .groupBy(
            fleet_to_vehicle_type(col("fleet")).alias("vehicle_type"),
            col("pickup_ts").cast("date").alias("day"),
        )
        .agg(count("*").alias("trips"), F.sum("trip_distance").alias("miles"))
    )
    factor_changes = (
        revisions.filter(is_fleet_type())
        .dropna(subset=["effective_from", "co2_grams_per_mile"])
        .groupBy("vehicle_type", col("effective_from").alias("day"))
        .agg(max_by(kg_per_mile(), "revision_id").alias("new_factor"))
    )
    fill_window = Window.partitionBy("vehicle_type").orderBy("day")
    return (
        daily_totals.join(factor_changes, ["vehicle_type", "day"], "full")
        .withColumn("factor", last("new_factor", ignorenulls=True).over(fill_window))
        .filter(col("trips").isNotNull())
        .withColumns(
            {
                "trip_year": year("day").cast("long"),
                "month_of_year": month("day").cast("long"),
            }
        )
    )


def co2_with_dated_factors(
    trips: DataFrame, revisions: DataFrame, years: Years = REPORT_YEARS
) -> DataFrame:
    """Compute monthly CO2 for clean trips using the revision in effect on each pickup day."""
    return (
        join_daily_factors_as_of(trips, revisions, years)
        .groupBy(PICKUP_MONTH_KEY)
        .agg(
            F.sum("trips").alias("trip_count"),
            F.sum(when(isnull("factor"), col("trips")).otherwise(0)).alias(
                "uncovered_trips"
            ),
            F.sum(col("miles") * col("factor")).alias("total_co2_kgs"),
        )
    )


def compute_vehicle_scenarios(
    trips: DataFrame, factors: DataFrame, years: Years = REPORT_YEARS
) -> DataFrame:
    """Estimate each fleet's yearly CO2 and fuel use if its clean trips had been driven by each vehicle type."""
    yearly_miles = (
        trips.filter(is_pickup_in_years(years))
        .groupBy("fleet", year("pickup_ts").cast("long").alias("trip_year"))
        .agg(F.sum("trip_distance").alias("total_miles"))
    )
    vehicle_columns = ["scenario_type", "fuel_type", "mpg_city", "co2_grams_per_mile"]
    scenarios = (
        factors.filter(col("co2_grams_per_mile") >= 0)
        .withColumnRenamed("vehicle_type", "scenario_type")
        .select(vehicle_columns)
        .distinct()
        .withColumn("trip_year", explode(year_axis(years).cast("array<bigint>")))
    )
    miles = col("total_miles")
    mpg = col("mpg_city")
    return yearly_miles.join(scenarios, "trip_year").select(
        "fleet",
        "trip_year",
        *vehicle_columns,
        miles,
        (miles * kg_per_mile()).alias("scenario_co2_kgs"),
        when(mpg > 0, miles / mpg).alias("city_gallons"),
    )
