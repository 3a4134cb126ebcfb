"""Queries for trip enrichment and emissions analysis."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tripcarbon.domain import (
    ENRICHED_COLUMNS,
    LAST_YEAR,
    PICKUP_MONTH_KEY,
    PICKUP_YEAR_KEY,
)
from tripcarbon.operators import (
    cleaning,
    distributions,
    factors,
    findings,
    inventory,
    profiles,
    series,
)
from tripcarbon.plans import enrich, report
from tripcarbon.queries.scope import DEFAULT_SCOPE, Scope, Trips
from tripcarbon.sources.inputs import InputTables
from tripcarbon.sources.scratch import create_scratch_folder
from tripcarbon.sources.table import StoredTable
from tripcarbon.sources.warehouse import Warehouse

LAST_YEAR_SCOPE = Scope(LAST_YEAR)


def _build_full_warehouse(spark: SparkSession, tables: str, scope: Scope) -> Warehouse:
    trips = Trips(spark, tables, scope)
    warehouse = Warehouse.temporary(spark)
    enrich.build_from_raw(
        warehouse, trips.raw(), trips.factors(), scope.limits_in(spark)
    )
    return warehouse


def _build_enriched_warehouse(
    spark: SparkSession, tables: str, scope: Scope
) -> Warehouse:
    """Store enriched trips unpartitioned: a report scans nearly all rows once, so a shuffle is not worth the cost."""
    warehouse = Warehouse.temporary(spark)
    warehouse.enriched_trips = StoredTable(spark, warehouse.enriched_trips.path)
    warehouse.enriched_trips.overwrite(Trips(spark, tables, scope).enriched())
    return warehouse


def enrich_trips(
    spark: SparkSession, tables: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Build and return the enriched table: clean trips with CO2, speed and calendar features.

    The clean tables are built first. Trips whose fleet has no emission factor are kept with null CO2.
    """
    return (
        _build_full_warehouse(spark, tables, scope)
        .enriched_trips.read()
        .select(ENRICHED_COLUMNS)
    )


def export_enriched_csv(
    spark: SparkSession, tables: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Export the enriched trips as CSV and return the data read back from the export.

    Intended for tools that cannot read Parquet. The round trip preserves microseconds, numeric precision and
    nulls, so the result equals the enriched table.
    """
    return enrich.export_csv(
        Trips(spark, tables, scope).enriched(), f"{create_scratch_folder(spark)}/export"
    )


def upsert_factors_and_restate(
    spark: SparkSession, tables: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return yearly CO2 before and after upserting the revisions effective at the end of the report years.

    A vehicle type's latest revision replaces all its factor rows and applies to its trips regardless of date.
    The upsert is idempotent.
    """
    revisions = InputTables(spark, tables).revisions()
    as_of = date(scope.years.last, 12, 31)
    return enrich.restate(
        _build_full_warehouse(spark, tables, scope), revisions, as_of, scope.years
    )


def carbon_findings_report(
    spark: SparkSession, tables: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Report each fleet's highest-CO2 trip and lowest- and highest-CO2 hour, weekday, week and month.

    This is the main ten-year report, with a printable sentence for each finding. Buckets are compared by mean
    CO2 per trip. Week 53 is excluded because most years do not have one.
    """
    return report.write_report(
        _build_enriched_warehouse(spark, tables, scope), scope.years
    )


def carbon_findings_single_year(
    spark: SparkSession, tables: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return the findings for the last report year only.

    Week 53 is included, and weekdays are compared across all trips. Trips with a null pickup time form a
    separate weekday bucket.
    """
    return report.write_single_year_report(
        _build_enriched_warehouse(spark, tables, scope), scope.years.last
    )


def carbon_extremes(
    spark: SparkSession, tables: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Find each fleet's lowest- and highest-CO2 hour, weekday, week and month without writing any tables.

    A fast way to get the main findings. Returns one row per fleet and question.
    """
    return findings.find_co2_extremes(Trips(spark, tables, scope).reported())


def carbon_extremes_by_year(
    spark: SparkSession, tables: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Find the lowest- and highest-CO2 buckets per year, to check whether the findings are stable over time.

    Returns one row per fleet, pickup year and question. Ties go to the earliest bucket.
    """
    return findings.find_co2_extremes(
        Trips(spark, tables, scope).reported(), by=PICKUP_YEAR_KEY
    )


def largest_carbon_trip(
    spark: SparkSession, tables: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return each fleet's highest-CO2 trip with all its enriched columns.

    Many trips are at the distance limit, so ties are broken by most miles, earliest dropoff, earliest
    pickup and fewest passengers, in that order.
    """
    trips = Trips(spark, tables, scope)
    return findings.largest_trips(trips.as_reported(trips.valid()))


def top_carbon_trips_per_year(
    spark: SparkSession, tables: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return the ten highest-CO2 trips per fleet and year.

    Shows whether a year's maximum is an isolated outlier. Ties are broken as in ``largest_carbon_trip``.
    """
    trips = Trips(spark, tables, scope)
    candidates = findings.get_top_trip_candidates(
        trips.valid(), trips.factors(), scope.years
    )
    return findings.get_top_trips_per_year(
        trips.as_reported(cleaning.deduplicate_trips(candidates))
    )


def hour_co2_profile(
    spark: SparkSession, tables: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Compute mean CO2 per trip by hour of day.

    This is the full profile behind the hourly extremes. Each trip is attributed entirely to its pickup hour.
    """
    return profiles.build_hour_profile(Trips(spark, tables, scope).reported())


def weekday_co2_profile(
    spark: SparkSession, tables: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Compute mean CO2 per trip by weekday, both within the report years and across all trips.

    The multi-year and single-year reports compare weekdays over different trips, so both means are included.
    Trips with a null pickup time form an eighth row.
    """
    return profiles.build_weekday_profile(
        Trips(spark, tables, scope).enriched(), scope.years
    )


def week_co2_profile(
    spark: SparkSession, tables: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Compute mean CO2 per trip by ISO week number, including week 53.

    Years are pooled, and trips are selected by calendar year. ``in_ten_year_report`` flags the weeks that
    are eligible for the findings.
    """
    return profiles.build_week_profile(Trips(spark, tables, scope).reported())


def month_co2_profile(
    spark: SparkSession, tables: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Compute mean and total CO2 by month of year.

    Years are pooled. The total shows when the fleet emits most, and the mean shows when its trips are longest.
    """
    return profiles.build_month_profile(Trips(spark, tables, scope).reported())


def weekday_hour_grid(
    spark: SparkSession, tables: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Compute CO2 and traffic speed by weekday and hour, suitable for a heat map.

    Every combination has a row. Speed is total miles divided by total time, so very short trips do not skew it.
    """
    return profiles.build_weekday_hour_grid(Trips(spark, tables, scope).reported())


def monthly_co2_series(
    spark: SparkSession, tables: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Write and return the labelled, gap-filled monthly CO2 series for the ten-year chart.

    Months without trips are zero-filled, so an outage appears as a dip instead of being skipped.
    """
    monthly = series.monthly_series(Trips(spark, tables, scope).reported(), scope.years)
    return (
        Warehouse.temporary(spark)
        .publish("monthly_series", monthly)
        .orderBy(PICKUP_MONTH_KEY)
    )


def month_of_year_co2_series(
    spark: SparkSession, tables: str, scope: Scope = LAST_YEAR_SCOPE
) -> DataFrame:
    """Write and return CO2 by month of year for the last report year, or pooled across the given years.

    Used for the single-year report's chart. Returns twelve rows per fleet, zero-filling months without trips.
    """
    monthly = series.build_month_of_year_series(Trips(spark, tables, scope).reported())
    return (
        Warehouse.temporary(spark)
        .publish("month_of_year_series", monthly)
        .orderBy("vehicle_type", "month_of_year")
    )


def monthly_fleet_comparison(
    spark: SparkSession, tables: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Compare both fleets' monthly CO2, with the green fleet's share and the year-over-year change.

    Comparing with the same month of the previous year removes seasonality. A ratio is null when its
    denominator is zero or unknown.
    """
    return series.compare_fleets(Trips(spark, tables, scope).reported(), scope.years)


def daily_co2_trend(
    spark: SparkSession, tables: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Compute daily CO2 with a weekly moving average, year-to-date total and ratio to baseline.

    Every day has a row. The baseline is the mean for the same weekday over the previous four weeks, which
    makes holidays and outages stand out.
    """
    return series.compute_daily_trend(
        Trips(spark, tables, scope).reported(), scope.years
    )


def co2_calendar_rollup(
    spark: SparkSession, tables: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Write and return the emissions inventory rolled up by day, month, year and fleet.

    The result is one table with consistent subtotals. ``grain`` gives each row's aggregation level, and
    finer-grained columns are null.
    """
    rollup = series.build_calendar_rollup(Trips(spark, tables, scope).reported())
    return Warehouse.temporary(spark).publish("inventory", rollup)


def co2_by_driving_hour(
    spark: SparkSession, tables: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Build an hourly series that prorates each trip's CO2 over its duration.

    Use this series for comparison with air-quality readings. Only hours that overlap at least one trip
    have a row.
    """
    return series.allocate_co2_by_driving_hour(Trips(spark, tables, scope).reported())


def co2_per_passenger_mile(
    spark: SparkSession, tables: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Compute yearly carbon intensity per passenger mile and the CO2 from single-passenger trips.

    Used to compare cabs with other modes of transport. Intensity is a ratio of sums and uses passenger counts
    as entered.
    """
    return series.compute_passenger_intensity(Trips(spark, tables, scope).reported())


def co2_by_distance_band(
    spark: SparkSession, tables: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Aggregate trips and CO2 by one-mile distance band, to show how much short trips emit.

    Each band is labelled by its inclusive upper bound. Every band up to the distance limit has a row.
    """
    return distributions.aggregate_by_distance_band(
        Trips(spark, tables, scope).reported(), scope.limits_in(spark)
    )


def trip_co2_percentiles(
    spark: SparkSession, tables: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Compute exact percentiles of CO2 per trip and median speed, by fleet and year.

    A few long trips skew the mean, whereas percentiles show the typical trip and the tail. Percentiles that
    fall between two trips are interpolated.
    """
    return distributions.compute_co2_percentiles(Trips(spark, tables, scope).reported())


def co2_concentration_deciles(
    spark: SparkSession, tables: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Compute each trip decile's share of its fleet's CO2.

    Decile 10 contains the highest-CO2 trips. Its share shows the potential impact of a measure that targets
    only long trips.
    """
    return distributions.compute_co2_deciles(Trips(spark, tables, scope).reported())


def vehicle_type_scenarios(
    spark: SparkSession, tables: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Estimate yearly CO2 and fuel use if a fleet's miles were driven by each vehicle in the factor table.

    Used to compare replacement vehicles. Fuel use assumes city consumption. Rows with a negative or unknown
    factor are excluded.
    """
    trips = Trips(spark, tables, scope)
    return factors.compute_vehicle_scenarios(
        trips.clean(), trips.factors(), scope.years
    )


def co2_with_dated_factors(
    spark: SparkSession, tables: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Compute monthly CO2 using the emission factor effective on each trip's date.

    Unlike a single factor for all years, this reflects fleet efficiency gains. Trips before the first revision
    are counted as uncovered and contribute no CO2.
    """
    trips = Trips(spark, tables, scope)
    return factors.co2_with_dated_factors(
        trips.clean(), trips.inputs.revisions(), scope.years
    )


def co2_change_causes(
    spark: SparkSession, tables: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Decompose the year-over-year CO2 change into trip count, trip length and factor revision effects.

    The three effects sum to the total change. A year that cannot be compared has a ``reason`` instead.
    """
    trips = Trips(spark, tables, scope)
    return inventory.decompose_co2_change(
        trips.clean(), trips.inputs.revisions(), scope.years
    )


def gap_filled_monthly_co2(
    spark: SparkSession, tables: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Compute monthly CO2, imputing months with a missing file so that yearly totals are comparable.

    ``basis`` indicates whether a month is measured, interpolated between its neighbours, or unknown because
    no file exists on one or both sides of it.
    """
    trips = Trips(spark, tables, scope)
    return inventory.impute_missing_months(trips.reported(), trips.raw(), scope.years)


def reissue_co2_impact(
    spark: SparkSession, tables: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Compute the trips and CO2 that reissued files would add to and remove from each published month.

    Shows whether a reissue warrants a restatement, without modifying any table. Only months with a
    difference have a row.
    """
    inputs = InputTables(spark, tables)
    limits = scope.limits_in(spark)
    return inventory.compute_reissue_impact(
        inputs.raw_trips(),
        inputs.catalog(),
        inputs.reissued_trips(),
        inputs.factors(),
        scope.years,
        limits,
    )


def voided_trip_co2(
    spark: SparkSession, tables: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Compute the yearly reported CO2 from trips whose fare was reversed.

    A reversal duplicates a trip with a negated fare. Cleaning deduplicates the two rows, so the trip is counted
    even though it may never have taken place.
    """
    trips = Trips(spark, tables, scope)
    return inventory.summarize_voided_trips(
        trips.raw(), trips.factors(), scope.years, scope.limits_in(spark)
    )
