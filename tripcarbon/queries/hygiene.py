"""Data quality queries: cleaning, rejected rows, duplicate detection and validation."""

from pyspark.sql import DataFrame, SparkSession

from tripcarbon.domain import FLEET_MONTH_KEY, TRIP_VALUE_COLUMNS
from tripcarbon.operators import (
    cleaning,
    duplicates,
    near_duplicates,
    profiles,
    quality,
)
from tripcarbon.plans import clean
from tripcarbon.queries.scope import DEFAULT_SCOPE, Scope, Trips
from tripcarbon.sources.inputs import InputTables
from tripcarbon.sources.warehouse import Warehouse


def clean_trips(
    spark: SparkSession, tables: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Write and validate the clean tables, and return the deduplicated, valid trips.

    All reports are built on these trips. Deduplication is per fleet and source year, and trips with a
    null timestamp are kept.
    """
    trips = Trips(spark, tables, scope)
    warehouse = Warehouse.temporary(spark)
    clean.build_clean_tables(
        warehouse, trips.raw(), trips.factors(), scope.years, scope.limits_in(spark)
    )
    return warehouse.clean_trips.read()


def verify_clean_tables(
    spark: SparkSession, tables: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Write the clean tables and return the result of every data quality check on them.

    Checks run on the stored data, so they also catch a faulty write. A fleet-year that was never delivered
    fails ``readable``; null timestamps only produce a warning.
    """
    trips = Trips(spark, tables, scope)
    warehouse = Warehouse.temporary(spark)
    return clean.build_clean_tables(
        warehouse, trips.raw(), trips.factors(), scope.years, scope.limits_in(spark)
    )


def quarantine_rejected_trips(
    spark: SparkSession, tables: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Quarantine the raw rows that cleaning rejects, and return them with the rejection reason.

    Use this to trace a missing trip. ``reason`` is the first rule that a row violates, and the quarantine
    table keeps all raw columns.
    """
    rejected_df = clean.quarantine(
        Warehouse.temporary(spark),
        Trips(spark, tables, scope).raw(),
        scope.limits_in(spark),
    )
    return rejected_df.select(
        *FLEET_MONTH_KEY, *TRIP_VALUE_COLUMNS, "reason", "rules_broken"
    )


def cleaning_funnel(
    spark: SparkSession, tables: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Count the rows remaining after each cleaning step, per fleet and source year.

    A step that drops far more rows in one year than in the others suggests an upstream change. The final
    count matches the row count of the clean table.
    """
    return cleaning.compute_cleaning_funnel(
        Trips(spark, tables, scope).raw(), scope.limits_in(spark)
    )


def cleaning_threshold_sensitivity(
    spark: SparkSession, tables: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Compute the trips and miles retained under tighter and looser distance and duration thresholds.

    Returns one row per fleet and threshold pair, to show how sensitive the totals are to the thresholds.
    """
    return cleaning.compute_threshold_sensitivity(Trips(spark, tables, scope).raw())


def duplicate_trip_groups(
    spark: SparkSession, tables: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return the groups of raw trips that cleaning deduplicates, with their row counts.

    Invalid trips are included. A ``file_count`` above one means that the trip was redelivered in
    another month.
    """
    return duplicates.duplicate_groups(Trips(spark, tables, scope).raw())


def surviving_trip_copies(
    spark: SparkSession, tables: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Find clean trips that are duplicated across source years or fleets.

    Cleaning deduplicates only within a fleet-year, so this measures the miles that are still overcounted.
    Only trips with both timestamps are compared.
    """
    return duplicates.find_cross_partition_duplicates(
        Trips(spark, tables, scope).valid()
    )


def near_duplicate_clusters(
    spark: SparkSession, tables: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Find clusters of near-duplicate trips whose timestamps drift by up to a minute per redelivery.

    Exact deduplication misses these. Each row identifies a cluster by its first trip and reports the excess
    miles from the other trips.
    """
    return near_duplicates.find_near_duplicate_clusters(
        Trips(spark, tables, scope).valid()
    )


def raw_trip_checks(
    spark: SparkSession, tables: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Count the raw rows that fail each trip check, per fleet and source year.

    Measures raw data quality with the same checks that validate the clean tables. A row can fail several
    checks, and duplicates are counted.
    """
    return quality.check_trips(
        Trips(spark, tables, scope).raw(), scope.limits_in(spark)
    )


def emission_factor_checks(
    spark: SparkSession, tables: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Check the factor table for duplicates, negative factors, implausible model years and conflicting types.

    A conflict is only a warning, but it causes join fan-out: every trip of that vehicle type is counted once
    per matching factor row.
    """
    return quality.check_factors(InputTables(spark, tables).factors()).drop(
        "table_name"
    )


def quality_verdict(
    spark: SparkSession, tables: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return the pass/fail status and number of failed checks before and after cleaning.

    Returns one row per stage, for a scheduler to act on. Counts refer to checks rather than rows, and
    warnings do not fail a stage.
    """
    trips = Trips(spark, tables, scope)
    raw_df = trips.raw()
    factors_df = trips.inputs.factors()
    return clean.validate_stages(
        Warehouse.temporary(spark),
        raw_df,
        factors_df,
        scope.years,
        scope.limits_in(spark),
    )


def enriched_null_audit(
    spark: SparkSession, tables: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Count the enriched trips with a null speed, CO2 or pickup, and the trips included in reports.

    This reconciles, per fleet, the row count of the enriched table with the number of trips behind the
    findings.
    """
    return quality.audit_nulls(Trips(spark, tables, scope).enriched(), scope.years)


def calendar_coverage(
    spark: SparkSession, tables: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Check whether each fleet-year has trips on every day of the week and in every month.

    The lowest-emission month of an ``incomplete`` year is unreliable. The row with a null year covers all
    report years.
    """
    trips = Trips(spark, tables, scope)
    return profiles.compute_calendar_coverage(
        trips.as_reported(trips.valid()), scope.years
    )
