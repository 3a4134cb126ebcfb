"""Queries over delivered source data: raw rows, monthly files, reissues and text uploads."""

from pyspark.sql import DataFrame, SparkSession

from tripcarbon.domain import TRIP_KEY
from tripcarbon.operators import catalog, layouts, summaries, text_trips
from tripcarbon.plans import reissues, uploads
from tripcarbon.queries.scope import DEFAULT_SCOPE, Scope, Trips
from tripcarbon.sources.fleets import combine_fleets
from tripcarbon.sources.inputs import InputTables
from tripcarbon.sources.warehouse import Warehouse


def summarize_raw_trips(
    spark: SparkSession, tables: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Compute raw row counts and mean distance by fleet and source year, with per-fleet totals.

    A quick sanity check on a load. Years without rows show zeros, and the row with a null year covers all report
    years. The data is not cleaned, so distance outliers skew the mean.
    """
    return summaries.raw_summary(Trips(spark, tables, scope).raw(), scope.years)


def emission_factor_profile(
    spark: SparkSession, tables: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Profile the factor table: row count, factor spread and mean model year.

    Returns a single row for checking the units and range of the manually maintained table. Duplicate
    rows are included in the statistics.
    """
    return summaries.factor_profile(InputTables(spark, tables).factors())


def raw_column_profile(
    spark: SparkSession, tables: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Profile each raw column's nulls, distinct values and range, to show when columns appear or degrade.

    Returns one row per fleet, source year and column. Distinct counts are exact, and only numeric columns have
    a range.
    """
    return summaries.profile_columns(
        InputTables(spark, tables).fleet_tables_as_stored()
    )


def stray_pickup_audit(
    spark: SparkSession, tables: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Count the rows in each monthly file whose pickup time falls outside that month.

    Shows how long a month must stay open for late-arriving rows, and how common clock errors are.
    """
    return summaries.count_out_of_month_pickups(Trips(spark, tables, scope).raw())


def conform_trip_layouts(
    spark: SparkSession, tables: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return all raw rows from both fleets, conformed to a common schema.

    Duplicates and invalid trips are retained for consumers that apply their own cleaning.
    """
    combined = combine_fleets(InputTables(spark, tables).fleet_tables_as_stored())
    return layouts.stage(combined.select(TRIP_KEY))


def file_catalog_audit(
    spark: SparkSession, tables: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Check whether each expected month is listed in the publisher's catalog and has rows.

    A month is ``ok`` if both are true, ``empty`` if only listed, ``unlisted`` if it only has rows, and otherwise
    ``missing``. File names must match exactly, so temporary and backup files are ignored.
    """
    trips = Trips(spark, tables, scope)
    return catalog.audit_catalog(trips.raw(), trips.inputs.catalog(), scope.years)


def reissue_differences(
    spark: SparkSession, tables: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return the records added or removed between each month's first and latest editions.

    Used to review a reissue before applying it. Records are compared as delivered, so a correction appears as
    one removal and one addition.
    """
    inputs = InputTables(spark, tables)
    return catalog.diff_reissues(
        inputs.raw_trips(), inputs.catalog(), inputs.reissued_trips()
    )


def apply_reissued_months(
    spark: SparkSession, tables: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Write the first editions, overwrite the reissued months, and return a summary of each month.

    A month's latest edition replaces all its rows, even if that edition is empty. Applying reissues is
    idempotent and order-independent.
    """
    inputs = InputTables(spark, tables)
    warehouse = Warehouse.temporary(spark)
    warehouse.raw_trips.overwrite(inputs.raw_trips())
    return reissues.apply_reissues(warehouse, inputs.catalog(), inputs.reissued_trips())


def stage_text_trips(
    spark: SparkSession, tables: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Parse every uploaded line into typed columns, with nulls for malformed values.

    Permissive ingestion: no line is dropped and no value fails the job. Timestamps must be ISO
    dates with an optional time, and numbers must be plain decimals.
    """
    parsed = text_trips.parse_lines(InputTables(spark, tables).text_trips())
    return text_trips.select_typed_trips(parsed).drop("batch_id")


def strict_cast_gate(
    spark: SparkSession, tables: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Store only the uploads with no cast failures, and return each upload's validation result.

    Strict ingestion: one malformed value rejects the whole upload. The result identifies the first
    invalid line so that the garage can fix it.
    """
    return uploads.load_valid_uploads(
        Warehouse.temporary(spark), InputTables(spark, tables).text_trips()
    )
