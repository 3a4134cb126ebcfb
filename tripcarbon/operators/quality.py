"""Data-quality checks.

A check report has one row per check, with ``table_name``, ``check_name``, ``violations``,
``severity`` and ``passed``. Only checks of severity ``error`` can fail the overall validation.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    isnull,
    lit,
    when,
)

from tripcarbon.domain import (
    DEFAULT_LIMITS,
    FLEET_YEAR_KEY,
    FLEETS,
    REPORT_YEARS,
    Limits,
    Years,
)
from tripcarbon.functions import rules
from tripcarbon.functions.clock import (
    is_source_year_in,
    has_pickup_and_dropoff,
    is_pickup_in_years,
)
from tripcarbon.operators.cleaning import count_copies
from tripcarbon.operators.enrichment import is_reported
from tripcarbon.operators.factors import deduplicate_factors, list_factors
from tripcarbon.operators.grids import densify, year_axis
from tripcarbon.operators.layouts import select_trip_columns

FACTOR_TABLE_NAME = "vehicle_emissions"
PLAUSIBLE_MODEL_YEARS = Years(1980, 2035)
WARNING_CHECKS = ["null_timestamps", "conflicting_types"]

_TRIP_CHECKS = [
    "duplicate_rows",
    "duplicate_groups",
    "passengers",
    "distance",
    "duration",
    "null_timestamps",
]
_FACTOR_CHECKS = ["duplicate_rows", "negative_co2", "model_year"]


def check_trips(trips: DataFrame, limits: Limits = DEFAULT_LIMITS) -> DataFrame:
    """Run the trip checks for each fleet and source year present in the raw or clean input."""
    violations = _count_trip_violations(
        count_copies(select_trip_columns(trips)), limits
    )
    return _build_check_report(violations, _trip_table_name(), _TRIP_CHECKS)


def check_factors(factors: DataFrame) -> DataFrame:
    """Run the emission factor checks, and warn about vehicle types whose rows would cause join fan-out."""
    checks = [*_FACTOR_CHECKS, "conflicting_types"]
    return _build_check_report(
        _count_factor_violations(factors), lit(FACTOR_TABLE_NAME), checks
    )


def verify(
    trips: DataFrame,
    factors: DataFrame,
    loaded_counts: DataFrame,
    expected_factor_count: int,
    years: Years = REPORT_YEARS,
    limits: Limits = DEFAULT_LIMITS,
) -> DataFrame:
    """Validate the emission factors and every fleet-year in ``years``.

    ``loaded_counts`` lists the fleet-years that received raw rows, with the ``row_count`` that was stored.
    A fleet-year that is unlisted or has a row count mismatch fails the ``readable`` check and skips the
    others. One that is empty only because cleaning removed all its rows passes.
    """
    trips_in_years = trips.filter(is_source_year_in(years))
    violations = _count_trip_violations(
        count_copies(select_trip_columns(trips_in_years)), limits
    )
    reconciled = (
        loaded_counts.join(violations, FLEET_YEAR_KEY, "left")
        .fillna(0, ["rows", *_TRIP_CHECKS])
        .filter("`rows` = row_count")
    )
    return _build_trip_check_report(reconciled, years).unionByName(
        _build_factor_check_report(factors, expected_factor_count)
    )


def run_checks_by_stage(
    raw: DataFrame,
    factors: DataFrame,
    years: Years = REPORT_YEARS,
    limits: Limits = DEFAULT_LIMITS,
) -> DataFrame:
    """Build the ``verify`` report for each ``stage``, before and after cleaning, from a single shuffle.

    The ``raw`` stage counts every trip including duplicates; the ``clean`` stage counts each valid trip once.
    """
    stages = ["raw", "clean"]
    trip_stages = when(rules.is_valid(limits), lit(stages)).otherwise(lit(["raw"]))
    trip_counts = (
        count_copies(select_trip_columns(raw.filter(is_source_year_in(years))))
        .withColumn("stage", explode(trip_stages))
        .withColumn("copies", when(col("stage") == "raw", col("copies")).otherwise(1))
    )
    # Explode each count to both stages so that a fleet-year emptied by cleaning still passes ``readable``.
    violations = (
        _count_trip_violations(trip_counts, limits, "stage")
        .withColumnRenamed("stage", "found_at")
        .withColumn("stage", explode(lit(stages)))
        .groupBy("stage", *FLEET_YEAR_KEY)
        .agg(
            *(
                _sum_if(col("found_at") == col("stage"), check).alias(check)
                for check in _TRIP_CHECKS
            )
        )
    )
    report = _build_trip_check_report(violations, years, stage=lit(stages))
    for stage, stage_factors in zip(
        stages, (factors, deduplicate_factors(factors)), strict=True
    ):
        report = report.unionByName(
            _build_factor_check_report(stage_factors).withColumn("stage", lit(stage))
        )
    return report


def is_failure() -> Column:
    """Return whether a check report row fails the overall validation. Warnings never do."""
    return ~col("passed") & (col("severity") == "error")


def verdict(report: DataFrame, *by: str) -> DataFrame:
    """Summarize a report as counts of failed checks and warnings, plus an overall ``passed`` flag."""
    return report.groupBy(*by).agg(
        count_if(is_failure()).alias("failed_checks"),
        count_if(~col("passed") & (col("severity") == "warn")).alias("warnings"),
        (count_if(is_failure()) == 0).alias("passed"),
    )


def audit_nulls(enriched: DataFrame, years: Years = REPORT_YEARS) -> DataFrame:
    """Count enriched rows per fleet with a null speed, CO2 or pickup, plus out-of-range and reported rows."""
    return enriched.groupBy("vehicle_type").agg(
        count("*").alias("row_count"),
        count_if(isnull("avg_mph")).alias("null_speed_rows"),
        count_if(isnull("trip_co2_kgs")).alias("null_co2_rows"),
        count_if(isnull("pickup_ts")).alias("null_pickup_rows"),
        count_if(~is_pickup_in_years(years)).alias("out_of_range_rows"),
        count_if(is_reported(years)).alias("reported_rows"),
    )


def _sum_if(condition: Column, value_col: str = "copies") -> Column:
    return coalesce(F.sum(when(condition, col(value_col))), lit(0))


def _trip_table_name() -> Column:
    return concat_ws("_", *FLEET_YEAR_KEY)


def _count_trip_violations(
    trip_counts: DataFrame, limits: Limits, *by: str
) -> DataFrame:
    return trip_counts.groupBy(*by, *FLEET_YEAR_KEY).agg(
        F.sum("copies").alias("rows"),
        F.sum(col("copies") - 1).alias("duplicate_rows"),
        count_if(col("copies") > 1).alias("duplicate_groups"),
        _sum_if(~rules.has_passengers()).alias("passengers"),
        _sum_if(~rules.is_valid_distance(limits)).alias("distance"),
        _sum_if(~rules.is_valid_duration(limits)).alias("duration"),
        _sum_if(~has_pickup_and_dropoff()).alias("null_timestamps"),
    )


def _count_factor_violations(factors: DataFrame) -> DataFrame:
    model_year = col("vehicle_year_avg")
    is_plausible_year = model_year.between(
        PLAUSIBLE_MODEL_YEARS.first, PLAUSIBLE_MODEL_YEARS.last
    )
    counts_by_type = (
        list_factors(factors)
        .groupBy("vehicle_type")
        .agg(
            F.sum("copies").alias("rows"),
            F.sum(col("copies") - 1).alias("duplicate_rows"),
            _sum_if(col("co2_grams_per_mile") < 0).alias("negative_co2"),
            _sum_if(model_year.isNull() | ~is_plausible_year).alias("model_year"),
            (count("vehicle_type") > 1).cast("long").alias("conflicting_types"),
        )
        .drop("vehicle_type")
    )
    return counts_by_type.agg(
        *(
            coalesce(F.sum(check), lit(0)).alias(check)
            for check in counts_by_type.columns
        )
    )


def _build_trip_check_report(
    violations: DataFrame, years: Years, **extra_axes: Column
) -> DataFrame:
    expected_axes = {
        **extra_axes,
        "fleet": lit(FLEETS),
        "source_year": year_axis(years),
    }
    table_violations = densify(
        violations.withColumn("readable", lit(0)), expected_axes, readable=1
    )
    return _build_check_report(
        table_violations, _trip_table_name(), ["readable", *_TRIP_CHECKS], *extra_axes
    )


def _build_factor_check_report(
    factors: DataFrame, row_count: int | None = None
) -> DataFrame:
    row_count_matches = lit(True) if row_count is None else col("rows") == row_count
    checks = {check: when(row_count_matches, col(check)) for check in _FACTOR_CHECKS}
    violations = _count_factor_violations(factors).withColumns(
        {"readable": (~row_count_matches).cast("int"), **checks}
    )
    return _build_check_report(
        violations, lit(FACTOR_TABLE_NAME), ["readable", *_FACTOR_CHECKS]
    )


def _build_check_report(
    violations: DataFrame, table_name: Column, checks: Sequence[str], *by: str
) -> DataFrame:
    """Unpivot the check columns into one row per check, dropping checks that did not run (null count)."""
    severity = when(col("check_name").isin(WARNING_CHECKS), "warn").otherwise("error")
    return (
        violations.withColumn("table_name", table_name)
        .unpivot([*by, "table_name"], list(checks), "check_name", "violations")
        .filter(col("violations").isNotNull())
        .withColumns({"severity": severity, "passed": col("violations") == 0})
    )
