"""Jobs that build, append to and verify the clean tables."""

import logging
from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count

from tripcarbon.domain import (
    DEFAULT_LIMITS,
    FLEET_YEAR_KEY,
    REPORT_YEARS,
    Limits,
    Years,
)
from tripcarbon.functions.clock import is_source_year_in
from tripcarbon.operators import quality
from tripcarbon.operators.cleaning import (
    clean,
    clean_and_repartition_by_pickup,
    repartition_by_pickup,
    get_new_trips,
    get_rejected_trips,
)
from tripcarbon.operators.factors import deduplicate_factors
from tripcarbon.sources.literals import create_literal_df
from tripcarbon.sources.table import Partition, build_partition_filter, get_partitions
from tripcarbon.sources.task_size import bounded_tasks
from tripcarbon.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def build_clean_tables(
    warehouse: Warehouse,
    raw: DataFrame,
    factors: DataFrame,
    years: Years = REPORT_YEARS,
    limits: Limits = DEFAULT_LIMITS,
) -> DataFrame:
    """Overwrite the clean trip and factor tables, verify the stored ``years``, and return the check report."""
    store_clean_trips(warehouse, raw, limits=limits)
    store_factors(warehouse, factors)
    return verify_tables(warehouse, years, limits)


def rebuild_clean_years(
    warehouse: Warehouse,
    raw: DataFrame,
    factors: DataFrame,
    years: Years,
    limits: Limits = DEFAULT_LIMITS,
) -> DataFrame:
    """Like ``build_clean_tables``, but leave trips from source years outside ``years`` unchanged."""
    store_clean_trips(warehouse, raw, years, limits)
    store_factors(warehouse, factors)
    return verify_tables(warehouse, years, limits)


def store_clean_trips(
    warehouse: Warehouse,
    raw: DataFrame,
    years: Years | Sequence[Partition] | None = None,
    limits: Limits = DEFAULT_LIMITS,
) -> None:
    """Overwrite the clean trips for ``years`` (all if None), and record each fleet-year that had raw rows.

    Pass non-contiguous source years or fleet-years as a list of partitions to process them in one shuffle.
    """
    partitions = years.as_partitions() if isinstance(years, Years) else years

    def build_overwrite_filter(df: DataFrame) -> Column:
        return (
            is_source_year_in(years)
            if isinstance(years, Years)
            else build_partition_filter(partitions, df.schema)
        )

    raw = raw if years is None else raw.filter(build_overwrite_filter(raw))
    trips = clean_and_repartition_by_pickup(raw, limits)
    if years is None:
        warehouse.clean_trips.overwrite(trips, clustered=True)
    else:
        warehouse.clean_trips.replace(trips, partitions, clustered=True)
    records = _build_cleaned_year_records(
        warehouse, get_partitions(raw, FLEET_YEAR_KEY), limits
    )
    if years is not None and warehouse.cleaned_years.exists():
        existing = warehouse.cleaned_years.read()
        records = records.unionByName(
            existing.filter(~build_overwrite_filter(existing)), allowMissingColumns=True
        )
    warehouse.cleaned_years.overwrite(records)


def record_cleaned_years(
    warehouse: Warehouse,
    fleet_years: Sequence[Partition],
    limits: Limits = DEFAULT_LIMITS,
) -> None:
    """Upsert the current row counts and cleaning limits for ``fleet_years`` into ``cleaned_years``."""
    warehouse.cleaned_years.upsert(
        _build_cleaned_year_records(warehouse, fleet_years, limits), FLEET_YEAR_KEY
    )


def _build_cleaned_year_records(
    warehouse: Warehouse, fleet_years: Sequence[Partition], limits: Limits
) -> DataFrame:
    entries = [{**fleet_year, **asdict(limits)} for fleet_year in fleet_years]
    limits_df = create_literal_df(
        warehouse.spark,
        entries,
        "fleet string, source_year int, max_miles double, max_seconds long",
    )
    row_counts = (
        warehouse.clean_trips.read(fleet_years)
        .groupBy(FLEET_YEAR_KEY)
        .agg(count("*").alias("row_count"))
    )
    return (
        limits_df.join(row_counts, FLEET_YEAR_KEY, "left")
        .fillna({"row_count": 0})
        .coalesce(1)
    )


def store_factors(warehouse: Warehouse, factors: DataFrame) -> None:
    """Overwrite the factor table with deduplicated ``factors``, and write the row count to ``factor_count``."""
    warehouse.factors.overwrite(deduplicate_factors(factors))
    warehouse.publish(
        "factor_count", warehouse.factors.read().agg(count("*").alias("row_count"))
    )


def verify_tables(
    warehouse: Warehouse, years: Years = REPORT_YEARS, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Check the stored clean tables, write ``check_report`` and ``check_verdict``, and return the report.

    A table fails the ``readable`` check if the row count read back differs from the row count written.
    """
    tables = warehouse.clean_trips.read_surviving(), warehouse.factors.read_surviving()
    expected_counts = (
        warehouse.cleaned_years.read(),
        warehouse.table("factor_count").read().first().row_count,
    )
    checks = quality.verify(*tables, *expected_counts, years, limits)
    with bounded_tasks(checks):
        report = warehouse.publish("check_report", checks)
    verdict = warehouse.publish("check_verdict", quality.verdict(report)).first()
    if verdict.passed:
        log.info("The clean tables pass all checks, with %d warnings", verdict.warnings)
    else:
        log.warning(
            "The clean tables fail %d checks; see the table check_report",
            verdict.failed_checks,
        )
    return report


def append_delivery(
    warehouse: Warehouse, raw: DataFrame, limits: Limits = DEFAULT_LIMITS
) -> None:
    """Clean newly delivered raw rows and append the trips that are not already in the clean table.

    Only stored trips for the delivery's pickup dates are read, and none are rewritten. The append is
    idempotent: redelivering the same rows adds nothing.
    """
    warehouse.clean_trips.create(clean(raw, limits).schema)
    affected_partitions = get_partitions(raw, FLEET_YEAR_KEY)
    if affected_partitions:
        new_trips = get_new_trips(
            raw, warehouse.clean_trips.read(affected_partitions), limits
        )
        warehouse.clean_trips.append(
            repartition_by_pickup(new_trips, FLEET_YEAR_KEY), clustered=True
        )
        record_cleaned_years(warehouse, affected_partitions, limits)


def quarantine(
    warehouse: Warehouse, raw: DataFrame, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Write rejected raw rows to ``quarantine``, with all columns and the rejection reason, and return them."""
    return warehouse.publish("quarantine", get_rejected_trips(raw, limits))


def validate_stages(
    warehouse: Warehouse,
    raw: DataFrame,
    factors: DataFrame,
    years: Years = REPORT_YEARS,
    limits: Limits = DEFAULT_LIMITS,
) -> DataFrame:
    """Run quality checks before and after cleaning, write ``failed_checks``, and return a verdict per stage."""
    report = warehouse.publish(
        "stage_checks", quality.run_checks_by_stage(raw, factors, years, limits)
    )
    warehouse.publish("failed_checks", report.filter(quality.is_failure()))
    return quality.verdict(report, "stage")
