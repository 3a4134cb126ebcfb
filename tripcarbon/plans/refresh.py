"""Incrementally refresh a warehouse from a folder of monthly files, reprocessing only what changed."""

import logging
from collections.abc import Iterable

from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tripcarbon.domain import (
    DEFAULT_LIMITS,
    FLEET_MONTH_KEY,
    REPORT_YEARS,
    Limits,
    Years,
)
from tripcarbon.functions.clock import is_source_year_in
from tripcarbon.plans import clean, enrich, load, report
from tripcarbon.sources import monthly_files
from tripcarbon.sources.file_versions import file_versions, list_monthly_file_versions
from tripcarbon.sources.scratch import materialize
from tripcarbon.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def refresh(
    warehouse: Warehouse,
    folder: str,
    factor_file: str,
    years: Years = REPORT_YEARS,
    limits: Limits = DEFAULT_LIMITS,
) -> list[Years]:
    """Reload changed months, clean and enrich their source years, rebuild the report, and return those years.

    Unchanged months keep their rows, including reissues. So do months with unreadable files, which are retried on
    the next run. Changing the limits recleans every year and changing the factor file recomputes all CO2, but
    neither reloads trips. ``file_versions`` is written last, so an interrupted refresh is redone on the next run.
    """
    spark = warehouse.spark
    versions_table = warehouse.table("file_versions")
    trip_files = list_monthly_file_versions(spark, folder, years).withColumn(
        "limits", lit(repr(limits))
    )
    current = materialize(
        trip_files.unionByName(
            file_versions(spark, factor_file), allowMissingColumns=True
        )
    )
    previous = current.limit(0).unionByName(
        versions_table.read() if versions_table.exists() else current.limit(0),
        allowMissingColumns=True,
    )
    combined = current.withColumn("side", lit(1)).unionByName(
        previous.withColumn("side", lit(-1))
    )
    version_diff = combined.groupBy(*FLEET_MONTH_KEY, "path", "bytes", "modified").agg(
        F.sum("side").alias("side")
    )
    changed_keys = {
        tuple(row)
        for row in version_diff.filter("side <> 0")
        .select(FLEET_MONTH_KEY)
        .distinct()
        .collect()
    }
    outdated_limits = previous.filter(
        is_source_year_in(years) & (col("limits") != repr(limits))
    )
    years_to_reclean = {
        row.source_year
        for row in outdated_limits.select("source_year").distinct().collect()
    }

    files = monthly_files.find_files(
        spark, folder, years, changed_keys if versions_table.exists() else None
    )
    loaded = load.store_files(warehouse, files, keep_unreadable=True) if files else []
    # The factor file has no fleet, year or month, so its key is all nulls.
    factors_changed = (None, None, None) in changed_keys
    stale_ranges = _merge_consecutive_years(
        years_to_reclean | {year for _, year, _ in loaded}
    )
    if not (stale_ranges or factors_changed):
        log.info("Nothing that can be read has changed since the last refresh")
        return []

    if stale_ranges:
        log.info("Refreshing %s", ", ".join(map(str, stale_ranges)))
        partitions = [
            partition
            for year_range in stale_ranges
            for partition in year_range.as_partitions()
        ]
        clean.store_clean_trips(
            warehouse, warehouse.raw_trips.read(), partitions, limits
        )
    if factors_changed:
        clean.store_factors(warehouse, load.load_factor_file(warehouse, factor_file))
        enrich.build_enriched(warehouse)
    else:
        for year_range in stale_ranges:
            enrich.build_enriched(warehouse, year_range)
    if stale_ranges:
        clean.verify_tables(
            warehouse, Years(stale_ranges[0].first, stale_ranges[-1].last), limits
        )
    load.write_summaries(warehouse, years)
    report.write_report(warehouse, years)
    is_unreadable = load.is_in_months(
        {(file.fleet, file.year, file.month) for file in files} - set(loaded)
    )
    warehouse.publish(
        "refreshed_months",
        current.filter(load.is_in_months(loaded)).select(FLEET_MONTH_KEY).distinct(),
    )
    versions_table.overwrite(
        current.filter(~is_unreadable).unionByName(
            previous.filter(is_unreadable | ~is_source_year_in(years))
        )
    )
    return stale_ranges


def _merge_consecutive_years(years: Iterable[int]) -> list[Years]:
    """Merge consecutive years into ranges so they are processed by the same jobs."""
    ranges = []
    for year in sorted(years):
        first = ranges.pop().first if ranges and ranges[-1].last == year - 1 else year
        ranges.append(Years(first, year))
    return ranges
