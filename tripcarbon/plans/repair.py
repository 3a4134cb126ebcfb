"""Detect corrupt or missing clean tables and rebuild only those."""

from collections import defaultdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, concat_ws, count, lit, when

from tripcarbon.domain import (
    DEFAULT_LIMITS,
    FLEET_YEAR_KEY,
    REPORT_YEARS,
    Limits,
    Years,
)
from tripcarbon.operators.cleaning import clean_and_repartition_by_pickup
from tripcarbon.operators.quality import FACTOR_TABLE_NAME
from tripcarbon.plans.clean import record_cleaned_years, store_factors, verify_tables
from tripcarbon.sources.literals import create_literal_df
from tripcarbon.sources.warehouse import Warehouse


def repair_tables(
    warehouse: Warehouse,
    raw: DataFrame,
    factors: DataFrame,
    years: Years = REPORT_YEARS,
) -> DataFrame:
    """Rebuild any fleet-year partition or factor table that fails read-back verification.

    Partitions are rebuilt with their original cleaning limits. ``damage_report`` holds the pre-repair checks and
    ``check_report`` the post-repair checks. Returns each table's pre-repair ``status`` (ok, unreadable, or missing
    if it was never delivered), its ``violations`` if it was ok, and its ``rows_after``.
    """
    used_limits = warehouse.cleaning_limits() or {DEFAULT_LIMITS}
    loosest_limits = Limits(
        max(limits.max_miles for limits in used_limits),
        max(limits.max_seconds for limits in used_limits),
    )
    report = warehouse.publish(
        "damage_report", verify_tables(warehouse, years, loosest_limits)
    )
    failed = {
        row.table_name
        for row in report.filter("check_name = 'readable' AND NOT passed").collect()
    }

    unreadable = failed & {FACTOR_TABLE_NAME}
    partitions_by_limits = defaultdict(list)
    for row in warehouse.cleaned_years.read().collect():
        if (table_name := f"{row.fleet}_{row.source_year}") in failed:
            unreadable.add(table_name)
            partitions_by_limits[Limits(row.max_miles, row.max_seconds)].append(
                {key: row[key] for key in FLEET_YEAR_KEY}
            )
    for limits, fleet_years in partitions_by_limits.items():
        partition_keys = broadcast(
            create_literal_df(
                warehouse.spark, fleet_years, "fleet string, source_year int"
            )
        )
        trips = clean_and_repartition_by_pickup(
            raw.join(partition_keys, FLEET_YEAR_KEY, "left_semi"), limits
        )
        warehouse.clean_trips.replace(trips, fleet_years, clustered=True)
        record_cleaned_years(warehouse, fleet_years, limits)
    if FACTOR_TABLE_NAME in unreadable:
        store_factors(warehouse, factors)
    if unreadable:
        verify_tables(warehouse, years, loosest_limits)

    table_col = col("table_name")
    status = (
        when(table_col.isin(*unreadable), "unreadable")
        .when(table_col.isin(*failed), "missing")
        .otherwise("ok")
    )
    rows = warehouse.clean_trips.read().select(
        concat_ws("_", *FLEET_YEAR_KEY).alias("table_name")
    )
    rows = rows.union(warehouse.factors.read().select(lit(FACTOR_TABLE_NAME)))
    return (
        report.groupBy(table_col, status.alias("status"))
        .agg(F.sum(when(status == "ok", col("violations"))).alias("violations"))
        .join(
            rows.groupBy(table_col).agg(count("*").alias("rows_after")),
            "table_name",
            "left",
        )
        .fillna({"rows_after": 0})
    )
