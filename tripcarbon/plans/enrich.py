"""Jobs that build and maintain the enriched trip table."""

import uuid
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tripcarbon.domain import (
    DEFAULT_LIMITS,
    ENRICHED_COLUMNS,
    REPORT_YEARS,
    Limits,
    Years,
)
from tripcarbon.functions.clock import is_source_year_in
from tripcarbon.functions.labels import fleet_to_vehicle_type
from tripcarbon.operators import changes
from tripcarbon.operators.cleaning import repartition_by_pickup
from tripcarbon.operators.enrichment import enrich
from tripcarbon.operators.factors import (
    is_fleet_type,
    merge_revisions,
    get_effective_revisions,
)
from tripcarbon.plans.clean import store_clean_trips, store_factors
from tripcarbon.sources.filesystem import FileSystem
from tripcarbon.sources.scratch import ScratchSpace
from tripcarbon.sources.table import StoredTable, get_partitions
from tripcarbon.sources.warehouse import Warehouse


def build_enriched(warehouse: Warehouse, years: Years | None = None) -> None:
    """Rebuild the enriched table, or only the given source years, from the stored clean tables.

    Both trip tables are partitioned by fleet and source year, so trips are not shuffled. On failure, the
    error propagates and the existing rows are left intact.
    """
    factors = warehouse.factors.read()
    table = warehouse.enriched_trips
    if years is None:
        table.overwrite(enrich(warehouse.clean_trips.read(), factors), clustered=True)
    else:
        partitions = years.as_partitions()
        table.replace(
            enrich(warehouse.clean_trips.read(partitions), factors),
            partitions,
            clustered=True,
        )


def build_from_raw(
    warehouse: Warehouse,
    raw: DataFrame,
    factors: DataFrame,
    limits: Limits = DEFAULT_LIMITS,
) -> None:
    """Build the enriched table together with the clean trip and factor tables that it depends on."""
    store_clean_trips(warehouse, raw, limits=limits)
    store_factors(warehouse, factors)
    build_enriched(warehouse)


def backfill(
    table: StoredTable, trips: DataFrame, factors: DataFrame, years: Years
) -> None:
    """Rebuild the given source years of an enriched table from the clean ``trips``.

    Supports any partitioning scheme. Only partitions with existing or new rows for these source years
    are rewritten, and rows from other source years in those partitions are preserved.
    """
    new_rows = enrich(trips.filter(is_source_year_in(years)), factors)
    existing = table.read()
    with ScratchSpace(table.spark) as scratch:
        new_rows = scratch.keep(new_rows)
        affected_partitions = get_partitions(
            new_rows.unionByName(existing.filter(is_source_year_in(years))),
            table.partition_by,
        )
        merged = (
            table.read(affected_partitions)
            .filter(~is_source_year_in(years))
            .unionByName(new_rows)
        )
        table.replace(
            repartition_by_pickup(merged, table.partition_by),
            affected_partitions,
            clustered=True,
        )


def restate(
    warehouse: Warehouse, revisions: DataFrame, as_of: date, years: Years = REPORT_YEARS
) -> DataFrame:
    """Merge the revisions effective on ``as_of`` into the factors and recompute CO2 for the revised fleets.

    Returns each fleet's yearly CO2 before and after the revisions, which is also written to ``restatement``.
    """
    effective_revisions = get_effective_revisions(revisions, as_of)
    trips = warehouse.clean_trips.read()
    previous_co2 = changes.snapshot_yearly_co2(warehouse.enriched_in(years))
    store_factors(
        warehouse, merge_revisions(warehouse.factors.read(), effective_revisions)
    )

    affected_partitions = get_partitions(
        effective_revisions.filter(is_fleet_type()), ["vehicle_type"]
    )
    if affected_partitions:
        is_revised = fleet_to_vehicle_type(col("fleet")).isin(
            [p["vehicle_type"] for p in affected_partitions]
        )
        restated_trips = enrich(trips.filter(is_revised), warehouse.factors.read())
        warehouse.enriched_trips.replace(
            restated_trips, affected_partitions, clustered=True
        )

    comparison = changes.summarize_restatement(
        trips, previous_co2, warehouse.enriched_in(years), effective_revisions, years
    )
    return warehouse.publish("restatement", comparison)


def export_csv(enriched: DataFrame, output_dir: str) -> DataFrame:
    """Export ``enriched`` to ``output_dir`` as plain CSV files with headers, and read the export back.

    Files are written to a sibling staging directory, which is then renamed to ``output_dir``. Any previous
    export is kept in a sibling directory with a ``.replaced`` suffix.
    """
    spark = enriched.sparkSession
    export_df = enriched.select(ENRICHED_COLUMNS)
    output_dir = output_dir.rstrip("/")
    fs = FileSystem(spark, output_dir)
    staging_dir = f"{output_dir}.{uuid.uuid4().hex}"
    export_df.write.options(
        header=True, timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS"
    ).csv(staging_dir)
    if fs.exists(output_dir):
        fs.move(output_dir, f"{staging_dir}.replaced")
    fs.move(staging_dir, output_dir)
    return spark.read.csv(output_dir, export_df.schema, header=True)
