"""Merge reissued months into the raw table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.types import StructType

from tripcarbon.domain import FLEET_MONTH_KEY
from tripcarbon.operators import changes
from tripcarbon.operators.catalog import (
    get_latest_editions,
    get_reissued_rows,
    get_latest_reissues,
)
from tripcarbon.sources.table import get_partitions
from tripcarbon.sources.warehouse import Warehouse

_EDITIONS_DDL = (
    "fleet string, source_year int, source_month int, edition int, file_id bigint"
)


def apply_reissues(
    warehouse: Warehouse, catalog: DataFrame, reissued_trips: DataFrame
) -> DataFrame:
    """Overwrite each month partition for which the catalog lists a newer edition.

    All affected months are replaced in one step. ``month_editions`` tracks the edition applied to each reissued
    month, so an older or repeated reissue is a no-op. Columns missing from reissues become null. Returns each
    month's edition, row counts before and after, and valid miles.
    """
    editions_table = warehouse.table("month_editions")
    editions_table.create(StructType.fromDDL(_EDITIONS_DDL))
    raw_trips = warehouse.raw_trips.read()
    applied_editions = editions_table.read()
    counts_before = changes.rows_before(raw_trips, FLEET_MONTH_KEY)
    latest_editions = get_latest_editions(
        applied_editions.unionByName(get_latest_reissues(catalog))
    )
    new_editions = latest_editions.join(
        applied_editions, latest_editions.columns, "left_anti"
    )
    partitions = get_partitions(new_editions, FLEET_MONTH_KEY)
    if partitions:
        rows = raw_trips.limit(0).unionByName(
            get_reissued_rows(reissued_trips, new_editions), allowMissingColumns=True
        )
        warehouse.raw_trips.replace(rows, partitions)
        editions_table.overwrite(latest_editions)
    return changes.summarize_reissues(
        counts_before, warehouse.raw_trips.read(), editions_table.read()
    )


def reset_editions(warehouse: Warehouse, is_reloaded: Column) -> None:
    """Clear the tracked edition of months reverting to their first edition, so their reissues apply again."""
    editions_table = warehouse.table("month_editions")
    if editions_table.exists():
        editions_table.overwrite(editions_table.read().filter(~is_reloaded))
