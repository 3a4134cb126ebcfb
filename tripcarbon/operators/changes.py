"""Summarize a job's changes by comparing pre-run snapshots of totals with the resulting table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, when, year

from tripcarbon.domain import FLEET_MONTH_KEY, FLEET_YEAR_KEY, PICKUP_YEAR_KEY, Years
from tripcarbon.functions import rules
from tripcarbon.functions.clock import is_pickup_in_years
from tripcarbon.functions.labels import fleet_to_vehicle_type
from tripcarbon.operators.catalog import FIRST_EDITION
from tripcarbon.sources.scratch import materialize


def rows_before(df: DataFrame, keys: list[str]) -> DataFrame:
    """Materialize row counts per key before the source table is modified."""
    return materialize(_count_rows(df, keys, "rows_before"))


def snapshot_yearly_co2(enriched: DataFrame) -> DataFrame:
    """Materialize total CO2 per fleet and pickup year before the source table is modified."""
    return materialize(_sum_co2_by_year(enriched, "co2_before_kgs"))


def summarize_append(before: DataFrame, after: DataFrame) -> DataFrame:
    """Report the clean table's previous, added and current row counts per fleet and source year."""
    rows_added = col("rows_after") - col("rows_before")
    return (
        _count_rows(after, FLEET_YEAR_KEY, "rows_after")
        .join(before, FLEET_YEAR_KEY, "left")
        .fillna({"rows_before": 0})
        .select(
            *FLEET_YEAR_KEY, "rows_before", rows_added.alias("rows_added"), "rows_after"
        )
    )


def summarize_backfill(before: DataFrame, after: DataFrame) -> DataFrame:
    """Report the enriched table's before/after row counts and current CO2 per fleet and pickup year.

    Uses a union rather than a join so that trips with a null pickup year are matched too.
    """
    return (
        before.unionByName(
            after.select(*PICKUP_YEAR_KEY, "trip_co2_kgs"), allowMissingColumns=True
        )
        .groupBy(PICKUP_YEAR_KEY)
        .agg(
            F.sum("rows_before").alias("rows_before"),
            count_if(isnull("rows_before")).alias("rows_after"),
            F.sum("trip_co2_kgs").alias("total_co2_kgs"),
        )
        .fillna({"rows_before": 0, "total_co2_kgs": 0.0})
    )


def summarize_reissues(
    before: DataFrame, after: DataFrame, editions: DataFrame
) -> DataFrame:
    """Report the raw table's current edition, before/after row counts and valid miles per fleet and month."""
    valid_miles = F.sum(when(rules.is_valid_distance(), col("trip_distance")))
    totals_after = after.groupBy(FLEET_MONTH_KEY).agg(
        count("*").alias("rows_after"), valid_miles.alias("valid_miles_after")
    )
    return (
        editions.select(*FLEET_MONTH_KEY, "edition")
        .join(before, FLEET_MONTH_KEY, "full")
        .join(totals_after, FLEET_MONTH_KEY, "full")
        .fillna(
            {
                "edition": FIRST_EDITION,
                "rows_before": 0,
                "rows_after": 0,
                "valid_miles_after": 0.0,
            }
        )
    )


def summarize_restatement(
    trips: DataFrame,
    before: DataFrame,
    after: DataFrame,
    revisions: DataFrame,
    years: Years,
) -> DataFrame:
    """Report the clean trip count, before/after CO2 and factor revision per fleet and pickup year."""
    key_columns = {
        "vehicle_type": fleet_to_vehicle_type(col("fleet")),
        "trip_year": year("pickup_ts").cast("long"),
    }
    return (
        _count_rows(
            trips.filter(is_pickup_in_years(years)).withColumns(key_columns),
            PICKUP_YEAR_KEY,
            "trip_count",
        )
        .join(before, PICKUP_YEAR_KEY, "left")
        .join(_sum_co2_by_year(after, "co2_after_kgs"), PICKUP_YEAR_KEY, "left")
        .join(revisions.select("vehicle_type", "revision_id"), "vehicle_type", "left")
    )


def reconcile_deliveries(raw: DataFrame, load_log: DataFrame) -> DataFrame:
    """Join each delivery's stored row count to the run that loaded it. A null on either side is a mismatch."""
    return _count_rows(raw, FLEET_MONTH_KEY, "row_count").join(
        load_log, FLEET_MONTH_KEY, "full"
    )


def _count_rows(df: DataFrame, keys: list[str], name: str) -> DataFrame:
    return df.groupBy(keys).agg(count("*").alias(name))


def _sum_co2_by_year(enriched: DataFrame, name: str) -> DataFrame:
    return enriched.groupBy(PICKUP_YEAR_KEY).agg(F.sum("trip_co2_kgs").alias(name))
