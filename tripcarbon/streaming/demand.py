"""Pickup demand by location and time from a raw trip stream. Duplicates and late rows are always counted."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    floor,
    isnotnull,
    lit,
    year,
)
from pyspark.sql.streaming import StreamingQuery

from tripcarbon.domain import DEFAULT_LIMITS, REPORT_YEARS, Limits, Years
from tripcarbon.functions import rules
from tripcarbon.functions.clock import to_epoch_seconds, is_pickup_in_years
from tripcarbon.operators.zones import with_borough
from tripcarbon.sources.table import StoredTable, get_partitions
from tripcarbon.streaming.runner import start, start_upsert_query

MAX_PAUSE_SECONDS = 600


def _filter_countable_pickups(
    raw_trips: DataFrame, years: Years, limits: Limits
) -> DataFrame:
    return raw_trips.filter(is_pickup_in_years(years) & rules.is_valid_distance(limits))


def start_borough_windows_stream(
    raw_trips: DataFrame,
    zones: DataFrame,
    table: StoredTable,
    years: Years = REPORT_YEARS,
    limits: Limits = DEFAULT_LIMITS,
    interval: str | None = None,
) -> StreamingQuery:
    """Aggregate pickups and miles per borough over 24-hour windows that slide every six hours.

    ``years`` bounds the state to four rows per borough and day, so no watermark is needed.
    """
    totals = (
        with_borough(
            _filter_countable_pickups(raw_trips, years, limits),
            zones,
            "pu_location_id",
            "borough",
        )
        .groupBy("borough", F.window("pickup_ts", "24 hours", "6 hours"))
        .agg(count("*").alias("row_count"), F.sum("trip_distance").alias("total_miles"))
        .withColumns(
            {"window_start": col("window.start"), "window_end": col("window.end")}
        )
        .select("borough", "window_start", "window_end", "row_count", "total_miles")
    )
    return start_upsert_query(totals, table, ["borough", "window_start"], interval)


def start_demand_sessions_stream(
    raw_trips: DataFrame,
    table: StoredTable,
    years: Years = REPORT_YEARS,
    limits: Limits = DEFAULT_LIMITS,
    interval: str | None = None,
) -> StreamingQuery:
    """Sessionize each zone's pickups into ``table``, which is partitioned by ``trip_year``.

    A session window would either drop late rows or emit all sessions with every batch, and it would
    sort a busy zone's rows in one task. The table holds the state instead: each batch is merged into the
    stored sessions for the affected years. Read the result with ``busy_spells``.
    """
    keys = ["pu_location_id", "trip_year"]
    pickups = _filter_countable_pickups(raw_trips, years, limits).filter(
        isnotnull("pu_location_id")
    )
    single_trip_sessions = pickups.select(
        "pu_location_id",
        year("pickup_ts").alias("trip_year"),
        col("pickup_ts").alias("first_pickup"),
        col("pickup_ts").alias("last_pickup"),
        lit(1).cast("long").alias("row_count"),
        col("trip_distance").alias("total_miles"),
    )

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        partitions = get_partitions(batch_df, ["trip_year"])
        if partitions:
            merged = _merge_sessions(
                table.read(partitions).unionByName(
                    _merge_sessions_by_slot(batch_df, keys)
                ),
                keys,
            )
            table.replace(merged, partitions, batch_id=batch_id)

    table.create(single_trip_sessions.schema)
    return start(single_trip_sessions, table, merge_batch, interval=interval)


def busy_spells(stored: DataFrame, min_rows: int = 5) -> DataFrame:
    """Merge stored sessions across year boundaries and return those with at least ``min_rows`` pickups."""
    return _merge_sessions(stored, ["pu_location_id"]).filter(
        col("row_count") >= min_rows
    )


def _merge_sessions_by_slot(sessions: DataFrame, keys: list[str]) -> DataFrame:
    """Merge sessions that start in the same ``MAX_PAUSE_SECONDS`` time bucket.

    This leaves at most one row per zone and bucket, regardless of pickup volume.
    """
    return _aggregate_sessions(
        sessions, keys, floor(to_epoch_seconds("first_pickup") / MAX_PAUSE_SECONDS)
    )


def _merge_sessions(sessions: DataFrame, keys: list[str]) -> DataFrame:
    """Merge sessions that overlap or are at most ``MAX_PAUSE_SECONDS`` apart."""
    window = Window.partitionBy(keys).orderBy("first_pickup", "last_pickup")
    previous_max_end = F.max("last_pickup").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = col("first_pickup") > previous_max_end + expr(
        f"INTERVAL '{MAX_PAUSE_SECONDS}' SECOND"
    )
    return _aggregate_sessions(
        sessions.withColumn("is_break", is_new_session),
        keys,
        count_if("is_break").over(window),
    )


def _aggregate_sessions(
    sessions: DataFrame, keys: list[str], session_id: Column
) -> DataFrame:
    return (
        sessions.withColumn("number", session_id)
        .groupBy(*keys, "number")
        .agg(
            F.min("first_pickup").alias("first_pickup"),
            F.max("last_pickup").alias("last_pickup"),
            F.sum("row_count").alias("row_count"),
            F.sum("total_miles").alias("total_miles"),
        )
        .drop("number")
    )
