"""Queries that replay all input rows through the streaming jobs and return their output tables.

Rows arrive in three batches, and the jobs stop and restart between them. Raw trips are replayed in
monthly file order and split mid-year, so that duplicates and late rows cross batch boundaries.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    greatest,
    least,
    lit,
    pmod,
    width_bucket,
    xxhash64,
)

from tripcarbon.domain import FLEET_MONTH_KEY, ENRICHED_COLUMNS, TRIP_VALUE_COLUMNS
from tripcarbon.queries.scope import DEFAULT_SCOPE, Scope, Trips
from tripcarbon.sources.inputs import InputTables
from tripcarbon.sources.warehouse import Warehouse
from tripcarbon.streaming import demand, intake, jobs, runner

_NUM_DELIVERIES = 3
_TRIP_COLUMNS = [*FLEET_MONTH_KEY, *TRIP_VALUE_COLUMNS]
_PICKUP_COLUMNS = [*FLEET_MONTH_KEY, "pickup_ts", "trip_distance", "pu_location_id"]


def _replay(
    job: str, inputs: InputTables, scope: Scope, history: DataFrame, batch_key: Column
) -> Warehouse:
    warehouse = Warehouse.temporary(inputs.spark)
    limits = scope.limits_in(inputs.spark)
    start_query = partial(
        jobs.start_job,
        job,
        warehouse=warehouse,
        lookups=inputs,
        years=scope.years,
        limits=limits,
    )
    runner.replay_batches(history, batch_key, start_query)
    return warehouse


def _replay_trips(
    job: str, spark: SparkSession, tables: str, scope: Scope, columns: list[str]
) -> DataFrame:
    trips = Trips(spark, tables, scope)
    years = scope.years
    fractional_year = col("source_year") + (col("source_month") - 0.5) / 12
    bucket = width_bucket(
        fractional_year, lit(years.first), lit(years.last + 1), _NUM_DELIVERIES
    )
    batch_key = least(greatest(bucket, lit(1)), lit(_NUM_DELIVERIES))
    return (
        _replay(job, trips.inputs, scope, trips.raw().select(columns), batch_key)
        .table(job)
        .read()
    )


def stream_enrich_trips(
    spark: SparkSession, tables: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Build the enriched table incrementally, appending each trip exactly once.

    Duplicates are detected no matter how late they arrive, so the result matches that of the batch job.
    """
    return _replay_trips("enriched_trips", spark, tables, scope, _TRIP_COLUMNS).select(
        ENRICHED_COLUMNS
    )


def stream_monthly_co2_upsert(
    spark: SparkSession, tables: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Upsert monthly trip counts and CO2 totals, updating past months when late trips arrive.

    Duplicates and replayed batches do not affect the result. Only months with trips have a row.
    """
    return _replay_trips("monthly_totals", spark, tables, scope, _TRIP_COLUMNS)


def stream_largest_trip(
    spark: SparkSession, tables: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Track the largest trip per fleet and month as trips arrive.

    Months are never finalized, so a late trip can still replace the current maximum.
    """
    return _replay_trips("record_trips", spark, tables, scope, _TRIP_COLUMNS)


def stream_quality_monitor(
    spark: SparkSession, tables: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Maintain running counts of rule violations per monthly file and meter vendor, with alerts.

    This catches bad data from a vendor before the next cleaning run. An alert is raised when more than 10%
    of the rows are invalid.
    """
    return _replay_trips(
        "breach_counts", spark, tables, scope, [*_TRIP_COLUMNS, "vendor_id"]
    )


def stream_daily_late_rows(
    spark: SparkSession, tables: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Compute daily totals of on-time rows, counting and quarantining late and future-dated rows.

    A row is on time if it arrives in the file for its pickup month or the next, so a daily total is final
    after that.
    """
    return _replay_trips("daily_totals", spark, tables, scope, ["*"])


def stream_sliding_borough_miles(
    spark: SparkSession, tables: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Aggregate pickups and miles per borough over 24-hour windows that slide every six hours.

    Uses raw rows with a plausible distance, including duplicates. Each row falls into four windows.
    """
    return _replay_trips("borough_windows", spark, tables, scope, _PICKUP_COLUMNS)


def stream_zone_busy_spells(
    spark: SparkSession, tables: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Sessionize pickups per zone, extending and merging sessions as late rows arrive.

    A session continues while pickups are at most ten minutes apart, and is returned if it has at least five
    pickups. Such zones have enough demand to keep waiting cabs busy.
    """
    sessions_df = _replay_trips("zone_spells", spark, tables, scope, _PICKUP_COLUMNS)
    return demand.busy_spells(sessions_df)


def stream_text_trip_intake(
    spark: SparkSession, tables: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return whether each uploaded line was loaded into the trip table or, if not, why it was dead-lettered.

    Every line is written to exactly one of the two tables. Dead letters are stored unchanged so that they
    can be fixed and resubmitted.
    """
    inputs = InputTables(spark, tables)
    batch_key = pmod(xxhash64("batch_id"), lit(_NUM_DELIVERIES))
    warehouse = _replay("accepted_lines", inputs, scope, inputs.text_trips(), batch_key)
    return intake.get_line_outcomes(
        warehouse.table("accepted_lines").read(), warehouse.table("dead_letters").read()
    )
