"""Compute enriched trips, monthly totals and largest trips from a raw trip stream.

These queries set no watermark. Rows arrive months late and faulty clocks date some decades ahead, so a
watermark would drop valid trips. They also avoid streaming ``dropDuplicates``, which would keep every
trip in executor state and send all duplicates of a trip to a single task. Instead, each micro-batch is
cleaned in batch mode and deduplicated against the stored trips for the affected pickup dates only.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from tripcarbon.domain import (
    DEFAULT_LIMITS,
    FLEET_YEAR_KEY,
    PICKUP_MONTH_KEY,
    REPORT_YEARS,
    TRIP_KEY,
    Limits,
    Years,
)
from tripcarbon.functions.labels import fleet_to_vehicle_type
from tripcarbon.operators.cleaning import (
    repartition_by_pickup,
    get_new_trips,
    filter_valid_trips,
)
from tripcarbon.operators.enrichment import (
    aggregate_co2,
    enrich,
    reported,
    to_clean_trips,
)
from tripcarbon.operators.findings import get_largest_trip_per_group
from tripcarbon.sources.table import StoredTable, get_partitions
from tripcarbon.streaming.runner import reused, start, start_upsert_query


def start_enrichment_stream(
    raw_trips: DataFrame,
    factors: DataFrame,
    table: StoredTable,
    limits: Limits = DEFAULT_LIMITS,
    interval: str | None = None,
) -> StreamingQuery:
    """Clean and enrich incoming trips, and append those not already in the enriched ``table``."""

    def append_new_trips(batch_df: DataFrame, batch_id: int) -> None:
        with reused(batch_df):
            labeled_trips = batch_df.withColumn(
                "vehicle_type", fleet_to_vehicle_type(col("fleet"))
            )
            existing_trips = to_clean_trips(
                table.read(
                    get_partitions(labeled_trips, ["vehicle_type", "source_year"])
                )
            )
            new_trips = enrich(get_new_trips(batch_df, existing_trips, limits), factors)
            table.append(
                repartition_by_pickup(new_trips, table.partition_by),
                clustered=True,
                batch_id=batch_id,
            )

    table.create(enrich(filter_valid_trips(raw_trips), factors).schema)
    return start(raw_trips.select(TRIP_KEY), table, append_new_trips, interval=interval)


def start_monthly_totals_stream(
    raw_trips: DataFrame,
    factors: DataFrame,
    totals: StoredTable,
    counted_trips: StoredTable,
    years: Years = REPORT_YEARS,
    limits: Limits = DEFAULT_LIMITS,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain trip counts and CO2 totals per fleet and pickup month. Late trips update their pickup month.

    ``counted_trips``, partitioned by fleet and source year, records the batch in which each trip first arrived.
    Each batch commits to that table first, then adds those rows to the totals, so a failure in between is safe.
    """

    def compute_totals(trips: DataFrame) -> DataFrame:
        return aggregate_co2(reported(enrich(trips, factors), years), *PICKUP_MONTH_KEY)

    def with_first_batch(trips: DataFrame, batch_id: int) -> DataFrame:
        return trips.withColumn("first_batch", lit(batch_id).cast("long"))

    def update_totals(batch_df: DataFrame, batch_id: int) -> None:
        with reused(batch_df):
            partitions = get_partitions(batch_df, FLEET_YEAR_KEY)
            if not counted_trips.holds_batch(batch_id):
                new_trips = with_first_batch(
                    get_new_trips(batch_df, counted_trips.read(partitions), limits),
                    batch_id,
                )
                counted_trips.append(
                    repartition_by_pickup(new_trips, FLEET_YEAR_KEY),
                    clustered=True,
                    batch_id=batch_id,
                )
        batch_totals = compute_totals(
            counted_trips.read(partitions).filter(col("first_batch") == batch_id)
        )
        sums = (F.sum(name).alias(name) for name in ("trip_count", "total_co2_kgs"))
        totals.overwrite(
            totals.read()
            .unionByName(batch_totals)
            .groupBy(PICKUP_MONTH_KEY)
            .agg(*sums),
            batch_id=batch_id,
        )

    trips = filter_valid_trips(raw_trips)
    counted_trips.create(with_first_batch(trips, 0).schema)
    totals.create(compute_totals(trips).schema)
    return start(raw_trips.select(TRIP_KEY), totals, update_totals, interval=interval)


def start_largest_trips_stream(
    raw_trips: DataFrame,
    factors: DataFrame,
    table: StoredTable,
    years: Years = REPORT_YEARS,
    limits: Limits = DEFAULT_LIMITS,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain the largest trip per fleet and month. Duplicates cannot change a maximum, so they are not removed."""
    trips = reported(enrich(filter_valid_trips(raw_trips, limits), factors), years)
    return start_upsert_query(
        get_largest_trip_per_group(trips, PICKUP_MONTH_KEY),
        table,
        PICKUP_MONTH_KEY,
        interval,
    )
