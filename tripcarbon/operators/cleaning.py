"""Validate and deduplicate raw trips, and report on the rows removed."""

import heapq
import itertools
import logging
from collections.abc import Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    desc,
    isnull,
    lit,
    row_number,
    struct,
    to_date,
    unix_date,
    when,
    xxhash64,
)

from tripcarbon.domain import (
    DEFAULT_LIMITS,
    FLEET_YEAR_KEY,
    FLEETS,
    ROUTE_KEY,
    TRIP_KEY,
    TRIP_VALUE_COLUMNS,
    Limits,
)
from tripcarbon.functions import rules
from tripcarbon.functions.clock import (
    SECONDS_PER_DAY,
    from_epoch_seconds,
    trip_duration_seconds,
)
from tripcarbon.functions.labels import index_to_fleet, fleet_to_index
from tripcarbon.operators.grids import densify
from tripcarbon.operators.layouts import (
    select_trip_columns,
    with_integer_passenger_count,
)
from tripcarbon.operators.salting import MAX_HOT_KEYS
from tripcarbon.sources.fleets import with_common_timestamps

log = logging.getLogger(__name__)

# Pickup time comes first because Spark's sorts, including spills, compare the first key without decoding rows.
_GROUPING_KEY = [*TRIP_VALUE_COLUMNS, *FLEET_YEAR_KEY]
_MAX_DAY_RANGES = 32
# A trip with 20,000 duplicates is almost certain to be sampled at least four times. A threshold of two would
# flag ordinary duplicates in a large table as hot keys, forcing every row through an unnecessary join.
_SAMPLE_FRACTION = 0.001
_HOT_KEY_SAMPLE_THRESHOLD = 4


def filter_valid_trips(raw: DataFrame, limits: Limits = DEFAULT_LIMITS) -> DataFrame:
    """Select the trip columns and keep rows that pass every rule. Does not deduplicate or shuffle."""
    return select_trip_columns(raw).filter(rules.is_valid(limits))


def clean(raw: DataFrame, limits: Limits = DEFAULT_LIMITS) -> DataFrame:
    """Return valid trips, deduplicated within each fleet and source year.

    The rules depend only on key columns, so they run first and only valid rows enter the single shuffle.
    """
    return deduplicate_trips(filter_valid_trips(raw, limits))


def deduplicate_trips(trips: DataFrame) -> DataFrame:
    """Deduplicate on the trip key. Duplicates within a partition are combined before the shuffle."""
    return count_copies(trips).select(TRIP_KEY)


def clean_with_details(
    raw: DataFrame,
    detail_columns: Sequence[str] = ROUTE_KEY,
    limits: Limits = DEFAULT_LIMITS,
) -> DataFrame:
    """Return clean trips with additional raw columns, by default their zones.

    When duplicates conflict, keep the smallest tuple of ``detail_columns`` values, ordering nulls last.
    """
    min_details = F.min(
        struct(
            *(field for name in detail_columns for field in (isnull(name), col(name)))
        )
    )
    deduplicated = _aggregate_by_trip(
        select_trip_columns(raw, *detail_columns).filter(rules.is_valid(limits)),
        min_details.alias("details"),
    )
    return deduplicated.select(
        *TRIP_KEY, *(f"details.{name}" for name in detail_columns)
    )


def count_copies(trips: DataFrame, *also: Column) -> DataFrame:
    """Count the rows per trip key as ``copies``, along with any extra aggregates in ``also``."""
    return _aggregate_by_trip(trips, count("*").alias("copies"), *also)


def _aggregate_by_trip(trips: DataFrame, *aggregates: Column) -> DataFrame:
    """Aggregate by trip key, which is the only full-size shuffle in most jobs.

    Encoding the fleet as an integer keeps strings out of the key and cuts the cost by about 20%.
    """
    encoded = trips.withColumn("fleet", fleet_to_index(col("fleet")))
    return (
        encoded.groupBy(_GROUPING_KEY)
        .agg(*aggregates)
        .withColumn("fleet", index_to_fleet(col("fleet")))
    )


def repartition_by_pickup(
    trips: DataFrame, partition_columns: Sequence[str]
) -> DataFrame:
    """Range-partition trips for writing, by the table's ``partition_columns`` and then by time.

    Each task then writes one or two files, each covering a narrow time range, which enables data skipping.
    """
    range_keys = [
        *partition_columns,
        "pickup_ts",
        "dropoff_ts",
        xxhash64(*trips.columns),
    ]
    return trips.repartitionByRange(*range_keys).sortWithinPartitions(
        *partition_columns, "pickup_ts"
    )


def clean_and_repartition_by_pickup(
    raw: DataFrame, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Combine ``clean`` and ``repartition_by_pickup`` in one shuffle, for a table partitioned by fleet and year.

    Range partitioning on the trip key co-locates duplicates just as hash partitioning does, but has no map-side
    aggregation. To avoid skew, hot keys found by sampling are filtered out at the scan and added back once each.
    The sort within each partition also makes duplicates adjacent, so a task buffers each row only once.
    """
    trips = filter_valid_trips(raw, limits).withColumn(
        "fleet", fleet_to_index(col("fleet"))
    )
    hot_key_counts = (
        trips.sample(_SAMPLE_FRACTION, seed=0)
        .groupBy(TRIP_KEY)
        .count()
        .filter(col("count") >= _HOT_KEY_SAMPLE_THRESHOLD)
    )
    top_keys = (
        hot_key_counts.orderBy(desc("count")).limit(MAX_HOT_KEYS).select(TRIP_KEY)
    )
    hot_keys = raw.sparkSession.createDataFrame(top_keys.toArrow(), top_keys.schema)
    # Windows normalize floating-point keys, so range partitioning on the distance itself would cause a second shuffle.
    tiebreaker = xxhash64(*TRIP_VALUE_COLUMNS)
    return (
        _anti_join_trips(trips, broadcast(hot_keys))
        .unionByName(hot_keys)
        .repartitionByRange(*FLEET_YEAR_KEY, "pickup_ts", tiebreaker)
        .withColumn(
            "copy",
            row_number().over(
                Window.partitionBy(*_GROUPING_KEY, tiebreaker).orderBy("pickup_ts")
            ),
        )
        .filter(col("copy") == 1)
        .drop("copy")
        .withColumn("fleet", index_to_fleet(col("fleet")))
        .sortWithinPartitions("pickup_ts")
    )


def build_pickup_day_filter(trips: DataFrame) -> Column:
    """Build a Parquet pushdown predicate covering every pickup day in ``trips``, plus null pickups.

    The number of collected days is bounded by the calendar. The closest days are merged into ranges to keep
    the predicate small, so it may also match days in between.
    """
    days = sorted(
        day
        for (day,) in trips.select(unix_date(to_date("pickup_ts")))
        .dropna()
        .distinct()
        .collect()
    )
    gaps = sorted(
        heapq.nlargest(
            _MAX_DAY_RANGES - 1,
            itertools.pairwise(days),
            key=lambda gap: gap[1] - gap[0],
        )
    )
    bounds = [
        *days[:1],
        *(day for gap in gaps if gap[1] - gap[0] > 1 for day in gap),
        *days[-1:],
    ]
    predicate = isnull("pickup_ts")
    for first_day, last_day in itertools.batched(bounds, 2):
        start, end = (
            from_epoch_seconds(lit(day * SECONDS_PER_DAY))
            for day in (first_day, last_day + 1)
        )
        predicate |= (col("pickup_ts") >= start) & (col("pickup_ts") < end)
    return predicate


def get_new_trips(
    raw: DataFrame, existing: DataFrame, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Return the clean trips in ``raw`` that are not in ``existing``, treating null timestamps as equal.

    The scan of existing trips is pruned to the incoming pickup days, so cost scales with the delivery, not the table.
    """
    return _anti_join_trips(
        clean(raw, limits),
        existing.filter(build_pickup_day_filter(filter_valid_trips(raw, limits))),
    )


def _anti_join_trips(trips: DataFrame, others: DataFrame) -> DataFrame:
    join_conditions = [
        col(f"trips.{name}").eqNullSafe(col(f"others.{name}")) for name in _GROUPING_KEY
    ]
    return trips.alias("trips").join(
        others.alias("others"), join_conditions, "left_anti"
    )


def get_rejected_trips(raw: DataFrame, limits: Limits = DEFAULT_LIMITS) -> DataFrame:
    """Return invalid rows with their raw values, the first rejection ``reason`` and a ``rules_broken`` count."""
    violation_count = sum(
        condition.cast("int")
        for condition in rules.get_rejection_conditions(limits).values()
    )
    return (
        with_integer_passenger_count(
            raw.withColumn("passengers_as_typed", col("passenger_count"))
        )
        .filter(~rules.is_valid(limits))
        .withColumns(
            {
                "reason": rules.first_rejection_reason(limits),
                "rules_broken": violation_count,
            }
        )
        .withColumn("passenger_count", col("passengers_as_typed"))
        .drop("passengers_as_typed")
    )


def compute_cleaning_funnel(
    raw: DataFrame, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Count the rows remaining after each cleaning step per fleet and source year, in a single pass."""
    has_passengers = rules.has_passengers()
    return (
        count_copies(select_trip_columns(raw))
        .groupBy(FLEET_YEAR_KEY)
        .agg(
            F.sum("copies").alias("raw_rows"),
            count("*").alias("after_dedupe"),
            count_if(has_passengers).alias("after_passengers"),
            count_if(has_passengers & rules.has_positive_distance()).alias(
                "after_zero_miles"
            ),
            count_if(has_passengers & rules.is_valid_distance(limits)).alias(
                "after_long_miles"
            ),
            count_if(rules.is_valid(limits)).alias("after_duration"),
        )
    )


def compute_threshold_sensitivity(
    raw: DataFrame,
    mile_limits: Sequence[int] = (25, 50, 100, 200),
    second_limits: Sequence[int] = (3_600, 10_800, 86_400),
) -> DataFrame:
    """Compute the trips and miles retained per fleet for each pair of distance and duration limits.

    Trips are cleaned once with the loosest limits, then bucketed by the strictest pair they satisfy.
    Cumulative sums along both limits give the totals for every pair.
    """

    def get_strictest_passing_limit(value: Column, limits: Sequence[int]) -> Column:
        return coalesce(
            *(
                when(value.isNull() | (value <= limit), limit)
                for limit in sorted(limits)
            )
        )

    bucket_totals = (
        clean(raw, Limits(max(mile_limits), max(second_limits)))
        .groupBy(
            "fleet",
            get_strictest_passing_limit(col("trip_distance"), mile_limits).alias(
                "max_miles"
            ),
            get_strictest_passing_limit(trip_duration_seconds(), second_limits).alias(
                "max_seconds"
            ),
        )
        .agg(
            count("*").alias("trip_count"), F.sum("trip_distance").alias("total_miles")
        )
    )
    axes = {
        "fleet": FLEETS,
        "max_miles": sorted(set(mile_limits)),
        "max_seconds": sorted(set(second_limits)),
    }
    totals = densify(
        bucket_totals,
        {name: lit(v) for name, v in axes.items()},
        trip_count=0,
        total_miles=0.0,
    )
    for partition_column, order_column in (
        ("max_miles", "max_seconds"),
        ("max_seconds", "max_miles"),
    ):
        window = Window.partitionBy("fleet", partition_column).orderBy(order_column)
        totals = totals.withColumns(
            {name: F.sum(name).over(window) for name in ("trip_count", "total_miles")}
        )
    return totals


class PartialCleaningResult(NamedTuple):
    """The rows that passed all applicable rules, and the names of the skipped rules."""

    rows: DataFrame
    skipped_rules: list[str]


def apply_available_rules(
    table: DataFrame, limits: Limits = DEFAULT_LIMITS
) -> PartialCleaningResult:
    """Filter a fleet's table by the validation rules, skipping with a warning any whose columns are missing."""
    df = with_common_timestamps(table)
    if "passenger_count" in df.columns:
        df = with_integer_passenger_count(df)
    skipped_rules = []
    for name, required_columns, condition in (
        ("passengers", {"passenger_count"}, rules.has_passengers()),
        ("distance", {"trip_distance"}, rules.is_valid_distance(limits)),
        ("duration", {"pickup_ts", "dropoff_ts"}, rules.is_valid_duration(limits)),
    ):
        if required_columns <= set(df.columns):
            df = df.filter(condition)
        else:
            log.warning(
                "Skipping the %s rule for a table with the columns %s",
                name,
                table.columns,
            )
            skipped_rules.append(name)
    return PartialCleaningResult(df, skipped_rules)


def build_partial_cleaning_report(
    tables: Mapping[str, DataFrame], limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Report each table's row counts before and after its applicable rules, and which rules were skipped."""
    reports = []
    for name, table in tables.items():
        valid_rows, skipped_rules = apply_available_rules(table, limits)
        row_flags = table.select(lit(False).alias("kept")).unionByName(
            valid_rows.select(lit(True).alias("kept"))
        )
        reports.append(
            row_flags.agg(
                lit(name).alias("table_name"),
                count_if(~col("kept")).alias("rows_in"),
                count_if("kept").alias("rows_kept"),
                lit(", ".join(skipped_rules) or None)
                .cast("string")
                .alias("skipped_rule"),
            )
        )
    return reduce(DataFrame.unionByName, reports)
