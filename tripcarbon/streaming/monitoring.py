"""Data quality and timeliness monitoring for incoming raw trips."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, when
from pyspark.sql.streaming import StreamingQuery

from tripcarbon.domain import DEFAULT_LIMITS, FLEET_MONTH_KEY, Limits
from tripcarbon.functions import rules
from tripcarbon.functions.clock import reporting_lag_months
from tripcarbon.operators.layouts import with_integer_passenger_count
from tripcarbon.sources.table import StoredTable
from tripcarbon.streaming.runner import start_append_query, start_upsert_query

ALERT_PERCENT = 10

# A trip is on time if it arrives in the file for its pickup month or the following month.
GRACE_MONTHS = 1


def start_breach_counts_stream(
    raw_trips: DataFrame,
    table: StoredTable,
    limits: Limits = DEFAULT_LIMITS,
    interval: str | None = None,
) -> StreamingQuery:
    """Count rule violations per monthly file and meter vendor, setting ``alert`` when the invalid rate is high."""
    keys = [*FLEET_MONTH_KEY, "vendor_id"]
    counts = (
        with_integer_passenger_count(raw_trips)
        .groupBy(keys)
        .agg(
            count("*").alias("row_count"),
            count_if(~rules.has_passengers()).alias("bad_passengers"),
            count_if(~rules.is_valid_distance(limits)).alias("bad_distance"),
            count_if(~rules.is_valid_duration(limits)).alias("bad_duration"),
            count_if(~rules.is_valid(limits)).alias("invalid_rows"),
        )
        .withColumn(
            "alert", 100 * col("invalid_rows") > ALERT_PERCENT * col("row_count")
        )
    )
    return start_upsert_query(counts, table, keys, interval)


def _timeliness() -> Column:
    """Classify timeliness by the row's source file, since one bad timestamp could advance a watermark by decades."""
    lag = reporting_lag_months()
    return (
        when(lag.isNull(), "undated")
        .when(lag < 0, "future")
        .when(lag > GRACE_MONTHS, "late")
        .otherwise("on_time")
    )


def start_daily_totals_stream(
    raw_trips: DataFrame,
    table: StoredTable,
    limits: Limits = DEFAULT_LIMITS,
    interval: str | None = None,
) -> StreamingQuery:
    """Count on-time, late and future-dated rows per fleet and pickup date, and sum the valid on-time miles."""
    keys = ["fleet", "pickup_date"]
    timeliness = col("timeliness")
    on_time_miles = when(
        (timeliness == "on_time") & rules.is_valid_distance(limits),
        col("trip_distance"),
    )
    totals = (
        raw_trips.filter(isnotnull("pickup_ts"))
        .withColumns(
            {"pickup_date": col("pickup_ts").cast("date"), "timeliness": _timeliness()}
        )
        .groupBy(keys)
        .agg(
            *(
                count_if(timeliness == status).alias(f"{status}_rows")
                for status in ("on_time", "late", "future")
            ),
            F.sum(on_time_miles.otherwise(0.0)).alias("on_time_miles"),
        )
    )
    return start_upsert_query(totals, table, keys, interval)


def start_untimely_rows_stream(
    raw_trips: DataFrame, table: StoredTable, interval: str | None = None
) -> StreamingQuery:
    """Append late, future-dated and undated rows to a side table, adding only a ``timeliness`` column."""
    untimely_trips = raw_trips.withColumn("timeliness", _timeliness()).filter(
        col("timeliness") != "on_time"
    )
    return start_append_query(untimely_trips, table, interval)
