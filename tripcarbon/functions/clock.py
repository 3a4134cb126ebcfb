"""Arithmetic on wall-clock (``TIMESTAMP_NTZ``) timestamps.

Taxi meters record local time without a time zone. Spark's ``timestampdiff``, ``date_trunc`` and
``date_format`` convert such values using the session time zone, which shifts timestamps near a
daylight saving transition. These expressions are independent of the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, expr, lit, month, when

from tripcarbon.domain import Years

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
_SECONDS_FROM_YEAR_ONE_TO_1970 = 719_162 * SECONDS_PER_DAY


def year_start(year: int) -> Column:
    """Return the timestamp for midnight on January 1 of ``year``."""
    return expr(f"TIMESTAMP_NTZ '{year:04d}-01-01'")


def to_epoch_seconds(column_name: str) -> Column:
    """Convert a timestamp column to wall-clock epoch seconds, rounded down to a whole second."""
    # On TIMESTAMP_NTZ, unix_timestamp is a simple division, several times cheaper than subtracting
    # timestamps. However, it truncates towards zero, which rounds the wrong way before 1970.
    pre_epoch_sql = f"CAST({column_name} - TIMESTAMP_NTZ '0001-01-01' AS BIGINT) - {_SECONDS_FROM_YEAR_ONE_TO_1970}"
    return expr(
        f"IF({column_name} >= TIMESTAMP_NTZ '1970-01-01', unix_timestamp({column_name}), {pre_epoch_sql})"
    )


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp; the inverse of ``to_epoch_seconds``."""
    return year_start(1970) + seconds * expr("INTERVAL '1' SECOND")


def from_epoch_nanos(nanos: Column) -> Column:
    """Convert epoch nanoseconds to a timestamp with microsecond precision."""
    return year_start(1970) + call_function("div", nanos, lit(1_000)) * expr(
        "INTERVAL '0.000001' SECOND"
    )


def trip_duration_seconds() -> Column:
    """Return the trip duration from timestamps truncated to whole seconds, or null if either is null."""
    return to_epoch_seconds("dropoff_ts") - to_epoch_seconds("pickup_ts")


def miles_per_hour(miles: Column, seconds: Column) -> Column:
    """Return the average speed, or null if the duration is not positive."""
    return when(seconds > 0, miles / (seconds / SECONDS_PER_HOUR))


def has_pickup_and_dropoff() -> Column:
    """Check that the pickup and dropoff timestamps are both non-null."""
    return col("pickup_ts").isNotNull() & col("dropoff_ts").isNotNull()


def is_pickup_in_years(years: Years) -> Column:
    """Check that the pickup is within ``years``, using a range filter to allow Parquet predicate pushdown."""
    pickup = col("pickup_ts")
    return (pickup >= year_start(years.first)) & (pickup < year_start(years.last + 1))


def is_source_year_in(years: Years) -> Column:
    """Check that the source year is within ``years``, regardless of the pickup date."""
    return col("source_year").between(years.first, years.last)


def reporting_lag_months() -> Column:
    """Return the number of months from pickup to source month; negative for a future-dated row."""
    source_month_index = col("source_year").cast("long") * 12 + col("source_month")
    return source_month_index - (F.year("pickup_ts") * 12 + month("pickup_ts"))
