"""Parsing and validation of the trip records that garages upload as text."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from tripcarbon.domain import DEFAULT_LIMITS, Limits
from tripcarbon.functions import rules
from tripcarbon.functions.casts import nearest_int, parse_number, parse_timestamp
from tripcarbon.functions.labels import known_vehicle_type
from tripcarbon.operators.lookup import join_lookup

ACCEPTED = "accepted"

_TEXT_FIELD_BY_COLUMN = {
    "pickup_ts": "pickup_datetime",
    "dropoff_ts": "dropoff_datetime",
    "trip_distance": "trip_distance",
    "passenger_count": "passenger_count",
}


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse text fields into typed columns (null if unparseable), preserving the original record in ``line``."""
    return lines.select(
        struct(*lines.columns).alias("line"),
        "line_id",
        "batch_id",
        known_vehicle_type(col("taxi_color")).alias("vehicle_type"),
        parse_timestamp(col("pickup_datetime")).alias("pickup_ts"),
        parse_timestamp(col("dropoff_datetime")).alias("dropoff_ts"),
        parse_number(col("trip_distance")).alias("trip_distance"),
        parse_number(col("passenger_count")).alias("passenger_count"),
    ).withColumn("passenger_count", nearest_int(col("passenger_count")))


def select_typed_trips(parsed_lines: DataFrame) -> DataFrame:
    """Select the trip columns from parsed lines, using the column names of the analysis tables."""
    miles = col("trip_distance").alias("trip_distance_mi")
    return parsed_lines.select(
        "line_id",
        "batch_id",
        "vehicle_type",
        "pickup_ts",
        "dropoff_ts",
        miles,
        "passenger_count",
    )


def _parse_error_count() -> Column:
    """Return an expression counting a line's non-null fields that failed to parse."""
    return sum(
        (isnotnull(f"line.{raw_col}") & isnull(typed_col)).cast("int")
        for typed_col, raw_col in _TEXT_FIELD_BY_COLUMN.items()
    )


def validate_uploads(lines: DataFrame) -> DataFrame:
    """Count parse errors per upload batch, and mark a batch ``accepted`` only if it has none."""
    has_parse_errors = col("bad") > 0
    return (
        parse_lines(lines)
        .withColumn("bad", _parse_error_count())
        .groupBy("batch_id")
        .agg(
            count("*").alias("line_count"),
            count_if(has_parse_errors).alias("bad_lines"),
            F.sum("bad").alias("bad_values"),
            F.min(when(has_parse_errors, col("line_id"))).alias("first_bad_line_id"),
        )
        .withColumn("accepted", col("bad_values") == 0)
    )


def get_accepted_trips(lines: DataFrame, validation_results: DataFrame) -> DataFrame:
    """Return typed trips from the batches marked as accepted in ``validation_results``."""
    accepted_batches = validation_results.filter("accepted").select("batch_id")
    return select_typed_trips(
        parse_lines(join_lookup(lines, accepted_batches, ["batch_id"], "left_semi"))
    )


def classify_lines(lines: DataFrame, limits: Limits = DEFAULT_LIMITS) -> DataFrame:
    """Parse lines and add an ``outcome`` column: the first rejection reason, or "accepted" if none applies."""
    outcome = coalesce(
        when(isnull("vehicle_type"), "unknown_fleet"),
        when(_parse_error_count() > 0, "unreadable"),
        rules.first_rejection_reason(limits),
        lit(ACCEPTED),
    )
    return parse_lines(lines).withColumn("outcome", outcome)
