"""Trip validation rules shared by cleaning, quality checks, audits and streaming jobs.

Rules never evaluate to null, so negating one selects exactly the rows that violate it. They
expect ``passenger_count`` to already be a whole number.
"""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, when

from tripcarbon.domain import DEFAULT_LIMITS, Limits
from tripcarbon.functions.clock import trip_duration_seconds


def has_passengers() -> Column:
    """Check that the passenger count is non-null and positive."""
    passengers = col("passenger_count")
    return passengers.isNotNull() & (passengers > 0)


def has_positive_distance() -> Column:
    """Check that the distance is non-null and positive.

    NaN passes this rule but fails the upper limit, because Spark orders it above every number.
    """
    miles = col("trip_distance")
    return miles.isNotNull() & (miles > 0)


def is_within_distance_limit(limits: Limits = DEFAULT_LIMITS) -> Column:
    """Check that the distance is within the limit. Null passes but fails ``has_positive_distance``."""
    miles = col("trip_distance")
    return miles.isNull() | (miles <= limits.max_miles)


def is_valid_distance(limits: Limits = DEFAULT_LIMITS) -> Column:
    """Check that the distance is positive and within the limit."""
    return has_positive_distance() & (col("trip_distance") <= limits.max_miles)


def is_valid_duration(limits: Limits = DEFAULT_LIMITS) -> Column:
    """Check that the duration is in range. Null passes because the trip's distance and CO2 are still usable."""
    return coalesce(trip_duration_seconds().between(1, limits.max_seconds), lit(True))


def is_valid(limits: Limits = DEFAULT_LIMITS) -> Column:
    """Check that a trip passes all validation rules."""
    return has_passengers() & is_valid_distance(limits) & is_valid_duration(limits)


def get_rejection_conditions(limits: Limits = DEFAULT_LIMITS) -> dict[str, Column]:
    """Return the condition for each rejection reason, in the order that cleaning applies them."""
    return {
        "no_passengers": ~has_passengers(),
        "no_distance": ~has_positive_distance(),
        f"over_{limits.max_miles:g}_miles": ~is_within_distance_limit(limits),
        "bad_duration": ~is_valid_duration(limits),
    }


def first_rejection_reason(limits: Limits = DEFAULT_LIMITS) -> Column:
    """Return the first matching rejection reason, or null for a valid row."""
    return coalesce(
        *(
            when(condition, reason)
            for reason, condition in get_rejection_conditions(limits).items()
        )
    )
