"""Names of weekdays, months, fleets and files."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    coalesce,
    dayofweek,
    get,
    lit,
    lower,
    substring,
    when,
)

from tripcarbon.domain import FLEETS, VEHICLE_TYPE_BY_FLEET, VEHICLE_TYPES

# English calendar names in report order; the week starts on Sunday.
WEEKDAYS = [
    "Sunday",
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
]
MONTHS = [
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
]

# The publisher's naming convention for monthly files. The patterns capture fleet, year and month.
MONTHLY_FILE_NAME = "{fleet}_tripdata_{year:04d}-{month:02d}.parquet"
_MONTHLY_FILE_BASE_PATTERN = (
    rf"({'|'.join(FLEETS)})_tripdata_([0-9]{{4}})-(0[1-9]|1[0-2])\.parquet"
)
MONTHLY_FILE_PATTERN = rf"\A{_MONTHLY_FILE_BASE_PATTERN}\z"
MONTHLY_PATH_PATTERN = rf"/{_MONTHLY_FILE_BASE_PATTERN}(?:/|\z)"


def weekday_name(timestamp: Column) -> Column:
    """Return the full English weekday name, regardless of the session locale."""
    return get(lit(WEEKDAYS), dayofweek(timestamp) - 1)


def weekday_label(name: Column) -> Column:
    """Abbreviate a weekday name to three letters, leaving other values unchanged."""
    return when(name.isin(WEEKDAYS), substring(name, 1, 3)).otherwise(name)


def weekday_order(name: Column) -> Column:
    """Return a sort key from 1 (Sunday) to 7 (Saturday), or 8 for any other value, including null."""
    position = array_position(lit(WEEKDAYS), name).cast("int")
    return when(position > 0, position).otherwise(len(WEEKDAYS) + 1)


def month_label(month: Column) -> Column:
    """Map a month number to its three-letter name, casting out-of-range numbers to strings."""
    return coalesce(get(lit(MONTHS), (month - 1).cast("int")), month.cast("string"))


def fleet_to_vehicle_type(fleet: Column) -> Column:
    """Map a fleet to its vehicle type in the emission factor table."""
    return _map_with_case(fleet, VEHICLE_TYPE_BY_FLEET)


def vehicle_type_to_fleet(vehicle_type: Column) -> Column:
    """Map a vehicle type to its fleet; the inverse of ``fleet_to_vehicle_type``."""
    return _map_with_case(vehicle_type, dict(zip(VEHICLE_TYPES, FLEETS, strict=True)))


def fleet_to_index(fleet: Column) -> Column:
    """Map a fleet to its index in ``FLEETS``."""
    return _map_with_case(fleet, {name: index for index, name in enumerate(FLEETS)})


def index_to_fleet(index: Column) -> Column:
    """Map an index to its fleet; the inverse of ``fleet_to_index``."""
    return _map_with_case(index, dict(enumerate(FLEETS)))


def known_vehicle_type(tag: Column) -> Column:
    """Normalize a fleet tag to lowercase, returning null if it is not a known vehicle type."""
    lowercase_tag = lower(tag)
    # Try an exact match first: lowercasing is slow, and nearly every tag is already normalized.
    return when(tag.isin(VEHICLE_TYPES), tag).when(
        lowercase_tag.isin(VEHICLE_TYPES), lowercase_tag
    )


def _map_with_case(value: Column, mapping: Mapping) -> Column:
    """Map values with CASE. Unlike a map lookup, it lets the optimizer push filters down to ``value``."""
    (first_key, mapped_value), *remaining_items = mapping.items()
    case_expr = when(value == first_key, mapped_value)
    for key, mapped_value in remaining_items:
        case_expr = case_expr.when(value == key, mapped_value)
    return case_expr
