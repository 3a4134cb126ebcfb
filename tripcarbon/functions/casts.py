"""Type conversions that behave the same with ANSI mode on or off."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, concat, lit, raise_error, rint, trim, when
from pyspark.sql.types import DataType

_INT_MIN, _INT_MAX = -(2**31), 2**31 - 1

# Spark's built-in casts also accept a bare year, time zone suffixes, "NaN", "1d" and more, so strings
# must match these patterns first. Possessive quantifiers keep matching linear on long malformed input.
_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"(?:[ T](?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](?:\.[0-9]{1,6})?)?\z"
)
_NUMBER_PATTERN = r"\A[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(number) < math.inf, number)


def nearest_int(number: Column) -> Column:
    """Round half to even and cast to int, returning null for NaN or on overflow."""
    rounded = rint(number)
    return when(rounded.between(_INT_MIN, _INT_MAX), rounded.try_cast("int"))


def parse_timestamp(text: Column) -> Column:
    """Trim and parse an ISO date with an optional time, returning null if invalid."""
    trimmed = trim(text)
    return when(trimmed.rlike(_TIMESTAMP_PATTERN), trimmed.try_cast("timestamp_ntz"))


def parse_number(text: Column) -> Column:
    """Trim and parse a finite decimal number in ASCII digits, returning null if invalid."""
    trimmed = trim(text)
    return when(
        trimmed.rlike(_NUMBER_PATTERN), finite_or_null(trimmed.try_cast("double"))
    )


def strict_cast(value: Column, data_type: DataType, name: str) -> Column:
    """Cast a column, failing the job with an error that includes ``name`` if a value cannot be cast."""
    error_prefix = (
        f"Column {name} holds a value that is not a {data_type.simpleString()}: "
    )
    cast_error = raise_error(concat(lit(error_prefix), value.cast("string")))
    return coalesce(value.try_cast(data_type), when(value.isNotNull(), cast_error))
