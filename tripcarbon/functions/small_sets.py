"""Bitsets of integers from 0 to 63, stored in a single long.

Used to count distinct hours, weeks or months within a regular aggregation, where ``count_distinct``
would add a shuffle.
"""

from pyspark.sql import Column
from pyspark.sql.functions import bit_count, bit_or, call_function, coalesce, lit


def bitset_agg(value: Column) -> Column:
    """Aggregate non-null values into a bitset. Use ``bit_or`` to merge bitsets."""
    return bit_or(call_function("shiftleft", lit(1).cast("long"), value.cast("int")))


def bitset_size(bitset: Column) -> Column:
    """Return the number of set bits, or 0 for a null bitset."""
    return coalesce(bit_count(bitset), lit(0))
