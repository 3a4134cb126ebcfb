"""Densify reports so that every fleet, period or band has a row, even if it has no trips."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, explode, lit, sequence

from tripcarbon.domain import Years


def integer_axis(first: int, last: int) -> Column:
    """Return an array of the integers from ``first`` to ``last``, inclusive."""
    return sequence(lit(first), lit(last))


def year_axis(years: Years) -> Column:
    """Return an array of the year numbers in ``years``."""
    return integer_axis(years.first, years.last)


def date_axis(years: Years) -> Column:
    """Return an array of all dates in ``years``."""
    return sequence(
        lit(f"{years.first}-01-01").cast("date"),
        lit(f"{years.last}-12-31").cast("date"),
    )


def densify(
    totals: DataFrame, axes: Mapping[str, Column], **defaults: object
) -> DataFrame:
    """Left-join ``totals`` onto the Cartesian product of ``axes``, which maps key columns to arrays of values.

    Combinations missing from ``totals`` are filled with ``defaults``, and null in any other column.
    Rows whose keys fall outside the axes are dropped.
    """
    grid = totals.sparkSession.range(0, 1, numPartitions=1).drop("id")
    for name, values in axes.items():
        grid = grid.withColumn(name, explode(values))
    grid = grid.select([col(name).cast(totals.schema[name].dataType) for name in axes])
    filled_columns = {
        name: coalesce(name, lit(default)) for name, default in defaults.items()
    }
    return grid.join(totals, list(axes), "left").withColumns(filled_columns)
