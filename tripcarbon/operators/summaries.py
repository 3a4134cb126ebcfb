"""Summary statistics and data profiles of the raw data, before cleaning."""

from collections import defaultdict
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    isnull,
    lit,
    median,
    try_divide,
    when,
    year,
)
from pyspark.sql.types import NumericType

from tripcarbon.domain import (
    FLEET_MONTH_KEY,
    FLEET_YEAR_KEY,
    FLEETS,
    REPORT_YEARS,
    Years,
)
from tripcarbon.functions.casts import finite_or_null
from tripcarbon.functions.clock import is_source_year_in, reporting_lag_months
from tripcarbon.operators.grids import densify, year_axis


def raw_summary(raw: DataFrame, years: Years = REPORT_YEARS) -> DataFrame:
    """Return row count and mean finite distance per fleet and source year, plus fleet totals (null year)."""
    miles = finite_or_null(col("trip_distance"))
    yearly_totals = (
        raw.filter(is_source_year_in(years))
        .groupBy(FLEET_YEAR_KEY)
        .agg(
            count("*").alias("rows"),
            F.sum(miles).alias("miles"),
            count(miles).alias("measured"),
        )
    )
    mean_distance = coalesce(try_divide(F.sum("miles"), F.sum("measured")), lit(0.0))
    return (
        densify(
            yearly_totals,
            {"fleet": lit(FLEETS), "source_year": year_axis(years)},
            rows=0,
        )
        .groupingSets([FLEET_YEAR_KEY, ["fleet"]], *FLEET_YEAR_KEY)
        .agg(F.sum("rows").alias("row_count"), mean_distance.alias("mean_distance_mi"))
    )


def factor_profile(factors: DataFrame) -> DataFrame:
    """Summarise the factor table in one row: row count, emission factor statistics and mean model year."""
    grams_per_mile = col("co2_grams_per_mile")
    return factors.agg(
        count("*").alias("row_count"),
        avg(grams_per_mile).alias("mean_co2_grams"),
        F.min(grams_per_mile).alias("min_co2_grams"),
        F.max(grams_per_mile).alias("max_co2_grams"),
        median(grams_per_mile).alias("median_co2_grams"),
        avg("vehicle_year_avg").alias("mean_vehicle_year"),
    )


def count_out_of_month_pickups(raw: DataFrame) -> DataFrame:
    """Count the rows in each monthly file with a pickup in, before or after the file's month."""
    lag = col("lag")
    return (
        raw.withColumn("lag", reporting_lag_months())
        .groupBy(FLEET_MONTH_KEY)
        .agg(
            count("*").alias("row_count"),
            count_if(lag == 0).alias("in_month_rows"),
            count_if(lag > 0).alias("late_rows"),
            count_if(lag < 0).alias("future_rows"),
            count_if(isnull("pickup_ts")).alias("null_pickup_rows"),
            count_if(year("pickup_ts") != col("source_year")).alias("other_year_rows"),
            F.max(lag).alias("max_lag_months"),
        )
    )


def get_pickup_ranges(trips: DataFrame) -> DataFrame:
    """Return the row count and the earliest and latest pickup per fleet and source year."""
    return trips.groupBy(FLEET_YEAR_KEY).agg(
        count("*").alias("row_count"),
        F.min("pickup_ts").alias("first_pickup"),
        F.max("pickup_ts").alias("last_pickup"),
    )


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute each column's null count, exact distinct count and finite min/max, per fleet and source year.

    Columns with the same data type are profiled together, so each is scanned once and its values are
    compared in their native type rather than as strings.
    """
    profiles = []
    for fleet, df in tables.items():
        columns_by_type = defaultdict(list)
        for field in df.drop(*FLEET_MONTH_KEY).schema:
            columns_by_type[field.dataType].append(field.name)
        for columns in columns_by_type.values():
            profiles.append(
                _profile_same_type_columns(df, columns).select(
                    lit(fleet).alias("fleet"), "*"
                )
            )
    return reduce(DataFrame.unionByName, profiles)


def _profile_same_type_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    value = col("value")
    is_numeric = isinstance(df.schema[columns[0]].dataType, NumericType)
    numeric_value = (
        finite_or_null(value.cast("double")) if is_numeric else lit(None).cast("double")
    )
    return (
        df.unpivot("source_year", columns, "column_name", "value")
        .groupBy(value, "column_name", "source_year")
        .agg(count("*").alias("rows"))
        .groupBy("source_year", "column_name")
        .agg(
            F.sum("rows").alias("row_count"),
            F.sum(when(value.isNull(), col("rows")).otherwise(0)).alias("null_count"),
            count(value).alias("distinct_count"),
            F.min(numeric_value).alias("min_value"),
            F.max(numeric_value).alias("max_value"),
        )
    )
