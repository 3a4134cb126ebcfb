"""Forecast monthly CO2 from its level and seasonality."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    first,
    lit,
    median,
    try_divide,
    when,
)

from tripcarbon.domain import REPORT_YEARS, Years
from tripcarbon.operators.series import monthly_totals

# A month below this fraction of its year's median is missing its source file; late-arriving rows keep it above zero.
_OUTAGE_SHARE = 0.25


def backtest_last_year(trips: DataFrame, years: Years = REPORT_YEARS) -> DataFrame:
    """Forecast each month of the last year from the earlier years, and return the forecasts with the actuals.

    A year's level is its median monthly total, and a month's seasonal index is its median ratio to those
    levels, so both are robust to a temporary drop or a missing file. The forecast is the latest seasonally
    adjusted level times the seasonal index. Each window partition holds at most one fleet's monthly rows.
    """
    year = col("trip_year")
    total = col("total_co2_kgs")
    usable = col("usable")
    fleet_window = Window.partitionBy("vehicle_type")
    year_window = Window.partitionBy("vehicle_type", "trip_year")
    month_window = Window.partitionBy("vehicle_type", "month_of_year")
    history = when((year < years.last) & (total != 0), total)

    def sum_for_year(target_year: int) -> Column:
        return F.sum(when(year == target_year, total).otherwise(0.0))

    return (
        monthly_totals(trips, years)
        .repartition("vehicle_type")
        .withColumn(
            "usable",
            when(
                F.abs(history)
                >= _OUTAGE_SHARE * median(F.abs(history)).over(year_window),
                history,
            ),
        )
        .withColumn("ratio", try_divide(usable, median(usable).over(year_window)))
        .withColumn("season", coalesce(median("ratio").over(month_window), lit(1.0)))
        .withColumn(
            "is_latest",
            year == F.max(when(usable.isNotNull(), year)).over(fleet_window),
        )
        .withColumn(
            "level",
            avg(when(col("is_latest"), try_divide(usable, "season"))).over(
                fleet_window
            ),
        )
        .groupBy("vehicle_type", "month_of_year")
        .agg(
            sum_for_year(years.last).alias("actual_co2_kgs"),
            sum_for_year(years.last - 1).alias("previous_co2_kgs"),
            coalesce(first(col("level") * col("season")), lit(0.0)).alias(
                "forecast_co2_kgs"
            ),
        )
    )
