"""The findings reports, made from the stored enriched table without changing it."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit

from tripcarbon.domain import PICKUP_YEAR_KEY, REPORT_YEARS, VEHICLE_TYPES, Years
from tripcarbon.functions.labels import MONTHS, WEEKDAYS
from tripcarbon.operators.enrichment import aggregate_co2, reported
from tripcarbon.operators.findings import (
    QUESTION_COLUMNS,
    compute_bucket_means,
    describe_extremes,
    describe_largest,
    find_extremes_from_means,
    largest_trips,
    compute_bucket_means_from_totals,
)
from tripcarbon.operators.series import build_month_of_year_series, monthly_series
from tripcarbon.sources.scratch import ScratchSpace
from tripcarbon.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def write_report(warehouse: Warehouse, years: Years = REPORT_YEARS) -> DataFrame:
    """Write the report on ``years`` and return its findings.

    Its tables are ``findings``, the ``bucket_means`` behind them, ``largest_trips`` and ``monthly_series``.
    """
    trips = reported(warehouse.enriched_in(years), years)
    largest = warehouse.publish("largest_trips", largest_trips(trips))
    with ScratchSpace(warehouse.spark) as scratch:
        cells = scratch.keep(
            aggregate_co2(trips, *PICKUP_YEAR_KEY, *QUESTION_COLUMNS.values())
        )
        as_trips = cells.withColumnRenamed("total_co2_kgs", "trip_co2_kgs")
        warehouse.publish("monthly_series", monthly_series(as_trips, years))
        means = warehouse.publish(
            "bucket_means",
            compute_bucket_means_from_totals(cells).withColumn(
                "period", lit(str(years))
            ),
        )
    return warehouse.publish("findings", _build_findings(largest, means, years))


def write_single_year_report(warehouse: Warehouse, year: int) -> DataFrame:
    """Write the same tables for one year, their names ending in it, and return the findings.

    Unlike the report on several years, this one keeps ISO week 53 and compares weekdays over all
    stored trips, whatever their year.
    """
    years = Years(year, year)
    trips = reported(warehouse.enriched_in(years), years)
    with_year = (
        largest_trips(trips).withColumn("year", col("trip_year")).drop("trip_year")
    )
    largest = warehouse.publish(f"largest_trips_{year}", with_year)
    warehouse.publish(f"monthly_series_{year}", build_month_of_year_series(trips))

    all_trips = warehouse.enriched_trips.read().filter(isnotnull("trip_co2_kgs"))
    weekdays = compute_bucket_means(all_trips, questions=["weekday"]).withColumn(
        "period", lit("all years")
    )
    others = compute_bucket_means(
        trips, questions=["hour", "week", "month"], keep_week_53=True
    )
    means = weekdays.unionByName(others.withColumn("period", lit(str(year))))
    stored_means = warehouse.publish(f"bucket_means_{year}", means)
    return warehouse.publish(
        f"findings_{year}", _build_findings(largest, stored_means, years)
    )


def _build_findings(largest: DataFrame, means: DataFrame, years: Years) -> DataFrame:
    _warn_about_empty_buckets(means)
    extremes = find_extremes_from_means(means, by=["vehicle_type", "period"])
    return describe_largest(largest, str(years)).unionByName(
        describe_extremes(extremes)
    )


def _warn_about_empty_buckets(means: DataFrame) -> None:
    """A lightest month says little if half the months have no trips."""
    counts = means.groupBy("vehicle_type", "question").agg(F.count("bucket")).collect()
    seen = {(vehicle_type, question): count for vehicle_type, question, count in counts}
    for vehicle_type in VEHICLE_TYPES:
        for question, buckets in (("weekday", WEEKDAYS), ("month", MONTHS)):
            if (count := seen.get((vehicle_type, question), 0)) < len(buckets):
                log.warning(
                    "%s has trips in only %d of %d %ss",
                    vehicle_type,
                    count,
                    len(buckets),
                    question,
                )
