"""Sketches, samples and models. Predictive models are trained on earlier years and evaluated on the last year."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tripcarbon.domain import FLEET_YEAR_KEY, Years
from tripcarbon.functions import rules
from tripcarbon.functions.clock import is_pickup_in_years
from tripcarbon.models import (
    anomalies,
    archetypes,
    bootstrap,
    calendar_effects,
    distance,
    duration,
    forecast,
    level_shifts,
    long_trips,
)
from tripcarbon.operators import cleaning, sampling, sketches
from tripcarbon.queries.scope import DEFAULT_SCOPE, Scope, Trips
from tripcarbon.sources.warehouse import Warehouse


def _train_test_split(trips: DataFrame, years: Years) -> tuple[DataFrame, DataFrame]:
    """Split trips into a training set (earlier years) and a test set (the last year)."""
    is_last_year = is_pickup_in_years(Years(years.last, years.last))
    return trips.filter(is_pickup_in_years(years) & ~is_last_year), trips.filter(
        is_last_year
    )


def approx_trip_quantiles(
    spark: SparkSession, tables: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Estimate median and tail quantiles of distance, duration and speed, for choosing cleaning limits.

    Returns one row per fleet, source year, metric and percentile. With high probability, the rank error is
    within 0.04 percent.
    """
    return sketches.estimate_trip_quantiles(Trips(spark, tables, scope).clean())


def approx_distinct_trips(
    spark: SparkSession, tables: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Store a sketch per monthly file and estimate distinct trip counts, to detect duplicate loads.

    A distinct count far below the row count indicates that a file was loaded twice. Year and fleet estimates
    come from merging the sketches, with a standard error of 0.4 percent.
    """
    file_sketches = sketches.build_file_sketches(Trips(spark, tables, scope).raw())
    return sketches.estimate_distinct_trips(
        Warehouse.temporary(spark).publish("file_sketches", file_sketches)
    )


def approx_frequent_routes(
    spark: SparkSession, tables: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Find each fleet's most frequent routes using bounded memory.

    Includes every route with at least 0.2 percent of a fleet's raw rows, and none with less than 0.1 percent.
    """
    return sketches.find_frequent_routes(Trips(spark, tables, scope).raw())


def stratified_trip_sample(
    spark: SparkSession, tables: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Draw a deterministic, weighted one-percent sample of clean trips, stratified by fleet and source year.

    The sample is small enough to inspect, and sums weighted by ``sample_weight`` estimate population totals.
    The selection is independent of input order and partitioning.
    """
    return sampling.stratified_sample(Trips(spark, tables, scope).clean())


def bootstrap_hour_means(
    spark: SparkSession, tables: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Bootstrap a confidence interval for each hour's mean CO2 and its probability of being the highest.

    Distinguishes robust findings from sampling noise. Both estimates use 200 seeded resamples, and the interval
    covers 95 percent of the resampled means.
    """
    return bootstrap.bootstrap_hour_means(Trips(spark, tables, scope).reported())


def additive_calendar_fit(
    spark: SparkSession, tables: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Compare mean CO2 by hour, weekday and month with an additive model of the three main effects.

    A large residual indicates an interaction, such as holiday mornings, that the individual profiles
    do not show.
    """
    return calendar_effects.fit_additive_model(Trips(spark, tables, scope).reported())


def trip_duration_model(
    spark: SparkSession, tables: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Predict duration from distance and pickup time for the last year's clean trips.

    Imputes a duration, and therefore a speed, for trips with no dropoff time. The other trips are the test set.
    """
    train_df, test_df = _train_test_split(
        Trips(spark, tables, scope).clean(), scope.years
    )
    return duration.predict_duration(test_df, duration.fit_duration(train_df))


def impute_missing_distance(
    spark: SparkSession, tables: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Estimate miles for raw rows with no distance and, as a test set, the last source year's measured rows.

    Cleaning drops rows with no distance even though a fare was paid, so the estimates show how much the totals
    undercount. The model uses fare, duration and rate as features.
    """
    raw = Trips(spark, tables, scope).raw()
    source_year = col("source_year")
    model = distance.fit_distance(raw.filter(source_year < scope.years.last))
    is_test = (source_year == scope.years.last) & rules.is_valid_distance()
    actual_miles = when(is_test, col("trip_distance")).alias("actual_miles")
    estimated = distance.estimate_distance(
        raw.filter(is_test | distance.is_distance_missing()), model
    )
    return estimated.select(
        *FLEET_YEAR_KEY,
        "pickup_ts",
        "dropoff_ts",
        "fare_amount",
        actual_miles,
        "estimated_miles"
    )


def long_trip_classifier(
    spark: SparkSession, tables: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Predict the long-trip probability for the last year's clean trips, using features known at pickup.

    A long trip is ten miles or more. Cleaner vehicles save the most in the zones and hours with high
    probabilities.
    """
    train_df, test_df = _train_test_split(
        Trips(spark, tables, scope).clean_with_zones(), scope.years
    )
    scored = long_trips.with_long_probability(test_df, train_df).withColumn(
        "is_long", long_trips.is_long()
    )
    return scored.select(
        "fleet",
        "pickup_ts",
        "passenger_count",
        "pu_location_id",
        "is_long",
        "long_probability",
    )


def trip_archetypes(
    spark: SparkSession, tables: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Cluster trips into five archetypes by distance and duration, and return the miles in each.

    Uses k-means on log-transformed miles and seconds. Clusters are numbered from shortest to longest.
    """
    return archetypes.cluster_trips(Trips(spark, tables, scope).clean())


def monthly_co2_forecast(
    spark: SparkSession, tables: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Forecast the last year's monthly CO2 from earlier years and compare it with the actuals.

    This backtest shows how reliable a budget for the next year would be. The same month of the previous year
    is included as a seasonal naive baseline.
    """
    return forecast.backtest_last_year(
        Trips(spark, tables, scope).reported(), scope.years
    )


def unusual_trip_scores(
    spark: SparkSession, tables: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Compute an anomaly score for each clean trip from inconsistencies in distance, duration, fare and zones.

    Detects meter faults whose readings are plausible individually but not in combination. ``main_signal`` names
    the strongest anomaly signal, and ``is_unusual`` flags trips for review.
    """
    trips = anomalies.nullify_uncharged_fares(Trips(spark, tables, scope).raw())
    return anomalies.score_trips(
        cleaning.clean_with_details(
            trips, anomalies.DETAIL_COLUMNS, scope.limits_in(spark)
        )
    )


def co2_level_shifts(
    spark: SparkSession, tables: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Detect sustained level shifts in each fleet's daily CO2, adjusting for seasonality and missing files.

    Each row gives the date of a change of at least ten percent between two levels that each last eight weeks
    or more. Trends and forecasts should not span a level shift.
    """
    trips = Trips(spark, tables, scope)
    return level_shifts.detect_level_shifts(trips.reported(), trips.raw(), scope.years)
