"""Impute missing trip distances from fare and duration."""

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    exp,
    greatest,
    isnan,
    least,
    lit,
    log,
    log1p,
    when,
)

from tripcarbon.domain import DEFAULT_LIMITS
from tripcarbon.functions import rules
from tripcarbon.functions.clock import has_pickup_and_dropoff, trip_duration_seconds
from tripcarbon.models.regression import (
    MIN_MILES,
    clamp,
    fit_formula,
    log_bin,
    with_prediction,
)
from tripcarbon.sources.scratch import materialize

MAX_FARE = 500

# Rate codes for fares that do not use the standard metered rate.
_SPECIAL_RATES = {2: "flat", 3: "out_of_town"}

_NUMERIC_FEATURES = [
    "log_fare",
    "log_seconds",
    "log_fare_squared",
    "log_seconds_squared",
    "log_fare_by_seconds",
]
_CATEGORICAL_FEATURES = ["fleet", "rate", "tariff_year"]
_FORMULA = f"log_miles ~ {' + '.join(_NUMERIC_FEATURES + _CATEGORICAL_FEATURES)} + rate:log_fare + rate:log_seconds"


@dataclass(frozen=True)
class DistanceModel:
    """A fitted distance regression. Tariffs vary by year; rows after ``latest_year`` use that year's tariff."""

    regression: PipelineModel | None
    latest_year: int | None


def has_usable_fare_and_time() -> Column:
    """Return whether a raw row has the valid fare and duration needed to estimate its distance."""
    fare = col("fare_amount")
    return (
        (fare > 0)
        & (fare <= MAX_FARE)
        & has_pickup_and_dropoff()
        & rules.is_valid_duration()
    )


def is_distance_missing() -> Column:
    """Return whether the recorded distance is null, NaN, zero or negative."""
    return ~rules.has_positive_distance() | isnan("trip_distance")


def fit_distance(raw: DataFrame) -> DistanceModel:
    """Fit a log-distance regression on the raw rows with a valid fare, duration and distance."""
    cells_df = materialize(
        _with_features(
            raw.filter(has_usable_fare_and_time() & rules.is_valid_distance()),
            col("source_year"),
        )
        .withColumn("log_miles", log(greatest("trip_distance", lit(MIN_MILES))))
        .groupBy(
            *_CATEGORICAL_FEATURES,
            log_bin("log_fare").alias("fare_cell"),
            log_bin("log_seconds").alias("time_cell"),
        )
        .agg(
            count("*").alias("trips"),
            *(avg(name).alias(name) for name in ["log_miles", *_NUMERIC_FEATURES]),
        )
    )
    latest_year = cells_df.agg(F.max(col("tariff_year").cast("int"))).first()[0]
    return DistanceModel(fit_formula(cells_df, _FORMULA), latest_year)


def estimate_distance(raw: DataFrame, model: DistanceModel) -> DataFrame:
    """Filter to raw rows with a valid fare and duration and add ``estimated_miles``. Recorded distance is ignored."""
    tariff_year = least("source_year", lit(model.latest_year))
    features_df = _with_features(raw.filter(has_usable_fare_and_time()), tariff_year)
    miles = clamp(exp("prediction"), MIN_MILES, DEFAULT_LIMITS.max_miles)
    return with_prediction(features_df, model.regression).select(
        *raw.columns, miles.alias("estimated_miles")
    )


def _with_features(raw: DataFrame, tariff_year: Column) -> DataFrame:
    log_fare = col("log_fare")
    log_seconds = col("log_seconds")
    special_rates = (
        when(col("rate_code") == code, name) for code, name in _SPECIAL_RATES.items()
    )
    log_features = {
        "log_fare": log1p("fare_amount"),
        "log_seconds": log(trip_duration_seconds()),
    }
    return raw.withColumns(log_features).withColumns(
        {
            "log_fare_squared": log_fare * log_fare,
            "log_seconds_squared": log_seconds * log_seconds,
            "log_fare_by_seconds": log_fare * log_seconds,
            "rate": coalesce(*special_rates, lit("metered")),
            "tariff_year": tariff_year.cast("string"),
        }
    )
