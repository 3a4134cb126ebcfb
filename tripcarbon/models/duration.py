"""Predict trip duration so that speed can be estimated for trips without a dropoff."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    concat_ws,
    count,
    exp,
    greatest,
    hour,
    lit,
    log,
    weekday,
    when,
)

from tripcarbon.domain import DEFAULT_LIMITS
from tripcarbon.functions.clock import has_pickup_and_dropoff, trip_duration_seconds
from tripcarbon.models.regression import (
    MIN_MILES,
    clamp,
    fit_formula,
    log_bin,
    with_prediction,
)
from tripcarbon.sources.scratch import materialize

_FORMULA = "log_seconds ~ log_miles + log_miles_squared + fleet + time_of_week"


def fit_duration(trips: DataFrame) -> PipelineModel | None:
    """Regress log duration on distance, fleet and hour of day, with separate weekday and weekend hours."""
    avg_columns = ["log_seconds", "log_miles", "log_miles_squared"]
    cells_df = (
        _with_features(trips.filter(has_pickup_and_dropoff()))
        .withColumn("log_seconds", log(trip_duration_seconds()))
        .groupBy("fleet", "time_of_week", log_bin("log_miles").alias("distance_cell"))
        .agg(
            count("*").alias("trips"), *(avg(name).alias(name) for name in avg_columns)
        )
    )
    return fit_formula(materialize(cells_df), _FORMULA)


def predict_duration(trips: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Add ``predicted_seconds`` to clean trips. Dropoff times are ignored."""
    seconds = clamp(exp("prediction"), 1, DEFAULT_LIMITS.max_seconds)
    return with_prediction(_with_features(trips), model).select(
        *trips.columns, seconds.alias("predicted_seconds")
    )


def _with_features(trips: DataFrame) -> DataFrame:
    log_miles = log(greatest("trip_distance", lit(MIN_MILES)))
    day_type = when(weekday("pickup_ts") >= 5, "weekend").otherwise("weekday")
    return trips.withColumns(
        {
            "log_miles": log_miles,
            "log_miles_squared": log_miles * log_miles,
            "time_of_week": concat_ws("_", day_type, hour("pickup_ts")),
        }
    )
