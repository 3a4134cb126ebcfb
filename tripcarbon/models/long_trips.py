"""Predict the probability of a long trip from features available at pickup."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, exp, lit, log

from tripcarbon.operators.lookup import join_lookup
from tripcarbon.sources.scratch import materialize

LONG_TRIP_MILES = 10

# Smoothing pseudo-counts: each zone or hour gets this many extra trips at the base rate, so that a
# small sample cannot produce an extreme estimate.
_PRIOR_TRIPS = {"pu_location_id": 20, "hour_of_day": 200}


def is_long() -> Column:
    """Return the target label: whether the trip distance is at least ``LONG_TRIP_MILES``."""
    return col("trip_distance") >= LONG_TRIP_MILES


def with_long_probability(trips: DataFrame, train_df: DataFrame) -> DataFrame:
    """Add ``long_probability`` to clean trips with zones, using naive Bayes on pickup zone and hour.

    The model is fitted on ``train_df`` only. A null or unseen zone leaves the log odds unchanged, and
    the probability is null if there is no training data.
    """
    hour = F.hour("pickup_ts")
    counts_df = materialize(
        train_df.groupBy("pu_location_id", hour.alias("hour_of_day")).agg(
            count_if(is_long()).alias("long"), count_if(~is_long()).alias("short")
        )
    )
    long_count, short_count = counts_df.agg(F.sum("long"), F.sum("short")).first()
    if long_count is None:
        return trips.withColumn("long_probability", lit(None).cast("double"))

    base_rate = (long_count + 1) / (long_count + short_count + 2)
    base_log_odds = math.log(base_rate / (1 - base_rate))
    scored_df = trips.withColumns({"hour_of_day": hour, "log_odds": lit(base_log_odds)})
    for feature, pseudo_count in _PRIOR_TRIPS.items():
        odds = (F.sum("long") + pseudo_count * base_rate) / (
            F.sum("short") + pseudo_count * (1 - base_rate)
        )
        evidence_df = counts_df.groupBy(feature).agg(
            (log(odds) - base_log_odds).alias("evidence")
        )
        scored_df = join_lookup(scored_df, evidence_df, [feature]).fillna(
            {"evidence": 0.0}
        )
        scored_df = scored_df.withColumn(
            "log_odds", col("log_odds") + col("evidence")
        ).drop("evidence")
    return scored_df.select(
        *trips.columns, (1 / (1 + exp(-col("log_odds")))).alias("long_probability")
    )
