"""Detect trips whose meter readings pass the validation rules but are inconsistent with each other."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    greatest,
    hour,
    isnotnull,
    lit,
    log,
    rint,
    sqrt,
    struct,
    when,
)

from tripcarbon.domain import FLEET_YEAR_KEY, ROUTE_KEY
from tripcarbon.functions.casts import finite_or_null
from tripcarbon.functions.clock import trip_duration_seconds
from tripcarbon.models.regression import clamp
from tripcarbon.operators.lookup import join_lookup
from tripcarbon.sources.scratch import materialize

DETAIL_COLUMNS = [*ROUTE_KEY, "rate_code", "fare_amount"]

_MIN_PEERS = 10
# Signals are on a log scale: bins are two percent wide, and the spread has a floor of ten percent
# so that a small group of near-identical trips does not make the rest look like outliers.
_BIN_WIDTH = 0.02
_MIN_SPREAD = 0.1
_NORMAL_IQR = 1.349
# Trips under 0.2 miles share one length band, as do trips over 20 miles. More extreme bands would
# contain only faulty readings, which would then be compared with each other.
_LENGTH_BAND_RANGE = (-4, 6)


class _PeerGroupKeys(NamedTuple):
    """Grouping keys for peers: ``always``, plus ``preferably`` when the finer group is large enough."""

    always: list[str]
    preferably: list[str]


_PEER_KEYS_BY_SIGNAL = {
    "speed": _PeerGroupKeys(["length_band"], ["time_of_day"]),
    "fare": _PeerGroupKeys(["length_band", "rate"], FLEET_YEAR_KEY),
    # No fallback group: a rare route is usually long, so other trips from its zone are a poor baseline.
    "route": _PeerGroupKeys(ROUTE_KEY, []),
}


def nullify_uncharged_fares(raw: DataFrame) -> DataFrame:
    """Set the fares of reversals and free rides to null, so that a trip's fare comes from a real charge."""
    fare = col("fare_amount")
    return raw.withColumn("fare_amount", when(fare > 0, finite_or_null(fare)))


def score_trips(trips: DataFrame, threshold: float = 6.0) -> DataFrame:
    """Score each clean trip against three peer groups. The input must include ``DETAIL_COLUMNS``.

    * ``speed_deviation``: its speed against trips of similar length at the same time of day.
    * ``fare_deviation``: its fare per mile against trips of similar length, rate, fleet and year.
    * ``route_deviation``: its distance against trips between the same two zones.

    Each is a robust z-score of the log value around the peer median, or null if the reading is
    missing or there are too few peers. ``anomaly_score`` is their Euclidean norm, ``main_signal``
    names the largest in magnitude, and ``is_unusual`` flags scores above ``threshold``.
    ``signals_scored`` counts the non-null deviations: a low score based on few signals is weak evidence.
    """
    signals_df = _with_signals(materialize(trips))
    scored_df = signals_df
    for signal, keys in _PEER_KEYS_BY_SIGNAL.items():
        deviation = (col(signal) - col("median")) / col("spread")
        scored_df = join_lookup(
            scored_df,
            _compute_peer_stats(signals_df, keys, signal),
            keys.always + keys.preferably,
        )
        scored_df = scored_df.withColumn(f"{signal}_deviation", deviation).drop(
            "median", "spread"
        )

    abs_z_scores = {
        signal: F.abs(f"{signal}_deviation") for signal in _PEER_KEYS_BY_SIGNAL
    }
    score = sqrt(sum(coalesce(z * z, lit(0.0)) for z in abs_z_scores.values()))
    main_signal = coalesce(
        *(
            when(z == greatest(*abs_z_scores.values()), signal)
            for signal, z in abs_z_scores.items()
        )
    )
    return scored_df.select(
        *trips.columns,
        *(f"{signal}_deviation" for signal in _PEER_KEYS_BY_SIGNAL),
        score.alias("anomaly_score"),
        sum(isnotnull(z).cast("int") for z in abs_z_scores.values()).alias(
            "signals_scored"
        ),
        main_signal.alias("main_signal"),
        (score > threshold).alias("is_unusual"),
    )


def _with_signals(trips: DataFrame) -> DataFrame:
    """Add the signal columns and the peer grouping keys."""
    log_miles = col("log_miles")
    return trips.withColumn("log_miles", log("trip_distance")).withColumns(
        {
            "length_band": clamp(floor(2 * log_miles), *_LENGTH_BAND_RANGE),
            "time_of_day": floor(hour("pickup_ts") / 4),
            "rate": coalesce("rate_code", lit(0)),
            "speed": log_miles - log(trip_duration_seconds()),
            "fare": log("fare_amount") - log_miles,
            "route": log_miles,
        }
    )


def _compute_peer_stats(
    signals_df: DataFrame, peer_keys: _PeerGroupKeys, signal: str
) -> DataFrame:
    """Compute a signal's median and spread per group, from a histogram whose size does not grow with the trip count."""
    keys = peer_keys.always + peer_keys.preferably
    return (
        signals_df.groupBy(*keys, rint(col(signal) / _BIN_WIDTH).alias("step"))
        .agg(count("*").alias("trips"))
        .dropna()
        .transform(_with_group_stats, peer_keys.always, "broad")
        .transform(_with_group_stats, keys, "narrow")
        .select(*keys, coalesce("narrow", "broad").alias("norm"))
        .select(*keys, "norm.*")
        .distinct()
    )


def _with_group_stats(
    histogram: DataFrame, keys: Sequence[str], name: str
) -> DataFrame:
    """Add a struct column with each group's ``median`` and ``spread``, or null if the group is too small."""
    window = Window.partitionBy(*keys)
    group_size = F.sum("trips").over(window)

    def quantile(q: float) -> Column:
        return _BIN_WIDTH * F.min(when(col("share_so_far") >= q, col("step"))).over(
            window
        )

    spread = greatest((quantile(0.75) - quantile(0.25)) / _NORMAL_IQR, lit(_MIN_SPREAD))
    stats = when(
        group_size >= _MIN_PEERS,
        struct(quantile(0.5).alias("median"), spread.alias("spread")),
    )
    cumulative_df = histogram.withColumn(
        "share_so_far", F.sum("trips").over(window.orderBy("step")) / group_size
    )
    return cumulative_df.withColumn(name, stats)
