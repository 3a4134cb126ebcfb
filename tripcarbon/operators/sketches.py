"""Approximate aggregations using mergeable sketches whose size does not grow with the number of trips."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    concat_ws,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnull,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    least,
    lit,
    map_from_arrays,
    split,
    struct,
    when,
    xxhash64,
)

from tripcarbon.domain import (
    FLEET_MONTH_KEY,
    FLEET_YEAR_KEY,
    ROUTE_KEY,
    TRIP_VALUE_COLUMNS,
)
from tripcarbon.functions.clock import miles_per_hour, trip_duration_seconds
from tripcarbon.operators.layouts import select_trip_columns

# 2**16 registers use 64 KB per file and give a standard error of 0.4%.
_DISTINCT_SKETCH_BITS = 16
# Exact up to 8,000 values. Above that, the sketch uses 200 KB, with rank error within 0.04% at 99% confidence.
_QUANTILE_SKETCH_SIZE = 8_000


def estimate_trip_quantiles(
    trips: DataFrame, percentiles: Sequence[int] = (1, 50, 90, 99)
) -> DataFrame:
    """Estimate distance, duration and speed percentiles of clean trips per fleet and source year.

    Estimates come from KLL sketches and are always observed values. An all-null metric produces no rows.
    """
    miles = col("trip_distance")
    seconds = col("seconds")
    metrics = {
        "miles": miles,
        "seconds": seconds.cast("double"),
        "mph": miles_per_hour(miles, seconds),
    }
    metric_sketches = [
        struct(
            lit(name).alias("metric"),
            count(column).alias("value_count"),
            kll_sketch_agg_double(column, _QUANTILE_SKETCH_SIZE).alias("sketch"),
        )
        for name, column in metrics.items()
    ]
    estimates = kll_sketch_get_quantile_double(
        "sketch", lit([pct / 100 for pct in percentiles])
    )
    estimates_by_pct = when(
        col("value_count") > 0, map_from_arrays(lit(list(percentiles)), estimates)
    )
    return (
        trips.withColumn("seconds", trip_duration_seconds())
        .groupBy(FLEET_YEAR_KEY)
        .agg(array(*metric_sketches).alias("summaries"))
        .select(*FLEET_YEAR_KEY, inline("summaries"))
        .select("*", explode(estimates_by_pct).alias("pct", "estimate"))
        .select(*FLEET_YEAR_KEY, "metric", "pct", "value_count", "estimate")
    )


def build_file_sketches(raw: DataFrame) -> DataFrame:
    """Compute the exact ``row_count`` and a HyperLogLog ``sketch`` of the trips in each monthly file."""
    # xxhash64 skips nulls, so include null flags to keep pickup-only and dropoff-only rows from colliding.
    trip_hash = xxhash64(*TRIP_VALUE_COLUMNS, *map(isnull, TRIP_VALUE_COLUMNS))
    sketch = hll_sketch_agg(trip_hash, _DISTINCT_SKETCH_BITS)
    return (
        select_trip_columns(raw, "source_month")
        .groupBy(FLEET_MONTH_KEY)
        .agg(count("*").alias("row_count"), sketch.alias("sketch"))
    )


def estimate_distinct_trips(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct trips per file, per year (null month) and per fleet (null year)."""
    return sketches.groupingSets(
        [FLEET_MONTH_KEY, FLEET_YEAR_KEY, ["fleet"]], *FLEET_MONTH_KEY
    ).agg(
        F.sum("row_count").alias("row_count"),
        least(hll_sketch_estimate(hll_union_agg("sketch")), F.sum("row_count")).alias(
            "distinct_estimate"
        ),
    )


def find_frequent_routes(raw: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return every route with at least ``min_share`` of a fleet's rows, and none below half that share.

    A frequent-items sketch with m counters has an error of at most 3.5 / m of the row count, regardless
    of input order. It is sized for an error of ``min_share / 4``, with a cutoff of ``min_share * 3 / 4``.
    """
    max_error = min_share / 4
    cutoff = min_share * 3 / 4
    top_k = lit(math.ceil(1 / (cutoff - max_error)))
    sketch = call_function(
        "approx_top_k",
        concat_ws(" ", *ROUTE_KEY),
        top_k,
        lit(math.ceil(3.5 / max_error)),
    )
    return (
        raw.dropna(subset=ROUTE_KEY)
        .groupBy("fleet")
        .agg(count("*").alias("fleet_rows"), sketch.alias("routes"))
        .select("fleet", "fleet_rows", inline("routes"))
        .filter(col("count") >= cutoff * col("fleet_rows"))
        .select(
            "fleet",
            *(
                split("item", " ")[index].cast("long").alias(zone_col)
                for index, zone_col in enumerate(ROUTE_KEY)
            ),
            col("count").alias("estimated_rows"),
            "fleet_rows",
        )
    )
