"""Exact order statistics for very large groups, computed with adaptively refined histograms.

A percentile or cutoff depends only on the few values adjacent to it. Values are therefore counted in
coarse bins first, and each later pass splits only the bins that may contain a result. Each pass is a
scan that shuffles only bin aggregates; values are never sorted, and equal values never need splitting.

Each bin holds the group keys, the ``low`` and ``high`` of its values, and their ``rows``, ``mean`` and
``variance``. Bins within a group do not overlap. Group keys must not be null.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, ceil, col, count, floor, log, var_pop, when

from tripcarbon.functions.casts import finite_or_null
from tripcarbon.operators.lookup import join_lookup
from tripcarbon.sources.scratch import materialize

# The initial log-scale bins (bands) are under 1% wide, so about 400,000 cover the full double range.
_BINS_PER_LOG_UNIT = 128
# Number of equal-width sub-bins per split. A bin with at most this many rows is split by value instead.
_PARTS = 10_000


def build_adaptive_histogram(
    rows: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    flag_coarse_bins: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Bin the finite values, then split bins flagged ``too_coarse`` until none is left to split.

    ``flag_coarse_bins`` adds that column, and optionally others, to the bins; its last result is returned.
    ``rows`` is scanned once per pass, typically two to four times, so it should be stored or materialized.
    """
    value = col("value")
    low = col("low")
    high = col("high")
    band = 2 * floor(log(F.abs(value)) * _BINS_PER_LOG_UNIT) + (value < 0).cast("int")
    values = (
        rows.select(*group_cols, finite_or_null(col(value_col)).alias("value"))
        .dropna(subset="value")
        .withColumn("band", band)
    )
    keys = [*group_cols, "band"]
    sub_bin = when(col("rows") <= _PARTS, value).otherwise(
        floor((value - low) / (high - low) * _PARTS)
    )
    needs_split = col("too_coarse") & (low < high)

    bins = materialize(flag_coarse_bins(_bin_values(values, keys)))
    while not bins.filter(needs_split).isEmpty():
        coarse_bins = bins.filter(needs_split).select(*keys, low, high, "rows")
        values_to_rebin = join_lookup(values, coarse_bins, keys, "inner").filter(
            value.between(low, high)
        )
        refined_bins = _bin_values(
            values_to_rebin, keys, low.alias("parent"), sub_bin.alias("part")
        )
        bins = materialize(
            flag_coarse_bins(
                bins.filter(~needs_split)
                .select(refined_bins.columns)
                .unionByName(refined_bins)
            )
        )
    return bins


def compute_exact_percentiles(
    rows: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, float],
) -> DataFrame:
    """Return each group's ``value_count`` and one linearly interpolated column per entry in ``percentiles``.

    Only bins adjacent to a percentile are split. ``rows`` should be stored or materialized.
    """
    group_window = Window.partitionBy(*group_cols)
    rows_before = col("rows_before")
    positions = {
        name: (col("rows_total") - 1) * percent / 100
        for name, percent in percentiles.items()
    }

    def flag_coarse_bins(bins: DataFrame) -> DataFrame:
        running_count = F.sum("rows").over(
            group_window.orderBy("low").rowsBetween(Window.unboundedPreceding, 0)
        )
        adjacency_conditions = (
            (rows_before - 1 < pos) & (pos < rows_before + col("rows"))
            for pos in positions.values()
        )
        ranked = bins.withColumns(
            {
                "rows_before": running_count - col("rows"),
                "rows_total": F.sum("rows").over(group_window),
            }
        )
        return ranked.withColumn("too_coarse", reduce(or_, adjacency_conditions))

    def interpolate(position: Column) -> Column:
        lower, upper = (
            F.max(when(rows_before <= rank, col("low")))
            for rank in (floor(position), ceil(position))
        )
        return lower + (upper - lower) * F.max(position - floor(position))

    return (
        build_adaptive_histogram(rows, group_cols, value_col, flag_coarse_bins)
        .groupBy(*group_cols)
        .agg(
            F.sum("rows").alias("value_count"),
            *(interpolate(pos).alias(name) for name, pos in positions.items()),
        )
    )


def _bin_values(
    values: DataFrame, keys: Sequence[str], *sub_bin_keys: Column
) -> DataFrame:
    aggregations = {
        "low": F.min,
        "high": F.max,
        "rows": count,
        "mean": avg,
        "variance": var_pop,
    }
    binned = values.groupBy(*keys, *sub_bin_keys).agg(
        *(agg_func("value").alias(name) for name, agg_func in aggregations.items())
    )
    return binned.select(*keys, *aggregations)
