"""Standardize column names and union the per-fleet tables into one DataFrame of raw trips."""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tripcarbon.domain import FLEETS

# Source column names for the pickup and dropoff timestamps, in order of preference.
TIMESTAMP_PAIRS = [
    ("tpep_pickup_datetime", "tpep_dropoff_datetime"),
    ("lpep_pickup_datetime", "lpep_dropoff_datetime"),
]


def with_common_timestamps(df: DataFrame) -> DataFrame:
    """Rename the first complete pair of timestamp columns, if any, to ``pickup_ts`` and ``dropoff_ts``."""
    for pickup_col, dropoff_col in TIMESTAMP_PAIRS:
        if {pickup_col, dropoff_col} <= set(df.columns):
            return df.withColumnsRenamed(
                {pickup_col: "pickup_ts", dropoff_col: "dropoff_ts"}
            )
    return df


def combine_fleets(fleet_dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union the per-fleet tables by column name into raw trips, filling missing columns with null."""
    if unknown_fleets := fleet_dfs.keys() - set(FLEETS):
        raise ValueError(
            f"Unknown fleets {sorted(unknown_fleets)}; the known ones are {FLEETS}"
        )
    tagged_dfs = [
        with_common_timestamps(df).select(lit(fleet).alias("fleet"), "*")
        for fleet, df in fleet_dfs.items()
    ]
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), tagged_dfs)
