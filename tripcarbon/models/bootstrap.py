"""Bootstrap confidence intervals for the hourly findings."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count_if,
    desc,
    isnotnull,
    lit,
    percentile,
    pmod,
    row_number,
    try_divide,
    xxhash64,
)

from tripcarbon.operators.findings import TIE_DECIMALS
from tripcarbon.sources.scratch import materialize

_HOUR_KEY = ["vehicle_type", "hour_of_day"]
_DRAWS_PER_SHARD = 4_000_000


def bootstrap_hour_means(
    trips: DataFrame, num_resamples: int = 200, seed: int = 0
) -> DataFrame:
    """Return each hour's mean CO2, its 95 percent confidence interval, and how often it ranks highest in its fleet.

    Uses the Poisson bootstrap: each resample gives every reported trip a Poisson(1) weight, so n
    identical trips need only a single Poisson(n) draw. Each hour's distinct values are hashed into
    enough shards to keep them small, and each shard has its own seed, so the result does not depend
    on how the input is partitioned.
    """
    co2, count = col("trip_co2_kgs"), col("trips")
    value_counts_df = materialize(
        trips.groupBy(co2, *_HOUR_KEY).agg(F.count("*").alias("trips"))
    )
    hourly_df = value_counts_df.groupBy(_HOUR_KEY).agg(
        F.sum(count).alias("trip_count"),
        (F.sum(co2 * count) / F.sum(count)).alias("mean_co2_kgs"),
        ceil(F.count("*") * num_resamples / _DRAWS_PER_SHARD).alias("shards"),
    )

    def resample(shard: pd.DataFrame) -> pd.DataFrame:
        shard = shard.sort_values("trip_co2_kgs")
        first_row = shard.iloc[0]
        rng = np.random.default_rng(abs(int(first_row["shard_seed"])))
        weights = rng.poisson(
            shard["trips"].to_numpy(), size=(num_resamples, len(shard))
        )
        sums = {
            "taken": weights.sum(axis=1),
            "co2": weights @ shard["trip_co2_kgs"].to_numpy(),
        }
        return pd.DataFrame(
            {**first_row[_HOUR_KEY], "resample": np.arange(num_resamples), **sums}
        )

    shard_seed = xxhash64(lit(seed), *_HOUR_KEY, pmod(xxhash64(co2), "shards"))
    rank_window = Window.partitionBy("vehicle_type", "resample").orderBy(
        desc("mean"), "hour_of_day"
    )
    # ``hourly_df`` has 24 rows per fleet, and the resampled means behind ``intervals_df`` have that many per resample.
    intervals_df = (
        value_counts_df.join(
            broadcast(hourly_df.select(*_HOUR_KEY, "shards")), _HOUR_KEY
        )
        .select(*_HOUR_KEY, shard_seed.alias("shard_seed"), co2, count)
        # Shards are small but compute-heavy, so adaptive query execution must not coalesce their partitions.
        .repartition(trips.sparkSession.sparkContext.defaultParallelism, "shard_seed")
        .groupBy("shard_seed", *_HOUR_KEY)
        .applyInPandas(
            resample,
            "vehicle_type string, hour_of_day bigint, resample int, taken bigint, co2 double",
        )
        .groupBy(*_HOUR_KEY, "resample")
        .agg(
            F.round(try_divide(F.sum("co2"), F.sum("taken")), TIE_DECIMALS).alias(
                "mean"
            )
        )
        .where(isnotnull("mean"))
        .repartition("vehicle_type")
        .withColumn("place", row_number().over(rank_window))
        .groupBy(_HOUR_KEY)
        .agg(
            percentile("mean", 0.025).alias("low"),
            percentile("mean", 0.975).alias("high"),
            count_if(col("place") == 1).alias("wins"),
        )
        .withColumn(
            "share",
            col("wins") / F.sum("wins").over(Window.partitionBy("vehicle_type")),
        )
    )
    return hourly_df.join(intervals_df, _HOUR_KEY, "left").select(
        *_HOUR_KEY,
        "trip_count",
        "mean_co2_kgs",
        coalesce("low", "mean_co2_kgs").alias("low_kgs"),
        coalesce("high", "mean_co2_kgs").alias("high_kgs"),
        coalesce("share", lit(0.0)).alias("heaviest_share"),
    )
