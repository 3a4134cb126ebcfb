"""Joins and group statistics for skewed data, where one key may hold a large share of all rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

ROWS_PER_SALT = 200
MAX_HOT_KEYS = 20_000


def join_salted(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    salt_by: Column | str,
    how: str = "inner",
    count: str | None = None,
) -> DataFrame:
    """Join ``df`` to a ``lookup`` of any size, salting hot keys to spread their rows across tasks.

    Up to ``MAX_HOT_KEYS`` of the most frequent keys are broadcast with their number of salts, so a key
    beyond that limit holds at most one in ``MAX_HOT_KEYS`` rows. ``salt_by`` is hashed to pick the salt and
    should vary within a key. If the lookup already has each key's row count, pass that column name as
    ``count`` to save a scan. ``how`` must be an inner join or any left join.
    """
    key_counts = (
        lookup.select(*on, col(count).alias("count"))
        if count
        else df.groupBy(*on).count()
    )
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hot_keys = broadcast(
        key_counts.filter(col("count") > ROWS_PER_SALT)
        .orderBy(desc("count"), *on)
        .limit(MAX_HOT_KEYS)
        .select(
            *on,
            least(ceil(col("count") / ROWS_PER_SALT), lit(4 * num_partitions)).alias(
                "_salts"
            ),
        )
    )
    num_salts = coalesce("_salts", lit(1))
    salted = df.join(hot_keys, list(on), "left").withColumn(
        "_salt", pmod(xxhash64(salt_by), num_salts)
    )
    replicated_lookup = lookup.join(hot_keys, list(on), "left").withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return (
        salted.drop("_salts")
        .join(replicated_lookup.drop("_salts"), [*on, "_salt"], how)
        .drop("_salt")
    )
