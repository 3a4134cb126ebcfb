"""Running totals and ranks within groups that are too large for one task.

A window partitioned by fleet would sort all of a fleet's trips in one task. Instead, groups are split
into range partitions (slices) of bounded size. The partitions are sorted in parallel, and only their
subtotals are accumulated per group.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    isnotnull,
    lit,
    spark_partition_id,
)

from tripcarbon.sources.scratch import materialize
from tripcarbon.sources.task_size import bounded_tasks


def with_running_totals(
    df: DataFrame, group_cols: Sequence[str], order_col: str, sum_cols: Sequence[str]
) -> DataFrame:
    """Add the sum over the group's preceding rows and the group total for each column in ``sum_cols``.

    The new columns are ``{name}_before`` and ``{name}_total``. Keys must not be null, and ``order_col``
    must be unique within a group: aggregate equal values first, which also avoids skew from frequent ones.
    """
    # Range boundaries come from sampling, so materialize to give both branches the same partitioning.
    with bounded_tasks(df):
        partitioned = materialize(
            df.repartitionByRange(*group_cols, order_col).withColumn(
                "_slice", spark_partition_id()
            )
        )
    num_slices = (partitioned.agg(F.max("_slice")).first()[0] or 0) + 1
    slice_key = [*group_cols, "_slice"]

    def sum_preceding(
        value_col: str, partition_cols: Sequence[str], sort_col: str
    ) -> Column:
        preceding_window = (
            Window.partitionBy(*partition_cols)
            .orderBy(sort_col)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return coalesce(F.sum(value_col).over(preceding_window), lit(0))

    offsets = (
        partitioned.groupBy(slice_key)
        .agg(*(F.sum(name).alias(name) for name in sum_cols))
        .select(
            *slice_key,
            *(
                sum_preceding(name, group_cols, "_slice").alias(f"{name}_before")
                for name in sum_cols
            ),
            *(
                F.sum(name).over(Window.partitionBy(*group_cols)).alias(f"{name}_total")
                for name in sum_cols
            ),
        )
    )
    running_totals = {
        f"{name}_before": col(f"{name}_before")
        + sum_preceding(name, slice_key, order_col)
        for name in sum_cols
    }
    # Repartition by ID for one task per slice; hash partitioning would send several to the same task.
    num_partitions = max(
        num_slices, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    repartitioned = partitioned.repartitionById(num_partitions, "_slice")
    return (
        repartitioned.join(broadcast(offsets), slice_key)
        .withColumns(running_totals)
        .drop("_slice")
    )


def rank_distinct_values(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Return each group's distinct non-null values, with ``rows``, ``rows_before`` and ``rows_total``."""
    value_counts = (
        df.filter(isnotnull(value_col))
        .groupBy(value_col, *group_cols)
        .agg(count("*").alias("rows"))
    )
    return with_running_totals(value_counts, group_cols, value_col, ["rows"])
