"""Gap and concurrency analysis of each fleet's trips over time.

No window partition holds all of a fleet's trips. Trips are first bucketed by day or time range, and
only one summary row per bucket is compared across buckets.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    desc,
    floor,
    inline,
    lead,
    lit,
    min_by,
    row_number,
    struct,
)

from tripcarbon.domain import REPORT_YEARS, Years
from tripcarbon.functions.clock import (
    SECONDS_PER_DAY,
    to_epoch_seconds,
    from_epoch_seconds,
    has_pickup_and_dropoff,
    is_pickup_in_years,
)
from tripcarbon.operators.ranks import with_running_totals


def find_longest_gaps(
    trips: DataFrame, years: Years = REPORT_YEARS, top_n: int = 100
) -> DataFrame:
    """Return each fleet's ``top_n`` longest gaps between pickups. Duplicate trips do not affect the result."""
    start, end = col("start"), col("end")
    pickup_times = (
        trips.filter(is_pickup_in_years(years))
        .select(to_epoch_seconds("pickup_ts").alias("second"), "fleet")
        .distinct()
        .withColumn("day", floor(col("second") / SECONDS_PER_DAY))
    )
    intraday_gaps = pickup_times.select(
        "fleet",
        col("second").alias("start"),
        lead("second")
        .over(Window.partitionBy("day", "fleet").orderBy("second"))
        .alias("end"),
    )
    cross_day_gaps = (
        pickup_times.groupBy("fleet", "day")
        .agg(F.min("second").alias("first"), F.max("second").alias("start"))
        .select(
            "fleet",
            start,
            lead("first").over(Window.partitionBy("fleet").orderBy("day")).alias("end"),
        )
    )
    rank_window = Window.partitionBy("fleet").orderBy(desc("gap_seconds"), start)
    return (
        intraday_gaps.unionByName(cross_day_gaps)
        .filter(end.isNotNull())
        .withColumn("gap_seconds", end - start)
        .withColumn("gap_rank", row_number().over(rank_window))
        .filter(col("gap_rank") <= top_n)
        .withColumns(
            {"gap_start": from_epoch_seconds(start), "gap_end": from_epoch_seconds(end)}
        )
        .select("fleet", "gap_rank", "gap_start", "gap_end", "gap_seconds")
    )


def compute_peak_concurrency(
    trips: DataFrame, years: Years = REPORT_YEARS
) -> DataFrame:
    """Return the peak number of concurrent clean trips per fleet and day, and when it was first reached.

    Concurrency is measured at pickups. Pickup and dropoff events are pre-aggregated by timestamp, so a
    hot timestamp becomes a single row, and the running total of net changes is computed in equal-sized ranges.
    """
    pickup_event, dropoff_event = (
        struct(col(ts_col).alias("at"), lit(delta).alias("change"))
        for ts_col, delta in (("pickup_ts", 1), ("dropoff_ts", -1))
    )
    net_changes = (
        trips.filter(is_pickup_in_years(years) & has_pickup_and_dropoff())
        .select("fleet", inline(array(pickup_event, dropoff_event)))
        .groupBy("at", "fleet")
        .agg(
            F.sum("change").alias("change"),
            count_if(col("change") > 0).alias("pickups"),
        )
    )
    active_trips = col("change_before") + col("change")
    return (
        with_running_totals(net_changes, ["fleet"], "at", ["change"])
        .filter(col("pickups") > 0)
        .groupBy("fleet", col("at").cast("date").alias("pickup_date"))
        .agg(
            F.sum("pickups").alias("trip_count"),
            F.max(active_trips).alias("peak_trips"),
            min_by("at", struct(-active_trips, "at")).alias("peak_at"),
        )
    )
