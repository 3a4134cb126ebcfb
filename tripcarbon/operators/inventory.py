"""Audit analyses for the published CO2 totals: what drove their changes and how reliable they are."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    count,
    count_if,
    dayofmonth,
    every,
    isnotnull,
    isnull,
    last_day,
    lit,
    make_date,
    struct,
    when,
)

from tripcarbon.domain import (
    DEFAULT_LIMITS,
    FLEET_MONTH_KEY,
    FLEET_YEAR_KEY,
    PICKUP_MONTH_KEY,
    PICKUP_YEAR_KEY,
    REPORT_YEARS,
    TRIP_KEY,
    Limits,
    Years,
)
from tripcarbon.functions import rules
from tripcarbon.functions.casts import finite_or_null
from tripcarbon.functions.labels import fleet_to_vehicle_type
from tripcarbon.operators.catalog import get_reissued_rows, get_latest_reissues
from tripcarbon.operators.cleaning import count_copies
from tripcarbon.operators.enrichment import enrich, reported
from tripcarbon.operators.factors import join_daily_factors_as_of
from tripcarbon.operators.layouts import select_trip_columns
from tripcarbon.operators.lookup import join_lookup
from tripcarbon.operators.series import monthly_totals
from tripcarbon.sources.scratch import materialize


def decompose_co2_change(
    trips: DataFrame, revisions: DataFrame, years: Years = REPORT_YEARS
) -> DataFrame:
    """Decompose the year-over-year CO2 change into trip count, distance and emission factor effects.

    CO2 is the clean trip count times miles per trip times the kilograms per mile in effect. Each driver
    gets its mean effect over all orders in which the three could have changed (its Shapley value), so the
    effects sum to the total change. A year that cannot be compared has null effects and a ``reason``.
    """
    trip_count = F.sum("trips")
    miles = F.sum("miles")
    co2 = F.sum(col("miles") * col("factor"))
    factor = when(F.min("factor") == F.max("factor"), F.min("factor")).otherwise(
        co2 / miles
    )
    terms = {"trips": trip_count, "distance": miles / trip_count, "factor": factor}
    totals = struct(
        co2.alias("co2"), *(term.alias(name) for name, term in terms.items())
    )
    previous_year_window = (
        Window.partitionBy("vehicle_type").orderBy("trip_year").rangeBetween(-1, -1)
    )
    yearly = (
        join_daily_factors_as_of(trips, revisions, years)
        .groupBy(PICKUP_YEAR_KEY)
        .agg(when(every(isnotnull("factor")), totals).alias("now"))
        .withColumns(
            {
                "then": F.first("now").over(previous_year_window),
                "is_first": count("*").over(previous_year_window) == 0,
            }
        )
    )
    current, previous = col("now"), col("then")

    def compute_shapley_effect(term_name: str) -> Column:
        first, second = (name for name in terms if name != term_name)
        same_year_products = (
            previous[first] * previous[second] + current[first] * current[second]
        )
        cross_year_products = (
            previous[first] * current[second] + current[first] * previous[second]
        )
        return (current[term_name] - previous[term_name]) * (
            same_year_products / 3 + cross_year_products / 6
        )

    return yearly.select(
        *PICKUP_YEAR_KEY,
        current["co2"].alias("total_co2_kgs"),
        previous["co2"].alias("previous_co2_kgs"),
        *(
            compute_shapley_effect(term_name).alias(f"{term_name}_effect_kgs")
            for term_name in terms
        ),
        when(current.isNull(), "not covered")
        .when(col("is_first"), "no year before")
        .when(previous.isNull(), "year before not covered")
        .alias("reason"),
    )


def impute_missing_months(
    trips: DataFrame, raw: DataFrame, years: Years = REPORT_YEARS
) -> DataFrame:
    """Return monthly CO2 for reported trips, imputing months that have no source file in ``raw``.

    Such a month contains only late-arriving rows. Its CO2 per day is ``interpolated`` between the
    nearest ``measured`` months. Months before a fleet's first file or after its last stay ``unknown``.
    """
    year = col("trip_year")
    month = col("month_of_year")
    month_index = year * 12 + month
    days_in_month = dayofmonth(last_day(make_date(year, month, lit(1))))
    measured_co2 = col("total_co2_kgs")
    known_point = when(
        col("has_file"),
        struct(
            month_index.alias("position"), (measured_co2 / days_in_month).alias("rate")
        ),
    )
    month_window = Window.partitionBy("vehicle_type").orderBy(month_index)
    previous_point = F.max(known_point).over(
        month_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    next_point = F.min(known_point).over(
        month_window.rowsBetween(1, Window.unboundedFollowing)
    )
    weight = (month_index - previous_point["position"]) / (
        next_point["position"] - previous_point["position"]
    )
    basis = (
        when(col("has_file"), "measured")
        .when(isnotnull("between"), "interpolated")
        .otherwise("unknown")
    )
    return (
        monthly_totals(trips, years)
        .join(
            get_delivered_months(raw).withColumn("has_file", lit(True)),
            PICKUP_MONTH_KEY,
            "left",
        )
        .withColumn(
            "between",
            days_in_month
            * (previous_point["rate"] * (1 - weight) + next_point["rate"] * weight),
        )
        .select(
            *PICKUP_MONTH_KEY,
            basis.alias("basis"),
            measured_co2.alias("measured_co2_kgs"),
            when(col("has_file"), measured_co2)
            .otherwise(col("between"))
            .alias("estimated_co2_kgs"),
        )
    )


def get_delivered_months(raw: DataFrame) -> DataFrame:
    """Return the months that have a non-empty source file, using the ``PICKUP_MONTH_KEY`` column names."""
    months = raw.select(FLEET_MONTH_KEY).distinct()
    return months.withColumn("fleet", fleet_to_vehicle_type(col("fleet"))).toDF(
        *PICKUP_MONTH_KEY
    )


def compute_reissue_impact(
    raw: DataFrame,
    catalog: DataFrame,
    reissued: DataFrame,
    factors: DataFrame,
    years: Years = REPORT_YEARS,
    limits: Limits = DEFAULT_LIMITS,
) -> DataFrame:
    """Compute how ingesting the reissued files would change reported trips and CO2 per pickup month.

    A trip dropped by a reissue is retained if another file from its year holds a duplicate, so entire
    fleet-years are compared. Only those with a reissue are included, and both editions share one shuffle.
    """
    latest_reissues = materialize(get_latest_reissues(catalog))
    affected_rows = join_lookup(raw, latest_reissues, FLEET_YEAR_KEY, "left_semi")
    original_rows = join_lookup(affected_rows, latest_reissues, FLEET_MONTH_KEY).select(
        *TRIP_KEY, lit(True).alias("before"), isnull("edition").alias("after")
    )
    reissued_rows = get_reissued_rows(reissued, latest_reissues).select(
        *TRIP_KEY, lit(False).alias("before"), lit(True).alias("after")
    )
    valid_rows = select_trip_columns(
        original_rows.unionByName(reissued_rows), "before", "after"
    ).filter(rules.is_valid(limits))
    trips = count_copies(
        valid_rows, bool_or("before").alias("before"), bool_or("after").alias("after")
    )
    co2 = col("trip_co2_kgs")
    return (
        reported(enrich(trips.filter(col("before") != col("after")), factors), years)
        .groupBy(PICKUP_MONTH_KEY)
        .agg(
            count_if("after").alias("trips_added"),
            count_if("before").alias("trips_removed"),
            F.sum(when(col("after"), co2).otherwise(0.0)).alias("co2_added_kgs"),
            F.sum(when(col("before"), co2).otherwise(0.0)).alias("co2_removed_kgs"),
        )
    )


def summarize_voided_trips(
    raw: DataFrame,
    factors: DataFrame,
    years: Years = REPORT_YEARS,
    limits: Limits = DEFAULT_LIMITS,
) -> DataFrame:
    """Return reported trip counts and CO2, both total and voided, per fleet and pickup year.

    A meter voids a trip by resubmitting it with the fare negated. Cleaning deduplicates the two rows and
    counts a trip that may never have been driven. A trip is voided if each of its charges has a reversal
    of the same amount, so one that was rebilled at a different fare is not.
    """
    fare = finite_or_null(col("fare_amount"))
    co2 = col("trip_co2_kgs")
    charges = (
        select_trip_columns(raw, "fare_amount")
        .filter(rules.is_valid(limits))
        .groupBy(*TRIP_KEY, F.abs(fare))
        .agg(when(F.max(fare) > 0, F.min(fare) < 0).alias("is_reversed"))
    )
    trips = count_copies(charges, bool_and("is_reversed").alias("is_voided"))
    return (
        reported(enrich(trips, factors), years)
        .groupBy(PICKUP_YEAR_KEY)
        .agg(
            count("*").alias("trip_count"),
            count_if("is_voided").alias("voided_trips"),
            F.sum(co2).alias("total_co2_kgs"),
            F.sum(when(col("is_voided"), co2).otherwise(0.0)).alias("voided_co2_kgs"),
        )
    )
