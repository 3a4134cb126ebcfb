"""Validate sketches, samples and iterative algorithms against local brute-force results."""

import math
from collections import Counter
from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit
from pytest import approx

from tests.builders import raw_trips, make_reported_trips, trip, collect_sorted_tuples
from tests.comparison import assert_same_rows, relation
from tripcarbon.domain import FLEET_MONTH_KEY, FLEET_YEAR_KEY, ROUTE_KEY, TRIP_KEY
from tripcarbon.models import bootstrap, zone_walk
from tripcarbon.operators import cleaning, sampling, sketches, speeds
from tripcarbon.queries import estimates, traffic
from tripcarbon.queries.scope import Trips


@pytest.fixture(params=["awkward_tables", "medium_tables"])
def tables(request):
    return request.getfixturevalue(request.param)


def test_quantile_estimates_are_within_rank_error(spark, tables):
    result = estimates.approx_trip_quantiles(spark, tables).collect()
    groups = relation("clean", tables).groupby(FLEET_YEAR_KEY)
    assert len(result) == groups.ngroups * 3 * 4
    for row in result:
        column = {"miles": "trip_distance", "seconds": "seconds", "mph": "avg_mph"}[
            row.metric
        ]
        sorted_values = np.sort(
            groups.get_group((row.fleet, row.source_year))[column].dropna()
        )
        low, high = (
            np.quantile(sorted_values, row.pct / 100 + error, method="inverted_cdf")
            for error in (-0.001, 0.001)
        )
        assert row.value_count == len(sorted_values)
        assert low <= row.estimate <= high


def test_quantiles_handle_input_above_sketch_capacity_and_all_null_metrics(spark):
    size = 300_000
    null_ts = lit(None).cast("timestamp_ntz")
    constant_columns = {
        "fleet": lit("green"),
        "source_year": lit(2024),
        "pickup_ts": null_ts,
        "dropoff_ts": null_ts,
    }
    trips_df = (
        spark.range(size)
        .select((col("id") / size * 100).alias("trip_distance"))
        .withColumns(constant_columns)
    )
    result = collect_sorted_tuples(
        sketches.estimate_trip_quantiles(trips_df),
        "metric",
        "value_count",
        "pct",
        "estimate",
    )
    assert result == [
        ("miles", size, percent, approx(percent, abs=0.1))
        for percent in (1, 50, 90, 99)
    ]


def test_distinct_estimates_are_within_three_percent_at_every_rollup_level(
    spark, tables
):
    # Cast to text so that pandas distinguishes null from NaN.
    raw_pdf = relation(
        "(SELECT *, CAST(trip_distance + 0.0 AS TEXT) AS miles_as_text FROM raw_trips)",
        tables,
    )
    rows_by_key = {
        tuple(row[:3]): row
        for row in estimates.approx_distinct_trips(spark, tables).collect()
    }
    for depth in (1, 2, 3):
        for key, group in raw_pdf.groupby(FLEET_MONTH_KEY[:depth]):
            row = rows_by_key.pop(key + (None,) * (3 - depth))
            distinct_count = len(
                group.drop_duplicates(
                    ["pickup_ts", "dropoff_ts", "riders", "miles_as_text"]
                )
            )
            assert (row.row_count, row.distinct_estimate) == (
                len(group),
                approx(distinct_count, rel=0.03),
            )
    assert not rows_by_key


def test_frequent_routes_are_found_when_cardinality_exceeds_sketch_capacity(spark):
    total = 200_000
    route_counts = {(-1, 2**40): 66_000, (1, 2): 400, (2, 1): 199}
    routes = [route for route, count in route_counts.items() for _ in range(count)]
    routes = [(10 + n, 0) for n in range(total - len(routes))] + routes
    raw_df = spark.createDataFrame(pd.DataFrame(routes, columns=ROUTE_KEY)).withColumn(
        "fleet", lit("green")
    )
    assert collect_sorted_tuples(sketches.find_frequent_routes(raw_df)) == [
        ("green", -1, 2**40, approx(66_000, abs=100), total),
        ("green", 1, 2, approx(400, abs=100), total),
    ]


def test_frequent_routes_are_within_error_bounds(spark, tables):
    raw_pdf = relation("raw_trips", tables).dropna(subset=ROUTE_KEY)
    exact_counts = Counter(
        raw_pdf[["fleet", *ROUTE_KEY]].itertuples(index=False, name=None)
    )
    fleet_totals = Counter(raw_pdf["fleet"])
    rows_by_route = {
        tuple(row[:3]): row
        for row in estimates.approx_frequent_routes(spark, tables).collect()
    }
    assert {
        route
        for route, count in exact_counts.items()
        if count >= 0.002 * fleet_totals[route[0]]
    } <= set(rows_by_route)
    for route, row in rows_by_route.items():
        assert row.fleet_rows == fleet_totals[row.fleet]
        assert (
            exact_counts[route]
            >= 0.001 * row.fleet_rows
            >= abs(row.estimated_rows - exact_counts[route])
        )


def test_stratified_sample_has_exact_count_of_distinct_clean_trips_per_stratum(
    spark, tables
):
    sample_df = estimates.stratified_trip_sample(spark, tables)
    stratum_sizes = relation("clean", tables).groupby(FLEET_YEAR_KEY).size()
    expected = {
        (*key, size / math.ceil(size / 100)): math.ceil(size / 100)
        for key, size in stratum_sizes.items()
    }
    assert (
        Counter(collect_sorted_tuples(sample_df, *FLEET_YEAR_KEY, "sample_weight"))
        == expected
    )
    assert (
        sample_df.select(TRIP_KEY)
        .exceptAll(Trips(spark, tables).clean().distinct())
        .isEmpty()
    )


def test_stratified_sample_is_unbiased_and_deterministic_per_seed(spark, medium_tables):
    clean_df = Trips(spark, medium_tables).clean()
    sample = sampling.stratified_sample(clean_df, one_in=10).toArrow()
    assert_same_rows(
        sampling.stratified_sample(clean_df.repartition(7), one_in=10), sample
    )
    reseeded_sample = sampling.stratified_sample(clean_df, one_in=10, seed=1).toArrow()
    assert len(
        set(reseeded_sample["pickup_ts"].to_pylist())
        & set(sample["pickup_ts"].to_pylist())
    ) < 0.2 * len(sample)
    miles = relation("clean", medium_tables)["trip_distance"]
    assert sample["trip_distance"].to_numpy().mean() == approx(
        miles.mean(), abs=4 * miles.std() / len(sample) ** 0.5
    )


def test_sigma_clipping_matches_iterative_outlier_removal(spark, tables):
    expected = []
    for key, group in (
        relation("clean", tables)
        .dropna(subset="avg_mph")
        .groupby(["fleet", "hour_of_day"])
    ):
        inliers = group["avg_mph"].to_numpy()
        while (
            is_outlier := np.abs(inliers - inliers.mean()) > 3 * inliers.std()
        ).any():
            inliers = inliers[~is_outlier]
        expected.append(
            (
                *key,
                len(group),
                len(inliers),
                approx(inliers.mean(), rel=1e-9),
                inliers.max(),
            )
        )
    assert (
        collect_sorted_tuples(traffic.clipped_hourly_speed(spark, tables)) == expected
    )


def test_sigma_clipping_keeps_identical_speeds_and_values_at_threshold(spark):
    def make_trip_at(hour, minute, miles):
        return trip(datetime(2024, 1, 1, hour, minute), miles=miles)

    rows = [
        make_trip_at(hour, minute, 0.1)
        for hour, count in ((1, 7), (2, 9), (3, 10))
        for minute in range(count)
    ]
    clipped_df = speeds.sigma_clip_speeds(
        cleaning.clean(
            raw_trips(
                spark, [*rows, make_trip_at(2, 59, 9.7), make_trip_at(3, 59, 9.7)]
            )
        )
    )
    assert collect_sorted_tuples(
        clipped_df, "hour_of_day", "trip_count", "kept_count"
    ) == [(1, 7, 7), (2, 10, 10), (3, 11, 10)]


def test_additive_fit_matches_trip_level_least_squares(spark, tables):
    effects = ["hour_of_day", "day_of_week", "month_of_year"]
    expected = {}
    for _, fleet_pdf in relation("reported", tables).groupby("vehicle_type"):
        design_matrix = pd.get_dummies(fleet_pdf[effects], columns=effects).to_numpy(
            dtype=float
        )
        fitted = (
            design_matrix @ np.linalg.lstsq(design_matrix, fleet_pdf["trip_co2_kgs"])[0]
        )
        expected.update(
            zip(
                fleet_pdf[["vehicle_type", *effects]].itertuples(
                    index=False, name=None
                ),
                fitted,
                strict=True,
            )
        )
    result = {
        tuple(row[:4]): row.fitted_co2_kgs
        for row in estimates.additive_calendar_fit(spark, tables).collect()
    }
    assert result == approx(expected, rel=1e-9)


def compute_stationary_distribution(trips_pdf, damping):
    counts = pd.crosstab(trips_pdf["pu_location_id"], trips_pdf["do_location_id"])
    zones = counts.index.union(counts.columns)
    counts = counts.reindex(index=zones, columns=zones, fill_value=0)
    transition_matrix = (
        damping * counts.div(counts.sum(axis=1), axis=0) + (1 - damping) / len(zones)
    ).fillna(1 / len(zones))
    probabilities = np.linalg.matrix_power(transition_matrix.to_numpy(), 512)[0]
    return list(
        zip(zones, counts.sum(axis=1), counts.sum(axis=0), probabilities, strict=True)
    )


def test_zone_pagerank_matches_stationary_distribution(spark, tables):
    expected = compute_stationary_distribution(relation("clean", tables), 0.85)
    assert collect_sorted_tuples(traffic.zone_flow_rank(spark, tables)) == [
        approx(row, rel=1e-9) for row in expected
    ]


def test_zone_pagerank_handles_zones_without_pickups_or_dropoffs(spark):
    routes = [(1, 1), (1, 2), (1, 2), (2, 3), (4, 1)]
    rows = [
        trip(miles=n + 1, pu_location_id=src, do_location_id=dst)
        for n, (src, dst) in enumerate(routes)
    ]
    result = zone_walk.compute_zone_pagerank(raw_trips(spark, rows))
    expected = compute_stationary_distribution(
        pd.DataFrame(routes, columns=ROUTE_KEY), 0.85
    )
    assert collect_sorted_tuples(result) == [approx(row, rel=1e-9) for row in expected]


def test_bootstrap_bounds_are_about_two_standard_errors_from_mean(spark, medium_tables):
    hourly_co2 = relation("reported", medium_tables).groupby(
        ["vehicle_type", "hour_of_day"]
    )["trip_co2_kgs"]
    result = (
        estimates.bootstrap_hour_means(spark, medium_tables)
        .toPandas()
        .set_index(hourly_co2.keys)
        .sort_index()
    )
    assert result["trip_count"].to_dict() == hourly_co2.size().to_dict()
    assert result["mean_co2_kgs"].to_dict() == approx(hourly_co2.mean().to_dict())
    for margin in (
        result["high_kgs"] - hourly_co2.mean(),
        hourly_co2.mean() - result["low_kgs"],
    ):
        assert (
            (margin / hourly_co2.sem())[hourly_co2.size() >= 500].between(1, 3.5).all()
        )
    assert result.groupby("vehicle_type")["heaviest_share"].sum().tolist() == approx(
        [1, 1]
    )


def test_bootstrap_is_deterministic_across_shards_and_partitions(spark, monkeypatch):
    monkeypatch.setattr(bootstrap, "_DRAWS_PER_SHARD", 2_000)
    start = datetime(2024, 1, 1, 5)
    rows = [
        trip(start + timedelta(seconds=n), miles=50 + n / 10) for n in range(80)
    ] + [trip(), trip(fleet="green")]
    result = bootstrap.bootstrap_hour_means(make_reported_trips(spark, rows)).toArrow()
    assert_same_rows(
        bootstrap.bootstrap_hour_means(
            make_reported_trips(spark, rows[::-1]).repartition(3)
        ),
        result,
    )
    shares = {
        (row["vehicle_type"], row["hour_of_day"]): row["heaviest_share"]
        for row in result.to_pylist()
    }
    assert shares == {
        ("yellow_taxi", 5): 1.0,
        ("yellow_taxi", 8): 0.0,
        ("green_taxi", 8): 1.0,
    }
