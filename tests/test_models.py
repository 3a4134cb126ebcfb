"""Test models on holdout trips, synthetic patterns, and sparse or empty training data."""

import math
import random
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F
from pytest import approx

from tests.builders import (
    raw_trips,
    make_reported_trips,
    trip,
    collect_sorted_tuples,
    values,
    write_tables,
)
from tests.comparison import relation
from tripcarbon.domain import TRIP_KEY, Years
from tripcarbon.models import forecast, level_shifts
from tripcarbon.queries import estimates


def test_duration_model_outperforms_median_baseline(spark, medium_tables):
    clean_pdf = relation("clean", medium_tables)
    result = estimates.trip_duration_model(spark, medium_tables).toPandas()
    actual = (result["dropoff_ts"] - result["pickup_ts"]).dt.total_seconds()
    median = clean_pdf.query("2015 <= trip_year <= 2023")["seconds"].median()
    assert len(result) == (clean_pdf["trip_year"] == 2024).sum()
    assert result["predicted_seconds"].between(1, 86_400).all()
    assert (result["predicted_seconds"] - actual).abs().median() < 0.3 * (
        median - actual
    ).abs().median()


def test_distance_imputation_outperforms_median_baseline(spark, medium_tables):
    eligible_pdf = relation("raw_trips", medium_tables).query(
        "0 < fare_amount <= 500 and 1 <= seconds <= 86400"
    )
    result = estimates.impute_missing_distance(spark, medium_tables).toPandas()
    actual = result["actual_miles"]
    median = eligible_pdf.query("miles_ok and source_year < 2024")[
        "trip_distance"
    ].median()
    assert actual.count() == len(eligible_pdf.query("miles_ok and source_year == 2024"))
    assert actual.isna().sum() == len(eligible_pdf.query("not trip_distance > 0"))
    assert result["estimated_miles"].between(0.01, 100).all()
    assert (result["estimated_miles"] - actual).abs().median() < 0.2 * (
        median - actual
    ).abs().median()


def test_long_trip_classifier_meets_auc_threshold_and_is_calibrated(
    spark, medium_tables
):
    result = estimates.long_trip_classifier(spark, medium_tables).toPandas()
    is_long = result["is_long"]
    probability = result["long_probability"]
    area_under_roc = (probability.rank()[is_long].mean() - (is_long.sum() + 1) / 2) / (
        ~is_long
    ).sum()
    assert probability.between(0, 1).all()
    assert area_under_roc > 0.75
    assert probability.mean() == approx(is_long.mean(), abs=0.02)


PREDICTION_QUERIES = [
    (estimates.trip_duration_model, "predicted_seconds"),
    (estimates.impute_missing_distance, "estimated_miles"),
    (estimates.long_trip_classifier, "long_probability"),
]


@pytest.mark.parametrize(("query", "column"), PREDICTION_QUERIES)
def test_predictions_are_null_without_training_data_and_finite_otherwise(
    spark, tmp_path, awkward_tables, query, column
):
    holdout_trip = trip(fare_amount=9.0, pu_location_id=None, fleet="green")
    training_trip = trip("2020-05-05 20:00:00", fare_amount=5.0)
    assert values(
        query(spark, write_tables(tmp_path / "none", [holdout_trip])), column
    ) == [None]
    for tables in (
        write_tables(tmp_path / "one", [holdout_trip, training_trip]),
        awkward_tables,
    ):
        assert all(
            0 < value < math.inf for value in values(query(spark, tables), column)
        )


@pytest.mark.parametrize(
    ("query", "column", "answer"),
    [
        (*PREDICTION_QUERIES[0], {"seconds": 9_000}),
        (*PREDICTION_QUERIES[1], {"miles": 90}),
        (*PREDICTION_QUERIES[2], {"miles": 90}),
    ],
)
def test_holdout_labels_do_not_leak_into_predictions(
    spark, tmp_path, query, column, answer
):
    training_trips = [
        trip("2023-01-07 08:00:00", seconds=200 * n, miles=n, fare_amount=3.0 * n)
        for n in range(1, 15)
    ]
    baseline_tables = write_tables(
        tmp_path / "usual", [*training_trips, trip(fare_amount=6.0)]
    )
    modified_tables = write_tables(
        tmp_path / "changed", [*training_trips, trip(fare_amount=6.0, **answer)]
    )
    assert values(query(spark, baseline_tables), column) == approx(
        values(query(spark, modified_tables), column)
    )


@pytest.mark.parametrize(
    ("tables", "explained"), [("medium_tables", 0.85), ("awkward_tables", 0.5)]
)
def test_archetypes_are_centroids_of_assigned_trips(spark, request, tables, explained):
    tables = request.getfixturevalue(tables)
    trips_pdf = relation("clean", tables).dropna(subset="seconds")
    points = np.log(trips_pdf[["trip_distance", "seconds"]].to_numpy())
    result = estimates.trip_archetypes(spark, tables).toPandas()
    centers = result[["center_log_miles", "center_log_seconds"]].to_numpy()
    assignments = ((points[:, None] - centers) ** 2).sum(axis=2).argmin(axis=1)

    assert result["archetype"].tolist() == [1, 2, 3, 4, 5]
    assert result["center_log_miles"].is_monotonic_increasing
    assert result["trip_count"].tolist() == np.bincount(assignments).tolist()
    assert result["total_miles"].to_numpy() == approx(
        np.bincount(assignments, trips_pdf["trip_distance"])
    )
    assert all(
        math.dist(center, points[assignments == n].mean(axis=0)) <= 0.02
        for n, center in enumerate(centers)
    )
    assert ((points - centers[assignments]) ** 2).sum() < (1 - explained) * (
        (points - points.mean(axis=0)) ** 2
    ).sum()


def test_archetype_count_is_limited_by_distinct_points(spark, tmp_path):
    tables = write_tables(
        tmp_path, [trip(), trip(passengers=2), trip(miles=50), trip(seconds=None)]
    )
    assert collect_sorted_tuples(
        estimates.trip_archetypes(spark, tables), "archetype", "trip_count"
    ) == [(1, 2), (2, 1)]


def test_forecast_is_no_worse_than_seasonal_naive_baseline(spark, medium_tables):
    result = estimates.monthly_co2_forecast(spark, medium_tables).toPandas()
    yearly_co2 = (
        relation("reported", medium_tables).groupby("trip_year")["trip_co2_kgs"].sum()
    )
    actual = result["actual_co2_kgs"]
    previous = result["previous_co2_kgs"]
    assert (len(result), actual.sum(), previous.sum()) == (
        24,
        approx(yearly_co2[2024]),
        approx(yearly_co2[2023]),
    )
    assert (result["forecast_co2_kgs"] - actual).abs().sum() <= (
        previous - actual
    ).abs().sum()


def test_forecast_is_robust_to_missing_month_and_ignores_holdout_year(spark):
    months = [
        (year, month)
        for year in (2021, 2022, 2023)
        for month in range(1, 13)
        if (year, month) != (2023, 3)
    ]
    rows = [
        trip(datetime(year, month, 5), miles=20 if month == 7 else 10)
        for year, month in months
    ]
    rows += [
        trip("2023-03-05 00:00:00", miles=0.1),
        trip("2024-05-05 00:00:00", miles=99),
    ]
    result = forecast.backtest_last_year(make_reported_trips(spark, rows))
    forecasts = [
        row[2]
        for row in collect_sorted_tuples(
            result, "vehicle_type", "month_of_year", "forecast_co2_kgs"
        )
    ]
    assert forecasts == approx([0.0] * 12 + [4.0] * 6 + [8.0] + [4.0] * 5)


def test_injected_meter_faults_get_highest_anomaly_scores(spark, tmp_path):
    rng = random.Random(3)

    def make_trip(day_offset, **overrides):
        miles = rng.uniform(3.0, 3.6)
        defaults = {
            "miles": miles,
            "seconds": int(miles * rng.uniform(220, 280)),
            "fare_amount": 3 + 2.5 * miles,
        }
        return trip(
            datetime(2024, 1, 1, 9) + timedelta(days=day_offset),
            **{**defaults, **overrides},
        )

    anomalies = [
        make_trip(0, seconds=20),
        make_trip(1, fare_amount=400.0),
        make_trip(2, miles=40, seconds=9_000, fare_amount=103.0),
    ]
    normal_trips = [make_trip(day_offset) for day_offset in range(3, 100)] + [
        make_trip(100, seconds=None, fare_amount=None, pu_location_id=None)
    ]
    reversal = {**anomalies[1], "fare_amount": -400.0}
    result = estimates.unusual_trip_scores(
        spark, write_tables(tmp_path, [*anomalies, *normal_trips, reversal])
    )
    assert result.count() == len(anomalies) + len(normal_trips)
    flagged = collect_sorted_tuples(
        result.where("is_unusual"), F.day("pickup_ts"), "main_signal"
    )
    assert flagged == [(1, "speed"), (2, "fare"), (3, "route")]


def test_detects_anomaly_with_unique_distance_route_and_year(spark, tmp_path):
    long_trips = [
        trip(datetime(2023, 1, day), seconds=3_000, miles=25, fare_amount=65.0)
        for day in range(1, 13)
    ]
    anomaly = trip(miles=100, seconds=None, fare_amount=13.5, do_location_id=99)
    result = estimates.unusual_trip_scores(
        spark, write_tables(tmp_path, [*long_trips, anomaly])
    )
    assert values(result.where("is_unusual"), "trip_distance") == [100]


def test_each_clean_trip_has_one_finite_score_and_anomaly_rate_is_low(
    spark, awkward_tables, medium_tables
):
    for tables, max_anomaly_rate in ((awkward_tables, 0.15), (medium_tables, 0.02)):
        result = estimates.unusual_trip_scores(spark, tables).toPandas()
        assert (
            len(result)
            == len(result.drop_duplicates(TRIP_KEY))
            == len(relation("clean", tables))
        )
        assert np.isfinite(result["anomaly_score"]).all()
        assert 0 < result["is_unusual"].mean() < max_anomaly_rate


def test_detects_injected_level_shift_and_ignores_seasonality_and_missing_files(spark):
    rng = random.Random(4)
    shift_date = datetime(2021, 9, 14)
    rows = []
    for day in (datetime(2019, 1, 1) + timedelta(days=n) for n in range(1826)):
        seasonal_factor = (1.4 if day.month in (6, 7, 8) else 1.0) * (
            0.7 if day.weekday() == 6 else 1.0
        )
        if (day.year, day.month) not in ((2020, 3), (2020, 4), (2020, 5)):
            rows.append(
                trip(
                    day,
                    miles=(20 if day < shift_date else 12)
                    * seasonal_factor
                    * rng.uniform(0.9, 1.1),
                )
            )
        rows.append(
            trip(day, miles=10 * seasonal_factor * rng.uniform(0.9, 1.1), fleet="green")
        )
    result = level_shifts.detect_level_shifts(
        make_reported_trips(spark, rows), raw_trips(spark, rows), Years(2019, 2023)
    )
    assert collect_sorted_tuples(
        result, "vehicle_type", "shift_date", "change_ratio"
    ) == [("yellow_taxi", date(2021, 9, 14), approx(0.6, abs=0.02))]


def test_series_shorter_than_minimum_segment_has_no_level_shift(spark, tmp_path):
    assert estimates.co2_level_shifts(
        spark, write_tables(tmp_path, [trip(), trip(miles=0, fleet="green")])
    ).isEmpty()
