"""Tests of query results and output ordering against hand-computed examples."""

from datetime import date, datetime

import pytest
from pytest import approx

from tests.builders import trip, collect_sorted_tuples, write_tables
from tripcarbon.queries import carbon, deliveries, streams, traffic


@pytest.mark.parametrize(
    ("query", "means"),
    [
        (carbon.hour_co2_profile, [4.0, 8.0, 2.0]),
        (carbon.weekday_co2_profile, [8.0, 2.0, 4.0]),
        (carbon.week_co2_profile, [2.0, 4.0, 8.0]),
        (carbon.month_co2_profile, [2.0, 4.0, 8.0]),
    ],
)
def test_co2_profiles_are_sorted_in_calendar_order(spark, tmp_path, query, means):
    sunday = "2024-12-01 10:00:00"
    monday = "2024-01-08 23:00:00"
    friday = "2024-04-05 09:00:00"
    tables = write_tables(
        tmp_path,
        [trip(sunday, miles=20), trip(friday, miles=10), trip(monday, miles=5)],
    )
    assert [row.mean_co2_kgs for row in query(spark, tables).collect()] == means


def test_pickup_gaps_are_ranked_within_and_across_days(spark, tmp_path):
    pickups = [
        "2024-01-01 08:00:00",
        "2024-01-01 08:00:00.9",
        "2024-01-01 23:59:00",
        "2024-01-02 00:01:00",
    ]
    gaps_df = traffic.longest_pickup_gaps(
        spark, write_tables(tmp_path, list(map(trip, pickups)))
    )
    assert collect_sorted_tuples(gaps_df, "gap_rank", "gap_seconds") == [
        (1, 57_540),
        (2, 120),
    ]


def test_peak_concurrency_treats_dropoff_time_as_exclusive(spark, tmp_path):
    pickups = ["2024-01-01 23:55:00", "2024-01-02 00:01:00", "2024-01-02 00:05:00"]
    assert collect_sorted_tuples(
        traffic.peak_concurrent_trips(
            spark, write_tables(tmp_path, list(map(trip, pickups)))
        )
    ) == [
        ("yellow", date(2024, 1, 1), 1, 1, datetime(2024, 1, 1, 23, 55)),
        ("yellow", date(2024, 1, 2), 2, 2, datetime(2024, 1, 2, 0, 1)),
    ]


def test_pooling_pairs_solo_trips_by_descending_distance_per_15_minute_window(
    spark, tmp_path
):
    solo_trips = [trip(miles=miles) for miles in (25, 20, 15, 10, 5)]
    unpoolable_trips = [
        trip("2024-01-07 08:15:00", miles=5),
        trip(miles=5, passengers=2),
        trip(miles=40, do_location_id=None),
    ]
    savings_df = traffic.ride_pooling_savings(
        spark, write_tables(tmp_path, solo_trips + unpoolable_trips)
    )
    assert collect_sorted_tuples(savings_df) == [
        ("yellow_taxi", 2024, 8, approx(50), 2, approx(8 + 4))
    ]


def test_co2_is_prorated_across_driving_hours(spark, tmp_path):
    trips = [
        trip("2024-12-31 23:30:00", seconds=5400, miles=15),
        trip("2024-12-31 23:59:59", seconds=None, miles=5),
    ]
    assert collect_sorted_tuples(
        carbon.co2_by_driving_hour(spark, write_tables(tmp_path, trips))
    ) == [
        ("yellow_taxi", datetime(2024, 12, 31, 23), 2, approx(2 + 2)),
        ("yellow_taxi", datetime(2025, 1, 1, 0), 1, approx(4)),
    ]


def test_daily_trend_includes_days_without_trips(spark, tmp_path):
    trips = [
        trip("2015-01-01 08:00:00", miles=10),
        trip("2015-01-29 08:00:00", miles=35),
    ]
    trend = collect_sorted_tuples(
        carbon.daily_co2_trend(spark, write_tables(tmp_path, trips))
    )
    metrics_by_day = {
        day: metrics
        for vehicle_type, day, *metrics in trend
        if vehicle_type == "yellow_taxi"
    }
    assert len(trend) == 7306
    assert metrics_by_day[date(2015, 1, 2)] == [0, 2, 4, None]
    assert metrics_by_day[date(2015, 1, 29)] == approx([14, 2, 18, 14])
    assert metrics_by_day[date(2016, 1, 1)] == [0, 0, 0, None]


def test_distance_drift_handles_ties_and_compares_only_consecutive_years(
    spark, tmp_path
):
    miles_by_year = {2020: [9], 2023: [1, 2, 2, 3], 2024: [2, 6]}
    trips = [
        trip(datetime(year, 1, day), miles=miles)
        for year in miles_by_year
        for day, miles in enumerate(miles_by_year[year], 1)
    ]
    drift_df = traffic.distance_drift_by_year(spark, write_tables(tmp_path, trips))
    assert collect_sorted_tuples(drift_df) == [("yellow", 2024, 2, 4, 0.5, 2.0)]


def test_trips_with_equal_co2_are_split_across_deciles(spark, tmp_path):
    trips = [trip(seconds=seconds, miles=5) for seconds in range(1, 20)] + [
        trip(miles=30)
    ]
    deciles = collect_sorted_tuples(
        carbon.co2_concentration_deciles(spark, write_tables(tmp_path, trips))
    )
    assert [row[1:] for row in deciles] == [
        *(approx((decile, 2, 2, 2, 4, 0.08)) for decile in range(1, 10)),
        approx((10, 2, 2, 12, 14, 0.28)),
    ]


def test_catalog_audit_classifies_months_as_ok_empty_unlisted_or_missing(
    spark, tmp_path
):
    file_names = ["yellow_tripdata_2024-01.parquet"] * 2 + [
        "yellow_tripdata_2024-02.parquet"
    ]
    file_names.append("YELLOW_tripdata_2024-03.parquet")
    files = [
        {"file_id": i, "file_name": name, "edition": i}
        for i, name in enumerate(file_names, 1)
    ]
    tables = write_tables(
        tmp_path, [trip(), trip(), trip(source_month=3)], trip_files=files
    )
    audit_df = deliveries.file_catalog_audit(spark, tables).filter(
        "fleet = 'yellow' AND source_year = 2024"
    )
    assert collect_sorted_tuples(
        audit_df, "source_month", "listings", "latest_edition", "raw_rows", "status"
    )[:4] == [
        (1, 2, 2, 2, "ok"),
        (2, 1, 3, 0, "empty"),
        (3, 0, None, 1, "unlisted"),
        (4, 0, None, 0, "missing"),
    ]


def test_tied_zones_share_a_rank_and_duplicates_keep_the_lowest_zone_id(
    spark, tmp_path
):
    duplicates = [trip(miles=10, pu_location_id=zone_id) for zone_id in (None, 7, 1)]
    unique_trips = [
        trip(seconds=60, miles=10, pu_location_id=2),
        trip(miles=5, pu_location_id=None),
    ]
    zones = [{"location_id": 1, "borough": "North", "zone_name": "Harbour"}]
    assert collect_sorted_tuples(
        traffic.zone_co2_ranking(
            spark, write_tables(tmp_path, duplicates + unique_trips, taxi_zones=zones)
        )
    ) == [
        ("yellow_taxi", None, None, None, 1, 2.0, 3),
        ("yellow_taxi", 1, "North", "Harbour", 1, 4.0, 1),
        ("yellow_taxi", 2, None, None, 1, 4.0, 1),
    ]


def test_pickup_falls_in_four_sliding_windows_across_dst_transition(spark, tmp_path):
    tables = write_tables(tmp_path, [trip("2024-03-10 06:00:00")] * 2 + [trip(miles=0)])
    window_starts = [(9, 12), (9, 18), (10, 0), (10, 6)]
    assert collect_sorted_tuples(
        streams.stream_sliding_borough_miles(spark, tables)
    ) == [
        (
            "Unknown",
            datetime(2024, 3, day, hour),
            datetime(2024, 3, day + 1, hour),
            2,
            4.0,
        )
        for day, hour in window_starts
    ]
