from datetime import date, datetime

from pytest import approx

from tests.builders import trip, collect_sorted_tuples, write_tables
from tripcarbon.queries import carbon


def make_revision(revision_id, effective_from, grams_per_mile):
    return {
        "revision_id": revision_id,
        "effective_from": effective_from,
        "vehicle_type": "yellow_taxi",
        "co2_grams_per_mile": grams_per_mile,
    }


def test_co2_change_attribution_is_symmetric_and_skips_partially_covered_years(
    spark, tmp_path
):
    partially_covered_trips = [trip("2021-01-05 08:00:00"), trip("2021-12-05 08:00:00")]
    doubled_count_and_distance_trips = [
        trip(datetime(year, 1, day), miles=4) for year in (2023, 2024) for day in (1, 2)
    ]
    revisions = [
        make_revision(1, date(2021, 7, 1), 500),
        make_revision(2, date(2024, 1, 1), 250),
    ]
    trips = [
        *partially_covered_trips,
        trip("2022-01-05 08:00:00", miles=2),
        *doubled_count_and_distance_trips,
    ]
    assert collect_sorted_tuples(
        carbon.co2_change_causes(
            spark, write_tables(tmp_path, trips, emission_revisions=revisions)
        )
    ) == [
        ("yellow_taxi", 2021, None, None, None, None, None, "not covered"),
        ("yellow_taxi", 2022, 1.0, None, None, None, None, "year before not covered"),
        ("yellow_taxi", 2023, 4.0, 1.0, approx(1.5), approx(1.5), 0.0, None),
        ("yellow_taxi", 2024, 2.0, 4.0, 0.0, 0.0, approx(-2.0), None),
    ]


def test_missing_month_is_interpolated_from_daily_rates_of_adjacent_months(
    spark, tmp_path
):
    late_row = trip("2024-02-29 23:00:00", miles=1, source_month=3)
    trips = [
        trip("2024-01-07 08:00:00", miles=31),
        late_row,
        trip("2024-03-07 08:00:00", miles=93),
    ]
    monthly_df = carbon.gap_filled_monthly_co2(
        spark, write_tables(tmp_path, trips)
    ).filter("basis <> 'unknown'")
    assert collect_sorted_tuples(
        monthly_df, "month_of_year", "basis", "measured_co2_kgs", "estimated_co2_kgs"
    ) == [
        (1, "measured", approx(12.4), approx(12.4)),
        (2, "interpolated", approx(0.4), approx(29 * 0.8)),
        (3, "measured", approx(37.2), approx(37.2)),
    ]


def test_trip_dropped_by_reissue_is_retained_if_duplicated_in_another_file(
    spark, tmp_path
):
    added_trip = {
        "file_id": 1,
        "pickup_datetime": datetime(2024, 1, 9),
        "passenger_count": 1.0,
        "trip_distance": 10.0,
    }
    tables = write_tables(
        tmp_path,
        [trip(miles=5), trip(), trip(source_month=2)],
        trip_files=[
            {"file_id": 1, "file_name": "yellow_tripdata_2024-01.parquet", "edition": 2}
        ],
        reissued_trips=[added_trip, added_trip],
    )
    assert collect_sorted_tuples(carbon.reissue_co2_impact(spark, tables)) == [
        ("yellow_taxi", 2024, 1, 1, 1, 4.0, 2.0)
    ]


def test_trip_is_voided_only_by_full_fare_reversal(spark, tmp_path):
    fares_by_miles = {1: [9.0, -9.0], 2: [9.0, -2.0], 3: [-9.0], 4: [0.0, -0.0, None]}
    fares_by_miles |= {
        5: [12.0, -12.0, 9.0],
        6: [9.0, -9.0, 12.0],
        7: [9.0, -9.0, -20.0],
    }
    trips = [
        trip(miles=miles, fare_amount=fare)
        for miles, fares in fares_by_miles.items()
        for fare in fares
    ]
    result = carbon.voided_trip_co2(spark, write_tables(tmp_path, trips))
    assert collect_sorted_tuples(result) == [
        ("yellow_taxi", 2024, 7, 2, approx(11.2), approx(3.2))
    ]
