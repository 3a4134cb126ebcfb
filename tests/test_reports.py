from datetime import datetime

import pytest

from tests.builders import (
    make_factors_df,
    raw_trips,
    make_reported_trips,
    trip,
    collect_sorted_tuples,
    values,
)
from tripcarbon.domain import ENRICHED_COLUMNS, Years
from tripcarbon.operators import findings
from tripcarbon.operators.cleaning import clean
from tripcarbon.operators.enrichment import enrich
from tripcarbon.plans import report


@pytest.fixture
def stored(spark, warehouse):
    trips = [
        trip("2020-12-31 23:00:00.5", miles=50),
        trip("2020-06-01 06:00:00", miles=1),
        trip("2009-01-06 09:00:00", miles=0.5),
        trip(None, miles=100),
    ]
    warehouse.enriched_trips.overwrite(
        enrich(clean(raw_trips(spark, trips)), make_factors_df(spark))
    )
    return warehouse


def collect_answers(report_df, extreme):
    return dict(
        collect_sorted_tuples(
            report_df.filter(report_df.extreme == extreme), "question", "answer"
        )
    )


def test_ties_resolve_to_earliest_bucket_for_both_extremes(spark):
    monday_trip = trip("2024-01-08 09:00:00")
    sunday_trip = trip("2024-02-04 10:00:00", miles=2 + 1e-12)
    extremes_df = findings.find_co2_extremes(
        make_reported_trips(spark, [monday_trip, sunday_trip])
    )
    assert collect_sorted_tuples(
        extremes_df, "question", "lightest_bucket", "heaviest_bucket"
    ) == [
        ("hour", "9", "9"),
        ("month", "Jan", "Jan"),
        ("week", "2", "2"),
        ("weekday", "Sun", "Sun"),
    ]


def test_largest_trip_ties_resolve_to_earliest_non_null_dropoff(spark):
    trips = [
        trip("2024-01-01 00:00:00", seconds=None),
        trip(seconds=900),
        trip(passengers=3),
        trip(passengers=2),
    ]
    largest_df = findings.largest_trips(make_reported_trips(spark, trips))
    assert collect_sorted_tuples(largest_df, "dropoff_ts", "passenger_count") == [
        (datetime(2024, 1, 7, 8, 10), 2)
    ]


def test_week_53_is_excluded_only_from_weekly_findings(stored, caplog):
    report_df = report.write_report(stored, Years(2019, 2020))
    expected_heaviest = {
        "hour": "23",
        "weekday": "Thu",
        "week": "23",
        "month": "Dec",
        "trip": "2020-12-31 23:00:00",
    }
    assert collect_answers(report_df, "heaviest") == expected_heaviest
    expected_label = "yellow_taxi, 2019-2020: the lightest hour is 6, with a mean of 0.40000 kg CO2 per trip"
    assert expected_label in values(report_df, "label")
    assert "yellow_taxi has trips in only 2 of 12 months" in caplog.text
    assert stored.table("largest_trips").read().columns == ENRICHED_COLUMNS
    series_df = stored.table("monthly_series").read()
    assert [row.period_index for row in series_df.collect()] == list(range(24)) * 2
    assert collect_sorted_tuples(
        series_df.filter("total_co2_kgs > 0"), "period_label"
    ) == [("2020-Dec",), ("2020-Jun",)]


def test_single_year_report_includes_week_53_and_all_weekdays(stored):
    report_df = report.write_single_year_report(stored, 2020)
    assert collect_answers(report_df, "heaviest")["week"] == "53"
    assert collect_answers(report_df, "heaviest")["weekday"] is None
    assert collect_answers(report_df, "lightest") == {
        "hour": "6",
        "weekday": "Tue",
        "week": "23",
        "month": "Jun",
    }
    assert values(stored.table("largest_trips_2020").read(), "year") == [2020]
    assert stored.table("monthly_series_2020").read().count() == 24
