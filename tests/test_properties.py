"""Property-based tests of cleaning and peak concurrency against plain Python reference implementations."""

import math
from datetime import datetime, timedelta

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.awkward import (
    EDGE_CASE_DISTANCES,
    EDGE_CASE_PASSENGER_COUNTS,
    EDGE_CASE_DURATIONS,
)
from tests.builders import raw_trips, trip, collect_sorted_tuples
from tripcarbon.domain import FLEETS
from tripcarbon.operators.cleaning import clean
from tripcarbon.operators.timeline import compute_peak_concurrency

MIDNIGHT = datetime(2024, 3, 10)

# Keep cardinality low so that duplicates, ties and trips spanning midnight are common.
trip_rows_strategy = st.lists(
    st.builds(
        trip,
        pickup=st.sampled_from(
            [
                None,
                *(
                    MIDNIGHT + timedelta(seconds=n)
                    for n in (-60, -30, -0.1, 0, 0.5, 30)
                ),
            ]
        ),
        seconds=st.sampled_from([30, 60]) | st.sampled_from(EDGE_CASE_DURATIONS),
        miles=st.sampled_from([1.0, 2.0]) | st.sampled_from(EDGE_CASE_DISTANCES),
        passengers=st.sampled_from([1, 2])
        | st.sampled_from(EDGE_CASE_PASSENGER_COUNTS),
        fleet=st.sampled_from(FLEETS),
        source_year=st.sampled_from([2023, 2024]),
    ),
    min_size=40,
    max_size=120,
)
property_test_settings = settings(
    max_examples=6, deadline=None, derandomize=True, database=None
)


def reference_clean_trips(rows):
    valid_trips = set()
    for row in rows:
        pickup = row["tpep_pickup_datetime"]
        dropoff = row["tpep_dropoff_datetime"]
        miles = row["trip_distance"]
        passengers = (
            round(row["passenger_count"])
            if math.isfinite(row["passenger_count"] or math.nan)
            else 0
        )
        seconds = (
            (
                dropoff.replace(microsecond=0) - pickup.replace(microsecond=0)
            ).total_seconds()
            if dropoff
            else 1
        )
        if (
            0 < passengers < 2**31
            and 0 < (miles or 0) <= 100
            and 1 <= seconds <= 86_400
        ):
            valid_trips.add(
                (row["fleet"], row["source_year"], pickup, dropoff, passengers, miles)
            )
    return valid_trips


@property_test_settings
@given(trip_rows_strategy)
def test_cleaning_returns_distinct_valid_trips(spark, rows):
    actual = collect_sorted_tuples(clean(raw_trips(spark, rows)))
    assert (set(actual), len(actual)) == (reference_clean_trips(rows), len(set(actual)))


@property_test_settings
@given(trip_rows_strategy)
def test_peak_concurrency_is_max_active_trips_at_any_pickup(spark, rows):
    intervals = [
        (fleet, pickup, dropoff)
        for fleet, _, pickup, dropoff, *_ in reference_clean_trips(rows)
        if dropoff
    ]
    expected = {}
    for fleet, pickup, _ in sorted(intervals):
        active_count = sum(
            other_fleet == fleet and start <= pickup < end
            for other_fleet, start, end in intervals
        )
        if active_count > expected.get((fleet, pickup.date()), (0, None))[0]:
            expected[fleet, pickup.date()] = (active_count, pickup)
    actual = compute_peak_concurrency(clean(raw_trips(spark, rows))).collect()
    assert {
        (row.fleet, row.pickup_date): (row.peak_trips, row.peak_at) for row in actual
    } == expected
