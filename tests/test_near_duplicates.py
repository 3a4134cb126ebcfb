import itertools
import random
from datetime import datetime, timedelta

import pytest

from tests.builders import raw_trips, trip, collect_sorted_tuples
from tripcarbon.operators import near_duplicates
from tripcarbon.operators.cleaning import filter_valid_trips
from tripcarbon.operators.components import find_component_roots
from tripcarbon.operators.near_duplicates import find_near_duplicate_clusters
from tripcarbon.sources.literals import create_literal_df

START = datetime(2023, 12, 31, 23, 0)


def find_connected_components(edges):
    component_by_node = {}
    for a, b in edges:
        merged = component_by_node.get(a, {a}) | component_by_node.get(b, {b})
        component_by_node.update(dict.fromkeys(merged, merged))
    return {frozenset(component) for component in component_by_node.values()}


def collect_clusters(spark, trips):
    clusters_df = find_near_duplicate_clusters(
        filter_valid_trips(raw_trips(spark, trips))
    )
    return collect_sorted_tuples(
        clusters_df, "pickup_ts", "dropoff_ts", "last_pickup_ts", "trip_count"
    )


def test_finds_component_roots_for_shuffled_path_star_and_cycles(spark, small_batches):
    path = random.Random(1).sample(range(60), 60)
    edges = [
        *itertools.pairwise(path),
        *((200, leaf) for leaf in range(100, 130)),
        (300, 300),
        (301, 302),
        (302, 301),
    ]
    expected = sorted(
        (node, min(component))
        for component in find_connected_components(edges)
        for node in component
        if node != min(component)
    )
    assert (
        collect_sorted_tuples(
            find_component_roots(create_literal_df(spark, edges, "a int, b int"))
        )
        == expected
    )


def test_clusters_match_brute_force_pairwise_comparison(spark):
    rng = random.Random(2)
    tolerance = timedelta(seconds=60)
    pickups = [START + timedelta(seconds=rng.uniform(0, 5_000)) for _ in range(400)]
    points = [
        (pickup, pickup + timedelta(seconds=rng.uniform(300, 900)))
        for pickup in pickups
    ]
    edges = [
        (a, b)
        for a, b in itertools.combinations(points, 2)
        if max(abs(a[0] - b[0]), abs(a[1] - b[1])) <= tolerance
    ]
    expected = sorted(
        (*min(component), max(component)[0], len(component))
        for component in find_connected_components(edges)
    )
    assert (
        collect_clusters(
            spark, [trip(pickup, dropoff=dropoff) for pickup, dropoff in points]
        )
        == expected
    )


def test_long_chain_clusters_at_exact_tolerance_but_not_one_microsecond_beyond(
    spark, small_batches
):
    pickups = [START + timedelta(minutes=n) for n in range(300)]
    unmatched_pickup = pickups[-1] + timedelta(seconds=60, microseconds=1)
    result = collect_clusters(
        spark, [trip(pickup) for pickup in [*pickups, unmatched_pickup]]
    )
    assert result == [(START, START + timedelta(minutes=10), pickups[-1], 300)]


def test_matching_across_diagonal_grid_cells_uses_subsecond_precision(spark):
    def make_trip_pair(miles, subsecond_offset):
        pickups = START + timedelta(seconds=0.5), START + timedelta(
            seconds=60 + subsecond_offset
        )
        return [
            trip(pickups[0], seconds=650, miles=miles),
            trip(pickups[1], seconds=610, miles=miles),
        ]

    assert [
        count
        for *_, count in collect_clusters(
            spark, make_trip_pair(1, 0.4) + make_trip_pair(2, 0.6)
        )
    ] == [2]


@pytest.mark.parametrize(
    "trips",
    [
        [],
        [
            trip(),
            trip(),
            trip(fleet="green"),
            trip(passengers=2),
            trip(miles=2.01),
            trip(None),
        ],
    ],
)
def test_returns_no_clusters_without_near_duplicates(spark, trips):
    assert collect_clusters(spark, trips) == []


def test_only_dense_regions_and_batch_boundaries_are_reshuffled(spark, monkeypatch):
    original_at_borders = near_duplicates._at_borders
    reshuffled_counts = []

    def spy_at_borders(points, tolerance_seconds):
        reshuffled_counts.append(points.count())
        return original_at_borders(points, tolerance_seconds)

    monkeypatch.setattr(near_duplicates, "_at_borders", spy_at_borders)
    minute = timedelta(minutes=1)
    starts = [START + timedelta(hours=n) for n in range(100)]
    paired_trips = [
        trip(start + delay) for start in starts for delay in (0 * minute, minute)
    ]
    # In the dense region, only the first and last trips have dropoff times within the tolerance.
    pickups = [START + timedelta(minutes=30, seconds=n) for n in range(50)]
    dense_trips = [
        trip(pickup, seconds=600 + n % 49 * 200) for n, pickup in enumerate(pickups)
    ]
    pickup_ranges = [
        *((start, start + minute) for start in starts),
        (pickups[0], pickups[-1]),
    ]
    assert collect_clusters(spark, paired_trips + dense_trips) == sorted(
        (first, first + 10 * minute, last, 2) for first, last in pickup_ranges
    )
    assert reshuffled_counts == [len(dense_trips) + 4]
