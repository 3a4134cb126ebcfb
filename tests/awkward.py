"""Small synthetic input tables with far more invalid values and key collisions than real data."""

import math
import random
from datetime import date, datetime, timedelta
from pathlib import Path

from tests.builders import make_text_line, trip, write_tables

# DST transitions, year boundaries, ISO week 53, a leap day, and times at and outside the reporting range's bounds.
EDGE_CASE_PICKUP_TIMES = [
    "2024-03-10 02:00:00",
    "2024-11-03 01:30:00",
    "2024-12-31 23:58:00",
    "2024-02-29 00:00:00",
    "2024-01-01 00:00:00",
    "2023-08-15 12:00:00",
    "2022-06-30 23:59:00",
    "2021-01-01 00:00:00",
    "2019-03-31 23:59:00",
    "2018-01-15 06:00:00",
    "2015-01-01 00:00:00",
    "1969-12-31 23:59:30",
    "2079-01-01 09:00:00",
]
EDGE_CASE_PASSENGER_COUNTS = [
    None,
    0,
    -1,
    0.5,
    0.6,
    1.5,
    2.5,
    2147483647,
    2147483647.5,
    1e12,
    math.nan,
    math.inf,
    -0.0,
]
EDGE_CASE_DISTANCES = [
    None,
    0.0,
    -0.0,
    -3.0,
    25,
    100,
    100.01,
    200,
    5000.0,
    1e-5,
    math.nan,
    math.inf,
    -math.inf,
]
EDGE_CASE_DURATIONS = [
    None,
    0,
    0.2,
    0.9,
    -60,
    1,
    3600,
    10800,
    86399.9,
    86400,
    86400.5,
    86401,
    400_000,
]
ZONE_IDS = [1, 1, 1, 2, 3, 4, 5, None, -7, 2**40]

EDGE_CASE_TIMESTAMP_STRINGS = [
    None,
    "",
    "2024",
    "2024-03-10 02:30:00",
    "2024-01-07T08:00:00.5",
    "  2024-01-07  ",
    "2024-01-07 08:00:00.1234567",
    "2024-01-07 08:00:00Z",
    "2024-01-07 08:00:00\n",
    "2024-01-07 24:00:00",
    "2023-02-29",
    "0000-01-01",
    "0001-01-01 00:00:00.9",
    "1582-10-10",
    "9999-12-31 23:59:59.999999",
]
EDGE_CASE_NUMBER_STRINGS = [
    None,
    "",
    " 2 ",
    "\t2",
    ".5",
    "5.",
    "+2E1",
    "2.5",
    "-1",
    "1e999",
    "1e10",
    "NaN",
    "1d",
    "3,4",
    "３",
    ".",
]


def write_edge_case_tables(output_dir: Path, seed: int = 7) -> str:
    rng = random.Random(seed)
    trips = _make_trips(rng)
    return write_tables(
        output_dir,
        trips,
        vehicle_emissions=_factors(),
        emission_revisions=_make_revisions(),
        taxi_zones=_make_zones(),
        trip_files=_make_file_catalog(),
        reissued_trips=_make_reissued_trips(rng, trips),
        text_trips=_make_text_lines(rng),
    )


def _make_trips(rng: random.Random) -> list[dict]:
    def sample_value(default: object, edge_cases: list) -> object:
        return default if rng.random() < 0.85 else rng.choice(edge_cases)

    trips = []
    for _ in range(2500):
        base_time = datetime.fromisoformat(rng.choice(EDGE_CASE_PICKUP_TIMES))
        pickup = base_time + timedelta(
            seconds=30 * rng.randint(-40, 40)
            + sample_value(0, [0.000001, 0.5, 0.999999])
        )
        year = base_time.year if 2015 <= base_time.year <= 2024 else 2020
        row = trip(
            pickup,
            seconds=sample_value(30 * rng.randint(10, 20), EDGE_CASE_DURATIONS),
            miles=sample_value(
                rng.choice([1.0, 2.0, round(rng.uniform(0.1, 20), 2)]),
                EDGE_CASE_DISTANCES,
            ),
            passengers=sample_value(1, EDGE_CASE_PASSENGER_COUNTS),
            fleet=rng.choice(["yellow", "yellow", "green"]),
            source_year=sample_value(year, [2014, 2019, 2020, 2023, 2024, 2025]),
            source_month=sample_value(base_time.month, list(range(1, 13))),
            pu_location_id=rng.choice(ZONE_IDS),
            do_location_id=rng.choice(ZONE_IDS),
            vendor_id=rng.choice([1, 2, None]),
            rate_code=sample_value(1, [None, 2, 3, 99]),
            store_and_fwd_flag=sample_value("N", ["Y", "y", "", None]),
            fare_amount=sample_value(
                float(rng.randint(3, 60)), [None, -5.0, 0.0, 500.0, 1e9, math.nan]
            ),
        )
        if rng.random() < 0.03:
            row.update(tpep_pickup_datetime=None, lpep_pickup_datetime=None)
        trips.append(row)
    near_duplicates = [
        {**row, "do_location_id": rng.choice(ZONE_IDS)}
        for row in rng.sample(trips, 200)
    ]
    exact_duplicates = [trip("2024-03-10 02:10:00")] * 1300
    invalid_partition_trips = [trip("2016-05-05 05:05:05", passengers=0, fleet="green")]
    trips += near_duplicates + exact_duplicates + invalid_partition_trips
    rng.shuffle(trips)
    return trips


def _factors() -> list[dict]:
    rows = [
        ("yellow_taxi", "petrol", 19, 415, 2016),
        ("yellow_taxi", "petrol", 19, 415, 2016),
        ("yellow_taxi", "diesel", 19, 415, 1980),
        ("yellow_taxi", None, None, None, None),
        ("green_taxi", "petrol", 0, 361, 2035),
        ("green_taxi", "biogas", -1, -35, 2036),
        ("Green_Taxi", "", 20, 999, 1979),
        (" yellow_taxi ", 'says "hi", twice\non two lines', 20, 0, 2020),
        (None, "électrique", 30, 10, 2020),
        (None, "back\\slash", 30, 20, 2020),
    ]
    columns = [
        "vehicle_type",
        "fuel_type",
        "mpg_city",
        "co2_grams_per_mile",
        "vehicle_year_avg",
    ]
    return [dict(zip(columns, row, strict=True)) for row in rows]


def _make_revisions() -> list[dict]:
    rows = [
        (5, date(2019, 4, 1), "yellow_taxi", 390),
        (4, date(2019, 4, 1), "yellow_taxi", 395),
        (1, date(2024, 12, 31), "yellow_taxi", 300),
        (7, date(2024, 12, 31), "yellow_taxi", None),
        (8, None, "yellow_taxi", 1),
        (9, date(2025, 1, 1), "green_taxi", 200),
        (10, date(2016, 1, 1), "GREEN_TAXI", 2),
        (11, date(2016, 1, 1), None, 3),
    ]
    columns = ["revision_id", "effective_from", "vehicle_type", "co2_grams_per_mile"]
    return [dict(zip(columns, row, strict=True)) for row in rows]


def _make_zones() -> list[dict]:
    rows = [
        (1, "North", "Quay"),
        (2, "north ", "Quay"),
        (3, None, None),
        (4, "Unknown", "Hill"),
        (9, "South", "Mire"),
    ]
    return [
        dict(zip(["location_id", "borough", "zone_name"], row, strict=True))
        for row in rows
    ]


def _make_file_catalog() -> list[dict]:
    rows = [
        (1, "yellow_tripdata_2024-03.parquet", 3, None),
        (2, "yellow_tripdata_2024-03.parquet", 3, datetime(2024, 11, 3, 1, 30)),
        (3, "yellow_tripdata_2024-03.parquet", 2, datetime(2024, 5, 1)),
        (4, "green_tripdata_2017-07.parquet", 2, None),
        (5, "green_tripdata_2030-01.parquet", 2, None),
        (6, "green_tripdata_2024-11.parquet\n", 2, None),
        (7, "Green_tripdata_2024-11.parquet", 2, None),
        (8, "green_tripdata_2024-13.parquet", 2, None),
        (9, "green_tripdata_2024-02.parquet", 1, datetime(2024, 3, 10, 2, 30)),
        (99, "yellow_tripdata_2023-08.parquet", 2, None),
        (98, "yellow_tripdata_2017-02.parquet", 2, None),
    ]
    return [
        dict(zip(["file_id", "file_name", "edition", "published_at"], row, strict=True))
        for row in rows
    ]


def _make_reissued_trips(rng: random.Random, trips: list[dict]) -> list[dict]:
    march = [
        row
        for row in trips
        if (row["fleet"], row["source_year"], row["source_month"])
        == ("yellow", 2024, 3)
    ]
    return [
        {
            **row,
            "file_id": rng.choice([2] * 20 + list(range(12))),
            "pickup_datetime": row["tpep_pickup_datetime"],
            "dropoff_datetime": row["tpep_dropoff_datetime"],
        }
        for row in march + rng.sample(trips, 50)
    ]


def _make_text_lines(rng: random.Random) -> list[dict]:
    edge_cases_by_field = {
        "taxi_color": [None, "", "GREEN_Taxi", " green_taxi", "blue_taxi"],
        "pickup_datetime": EDGE_CASE_TIMESTAMP_STRINGS,
        "dropoff_datetime": EDGE_CASE_TIMESTAMP_STRINGS,
        "passenger_count": EDGE_CASE_NUMBER_STRINGS,
        "trip_distance": EDGE_CASE_NUMBER_STRINGS,
    }
    return [
        make_text_line(
            line_id,
            batch_id=rng.choice([0, line_id // 2]),
            **{
                name: rng.choice(edge_cases)
                for name, edge_cases in edge_cases_by_field.items()
                if rng.random() < 0.25
            },
        )
        for line_id in range(800)
    ]
