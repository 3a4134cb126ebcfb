import math
from datetime import datetime
from functools import partial

import pytest
from pyspark.sql.functions import col
from pyspark.sql.types import LongType

from tripcarbon.domain import Limits, Years
from tripcarbon.functions import casts, clock, labels
from tripcarbon.sources.literals import create_literal_df


def assert_column_results(spark, column_fn, data_type, cases):
    df = create_literal_df(
        spark, [(value,) for value, _ in cases], f"given {data_type}"
    )
    assert [row[0] for row in df.select(column_fn(col("given"))).collect()] == [
        expected for _, expected in cases
    ]


def test_nearest_int_rounds_half_to_even_and_returns_null_if_unrepresentable(spark):
    cases = [
        (0.5, 0),
        (0.6, 1),
        (1.5, 2),
        (2.5, 2),
        (-2.5, -2),
        (2147483647.4, 2147483647),
        (2147483647.5, None),
    ]
    assert_column_results(
        spark,
        casts.nearest_int,
        "double",
        [*cases, (math.nan, None), (-math.inf, None), (None, None)],
    )


def test_parse_number_accepts_only_finite_decimal_numbers(spark):
    valid_cases = [
        (" 2 ", 2.0),
        (".5", 0.5),
        ("5.", 5.0),
        ("+2E1", 20.0),
        ("03.28", 3.28),
        ("-1e-2", -0.01),
    ]
    invalid_inputs = [
        "",
        ".",
        "1e",
        "1e999",
        "NaN",
        "Infinity",
        "1d",
        "0x10",
        "3,4",
        "３",
        "\t2",
        "2\n",
        "1" * 50_000 + "x",
    ]
    assert_column_results(
        spark,
        casts.parse_number,
        "string",
        valid_cases + [(text, None) for text in invalid_inputs],
    )


def test_parse_timestamp_accepts_only_valid_iso_timestamps(spark):
    valid_cases = [
        (" 2024-02-29 ", datetime(2024, 2, 29)),
        ("2024-03-10T02:30:00.25", datetime(2024, 3, 10, 2, 30, 0, 250_000)),
        ("0001-01-02 23:59:59.999999", datetime(1, 1, 2, 23, 59, 59, 999_999)),
    ]
    invalid_inputs = [
        "",
        "2024",
        "2023-02-29",
        "0000-01-01",
        "2024-1-7",
        "2024-01-07 08:00",
        "2024-01-07 23:59:60",
    ]
    invalid_inputs += [
        f"2024-01-07 08:00:00{suffix}"
        for suffix in ("Z", "+01:00", ".", ".1234567", "\n")
    ]
    assert_column_results(
        spark,
        casts.parse_timestamp,
        "string",
        valid_cases + [(text, None) for text in invalid_inputs],
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_strict_cast_error_includes_column_and_value(spark, settings, ansi):
    settings("spark.sql.ansi.enabled", ansi)
    to_long = partial(casts.strict_cast, data_type=LongType(), name="given")
    assert_column_results(spark, to_long, "string", [("7", 7), (None, None)])
    with pytest.raises(
        Exception, match="Column given holds a value that is not a bigint: seven"
    ):
        assert_column_results(spark, to_long, "string", [("seven", None)])


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kathmandu"])
def test_epoch_seconds_are_independent_of_session_time_zone(spark, settings, zone):
    settings("spark.sql.session.timeZone", zone)
    whole_second_cases = [
        (datetime(2024, 3, 10, 2, 30), 1_710_037_800),
        (datetime(2024, 11, 3, 1, 30), 1_730_597_400),
    ]
    subsecond_cases = [
        (datetime(1970, 1, 1, 0, 0, 0, 900_000), 0),
        (datetime(1969, 12, 31, 23, 59, 59, 900_000), -1),
    ]
    assert_column_results(
        spark,
        lambda _: clock.to_epoch_seconds("given"),
        "timestamp_ntz",
        [*whole_second_cases, *subsecond_cases, (None, None)],
    )
    assert_column_results(
        spark,
        clock.from_epoch_seconds,
        "bigint",
        [(seconds, timestamp) for timestamp, seconds in whole_second_cases],
    )


def test_calendar_labels_pass_through_unknown_values(spark):
    assert_column_results(
        spark,
        labels.weekday_label,
        "string",
        [("Sunday", "Sun"), ("Holiday", "Holiday"), (None, None)],
    )
    assert_column_results(
        spark,
        labels.weekday_order,
        "string",
        [("Sunday", 1), ("Saturday", 7), ("Holiday", 8), (None, 8)],
    )
    assert_column_results(
        spark,
        labels.month_label,
        "bigint",
        [(1, "Jan"), (12, "Dec"), (0, "0"), (13, "13"), (None, None)],
    )


def test_vehicle_type_matching_ignores_case_but_not_whitespace(spark):
    cases = [
        ("Yellow_TAXI", "yellow_taxi"),
        ("green_taxi ", None),
        ("blue_taxi", None),
        (None, None),
    ]
    assert_column_results(spark, labels.known_vehicle_type, "string", cases)


def test_year_ranges_and_limits_are_validated():
    assert list(Years.parse("2022-2024")) == [2022, 2023, 2024]
    assert Years.parse("2024") == Years(2024, 2024)
    with pytest.raises(ValueError, match="after the last"):
        Years(2024, 2023)
    with pytest.raises(ValueError, match="positive"):
        Limits(max_miles=0)
