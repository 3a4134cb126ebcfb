import math
from datetime import datetime
from pathlib import Path

from pyspark.sql.functions import broadcast, col, explode, lit, sequence

from tests.builders import (
    make_factors_df,
    raw_trips,
    trip,
    collect_sorted_tuples,
    values,
)
from tests.comparison import assert_same_rows
from tripcarbon.domain import FLEET_YEAR_KEY, ROUTE_KEY, Limits, Years
from tripcarbon.operators import cleaning, quality
from tripcarbon.plans import clean as clean_job
from tripcarbon.plans.repair import repair_tables
from tripcarbon.sources.inputs import InputTables
from tripcarbon.sources.literals import create_literal_df


def test_validation_rules_at_boundary_values(spark):
    cases = [
        (trip(passengers=0.6), None),
        (trip(passengers=0.5), "no_passengers"),
        (trip(passengers=None, miles=0), "no_passengers"),
        (trip(miles=0), "no_distance"),
        (trip(miles=None), "no_distance"),
        (trip(miles=100), None),
        (trip(miles=100.01), "over_100_miles"),
        (trip(miles=math.nan), "over_100_miles"),
        (trip(seconds=0), "bad_duration"),
        (trip(seconds=-60), "bad_duration"),
        (trip(seconds=86_400.9), None),
        (trip(seconds=86_401), "bad_duration"),
        (trip("2024-07-01 00:00:00.9", seconds=0.2), None),
        (trip("2024-07-01 00:00:00.0", seconds=0.9), "bad_duration"),
        (trip("2024-03-10 02:30:00", seconds=2_400), None),
        (trip(None), None),
        (trip(seconds=None), None),
    ]
    raw_df = raw_trips(
        spark, [{**row, "vendor_id": case_id} for case_id, (row, _) in enumerate(cases)]
    )
    expected_rejections = [
        (case_id, reason) for case_id, (_, reason) in enumerate(cases) if reason
    ]
    assert (
        collect_sorted_tuples(
            cleaning.get_rejected_trips(raw_df), "vendor_id", "reason"
        )
        == expected_rejections
    )
    assert cleaning.clean(raw_df).count() == len(cases) - len(expected_rejections)


def test_deduplicates_only_within_fleet_and_source_year(spark):
    duplicates = [trip(), trip(passengers=1.2), trip(source_month=2, fare_amount=-9.0)]
    raw_df = raw_trips(
        spark,
        [
            *duplicates,
            trip(source_year=2023),
            trip(fleet="green"),
            trip(None),
            trip(None),
        ],
    )
    assert collect_sorted_tuples(cleaning.clean(raw_df), *FLEET_YEAR_KEY) == [
        ("green", 2024),
        ("yellow", 2023),
        *[("yellow", 2024)] * 2,
    ]


def test_deduplication_keeps_smallest_zone_pair(spark):
    zone_pairs = [(None, 1), (5, None), (5, 9), (6, 1)]
    raw_df = raw_trips(
        spark,
        [
            trip(pu_location_id=pickup, do_location_id=dropoff)
            for pickup, dropoff in zone_pairs
        ],
    )
    assert collect_sorted_tuples(cleaning.clean_with_details(raw_df), *ROUTE_KEY) == [
        (5, 9)
    ]


def test_clean_is_idempotent_and_resolves_quality_check_failures(spark, awkward_tables):
    raw_df = InputTables(spark, awkward_tables).raw_trips()
    cleaned_df = cleaning.clean(raw_df)
    assert_same_rows(cleaning.clean(cleaned_df.repartition(5)), cleaned_df)
    assert not quality.verdict(quality.check_trips(raw_df)).first().passed
    assert quality.verdict(quality.check_trips(cleaned_df)).first().passed


def test_rules_with_missing_columns_are_skipped_with_warning(spark, caplog):
    timestamp = datetime(2024, 1, 1)
    ddl = "tpep_pickup_datetime timestamp_ntz, lpep_dropoff_datetime timestamp_ntz, trip_distance double"
    mixed_prefix_df = create_literal_df(
        spark, [(timestamp, timestamp, 1.0), (timestamp, timestamp, 0.0)], ddl
    )
    assert collect_sorted_tuples(
        cleaning.build_partial_cleaning_report({"old": mixed_prefix_df})
    ) == [("old", 2, 1, "passengers, duration")]
    assert "Skipping the duration rule" in caplog.text


def test_rebuilding_one_year_with_new_limits_preserves_other_years(spark, warehouse):
    raw_df = raw_trips(
        spark, [trip(miles=50, source_year=year) for year in (2023, 2024)]
    )
    clean_job.store_clean_trips(warehouse, raw_df)
    report_df = clean_job.rebuild_clean_years(
        warehouse,
        raw_df,
        make_factors_df(spark),
        Years(2024, 2024),
        Limits(max_miles=10),
    )

    assert values(warehouse.clean_trips.read(), "source_year") == [2023]
    assert values(warehouse.cleaned_years.read(), "source_year") == [2023, 2024]
    # Yellow 2024 is now empty but passes because it was ingested; green 2024 was never ingested.
    assert collect_sorted_tuples(
        report_df.filter("NOT passed"), "table_name", "check_name"
    ) == [("green_2024", "readable")]
    assert collect_sorted_tuples(warehouse.table("check_verdict").read()) == [
        (1, 0, False)
    ]


def test_verification_detects_invalid_stored_rows_and_tolerates_warnings(
    spark, warehouse
):
    years = Years(2024, 2024)
    raw_df = raw_trips(spark, [trip(), trip(None, fleet="green")])
    clean_job.build_clean_tables(warehouse, raw_df, make_factors_df(spark), years)
    assert collect_sorted_tuples(warehouse.table("check_verdict").read()) == [
        (0, 1, True)
    ]

    warehouse.clean_trips.append(
        cleaning.clean(
            raw_trips(spark, [trip(), trip(miles=150)]), Limits(max_miles=200)
        )
    )
    clean_job.record_cleaned_years(
        warehouse, [{"fleet": "yellow", "source_year": 2024}]
    )
    failures_df = clean_job.verify_tables(warehouse, years).filter(quality.is_failure())
    assert values(failures_df, "check_name") == [
        "distance",
        "duplicate_groups",
        "duplicate_rows",
    ]


def test_append_inserts_only_new_trips_without_rewriting_files(spark, warehouse):
    existing_trips = [trip(), trip(None), trip(source_year=2023)]
    incoming_trips = [
        trip(source_month=2),
        trip(None),
        trip(miles=3),
        trip(miles=0),
        trip(fleet="green"),
    ]
    clean_job.store_clean_trips(warehouse, raw_trips(spark, existing_trips))
    files_before = set(warehouse.clean_trips.read().inputFiles())

    for batch in (incoming_trips, incoming_trips, []):
        clean_job.append_delivery(warehouse, raw_trips(spark, batch))

    assert_same_rows(
        warehouse.clean_trips.read(),
        cleaning.clean(raw_trips(spark, existing_trips + incoming_trips)),
    )
    assert files_before < set(warehouse.clean_trips.read().inputFiles())
    assert ("green", 2024, 100.0, 86_400, 1) in collect_sorted_tuples(
        warehouse.cleaned_years.read()
    )


def test_get_new_trips_pushes_down_incoming_date_range(spark, warehouse, settings):
    settings("spark.sql.maxMetadataStringLength", "1000")
    existing_trips = [trip(datetime(2024, 1, day, 8)) for day in range(1, 30)] + [
        trip(None)
    ]
    clean_job.store_clean_trips(warehouse, raw_trips(spark, existing_trips))
    incoming_trips = [trip(), trip(miles=3), trip(None), trip(None, miles=4)]
    new_trips_df = cleaning.get_new_trips(
        raw_trips(spark, incoming_trips), warehouse.clean_trips.read()
    )
    pushed_filters = "GreaterThanOrEqual(pickup_ts,2024-01-07T00:00),LessThan(pickup_ts,2024-01-08T00:00)"
    assert (
        pushed_filters in new_trips_df._jdf.queryExecution().executedPlan().toString()
    )
    assert values(new_trips_df, "trip_distance") == [3.0, 4.0]


def test_each_task_writes_about_one_file(
    spark, warehouse, small_tables, settings, many_partitions
):
    settings("spark.sql.shuffle.partitions", "32")
    clean_job.store_clean_trips(warehouse, InputTables(spark, small_tables).raw_trips())
    assert len(warehouse.clean_trips.read().inputFiles()) <= 32 + 20


def test_clean_and_repartition_deduplicates_hot_keys_before_single_shuffle(
    spark, many_partitions
):
    # The second pickup falls in the daylight saving time gap of the session time zone.
    duplicates_df = raw_trips(
        spark, [trip(None), trip("2024-03-10 02:30:00", fleet="green")]
    )
    duplicates_df = duplicates_df.withColumn(
        "n", explode(sequence(lit(1), lit(20_000)))
    )
    varied_distance_df = duplicates_df.withColumn(
        "trip_distance", 50 + col("n") % 15_000 / 1000
    )
    raw_df = duplicates_df.union(varied_distance_df)
    repartitioned_df = cleaning.clean_and_repartition_by_pickup(raw_df)
    assert_same_rows(repartitioned_df, cleaning.clean(raw_df))

    plan = repartitioned_df.select("*")._jdf.queryExecution().executedPlan().toString()
    assert (
        plan.count("Exchange rangepartitioning"),
        plan.count("Exchange hashpartitioning"),
    ) == (1, 0)
    assert (
        plan.index("Exchange rangepartitioning")
        < plan.index("BroadcastHashJoin")
        < plan.index("LeftAnti")
    )


def test_repair_reports_and_rebuilds_only_the_corrupt_partition(spark, warehouse):
    years = Years(2024, 2024)
    raw_df = raw_trips(spark, [trip(miles=150), trip(fleet="green")])
    clean_job.build_clean_tables(
        warehouse, raw_df, make_factors_df(spark), years, Limits(max_miles=200)
    )
    green_file, yellow_file = sorted(warehouse.clean_trips.read().inputFiles())
    Path(yellow_file.removeprefix("file://")).write_text("made-up damage")
    assert collect_sorted_tuples(
        repair_tables(warehouse, raw_df, make_factors_df(spark), years)
    ) == [
        ("green_2024", "ok", 0, 1),
        ("vehicle_emissions", "ok", 0, 2),
        ("yellow_2024", "unreadable", None, 1),
    ]
    assert green_file in warehouse.clean_trips.read().inputFiles()
    assert collect_sorted_tuples(warehouse.table("check_verdict").read()) == [
        (0, 0, True)
    ]


def test_quarantine_preserves_raw_columns_and_values(spark, warehouse):
    raw_df = raw_trips(spark, [trip(passengers=0.4, miles=-1, fare_amount=7.5), trip()])
    quarantined_df = clean_job.quarantine(warehouse, raw_df)
    assert quarantined_df.columns == [*raw_df.columns, "reason", "rules_broken"]
    assert collect_sorted_tuples(
        quarantined_df, "passenger_count", "fare_amount", "rules_broken"
    ) == [(0.4, 7.5, 2)]


def test_deduplication_skips_anti_join_without_hot_keys(spark):
    raw_df = spark.range(1_000_000, numPartitions=4).crossJoin(
        broadcast(raw_trips(spark, [trip()]))
    )
    repartitioned_df = cleaning.clean_and_repartition_by_pickup(
        raw_df.withColumn("trip_distance", 1 + col("id") % 50_000 / 1000)
    )
    assert repartitioned_df.count() == 50_000
    assert (
        "LeftAnti"
        not in repartitioned_df._jdf.queryExecution().executedPlan().toString()
    )


def test_store_clean_trips_overwrites_only_listed_partitions(spark, warehouse):
    pickup_2022 = "2022-05-01 08:00:00"
    pickup_2020 = "2020-05-01 08:00:00"
    existing_trips = [
        trip(miles=1),
        trip(fleet="green", miles=2),
        trip(pickup_2022, miles=3),
        trip(pickup_2020, miles=4),
    ]
    clean_job.store_clean_trips(warehouse, raw_trips(spark, existing_trips))
    files_before = set(warehouse.clean_trips.read().inputFiles())

    raw_df = raw_trips(
        spark,
        [trip(miles=5), trip(miles=5), trip(miles=6), trip(fleet="green", miles=7)],
    )
    clean_job.store_clean_trips(
        warehouse,
        raw_df,
        [{"fleet": "yellow", "source_year": year} for year in (2020, 2024)],
    )
    clean_job.store_clean_trips(warehouse, raw_df, [])
    assert collect_sorted_tuples(warehouse.clean_trips.read(), "trip_distance") == [
        (2,),
        (3,),
        (5,),
        (6,),
    ]
    assert len(files_before & set(warehouse.clean_trips.read().inputFiles())) == 2
    assert collect_sorted_tuples(
        warehouse.cleaned_years.read(), "fleet", "source_year", "row_count"
    ) == [
        ("green", 2024, 1),
        ("yellow", 2022, 1),
        ("yellow", 2024, 2),
    ]
