from datetime import date
from pathlib import Path

import pytest
from pytest import approx

from tests.builders import (
    EMISSION_FACTORS,
    make_factors_df,
    get_scanned_files,
    make_df,
    raw_trips,
    trip,
    collect_sorted_tuples,
    values,
)
from tests.comparison import assert_same_rows
from tripcarbon.domain import ENRICHED_COLUMNS, PICKUP_YEAR_KEY, Years
from tripcarbon.operators.cleaning import clean
from tripcarbon.operators.enrichment import enrich, reported
from tripcarbon.plans import enrich as enrich_job
from tripcarbon.sources import schemas
from tripcarbon.sources.table import StoredTable
from tripcarbon.sources.warehouse import LAYOUTS


def enriched(spark, trips, factors=EMISSION_FACTORS):
    return enrich(clean(raw_trips(spark, trips)), make_factors_df(spark, factors))


def test_time_features_use_wall_clock_time_and_iso_calendar(spark):
    trips = [
        trip("2021-01-01 13:00:00", seconds=None, miles=5),
        trip("2024-03-10 02:30:00", seconds=2_400, miles=8),
        trip("2024-12-30 23:59:59.9", seconds=0.2, miles=1, fleet="green"),
        trip(None, miles=10),
    ]
    assert collect_sorted_tuples(enriched(spark, trips), *ENRICHED_COLUMNS[4:]) == [
        (None, None, None, None, None, None, 4.0, "yellow_taxi"),
        (2021, 13, "Friday", 53, 1, None, 2.0, "yellow_taxi"),
        (2024, 2, "Sunday", 10, 3, 12.0, 3.2, "yellow_taxi"),
        (2024, 23, "Monday", 1, 12, 3600.0, 0.25, "green_taxi"),
    ]


def test_enrich_left_joins_trips_to_distinct_factor_rows(spark):
    yellow_factor = EMISSION_FACTORS[0]
    factors = [
        yellow_factor,
        yellow_factor,
        {**yellow_factor, "fuel_type": "diesel"},
        {**yellow_factor, "vehicle_type": "Green_Taxi"},
    ]
    enriched_df = enriched(spark, [trip(), trip(fleet="green")], factors)
    assert values(enriched_df, "trip_co2_kgs") == [None, 0.8, 0.8]
    assert set(values(reported(enriched_df), "vehicle_type")) == {"yellow_taxi"}


@pytest.mark.parametrize(
    "layout",
    [LAYOUTS["enriched_trips"]["partition_by"], [*PICKUP_YEAR_KEY, "source_year"]],
)
def test_backfill_replaces_source_year_across_all_pickup_years(spark, tmp_path, layout):
    unaffected_trips = [
        trip("2018-12-31 23:00:00"),
        trip("2019-06-01 10:00:00", source_year=2020),
    ]
    stale_trips = [trip("2002-01-01 00:00:00", source_year=2019, fleet="green")]
    corrected_trips = [
        trip("2018-12-31 23:00:00", source_year=2019),
        trip(None, source_year=2019),
    ]
    table = StoredTable(spark, str(tmp_path), layout)
    table.overwrite(enriched(spark, unaffected_trips + stale_trips))
    files_before = set(table.read().inputFiles())

    enrich_job.backfill(
        table,
        clean(raw_trips(spark, unaffected_trips + corrected_trips)),
        make_factors_df(spark),
        Years(2019, 2019),
    )

    assert_same_rows(table.read(), enriched(spark, unaffected_trips + corrected_trips))
    assert len(files_before & set(table.read().inputFiles())) == len(unaffected_trips)


def test_pickup_year_read_prunes_partitions_and_includes_late_arriving_trips(
    spark, warehouse
):
    late_trip = trip("2023-12-31 23:00:00", source_year=2024, miles=1)
    on_time_trips = [
        trip("2022-05-05 05:00:00"),
        trip("2023-05-05 05:00:00", miles=3),
        trip(),
    ]
    warehouse.enriched_trips.overwrite(
        enriched(spark, [late_trip, trip(None), *on_time_trips])
    )
    result_df = warehouse.enriched_in(Years(2023, 2023))
    assert (
        values(result_df, "trip_distance_mi"),
        len(get_scanned_files(result_df)),
    ) == ([1.0, 3.0], 2)


def test_restate_upserts_factors_and_is_idempotent(spark, warehouse):
    duplicate_key_factors_df = make_factors_df(
        spark, [*EMISSION_FACTORS, {**EMISSION_FACTORS[0], "co2_grams_per_mile": 500}]
    )
    enrich_job.build_from_raw(
        warehouse,
        raw_trips(spark, [trip(), trip(fleet="green")]),
        duplicate_key_factors_df,
    )
    base_revision = {"effective_from": date(2020, 1, 1), "co2_grams_per_mile": 100}
    revision_rows = [
        {"revision_id": i, "vehicle_type": vehicle_type, **base_revision}
        for i, vehicle_type in enumerate(["yellow_taxi", "van"])
    ]
    revisions_df = make_df(spark, revision_rows, schemas.REVISIONS)

    first_run_rows = collect_sorted_tuples(
        enrich_job.restate(warehouse, revisions_df, date(2024, 12, 31))
    )
    enrich_job.restate(warehouse, revisions_df, date(2024, 12, 31))

    assert first_run_rows == [
        ("green_taxi", 2024, 1, 0.5, 0.5, None),
        ("yellow_taxi", 2024, 1, approx(1.8), 0.2, 0),
    ]
    stored_factors = collect_sorted_tuples(
        warehouse.factors.read(), "vehicle_type", "co2_grams_per_mile"
    )
    assert stored_factors == [("green_taxi", 250), ("van", 100), ("yellow_taxi", 100)]
    assert values(warehouse.enriched_trips.read(), "trip_co2_kgs") == [0.2, 0.5]


def test_backfill_merges_into_table_partitioned_only_by_pickup_year(spark, tmp_path):
    unaffected_trips = [trip("2018-12-31 23:00:00"), trip(None), trip()]
    corrected_trips = [
        trip("2018-12-31 23:00:00", source_year=2019),
        trip(None, source_year=2019),
    ]
    table = StoredTable(spark, str(tmp_path), PICKUP_YEAR_KEY)
    table.overwrite(
        enriched(
            spark, [*unaffected_trips, trip("2002-01-01 00:00:00", source_year=2019)]
        )
    )
    files_2024 = get_scanned_files(table.read([{"trip_year": 2024}]))
    for _ in range(2):
        enrich_job.backfill(
            table,
            clean(raw_trips(spark, corrected_trips)),
            make_factors_df(spark),
            Years(2019, 2019),
        )
    assert_same_rows(table.read(), enriched(spark, unaffected_trips + corrected_trips))
    assert get_scanned_files(table.read([{"trip_year": 2024}])) == files_2024


def test_export_overwrites_previous_output_with_plain_csv(spark, tmp_path):
    export_dir = str(tmp_path / "export")
    enrich_job.export_csv(enriched(spark, [trip(fleet="green")]), export_dir)
    enrich_job.export_csv(
        enriched(spark, [trip("2024-03-10 02:30:00.000001", seconds=None)]), export_dir
    )
    (csv_file,) = Path(export_dir).rglob("*.csv")
    assert csv_file.read_text().splitlines() == [
        ",".join(ENRICHED_COLUMNS),
        "2024-03-10 02:30:00.000001,,2.0,1,2024,2,Sunday,10,3,,0.8,yellow_taxi",
    ]
