from datetime import date
from pathlib import Path

import pytest

from tests.builders import (
    get_scanned_files,
    raw_trips,
    make_text_line,
    trip,
    collect_sorted_tuples,
    values,
    write_tables,
)
from tripcarbon.cli import main


@pytest.fixture
def command(warehouse, capsys):
    def run_command(name, *args):
        assert main([name, warehouse.root, *args]) == 0
        return capsys.readouterr().out

    return run_command


@pytest.fixture
def tables(tmp_path):
    revision = {
        "effective_from": date(2024, 1, 1),
        "vehicle_type": "yellow_taxi",
        "co2_grams_per_mile": 100,
    }
    return write_tables(
        tmp_path / "tables",
        [trip(miles=10), trip(miles=60), trip(passengers=0)],
        trip_files=[
            {"file_id": 1, "file_name": "yellow_tripdata_2024-02.parquet", "edition": 2}
        ],
        reissued_trips=[{"file_id": 1, "passenger_count": 1.0, "trip_distance": 5.0}],
        emission_revisions=[{"revision_id": 1, **revision}],
        text_trips=[
            make_text_line(1, batch_id=1),
            make_text_line(2, batch_id=2),
            make_text_line(3, batch_id=2, trip_distance="far"),
        ],
    )


def test_pipeline_end_to_end_from_input_tables_to_export(command, tables):
    assert "emitted 4.00000 kg CO2 over 10.00 miles" in command(
        "run", tables, "--years", "2024", "--max-miles", "50"
    )
    assert "2024-Jan" in command("show", "monthly_series")
    assert "|10.0 " in command("query", "largest_carbon_trip", tables, "--stored")
    assert list(Path(command("export").strip()).glob("*.csv"))
    with pytest.raises(SystemExit, match="1"):
        command("verify", "--years", "2024")


def test_incremental_commands_update_warehouse(command, tables, warehouse, tmp_path):
    factors_path = tmp_path / "factors.csv"
    factors_path.write_text(
        "vehicle_type,fuel_type,mpg_city,mpg_highway,co2_grams_per_mile,vehicle_year_avg\n"
    )
    command("load-factors", str(factors_path))
    command("load-deliveries", tables)
    command("enrich")
    command("reissue", tables)
    command("append", "2024", "2")
    command("backfill", "--years", "2024")
    assert values(warehouse.enriched_trips.read(), "trip_co2_kgs") == [None] * 3
    command("restate", tables, "2024-12-31")
    assert values(warehouse.enriched_trips.read(), "trip_co2_kgs") == [0.5, 1.0, 6.0]


def test_compact_merges_files_for_selected_years_and_preserves_rows_and_last_batch_id(
    spark, command, warehouse
):
    table = warehouse.raw_trips
    partitions_2023 = [{"source_year": 2023}]
    for batch_id in range(2):
        table.append(
            raw_trips(spark, [trip(miles=batch_id), trip("2023-01-07 08:00:00")]),
            batch_id=batch_id,
        )
    files_2023 = get_scanned_files(table.read(partitions_2023))
    command("compact", "raw_trips", "--source-years", "2024")
    assert (
        get_scanned_files(table.read(partitions_2023)),
        len(table.read().inputFiles()),
    ) == (files_2023, 3)
    command("compact", "raw_trips")
    assert (len(table.read().inputFiles()), table.holds_batch(1)) == (2, True)
    assert values(table.read(), "trip_distance") == [0, 1, 2, 2]


def test_rejected_upload_batch_writes_no_rows(command, tables, warehouse):
    command("gate-uploads", tables)
    assert collect_sorted_tuples(
        warehouse.table("uploaded_trips").read(), "line_id", "trip_distance_mi"
    ) == [(1, 2.5)]


def test_query_result_is_printed_and_stored(command, tables, warehouse):
    assert "after_dedupe" in command("query", "cleaning_funnel", tables)
    assert values(
        warehouse.table("query_cleaning_funnel").read(), "after_duration"
    ) == [2]


def test_missing_table_or_inbox_prints_one_line_error(warehouse, tables, capsys):
    assert (
        main(["report", warehouse.root])
        == main(["stream", warehouse.root, "daily_totals", "nowhere", tables])
        == 2
    )
    assert capsys.readouterr().err.splitlines() == [
        f"tripcarbon: No table has been published at {warehouse.enriched_trips.path}",
        "tripcarbon: There is no inbox nowhere",
    ]
