from datetime import UTC, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.builders import (
    make_arrow_table,
    make_df,
    raw_trips,
    trip,
    collect_sorted_tuples,
    values,
    write_tables,
)
from tripcarbon.domain import FLEET_MONTH_KEY, Years
from tripcarbon.plans import load, reissues
from tripcarbon.sources import monthly_files, schemas
from tripcarbon.sources.factor_file import read_factor_file
from tripcarbon.sources.fleets import TIMESTAMP_PAIRS
from tripcarbon.sources.inputs import InputTables
from tripcarbon.sources.table import StoredTable

YEAR = Years(2024, 2024)
FACTOR_HEADER = ",".join(schemas.FACTORS.names)
DST_GAP_TIMESTAMP = datetime(2024, 3, 10, 2, 30)


@pytest.fixture
def factor_file(tmp_path):
    path = tmp_path / "factors.csv"
    path.write_text(f"{FACTOR_HEADER}\nyellow_taxi,petrol,20,30,400,2018\n")
    return str(path)


def get_monthly_file_path(source_dir, month, year=2024):
    return source_dir / f"yellow_tripdata_{year}-{month:02d}.parquet"


def write_monthly_file(source_dir, month, year=2024, **columns):
    defaults = {name: [DST_GAP_TIMESTAMP] for name in TIMESTAMP_PAIRS[0]} | {
        "trip_distance": [1.5]
    }
    remaining_defaults = {
        name: column for name, column in defaults.items() if name not in columns
    }
    pq.write_table(
        pa.table({**columns, **remaining_defaults}),
        get_monthly_file_path(source_dir, month, year),
    )


def test_files_with_schema_drift_are_conformed_by_column_name(
    warehouse, tmp_path, factor_file
):
    write_monthly_file(tmp_path, 1, passenger_count=[2], rate_code=[1.0])
    write_monthly_file(
        tmp_path, 2, passenger_count=[2.5], Airport_fee=[1.25], rate_code=[float("nan")]
    )
    write_monthly_file(
        tmp_path,
        3,
        note=["new"],
        trip_distance=pa.array([3], pa.int32()),
        passenger_count=["4"],
    )
    write_monthly_file(
        tmp_path,
        4,
        tpep_pickup_datetime=[DST_GAP_TIMESTAMP.replace(tzinfo=UTC)],
        airport_fee=pa.nulls(1),
    )

    load.load_monthly_files(warehouse, str(tmp_path), factor_file, YEAR)

    raw_df = warehouse.raw_trips.read()
    assert collect_sorted_tuples(
        raw_df,
        "source_month",
        "passenger_count",
        "trip_distance",
        "airport_fee",
        "rate_code",
    ) == [
        (1, 2.0, 1.5, None, 1),
        (2, 2.5, 1.5, 1.25, None),
        (3, 4.0, 3.0, None, None),
        (4, None, 1.5, None, None),
    ]
    assert set(collect_sorted_tuples(raw_df, "fleet", "source_year", "pickup_ts")) == {
        ("yellow", 2024, DST_GAP_TIMESTAMP)
    }
    assert ("yellow", 2024, 4, 1.875) in collect_sorted_tuples(
        warehouse.table("raw_summary").read()
    )
    assert values(warehouse.table("factor_profile").read(), "max_co2_grams") == [400]


def test_reads_column_aliases_and_nanosecond_timestamps_and_logs_unknown_columns(
    spark, tmp_path, caplog
):
    pickup = DST_GAP_TIMESTAMP.replace(microsecond=999_999)
    source_columns = {
        "VendorID": [2],
        "PULocationID": [7],
        "RatecodeID": [3.0],
        "mta_tax": [0.5],
        "note": ["new"],
    }
    write_monthly_file(
        tmp_path,
        1,
        tpep_pickup_datetime=pa.array([pickup], pa.timestamp("ns")),
        **source_columns,
    )
    raw_df = monthly_files.read_files(
        spark, monthly_files.find_files(spark, str(tmp_path), YEAR)
    )
    result = collect_sorted_tuples(
        raw_df, "pickup_ts", "vendor_id", "pu_location_id", "rate_code", "transit_tax"
    )
    assert result == [(pickup, 2, 7, 3, 0.5)]
    assert "Ignoring the undeclared columns ['note']" in caplog.text


def test_files_with_compatible_schemas_share_a_scan(spark, tmp_path):
    write_monthly_file(tmp_path, 1, airport_fee=[1.25])
    write_monthly_file(tmp_path, 2, Airport_fee=[1.75], note=["new"])
    write_monthly_file(tmp_path, 3)
    write_monthly_file(tmp_path, 4, AirportFee=[2.0])
    files = monthly_files.find_files(spark, str(tmp_path), YEAR)
    assert len({file.schema for file in files if file.present}) == 1
    assert values(monthly_files.read_files(spark, files), "airport_fee") == [
        None,
        1.25,
        1.75,
        2.0,
    ]


def test_unreadable_files_are_reported_without_affecting_valid_files(
    warehouse, tmp_path, factor_file
):
    # The corruption in these files is synthetic.
    get_monthly_file_path(tmp_path, 1).write_text("not Parquet")
    get_monthly_file_path(tmp_path, 2).touch()
    write_monthly_file(tmp_path, 3)
    original_bytes = get_monthly_file_path(tmp_path, 3).read_bytes()
    get_monthly_file_path(tmp_path, 3).write_bytes(
        original_bytes[:4] + b"\xff" * 40 + original_bytes[44:]
    )
    write_monthly_file(tmp_path, 4, passenger_count=["two"])
    write_monthly_file(tmp_path, 5, passenger_count=[[1, 2]])
    pq.write_table(
        make_arrow_table([], schemas.MONTHLY_FILE["yellow"]),
        get_monthly_file_path(tmp_path, 6),
    )
    write_monthly_file(tmp_path, 7, passenger_count=[3])

    manifest_df = load.load_monthly_files(warehouse, str(tmp_path), factor_file, YEAR)

    assert manifest_df.count() == 24
    assert collect_sorted_tuples(
        manifest_df.filter("status <> 'missing'"),
        "source_month",
        "status",
        "row_count",
        "passenger_total",
    ) == [
        *[(month, "unreadable", 0, 0.0) for month in (1, 2, 3, 4, 5)],
        (6, "loaded", 0, 0.0),
        (7, "loaded", 1, 3.0),
    ]


def test_detects_timestamp_pair_per_file_and_rejects_files_missing_required_columns(
    warehouse, tmp_path
):
    arrow_table = make_arrow_table(
        [trip(datetime(2024, 1, day)) for day in range(1, 21)],
        schemas.MONTHLY_FILE["green"],
    )
    for month, missing_columns in enumerate(
        [[], ["lpep_dropoff_datetime"], ["trip_distance"]], 1
    ):
        pq.write_table(
            arrow_table.drop_columns(missing_columns),
            get_monthly_file_path(tmp_path, month),
        )
    manifest_df = load.load_trip_files(warehouse, str(tmp_path), YEAR).filter(
        "status <> 'missing'"
    )
    assert collect_sorted_tuples(
        manifest_df, "source_month", "status", "timestamp_prefix", "lacks"
    ) == [
        (1, "loaded", "lpep", None),
        (2, "unreadable", None, "a timestamp pair"),
        (3, "unreadable", None, "trip_distance"),
    ]
    assert len(set(values(warehouse.raw_trips.read(), "pickup_ts"))) == 20


def test_rerun_overwrites_only_requested_years(warehouse, tmp_path, factor_file):
    write_monthly_file(tmp_path, 1, year=2023)
    write_monthly_file(tmp_path, 1)
    load.load_monthly_files(warehouse, str(tmp_path), factor_file, Years(2023, 2024))
    write_monthly_file(tmp_path, 1, trip_distance=[9.0])
    load.load_monthly_files(warehouse, str(tmp_path), factor_file, YEAR)
    assert collect_sorted_tuples(
        warehouse.raw_trips.read(), "source_year", "trip_distance"
    ) == [(2023, 1.5), (2024, 9.0)]
    assert warehouse.table("load_manifest").read().count() == 48


def test_missing_source_directory_raises_file_not_found(
    warehouse, tmp_path, factor_file
):
    with pytest.raises(FileNotFoundError):
        load.load_monthly_files(warehouse, str(tmp_path / "nowhere"), factor_file, YEAR)


def test_factor_csv_preserves_string_values(spark, tmp_path):
    path = tmp_path / "factors.csv"
    lines = [
        '2018,400,,"",""," a ""b"", é "',
        '2019, -5 ,1,2,,"one\r\ntwo\\"',
        ",,,,#x,null",
    ]
    path.write_bytes(
        "\n".join([",".join(reversed(schemas.FACTORS.names)), *lines]).encode()
    )
    assert collect_sorted_tuples(read_factor_file(spark, str(path))) == [
        (' a "b", é ', "", None, None, 400, 2018),
        ("null", "#x", None, None, None, None),
        ("one\r\ntwo\\", None, 2, 1, -5, 2019),
    ]


def test_factor_csv_header_allows_bom_uppercase_and_whitespace(spark, tmp_path):
    path = tmp_path / "factors.csv"
    path.write_text(
        f"{FACTOR_HEADER.upper().replace(',', ', ')}\r\nvan,petrol,1,2,3,2018\r\n",
        encoding="utf-8-sig",
    )
    assert collect_sorted_tuples(read_factor_file(spark, str(path))) == [
        ("van", "petrol", 1, 2, 3, 2018)
    ]


@pytest.mark.parametrize(
    ("content", "complaint"),
    [
        ("vehicle_type\nvan\n", "lacks the columns"),
        (f"{FACTOR_HEADER}\nvan,petrol,1,2,many,2018\n", "not a bigint"),
    ],
)
def test_invalid_factor_file_leaves_stored_factors_unchanged(
    warehouse, tmp_path, factor_file, content, complaint
):
    load.load_factor_file(warehouse, factor_file)
    (tmp_path / "faulty.csv").write_text(content)
    with pytest.raises(Exception, match=complaint):
        load.load_factor_file(warehouse, str(tmp_path / "faulty.csv"))
    assert values(warehouse.raw_factors.read(), "vehicle_type") == ["yellow_taxi"]


def test_load_interrupted_before_checkpoint_resumes_without_duplicates(
    spark, warehouse, monkeypatch
):
    raw_df = raw_trips(
        spark, [trip(source_year=year) for year in (2022, 2023, 2023, 2024)]
    )
    original_upsert = StoredTable.upsert

    def interrupt_upsert_at_2023(table, entries, keys):
        if 2023 in values(entries, "source_year"):
            raise KeyboardInterrupt
        original_upsert(table, entries, keys)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(StoredTable, "upsert", interrupt_upsert_at_2023)
        load.load_deliveries(warehouse, raw_df)
    load.load_deliveries(warehouse, raw_df)
    files_before_rerun = set(warehouse.raw_trips.read().inputFiles())
    completed_df = load.load_deliveries(warehouse, raw_df)

    assert collect_sorted_tuples(completed_df, "source_year", "loaded_in_run") == [
        (2022, 1),
        (2023, 2),
        (2024, 2),
    ]
    assert values(warehouse.raw_trips.read(), "source_year") == [2022, 2023, 2023, 2024]
    assert set(warehouse.raw_trips.read().inputFiles()) == files_before_rerun


@pytest.mark.parametrize("arrivals", [(2, 3, 3), (3, 2)])
def test_latest_edition_is_retained_regardless_of_arrival_order(
    spark, warehouse, arrivals
):
    warehouse.raw_trips.overwrite(
        raw_trips(spark, [trip(miles=1), trip(miles=1, source_month=2, tip_amount=0.5)])
    )
    reissued_df = make_df(
        spark,
        [{"file_id": n, "trip_distance": float(n)} for n in (2, 3)],
        schemas.REISSUED_TRIPS,
    )
    reissued_df = reissued_df.withColumnsRenamed(
        {"pickup_datetime": "pickup_ts", "dropoff_datetime": "dropoff_ts"}
    )

    for edition in arrivals:
        catalog_entry = {
            "file_id": edition,
            "file_name": "yellow_tripdata_2024-01.parquet",
            "edition": edition,
        }
        reissues.apply_reissues(
            warehouse, make_df(spark, [catalog_entry], schemas.CATALOG), reissued_df
        )

    stored_rows = collect_sorted_tuples(
        warehouse.raw_trips.read(), "source_month", "trip_distance", "tip_amount"
    )
    assert stored_rows == [(1, 3.0, None), (2, 1.0, 0.5)]
    assert collect_sorted_tuples(
        warehouse.table("month_editions").read(), *FLEET_MONTH_KEY, "edition"
    ) == [("yellow", 2024, 1, 3)]


def test_reissue_is_reapplied_after_month_is_reloaded(spark, warehouse, tmp_path):
    catalog_entry = {
        "file_id": 1,
        "file_name": "yellow_tripdata_2024-01.parquet",
        "edition": 2,
    }
    corrected_trip = {"file_id": 1, "trip_distance": 9.0}
    inputs = InputTables(
        spark,
        write_tables(
            tmp_path / "tables",
            [],
            trip_files=[catalog_entry],
            reissued_trips=[corrected_trip],
        ),
    )
    write_monthly_file(tmp_path, 1)
    for _ in range(2):
        load.load_trip_files(warehouse, str(tmp_path), YEAR)
        reissues.apply_reissues(warehouse, inputs.catalog(), inputs.reissued_trips())
    assert values(warehouse.raw_trips.read(), "trip_distance") == [9.0]
