import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from tests.builders import (
    make_arrow_table,
    get_scanned_files,
    trip,
    collect_sorted_tuples,
)
from tripcarbon.domain import Years
from tripcarbon.plans import refresh, report
from tripcarbon.sources import schemas


def stop(warehouse, years):
    raise KeyboardInterrupt


def test_only_what_changed_is_redone_and_a_stopped_refresh_is_done_again(
    warehouse, tmp_path, monkeypatch
):
    folder = tmp_path / "monthly"
    factor_file = tmp_path / "factors.csv"
    folder.mkdir()

    def publish(month, miles):
        rows = make_arrow_table(
            [trip(f"{month}-07 08:00:00", miles=miles)], schemas.MONTHLY_FILE["yellow"]
        )
        pq.write_table(rows, folder / f"yellow_tripdata_{month}.parquet")

    def set_factor(grams):
        factor_file.write_text(
            f"{','.join(schemas.FACTORS.names)}\nyellow_taxi,petrol,20,30,{grams},2018\n"
        )

    def run():
        return refresh.refresh(
            warehouse, str(folder), str(factor_file), Years(2023, 2024)
        )

    publish("2023-05", miles=1)
    publish("2024-01", miles=2)
    set_factor(500)
    assert run() == [Years(2023, 2024)]
    untouched = get_scanned_files(warehouse.clean_trips.read([{"source_year": 2023}]))
    (folder / "yellow_tripdata_2023-06.parquet.tmp").write_text("still being copied")
    assert run() == []

    publish("2024-02", miles=4)
    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr(report, "write_report", stop)
        run()
    assert collect_sorted_tuples(warehouse.enriched_trips.read(), "trip_co2_kgs") == [
        (0.5,),
        (1.0,),
        (2.0,),
    ]

    set_factor(1000)
    assert run() == [Years(2024, 2024)]
    series = warehouse.table("monthly_series").read().filter("total_co2_kgs > 0")
    assert collect_sorted_tuples(series, "total_co2_kgs", "period_label") == [
        (1.0, "2023-May"),
        (2.0, "2024-Jan"),
        (4.0, "2024-Feb"),
    ]
    assert untouched < set(warehouse.clean_trips.read().inputFiles())

    # A corrected January outlasts the arrival of March, and February outlasts made-up damage to its file.
    january = [{"source_year": 2024, "source_month": 1}]
    warehouse.raw_trips.replace(
        warehouse.raw_trips.read(january).withColumn("trip_distance", lit(9.0)), january
    )
    publish("2024-03", miles=5)
    (folder / "yellow_tripdata_2024-02.parquet").write_text("half copied")
    assert run() == [Years(2024, 2024)]
    assert collect_sorted_tuples(warehouse.clean_trips.read(), "trip_distance") == [
        (1.0,),
        (4.0,),
        (5.0,),
        (9.0,),
    ]
    assert (len("half copied"),) not in collect_sorted_tuples(
        warehouse.table("file_versions").read(), "bytes"
    )
