"""Tests that write tasks buffer a bounded number of trips, and each trip at most once."""

from datetime import date

import pytest
from pyspark.sql import DataFrameWriter

from tests.builders import (
    EMISSION_FACTORS,
    trip,
    collect_sorted_tuples,
    values,
    write_tables,
)
from tripcarbon.domain import LAST_YEAR
from tripcarbon.plans import clean, enrich, repair
from tripcarbon.sources.inputs import InputTables


@pytest.fixture
def inputs(spark, tmp_path):
    trips = [
        trip(miles=1),
        trip(miles=2),
        trip(None, miles=3),
        trip(seconds=None, miles=4),
    ]
    revision = {
        **EMISSION_FACTORS[0],
        "revision_id": 1,
        "effective_from": date(2024, 1, 1),
        "co2_grams_per_mile": 1_000,
    }
    return InputTables(
        spark,
        write_tables(tmp_path / "inputs", trips * 3, emission_revisions=[revision]),
    )


@pytest.fixture
def buffers(monkeypatch):
    """Record how many Sort and HashAggregate operators the trips pass through in each write."""
    counts = []
    original_write = DataFrameWriter.parquet

    def count_and_write(writer, path, **options):
        if "pickup_ts" in writer._df.columns:
            plan_lines = (
                writer._df._jdf.queryExecution().executedPlan().toString().splitlines()
            )
            counts.append(
                sum(
                    "pickup_ts" in line
                    and ("Sort [" in line or "HashAggregate" in line)
                    for line in plan_lines
                )
            )
        original_write(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", count_and_write)
    return counts


def test_cleaning_deduplicates_and_orders_with_single_sort(inputs, warehouse, buffers):
    clean.store_clean_trips(warehouse, inputs.raw_trips())
    assert values(warehouse.clean_trips.read(), "trip_distance") == [1, 2, 3, 4]
    assert buffers == [1]


def test_repair_buffers_rebuilt_trips_once(inputs, warehouse, buffers):
    clean.store_clean_trips(warehouse, inputs.raw_trips())
    clean.store_factors(warehouse, inputs.factors())
    warehouse.clean_trips.overwrite(
        warehouse.clean_trips.read().filter("trip_distance > 1")
    )
    buffers.clear()
    repair_report_df = repair.repair_tables(
        warehouse, inputs.raw_trips(), inputs.factors(), LAST_YEAR
    )
    assert ("yellow_2024", "unreadable", None, 4) in collect_sorted_tuples(
        repair_report_df
    )
    assert buffers == [1]


def test_enriched_build_buffers_trips_only_for_cleaning(inputs, warehouse, buffers):
    enrich.build_from_raw(warehouse, inputs.raw_trips(), inputs.factors())
    assert values(warehouse.enriched_trips.read(), "trip_distance_mi") == [1, 2, 3, 4]
    assert buffers == [1, 0]


def test_restatement_buffers_trips_only_for_cleaning(inputs, warehouse, buffers):
    enrich.build_from_raw(warehouse, inputs.raw_trips(), inputs.factors())
    enrich.restate(warehouse, inputs.revisions(), date(2024, 12, 31), LAST_YEAR)
    assert values(warehouse.enriched_trips.read(), "trip_co2_kgs") == [1, 2, 3, 4]
    assert buffers == [1, 0, 0]
