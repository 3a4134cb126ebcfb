"""Tests for named queries scoped to custom years, custom limits or warehouse tables."""

import re
from pathlib import Path

import pytest

from tests.builders import trip, collect_sorted_tuples, values, write_tables
from tests.comparison import assert_same_rows, run_sql
from tripcarbon.domain import Limits, Years
from tripcarbon.plans.enrich import build_from_raw
from tripcarbon.queries import (
    get_all_queries,
    carbon,
    estimates,
    get_sql,
    streams,
    traffic,
)
from tripcarbon.queries.scope import Scope
from tripcarbon.sources.inputs import InputTables
from tripcarbon.sources.warehouse import Warehouse


@pytest.fixture(scope="module")
def stored(spark, awkward_tables):
    inputs = InputTables(spark, awkward_tables)
    warehouse = Warehouse.temporary(spark)
    build_from_raw(warehouse, inputs.raw_trips(), inputs.factors())
    return Scope(warehouse=warehouse.root)


@pytest.mark.parametrize(
    "name", ["month_co2_profile", "enriched_null_audit", "top_carbon_trips_per_year"]
)
def test_warehouse_queries_match_sql_without_reading_input_tables(
    spark, awkward_tables, stored, name
):
    assert_same_rows(
        get_all_queries()[name](spark, "unread", stored),
        run_sql(get_sql(name), awkward_tables),
    )


def test_custom_years_and_limits_apply_to_batch_and_streaming_queries(spark, tmp_path):
    in_scope_trips = [
        trip("2025-03-01 08:00:00", miles=150),
        trip("2026-03-01 08:00:00", miles=10),
    ]
    input_dir = write_tables(tmp_path, [trip(), *in_scope_trips])
    scope = Scope(Years(2025, 2026), Limits(max_miles=200))
    monthly_df = carbon.month_of_year_co2_series(spark, input_dir, scope).filter(
        "total_co2_kgs > 0"
    )
    assert collect_sorted_tuples(monthly_df) == [("yellow_taxi", 3, "Mar", 64.0)]
    assert values(
        streams.stream_largest_trip(spark, input_dir, scope), "trip_distance_mi"
    ) == [10.0, 150.0]


def test_warehouse_queries_inherit_cleaning_limits(spark, warehouse, tmp_path):
    input_dir = write_tables(tmp_path / "tables", [trip(miles=150), trip(miles=10)])
    inputs = InputTables(spark, input_dir)
    scope = Scope(warehouse=warehouse.root)
    warehouse.raw_trips.overwrite(inputs.raw_trips())
    build_from_raw(
        warehouse, inputs.raw_trips(), inputs.factors(), Limits(max_miles=200)
    )
    for query in (carbon.co2_by_distance_band, traffic.zone_co2_ranking):
        assert sum(values(query(spark, input_dir, scope), "total_co2_kgs")) == 64.0
    with pytest.raises(ValueError, match="was cleaned with"):
        carbon.co2_by_distance_band(
            spark, input_dir, Scope(limits=Limits(50), warehouse=warehouse.root)
        )


def test_models_return_trips_without_prior_year_data(spark, tmp_path):
    input_dir = write_tables(tmp_path, [trip()])
    for query in (estimates.trip_duration_model, estimates.long_trip_classifier):
        assert len(query(spark, input_dir, Scope(Years(2024, 2024))).collect()) == 1


def test_docs_list_every_query():
    docs_text = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()
    assert re.findall(r"^### `(\w+)`$", docs_text, re.MULTILINE) == list(
        get_all_queries()
    )
