"""Compare every query that has a SQL equivalent against DuckDB's result."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.comparison import assert_same_rows, run_sql
from tripcarbon.queries import get_all_queries, has_sql, get_sql

QUERIES = get_all_queries()
SQL_NAME_BY_QUERY = {
    **{name: name for name in QUERIES if has_sql(name)},
    "export_enriched_csv": "enrich_trips",
    "stream_enrich_trips": "enrich_trips",
}
CORE_QUERIES = [
    "summarize_raw_trips",
    "verify_clean_tables",
    "enrich_trips",
    "carbon_findings_report",
    "carbon_findings_single_year",
    "monthly_co2_series",
    "stage_text_trips",
]
SLICED_QUERIES = [
    "trip_co2_percentiles",
    "co2_concentration_deciles",
    "distance_drift_by_year",
    "peak_concurrent_trips",
    "ride_pooling_savings",
]


@pytest.fixture(scope="module")
def answers(request, spark, awkward_tables, small_tables):
    """Run the selected queries in Spark and DuckDB, using threads because queries this small mostly wait."""
    input_dirs = {"awkward": awkward_tables, "ten_years": small_tables}
    cases = [
        item.callspec.params
        for item in request.session.items
        if "answers" in item.fixturenames
    ]

    def run_case(name, tables):
        return QUERIES[name](spark, input_dirs[tables]).toArrow(), run_sql(
            get_sql(SQL_NAME_BY_QUERY[name]), input_dirs[tables]
        )

    with ThreadPoolExecutor(4) as pool:
        return {
            (case["name"], case["tables"]): pool.submit(run_case, **case)
            for case in cases
        }


@pytest.mark.parametrize(
    "name", ["conform_trip_layouts", "stage_text_trips", "monthly_fleet_comparison"]
)
def test_matches_sql_with_ansi_disabled_and_different_time_zone(
    spark, settings, awkward_tables, name
):
    settings("spark.sql.ansi.enabled", "false")
    settings("spark.sql.session.timeZone", "Asia/Kathmandu")
    assert_same_rows(
        QUERIES[name](spark, awkward_tables), run_sql(get_sql(name), awkward_tables)
    )


@pytest.mark.parametrize("name", SLICED_QUERIES)
def test_matches_sql_when_groups_span_partitions_and_batches(
    spark, many_partitions, small_batches, awkward_tables, name
):
    assert_same_rows(
        QUERIES[name](spark, awkward_tables), run_sql(get_sql(name), awkward_tables)
    )
