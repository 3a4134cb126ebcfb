import itertools
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from tests.builders import (
    make_arrow_table,
    make_factors_df,
    make_fleet_table,
    raw_trips,
    make_text_line,
    trip,
    collect_sorted_tuples,
    values,
    write_tables,
)
from tests.comparison import assert_same_rows, run_sql
from tripcarbon.domain import FLEET_MONTH_KEY, FLEETS
from tripcarbon.plans.enrich import build_from_raw
from tripcarbon.queries import get_sql
from tripcarbon.sources import schemas
from tripcarbon.sources.inputs import InputTables
from tripcarbon.sources.table import StoredTable
from tripcarbon.streaming import demand, jobs, runner


@pytest.fixture
def deliver(spark, warehouse, tmp_path):
    """Return a helper that writes rows to the inbox, runs a job until it catches up and reads its output table."""
    lookups = InputTables(spark, write_tables(tmp_path / "tables", []))
    file_ids = itertools.count()
    (tmp_path / "inbox").mkdir()

    def run_job(job, trips=(), lines=()):
        tables_by_source = {
            "text": make_arrow_table(list(lines), schemas.TEXT_TRIPS),
            **{f: make_fleet_table(trips, f) for f in FLEETS},
        }
        for name, arrow_table in tables_by_source.items():
            if arrow_table.num_rows:
                (tmp_path / "inbox" / name).mkdir(exist_ok=True)
                pq.write_table(
                    arrow_table, tmp_path / "inbox" / name / f"{next(file_ids)}.parquet"
                )
        runner.await_all_queries(
            jobs.start_job(
                job,
                jobs.read_input_stream(spark, job, str(tmp_path / "inbox")),
                warehouse,
                lookups,
            )
        )
        return warehouse.table(job).read()

    return run_job


def inject_failure_after_publish(monkeypatch, table_name):
    """Raise after a batch is published to the table but before Spark commits it to the checkpoint."""
    original_publish = StoredTable._publish

    def publish_and_crash(table, *args):
        original_publish(table, *args)
        if Path(table.path).name == table_name and table.holds_batch(0):
            raise ConnectionError("made-up crash")

    monkeypatch.setattr(StoredTable, "_publish", publish_and_crash)


def test_late_duplicates_are_dropped_and_bad_timestamps_cause_no_data_loss(deliver):
    deliver(
        "enriched_trips",
        [trip("2015-01-01 00:00:00"), trip("2079-01-01 00:00:00"), trip(None)],
    )
    enriched_df = deliver(
        "enriched_trips",
        [trip("2015-01-01 00:00:00"), trip(None), trip("2002-01-01 00:00:00")],
    )
    assert values(enriched_df, "trip_year") == [None, 2002, 2015, 2079]


@pytest.mark.parametrize(
    ("job", "column", "expected"),
    [
        ("enriched_trips", "trip_distance_mi", [1.0, 2.0]),
        ("monthly_totals", "trip_count", [2]),
        ("breach_counts", "row_count", [3]),
        ("zone_spells", "row_count", [3]),
    ],
)
def test_batch_replay_after_crash_is_idempotent(
    deliver, monkeypatch, job, column, expected
):
    with monkeypatch.context() as patched, pytest.raises(
        StreamingQueryException, match="made-up crash"
    ):
        inject_failure_after_publish(patched, job)
        deliver(job, [trip(miles=1)])
    assert values(deliver(job, [trip(miles=1), trip(miles=2)]), column) == expected


def test_monthly_totals_recover_from_crash_after_counted_trips_commit(
    deliver, monkeypatch
):
    with monkeypatch.context() as patched, pytest.raises(
        StreamingQueryException, match="made-up crash"
    ):
        inject_failure_after_publish(patched, "counted_trips")
        deliver("monthly_totals", [trip(), trip()])
    assert collect_sorted_tuples(
        deliver("monthly_totals"), "trip_count", "total_co2_kgs"
    ) == [(1, 0.8)]


def test_crash_between_dead_letter_and_accepted_writes_creates_no_duplicates(
    deliver, warehouse, monkeypatch
):
    with monkeypatch.context() as patched, pytest.raises(
        StreamingQueryException, match="made-up crash"
    ):
        inject_failure_after_publish(patched, "dead_letters")
        deliver(
            "accepted_lines",
            lines=[
                make_text_line(1),
                make_text_line(2, trip_distance=" far ", remark="a,\nb"),
            ],
        )
    assert collect_sorted_tuples(
        deliver("accepted_lines"), "line_id", "trip_distance_mi"
    ) == [(1, 2.5)]
    dead_letters_df = warehouse.table("dead_letters").read()
    assert collect_sorted_tuples(
        dead_letters_df, "line_id", "trip_distance", "remark", "outcome"
    ) == [(2, " far ", "a,\nb", "unreadable")]


def test_late_row_merges_two_sessions_across_year_boundary(deliver):
    session_start = datetime(2023, 12, 31, 23, 45)
    session_end = datetime(2024, 1, 1, 0, 5)
    trip_after_gap = trip("2024-01-01 00:15:00.000001")
    separate_df = deliver(
        "zone_spells",
        [
            trip(session_start),
            trip(session_start),
            trip(session_end),
            trip(session_end),
            trip_after_gap,
        ],
    )
    assert collect_sorted_tuples(demand.busy_spells(separate_df)) == []
    merged_df = deliver("zone_spells", [trip("2023-12-31 23:55:00", fleet="green")])
    assert collect_sorted_tuples(demand.busy_spells(merged_df)) == [
        (1, session_start, session_end, 5, 10.0)
    ]


def test_untimely_rows_are_counted_and_quarantined(deliver, warehouse):
    trips = [trip("2024-02-07 08:00:00", source_month=month) for month in (1, 2, 3, 4)]
    assert collect_sorted_tuples(deliver("daily_totals", [*trips, trip(None)])) == [
        ("yellow", date(2024, 2, 7), 2, 1, 1, 4.0)
    ]
    quarantined_rows = collect_sorted_tuples(
        warehouse.table("untimely_rows").read(), "timeliness", "source_month"
    )
    assert quarantined_rows == [("future", 1), ("late", 4), ("undated", 1)]


def test_stream_can_append_to_table_built_by_batch_job(spark, deliver, warehouse):
    build_from_raw(warehouse, raw_trips(spark, [trip(miles=1)]), make_factors_df(spark))
    assert values(
        deliver("enriched_trips", [trip(miles=1), trip(miles=2)]), "trip_distance_mi"
    ) == [1.0, 2.0]


def test_starting_job_preserves_session_config(spark, deliver):
    original_conf = dict(spark.conf.getAll)
    assert deliver("monthly_totals").isEmpty()
    assert dict(spark.conf.getAll) == original_conf


def test_source_year_and_month_are_parsed_from_file_name(deliver, tmp_path):
    arrow_table = make_arrow_table([trip()], schemas.MONTHLY_FILE["green"])
    inbox = tmp_path / "inbox" / "green"
    inbox.mkdir(parents=True)
    pq.write_table(arrow_table, inbox / "green_tripdata_2024-03.parquet")
    assert collect_sorted_tuples(
        deliver("breach_counts"), *FLEET_MONTH_KEY, "row_count"
    ) == [("green", 2024, 3, 1)]
    pq.write_table(arrow_table, inbox / "unnamed.parquet")
    with pytest.raises(StreamingQueryException, match="No source year and month"):
        deliver("breach_counts")


@pytest.mark.parametrize(
    ("job", "result_of", "statement"),
    [
        ("monthly_totals", lambda df: df, "stream_monthly_co2_upsert"),
        ("zone_spells", demand.busy_spells, "stream_zone_busy_spells"),
    ],
)
def test_results_are_independent_of_arrival_order(
    spark, warehouse, awkward_tables, job, result_of, statement
):
    inputs = InputTables(spark, awkward_tables)
    batch_key = pmod(F.hash("source_month", "do_location_id", "vendor_id"), lit(2))
    runner.replay_batches(
        inputs.raw_trips(),
        batch_key,
        lambda stream_df: jobs.start_job(job, stream_df, warehouse, inputs),
    )
    assert_same_rows(
        result_of(warehouse.table(job).read()),
        run_sql(get_sql(statement), awkward_tables),
    )
