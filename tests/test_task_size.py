"""Tests that tables far above the target task size are split across many tasks, even with few shuffle partitions set."""

from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import (
    assert_true,
    col,
    day,
    input_file_name,
    monotonically_increasing_id,
    spark_partition_id,
)

from tests.builders import (
    EMISSION_FACTORS,
    make_fleet_table,
    trip,
    collect_sorted_tuples,
    write_tables,
)
from tripcarbon.domain import LAST_YEAR
from tripcarbon.operators import quality
from tripcarbon.operators.ranks import rank_distinct_values
from tripcarbon.plans import clean, enrich, repair, stages
from tripcarbon.sources.inputs import InputTables
from tripcarbon.sources.task_size import TASK_BYTES_SETTING, bounded_tasks
from tripcarbon.streaming import runner

NUM_TRIPS = 4_000
MAX_ROWS_PER_TASK = NUM_TRIPS // 4


@pytest.fixture
def inputs(spark, tmp_path, settings):
    settings("spark.sql.shuffle.partitions", "2")
    spark.conf.set(TASK_BYTES_SETTING, "12k")
    trips = [
        trip(datetime(2024, 1, 1) + timedelta(minutes=7 * n), miles=1 + n / 100)
        for n in range(NUM_TRIPS)
    ]
    revision = {
        **EMISSION_FACTORS[0],
        "revision_id": 1,
        "effective_from": date(2024, 1, 1),
        "co2_grams_per_mile": 1_000,
    }
    input_dir = write_tables(tmp_path / "inputs", [], emission_revisions=[revision])
    pq.write_table(
        make_fleet_table(trips, "yellow"),
        f"{input_dir}/yellow_tripdata.parquet",
        row_group_size=400,
    )
    yield InputTables(spark, input_dir)
    spark.conf.unset(TASK_BYTES_SETTING)


def assert_no_skew(df, by=input_file_name):
    row_counts = [
        row["count"]
        for row in df.select(by().alias("part")).groupBy("part").count().collect()
    ]
    assert sum(row_counts) == NUM_TRIPS
    assert max(row_counts) <= MAX_ROWS_PER_TASK


def test_bounded_tasks_keeps_stricter_settings_and_restores_config_on_failure(
    spark, inputs, settings
):
    settings("spark.sql.files.maxPartitionBytes", "1k")
    conf_keys = ["spark.sql.files.maxPartitionBytes", "spark.sql.shuffle.partitions"]
    with pytest.raises(KeyboardInterrupt), bounded_tasks(inputs.raw_trips()):
        max_partition_bytes, shuffle_partitions = map(spark.conf.get, conf_keys)
        raise KeyboardInterrupt
    assert max_partition_bytes == "1k" and int(shuffle_partitions) > 8
    assert [spark.conf.get(key) for key in conf_keys] == ["1k", "2"]


def test_running_totals_use_bounded_tasks(inputs):
    ranked_df = rank_distinct_values(inputs.raw_trips(), ["fleet"], "pickup_ts")
    assert [
        rows_before
        for _, rows_before in collect_sorted_tuples(
            ranked_df, "pickup_ts", "rows_before"
        )
    ] == list(range(NUM_TRIPS))
    assert_no_skew(ranked_df.filter("rows_before >= 0"), by=spark_partition_id)


def test_replay_writes_batches_in_bounded_tasks(inputs, warehouse):
    table = warehouse.table("arrived")

    def record_file_paths(stream_df):
        return [
            runner.start_append_query(stream_df.select("_metadata.file_path"), table)
        ]

    runner.replay_batches(inputs.raw_trips(), day("pickup_ts") % 2, record_file_paths)
    assert_no_skew(table.read(), by=lambda: col("file_path"))


def test_incremental_append_uses_bounded_tasks(inputs, warehouse):
    clean.store_clean_trips(
        warehouse, inputs.raw_trips().filter("day(pickup_ts) <= 10")
    )
    clean.append_delivery(warehouse, inputs.raw_trips().filter("day(pickup_ts) >= 10"))
    assert_no_skew(warehouse.clean_trips.read())


def test_cleaning_uses_bounded_tasks_and_sorts_each_file_by_pickup(inputs, warehouse):
    clean.store_clean_trips(warehouse, inputs.raw_trips().union(inputs.raw_trips()))
    assert_no_skew(warehouse.clean_trips.read())
    for file in warehouse.clean_trips.read().inputFiles():
        pickups = (
            pq.ParquetFile(file.removeprefix("file://")).read()["pickup_ts"].to_pylist()
        )
        assert pickups == sorted(pickups)


def test_corrupt_year_is_rebuilt_in_bounded_tasks(inputs, warehouse):
    clean.store_clean_trips(warehouse, inputs.raw_trips())
    clean.store_factors(warehouse, inputs.factors())
    Path(
        warehouse.clean_trips.read().inputFiles()[0].removeprefix("file://")
    ).write_text("made-up damage")
    repair.repair_tables(warehouse, inputs.raw_trips(), inputs.factors(), LAST_YEAR)
    assert_no_skew(warehouse.clean_trips.read())


def test_duplicate_check_uses_bounded_tasks(inputs, warehouse, monkeypatch):
    original_count_copies = quality.count_copies
    task_row_index = monotonically_increasing_id() % 2**33
    within_limit = assert_true(task_row_index < MAX_ROWS_PER_TASK).isNull()
    monkeypatch.setattr(
        quality,
        "count_copies",
        lambda trips: original_count_copies(trips.filter(within_limit)).filter(
            within_limit
        ),
    )
    report_df = clean.build_clean_tables(
        warehouse, inputs.raw_trips(), inputs.factors(), LAST_YEAR
    )
    assert (
        collect_sorted_tuples(
            report_df.filter("table_name = 'yellow_2024'"), "violations"
        )
        == [(0,)] * 7
    )


def test_enrichment_uses_bounded_tasks(inputs, warehouse):
    enrich.build_from_raw(warehouse, inputs.raw_trips(), inputs.factors())
    assert_no_skew(warehouse.enriched_trips.read())


def test_pipeline_stages_use_bounded_tasks(inputs, warehouse):
    for stage in ("load", "clean", "enrich"):
        stages.run_stage(
            warehouse, stages.RunSettings(inputs.folder, years=LAST_YEAR), stage
        )
    assert_no_skew(warehouse.clean_trips.read())
    assert_no_skew(warehouse.enriched_trips.read())


def test_co2_restatement_uses_bounded_tasks(inputs, warehouse):
    enrich.build_from_raw(warehouse, inputs.raw_trips(), inputs.factors())
    enrich.restate(warehouse, inputs.revisions(), date(2024, 12, 31), LAST_YEAR)
    assert_no_skew(
        warehouse.enriched_trips.read().filter("trip_co2_kgs = trip_distance_mi")
    )


def test_skewed_month_is_loaded_in_bounded_tasks(inputs, warehouse):
    stages.run_stage(
        warehouse, stages.RunSettings(inputs.folder, years=LAST_YEAR), "load"
    )
    assert_no_skew(warehouse.raw_trips.read())
