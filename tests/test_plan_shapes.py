"""Tests for the physical plan properties required to run at scale."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, greatest, lit, spark_partition_id

from tests.builders import make_factors_df, get_scanned_files, raw_trips, trip
from tests.comparison import assert_same_rows
from tripcarbon.domain import Years
from tripcarbon.operators import findings
from tripcarbon.operators.cleaning import clean
from tripcarbon.operators.enrichment import enrich, reported
from tripcarbon.operators.lookup import join_lookup
from tripcarbon.operators.salting import join_salted
from tripcarbon.queries import get_all_queries, carbon, hygiene, traffic
from tripcarbon.queries.scope import Trips
from tripcarbon.sources import scratch
from tripcarbon.sources.filesystem import FileSystem
from tripcarbon.sources.inputs import InputTables


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def count_plan_nodes(plan, name):
    return len(re.findall(rf"^\(\d+\) {name}\b", plan, re.MULTILINE))


def test_cleaning_reads_five_columns_and_shuffles_once(spark, small_tables, plan_of):
    plan = plan_of(Trips(spark, small_tables).clean())
    assert count_plan_nodes(plan, "Exchange") == 1
    assert [
        schema.count(":") for schema in re.findall(r"ReadSchema: struct<(.*)>", plan)
    ] == [5, 5]
    assert plan.count("LessThanOrEqual(trip_distance,100.0)") == 2


def test_year_filter_is_pushed_down_and_factors_are_broadcast(
    spark, small_tables, plan_of
):
    plan = plan_of(Trips(spark, small_tables).reported())
    assert "GreaterThanOrEqual(tpep_pickup_datetime,2015-01-01T00:00)" in plan
    assert (
        count_plan_nodes(plan, "BroadcastHashJoin"),
        count_plan_nodes(plan, "SortMergeJoin"),
    ) == (1, 0)


def test_co2_extremes_use_single_partition_pruned_scan(spark, warehouse, plan_of):
    raw_df = raw_trips(spark, [trip(), trip("2023-01-07 08:00:00")])
    warehouse.enriched_trips.overwrite(enrich(clean(raw_df), make_factors_df(spark)))
    extremes_df = findings.find_co2_extremes(
        reported(warehouse.enriched_in(Years(2024, 2024)))
    )
    assert count_plan_nodes(plan_of(extremes_df), "Scan") == 1
    assert ["source_year=2024" in file for file in get_scanned_files(extremes_df)] == [
        True
    ]


def test_enriching_stored_trips_shuffles_only_factors(spark, warehouse, plan_of):
    warehouse.clean_trips.overwrite(clean(raw_trips(spark, [trip()])))
    plan = plan_of(enrich(warehouse.clean_trips.read(), make_factors_df(spark)))
    assert [
        "fuel_type" in keys
        for keys in re.findall(r"Arguments: \w+partitioning(.*)", plan)
    ] == [True]


def test_largest_trip_query_avoids_sorting_and_shuffling_trips(
    spark, small_tables, plan_of
):
    plan = plan_of(get_all_queries()["largest_carbon_trip"](spark, small_tables))
    assert (
        count_plan_nodes(plan, "TakeOrderedAndProject"),
        count_plan_nodes(plan, "Sort"),
    ) == (2, 0)
    assert "partitioning(pickup_ts" not in plan


def test_stratified_sampling_reuses_exchange(spark, small_tables, plan_of):
    sample_df = get_all_queries()["stratified_trip_sample"](spark, small_tables)
    sample_df.collect()
    assert count_plan_nodes(plan_of(sample_df), "ReusedExchange") == 1


def test_top_trips_apply_partial_limit_before_shuffle(spark, small_tables, plan_of):
    assert "10, Partial" in plan_of(
        findings.get_top_trips_per_year(Trips(spark, small_tables).reported())
    )


@pytest.mark.parametrize(
    "name",
    [
        "cleaning_threshold_sensitivity",
        "vehicle_type_scenarios",
        "co2_with_dated_factors",
        "daily_co2_trend",
        "peak_concurrent_trips",
        "ride_pooling_savings",
        "stage_text_trips",
    ],
)
def test_plan_has_no_cross_join_python_udf_or_single_partition(
    spark, small_tables, plan_of, name
):
    plan = plan_of(get_all_queries()[name](spark, small_tables))
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython|SinglePartition", plan
    )
    assert name != "peak_concurrent_trips" or "Pandas" not in plan


def test_lookup_above_broadcast_threshold_uses_shuffle_join(
    spark, small_tables, plan_of
):
    trips_df = (
        Trips(spark, small_tables).raw().select("pu_location_id", "trip_distance")
    )
    zones_df = (
        InputTables(spark, small_tables)
        .zones()
        .withColumnRenamed("location_id", "pu_location_id")
    )
    shuffle_join_df = join_lookup(
        trips_df, zones_df, ["pu_location_id"], broadcast_bytes=100
    )
    assert count_plan_nodes(plan_of(shuffle_join_df), "BroadcastExchange") == 0
    assert_same_rows(
        shuffle_join_df, join_lookup(trips_df, zones_df, ["pu_location_id"])
    )


def test_salted_join_spreads_hot_key_across_partitions(
    spark, settings, many_partitions
):
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    skewed_df = spark.range(6_000).withColumn(
        "key", greatest(col("id") - 4_000, lit(0))
    )
    lookup_df = spark.range(1_000).select(
        col("id").alias("key"), lit("found").alias("value")
    )
    joined_df = join_salted(skewed_df, lookup_df, ["key"], "id", "left")
    assert_same_rows(joined_df, skewed_df.join(lookup_df, "key", "left"))
    assert (
        max(
            row["count"]
            for row in joined_df.groupBy(spark_partition_id()).count().collect()
        )
        < 2_000
    )


def test_scratch_tables_are_deleted_on_context_exit(spark):
    with scratch.ScratchSpace(spark) as scratch_space:
        file = scratch_space.keep(spark.range(3)).inputFiles()[0]
    assert not FileSystem(spark, file).exists(file)


def test_materialize_writes_to_shared_folder(spark):
    files = scratch.materialize(spark.range(3)).inputFiles()
    assert files and all(scratch.get_shared_folder(spark) in file for file in files)


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


@pytest.fixture
def writes(monkeypatch, plan_of):
    """Capture the physical plan of every Parquet write, keyed by output path."""
    plans = {}
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, path, **options):
        plans[path] = plan_of(writer._df)
        original_write(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return plans


def test_report_shuffles_trips_only_for_cleaning(spark, small_tables, writes):
    carbon.carbon_findings_report(spark, small_tables)
    (plan,) = (plan for path, plan in writes.items() if "/enriched_trips/" in path)
    shuffles = [
        keys
        for keys in re.findall(r"Arguments: \w+partitioning(.*)", plan)
        if "fuel_type" not in keys
    ]
    assert ["pickup_ts" in keys for keys in shuffles] == [True]


@pytest.mark.parametrize(
    "query",
    [
        carbon.trip_co2_percentiles,
        traffic.speed_outlier_trips,
        traffic.clipped_hourly_speed,
    ],
)
def test_materialized_trips_are_deleted_before_query_returns(
    spark, small_tables, writes, query
):
    result_df = query(spark, small_tables)
    (scratch_path,) = (
        path for path, plan in writes.items() if "yellow_tripdata" in plan
    )
    assert not FileSystem(spark, scratch_path).exists(scratch_path)
    assert result_df.collect()


def test_near_duplicate_query_scans_once_and_deduplicates_before_joins(
    spark, small_tables, writes, plan_of
):
    final_plan = plan_of(hygiene.near_duplicate_clusters(spark, small_tables))
    (plan,) = (
        plan for plan in [*writes.values(), final_plan] if "yellow_tripdata" in plan
    )
    assert (
        count_plan_nodes(plan, "Scan"),
        count_plan_nodes(plan, r"\w+Join"),
        count_plan_nodes(plan, "HashAggregate") >= 2,
    ) == (2, 0, True)
