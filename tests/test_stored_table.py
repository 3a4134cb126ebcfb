from pathlib import Path

import pyarrow.dataset as ds
import pytest
from pyspark.sql.functions import col, lit, raise_error, when

from tests.builders import get_scanned_files, collect_sorted_tuples
from tripcarbon.sources.filesystem import FileSystem
from tripcarbon.sources.literals import create_literal_df
from tripcarbon.sources.table import StoredTable

INITIAL_ROWS = [
    (1, "green", None),
    (2, "green", 2024),
    (3, "yellow", 2023),
    (4, "yellow", 2024),
]
YELLOW_2024 = [{"fleet": "yellow", "year": 2024}]


@pytest.fixture
def rows(spark):
    return lambda *records: create_literal_df(
        spark, records, "miles int, fleet string, year int"
    )


@pytest.fixture
def table(spark, tmp_path, rows):
    stored_table = StoredTable(spark, str(tmp_path / "a table"), ["fleet", "year"])
    stored_table.overwrite(rows(*INITIAL_ROWS))
    return stored_table


def list_change_files(table):
    return {file.name for file in Path(table.path, "_changes").rglob("*.parquet")}


def test_missing_table_raises_and_empty_table_preserves_schema(spark, tmp_path, rows):
    table = StoredTable(spark, str(tmp_path), ["fleet"])
    with pytest.raises(FileNotFoundError):
        table.read()
    table.create(rows().schema)
    assert collect_sorted_tuples(table.read()) == []
    table.overwrite(rows())
    assert (table.read().dtypes, collect_sorted_tuples(table.read())) == (
        rows().dtypes,
        [],
    )


def test_replace_can_read_and_overwrite_same_partition(table):
    original_files = set(table.read().inputFiles())
    table.replace(
        table.read(YELLOW_2024).withColumn("miles", col("miles") * 10), YELLOW_2024
    )
    assert collect_sorted_tuples(table.read()) == [
        *INITIAL_ROWS[:3],
        (40, "yellow", 2024),
    ]
    assert len(original_files & set(table.read().inputFiles())) == 3


def test_replace_can_clear_or_add_partitions_at_any_level(table, rows):
    table.replace(
        rows((5, "yellow", 2025)), [{"fleet": "green", "year": None}, {"year": 2025}]
    )
    assert collect_sorted_tuples(table.read()) == [
        *INITIAL_ROWS[1:],
        (5, "yellow", 2025),
    ]
    table.replace(rows(), [{"fleet": "yellow"}])
    assert collect_sorted_tuples(table.read()) == [(2, "green", 2024)]


def test_read_prunes_partitions(table):
    pruned_df = table.read([{"year": 2024}, {"fleet": "green"}])
    assert (collect_sorted_tuples(pruned_df), len(get_scanned_files(pruned_df))) == (
        [*INITIAL_ROWS[:2], INITIAL_ROWS[3]],
        3,
    )
    assert (
        collect_sorted_tuples(table.read([{"year": None, "fleet": "green"}]))
        == INITIAL_ROWS[:1]
    )
    assert (
        collect_sorted_tuples(table.read([]))
        == collect_sorted_tuples(table.read([{"year": 1999}]))
        == []
    )


def test_skewed_partition_is_written_by_multiple_tasks(spark, table, many_partitions):
    skewed_df = spark.range(0, 800, numPartitions=8).selectExpr(
        "int(id) AS miles", "'yellow' AS fleet", "2024 AS year"
    )
    table.overwrite(skewed_df)
    assert (table.read().count(), 1 < len(table.read().inputFiles()) <= 4) == (
        800,
        True,
    )


def test_skewed_partition_writers_scale_with_shuffle_partitions(
    spark, table, settings, many_partitions
):
    settings("spark.sql.shuffle.partitions", "96")
    skewed_df = spark.range(0, 800, numPartitions=24).selectExpr(
        "int(id) AS miles", "'yellow' AS fleet", "2024 AS year"
    )
    table.overwrite(skewed_df)
    assert 8 < len(table.read().inputFiles()) <= 12


def test_failed_write_preserves_existing_rows_and_removes_staged_files(spark, table):
    miles = (
        when(col("id") < 500, col("id"))
        .otherwise(raise_error("made-up failure"))
        .cast("int")
    )
    failing_df = spark.range(0, 1000, numPartitions=1).select(
        miles, lit("yellow"), lit(2024)
    )
    with pytest.raises(Exception, match="made-up failure"):
        table.replace(
            failing_df.toDF("miles", "fleet", "year"), YELLOW_2024, clustered=True
        )
    assert collect_sorted_tuples(table.read()) == INITIAL_ROWS
    assert list_change_files(table) == set()


def test_rejects_writes_with_mismatched_partitions_or_schema(table, rows):
    with pytest.raises(Exception, match="outside the partitions"):
        table.replace(rows((9, "green", 2024)), YELLOW_2024)
    with pytest.raises(ValueError, match="has the columns"):
        table.append(rows((9, "green", 2024)).withColumn("miles", lit("nine")))
    with pytest.raises(ValueError, match="is divided by"):
        table.replace(rows(), [{"miles": 1}])
    assert collect_sorted_tuples(table.read()) == INITIAL_ROWS
    assert list_change_files(table) == set()


@pytest.mark.parametrize("renames", range(7))
def test_replace_is_atomic_when_interrupted_between_renames(
    spark, table, rows, monkeypatch, renames
):
    original_move = FileSystem.move
    allowed_moves = iter(range(renames))

    def move_or_interrupt(*args):
        if next(allowed_moves, None) is None:
            raise KeyboardInterrupt
        original_move(*args)

    new_rows = [(8, "green", 2024), (9, "yellow", 2024)]
    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr(FileSystem, "move", move_or_interrupt)
        table.replace(rows(*new_rows), [{"year": 2024}], batch_id=0)

    reopened_table = StoredTable(spark, table.path, table.partition_by)
    expected = (
        ([*INITIAL_ROWS[::2], *new_rows], True) if renames else (INITIAL_ROWS, False)
    )
    assert (
        collect_sorted_tuples(reopened_table.read()),
        reopened_table.holds_batch(0),
    ) == expected


def test_external_parquet_readers_see_only_current_rows(spark, table, rows):
    rows((7, "green", 2024)).write.partitionBy("fleet", "year").parquet(
        f"{table.path}/_changes/abandoned/new"
    )
    table.append(rows((8, "green", 2024)))
    table.replace(rows((9, "yellow", 2024)), YELLOW_2024)
    assert collect_sorted_tuples(spark.read.parquet(table.path)) == [
        *INITIAL_ROWS[:3],
        (8, "green", 2024),
        (9, "yellow", 2024),
    ]
    assert sorted(ds.dataset(table.path).to_table()["miles"].to_pylist()) == [
        1,
        2,
        3,
        8,
        9,
    ]


def test_overwrite_archives_replaced_files(table, rows):
    replaced_files = {Path(file).name for file in table.read().inputFiles()}
    table.overwrite(rows((9, "green", 2024)))
    assert (collect_sorted_tuples(table.read()), list_change_files(table)) == (
        [(9, "green", 2024)],
        replaced_files,
    )


def test_table_metadata_size_is_constant_across_batches(table, rows):
    metadata_sizes = set()
    for batch_id in range(3):
        table.append(rows((5, "yellow", 2024)), batch_id=batch_id)
        metadata_sizes.add(Path(table.path, "_table.json").stat().st_size)
    assert (len(metadata_sizes), table.read().count()) == (1, 7)


def test_supports_partition_values_that_need_path_escaping(table, rows):
    special_char_partition = [{"fleet": "a/b=c %"}]
    for miles in (8, 9):
        table.replace(rows((miles, "a/b=c %", 2024)), special_char_partition)
    assert collect_sorted_tuples(table.read(special_char_partition)) == [
        (9, "a/b=c %", 2024)
    ]


def test_upsert_matches_null_keys_and_records_last_batch_id(table, rows):
    table.upsert(
        rows((7, "green", None), (8, "blue", 2024)), ["fleet", "year"], batch_id=3
    )
    table.append(rows())
    assert collect_sorted_tuples(table.read()) == [
        *INITIAL_ROWS[1:],
        (7, "green", None),
        (8, "blue", 2024),
    ]
    assert [table.holds_batch(batch_id) for batch_id in (2, 3, 4)] == [
        True,
        True,
        False,
    ]
