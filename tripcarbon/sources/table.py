"""Plain Parquet tables with atomic writes.

Spark's overwrite mode deletes before it writes, and dynamic partition overwrite neither clears a partition
nor detects a replayed batch. Data is therefore written to a hidden staging directory and renamed into place
only once the write is complete::

    clean_trips/
        fleet=yellow/source_year=2024/part-00000.parquet
        _table.json     table metadata: the schema and the last committed streaming batch ID
        _swap.json      pending commit; exists only during the renames, so the next caller can complete them
        _changes/       staged writes and replaced files; ignored by readers

Any Parquet reader can read the directory. A job needs exclusive access to a table while modifying it.
"""

import json
import uuid
from collections import defaultdict
from collections.abc import Mapping, Sequence
from contextlib import nullcontext
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_contains,
    from_json,
    lit,
    min_by,
    spark_partition_id,
    struct,
)
from pyspark.sql.types import StructType

from tripcarbon.sources.filesystem import FileSystem
from tripcarbon.sources.task_size import bounded_tasks

# Values for some of a table's partition columns, such as {"source_year": 2024}.
Partition = Mapping[str, object]

WHOLE_TABLE: Sequence[Partition] = ({},)
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# At this ratio, a partition holding a third of all rows sends each writer less than three tasks' worth of data.
_TASKS_PER_WRITER = 8


def get_partitions(df: DataFrame, columns: Sequence[str]) -> list[Partition]:
    """Collect the distinct partition values in ``df``. The result is bounded by the table's partition count."""
    return [row.asDict() for row in df.select(*columns).distinct().collect()]


class StoredTable:
    """A directory of Parquet files, optionally partitioned by ``partition_by``.

    Writes to a partitioned table shuffle the rows to balance file sizes. Pass ``clustered`` to skip the
    shuffle when tasks are already balanced and each holds only a few partitions. Clustered data is computed
    and written under ``bounded_tasks``.
    Streaming writers pass their ``batch_id`` and call ``holds_batch`` to detect a replayed batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Sequence[str] = (),
        *,
        writers_per_partition: int = 4,
    ) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self.partition_by = list(partition_by)
        self._writers_per_partition = writers_per_partition
        self._files = FileSystem(spark, self.path)
        self._note_file, self._swap_file = (
            f"{self.path}/_table.json",
            f"{self.path}/_swap.json",
        )

    def exists(self) -> bool:
        """Return whether the table has been committed, even if it is empty."""
        return bool(self._note())

    def read(
        self, partitions: Sequence[Partition] = WHOLE_TABLE, **options: bool
    ) -> DataFrame:
        """Read the table, or only ``partitions``. The result can feed a write to the table but is invalid after one."""
        if not (metadata := self._note()):
            raise FileNotFoundError(f"No table has been published at {self.path}")
        schema = StructType.fromJson(metadata["schema"])
        df = self.spark.read.load(self.path, "parquet", schema, **options).select(
            schema.names
        )
        return (
            df
            if {} in partitions
            else df.filter(build_partition_filter(partitions, schema))
        )

    def read_surviving(self) -> DataFrame:
        """Read the table, skipping corrupt and missing files. Intended for validation checks."""
        return self.read(ignoreCorruptFiles=True, ignoreMissingFiles=True)

    def holds_batch(self, batch_id: int) -> bool:
        """Return whether this streaming batch, or a later one, has been committed."""
        return batch_id <= self._note().get("batch_id", -1)

    def create(self, schema: StructType) -> None:
        """Create an empty table if it does not already exist."""
        if not self.exists():
            self._publish(_new_change_path(), schema, [], None)

    def overwrite(
        self, df: DataFrame, *, clustered: bool = False, batch_id: int | None = None
    ) -> None:
        """Overwrite the table's data and schema with ``df``."""
        self._publish(
            self._write(df, clustered, WHOLE_TABLE), df.schema, WHOLE_TABLE, batch_id
        )

    def append(
        self, df: DataFrame, *, clustered: bool = False, batch_id: int | None = None
    ) -> None:
        """Append ``df``, which must match the table's schema, without rewriting existing rows."""
        df = self._in_stored_layout(df)
        self._publish(self._write(df, clustered, WHOLE_TABLE), df.schema, [], batch_id)

    def replace(
        self,
        df: DataFrame,
        partitions: Sequence[Partition],
        *,
        clustered: bool = False,
        batch_id: int | None = None,
    ) -> None:
        """Overwrite ``partitions`` with ``df``, leaving all other partitions untouched.

        A listed partition with no rows in ``df`` is cleared. A row outside ``partitions`` raises ``ValueError``.
        """
        if unknown_columns := {
            name for partition in partitions for name in partition
        } - set(self.partition_by):
            raise ValueError(
                f"{self.path} is divided by {self.partition_by}, not by {sorted(unknown_columns)}"
            )
        df = self._in_stored_layout(df)
        self._publish(
            self._write(df, clustered, partitions), df.schema, partitions, batch_id
        )

    def upsert(
        self, df: DataFrame, keys: Sequence[str], *, batch_id: int | None = None
    ) -> None:
        """Insert or update one row per key. This rewrites the whole table, so it is intended for summary tables."""
        if self.exists():
            combined = df.withColumn("_age", lit(0)).unionByName(
                self.read().withColumn("_age", lit(1))
            )
            latest_row = min_by(struct(*df.columns), "_age").alias("newest")
            df = combined.groupBy(*keys).agg(latest_row).select("newest.*")
        self.overwrite(df, batch_id=batch_id)

    def _in_stored_layout(self, df: DataFrame) -> DataFrame:
        if not (metadata := self._note()):
            return df
        table_dtypes = {
            field.name: field.dataType.simpleString()
            for field in StructType.fromJson(metadata["schema"])
        }
        if dict(df.dtypes) != table_dtypes:
            raise ValueError(
                f"{self.path} has the columns {table_dtypes}, not {dict(df.dtypes)}"
            )
        return df.select(*table_dtypes)

    def _write(
        self, df: DataFrame, clustered: bool, partitions: Sequence[Partition]
    ) -> str:
        """Write ``df`` to a new staging directory and return its relative path. A failed write is cleaned up."""
        if self.partition_by and not clustered:
            # Spread rows from different tasks across several writers, scaling with the job's parallelism.
            num_tasks = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
            writer_id = spark_partition_id() % max(
                self._writers_per_partition, num_tasks // _TASKS_PER_WRITER
            )
            df = (
                df.withColumn("_writer", writer_id)
                .hint("rebalance", *self.partition_by, "_writer")
                .drop("_writer")
            )
        change_dir = _new_change_path()
        try:
            with bounded_tasks(df) if clustered else nullcontext():
                df.write.parquet(
                    f"{self.path}/{change_dir}/new", partitionBy=self.partition_by
                )
            if unmatched := self._divide(f"{self.path}/{change_dir}/new", partitions)[
                1
            ]:
                raise ValueError(
                    f"Rows for {self.path} lie outside the partitions being replaced: {unmatched}"
                )
        except Exception:
            self._files.discard(f"{self.path}/{change_dir}")
            raise
        return change_dir

    def _publish(
        self,
        change_dir: str,
        schema: StructType,
        partitions: Sequence[Partition],
        batch_id: int | None,
    ) -> None:
        """Commit a staged write, replacing ``partitions``. It is committed as soon as ``_swap.json`` is in place."""
        last_batch_id = self._note().get("batch_id", -1)
        commit = {
            "schema": schema.jsonValue(),
            "batch_id": last_batch_id if batch_id is None else batch_id,
            "change": change_dir,
            "replaces": self._divide(self.path, partitions)[0],
        }
        self._files.write_text(
            f"{self.path}/{change_dir}/swap.json", json.dumps(commit)
        )
        self._files.move(f"{self.path}/{change_dir}/swap.json", self._swap_file)
        self._finish_swap()
        self._files.discard(f"{self.path}/{change_dir}/new")

    def _finish_swap(self) -> None:
        """Apply the remaining renames of the pending commit."""
        commit = json.loads(self._files.read_text(self._swap_file))
        change_path = f"{self.path}/{commit['change']}"
        for name in commit["replaces"]:
            if not self._files.exists(f"{change_path}/old/{name}"):
                self._files.move(f"{self.path}/{name}", f"{change_path}/old/{name}")
        self._files.move_into(f"{change_path}/new", self.path)
        if self._files.exists(self._note_file):
            self._files.move(self._note_file, f"{change_path}/old/_table.json")
        self._files.move(self._swap_file, self._note_file)

    def _note(self) -> dict:
        """Complete any interrupted commit, then return the table metadata (empty if the table does not exist)."""
        if self._files.exists(self._swap_file):
            self._finish_swap()
        return (
            json.loads(self._files.read_text(self._note_file))
            if self._files.exists(self._note_file)
            else {}
        )

    def _divide(
        self, folder: str, partitions: Sequence[Partition]
    ) -> tuple[list[str], list[str]]:
        """Return the highest-level paths under ``folder`` that are fully inside, and fully outside, ``partitions``."""
        matched, unmatched = [], []
        for name in self._files.names(folder):
            column, _, value = unquote(name).partition("=")
            matching_specs = [
                spec
                for spec in partitions
                if column not in spec or _format_partition_value(spec[column]) == value
            ]
            child_specs = [
                {key: spec[key] for key in spec if key != column}
                for spec in matching_specs
            ]
            if {} in child_specs:
                matched.append(name)
            elif not (child_specs and value):
                unmatched.append(name)
            else:
                for paths, entries in zip(
                    (matched, unmatched),
                    self._divide(f"{folder}/{name}", child_specs),
                    strict=True,
                ):
                    paths.extend(f"{name}/{entry}" for entry in entries)
        return matched, unmatched


def _new_change_path() -> str:
    return f"_changes/{uuid.uuid4().hex}"


def build_partition_filter(
    partitions: Sequence[Partition], schema: StructType
) -> Column:
    """Build a filter on partition columns only, to allow partition pruning. Struct comparison is null-safe."""
    specs_by_columns = defaultdict(list)
    predicate = lit(False)
    for partition in partitions:
        specs_by_columns[tuple(partition)].append(dict(partition))
    for columns, specs in specs_by_columns.items():
        key_type = StructType([schema[column] for column in columns]).simpleString()
        predicate |= array_contains(
            from_json(lit(json.dumps(specs)), f"array<{key_type}>"), struct(*columns)
        )
    return predicate


def _format_partition_value(value: object) -> str:
    """Format a partition value as Spark does in directory names."""
    if value is None:
        return _NULL_PARTITION
    return str(value).lower() if isinstance(value, bool) else str(value)
