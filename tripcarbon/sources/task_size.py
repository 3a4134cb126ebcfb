"""Limit task size by scaling the number of tasks with the input.

Spark sizes tasks by compressed bytes and uses a fixed number of shuffle partitions. A trip takes about ten times
its on-disk size in a sort or hash table, so by default a task that holds its trips in memory needs gigabytes.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

TASK_BYTES_SETTING = "spark.tripcarbon.taskBytes"
_DEFAULT_TASK_BYTES = "16m"
# Rows are larger in a shuffle than in storage, and adaptive execution can coalesce partitions but not split them.
_PARTITIONS_PER_TASK = 2
_PIECES_PER_TASK = 16
_OPEN_FOLDERS = 16


@contextmanager
def bounded_tasks(rows: DataFrame) -> Iterator[None]:
    """Temporarily limit each task computing ``rows`` to roughly ``spark.tripcarbon.taskBytes`` of input.

    Shuffle partitions scale with the size of the input files. A task that writes to a few partitions uses
    concurrent writers instead of sorting. Stricter existing settings are kept, and all are restored on exit.
    """
    conf = rows.sparkSession.conf
    parse_bytes = (
        rows.sparkSession._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    )
    task_bytes = parse_bytes(conf.get(TASK_BYTES_SETTING, _DEFAULT_TASK_BYTES))
    upper_bounds = {
        "spark.sql.files.maxPartitionBytes": task_bytes,
        "spark.sql.files.openCostInBytes": task_bytes // _PIECES_PER_TASK,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": task_bytes,
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": task_bytes
        // _PIECES_PER_TASK,
    }
    lower_bounds = {
        "spark.sql.shuffle.partitions": _PARTITIONS_PER_TASK
        * _input_bytes(rows)
        // task_bytes,
        "spark.sql.maxConcurrentOutputFileWriters": _OPEN_FOLDERS,
    }
    overrides = {
        key: value
        for key, value in upper_bounds.items()
        if parse_bytes(conf.get(key)) > value
    }
    overrides |= {
        key: value for key, value in lower_bounds.items() if int(conf.get(key)) < value
    }
    original_conf = {key: conf.get(key) for key in overrides}
    try:
        for key, value in overrides.items():
            conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            conf.set(key, value)


def _input_bytes(rows: DataFrame) -> int:
    """Return the total size of the query plan's input files without triggering a Spark job."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    nodes = (leaves.apply(index) for index in range(leaves.size()))
    relations = (
        node.relation() for node in nodes if node.nodeName() == "LogicalRelation"
    )
    return sum(
        rel.sizeInBytes()
        for rel in relations
        if rel.getClass().getSimpleName() == "HadoopFsRelation"
    )
