"""Materialize intermediate results on shared storage so that they survive executor loss."""

import functools
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from tripcarbon.sources.filesystem import FileSystem

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder for intermediate results. It must be configured unless Spark runs in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if folder is None and sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    return (folder or _create_local_folder()).rstrip("/")


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty folder on shared storage that is deleted when the application exits."""
    folder = f"{get_shared_folder(spark)}/tripcarbon-{uuid.uuid4().hex}"
    fs = FileSystem(spark, folder)
    fs.make_folder(folder)
    fs.discard_on_exit(folder)
    return folder


class ScratchSpace:
    """A new scratch folder. When used as a context manager, its tables are deleted on leaving the ``with`` block."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._folder = create_scratch_folder(spark)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        self.release()

    def release(self) -> None:
        """Delete the scratch folder and all its tables."""
        FileSystem(self._spark, self._folder).discard(self._folder)

    def new_path(self) -> str:
        """Return a unique, unused path in the scratch folder."""
        return f"{self._folder}/{uuid.uuid4().hex}"

    def keep(self, rows: DataFrame, **options: str) -> DataFrame:
        """Eagerly materialize ``rows`` and truncate their lineage, for a plan that reads them several times.

        Parquet reads back several times faster than an RDD checkpoint, allows column pruning downstream,
        and gives the optimizer accurate size statistics.
        """
        path = self.new_path()
        with releasing_shuffles(self._spark):
            rows.write.options(**options).parquet(path)
        return self._spark.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Like ``ScratchSpace.keep``, but retain the data until the application exits so a returned plan can read it."""
    return ScratchSpace(rows.sparkSession).keep(rows)


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete shuffle files as soon as a write completes, instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


@functools.cache
def _create_local_folder() -> str:
    return f"file://{tempfile.mkdtemp(prefix='tripcarbon-')}"
