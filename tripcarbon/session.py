"""SparkSession builder with the configuration that the jobs are tuned for."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Required to read monthly files with nanosecond timestamps.
    "spark.sql.legacy.parquet.nanosAsLong": "true",
    # Jobs and micro-batches repeat the same steps. These settings let them reuse JIT-compiled generated code.
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. Master, memory and shuffle partition count are left to ``spark-submit``."""
    settings = {**SETTINGS, **(overrides or {})}
    return SparkSession.builder.appName("tripcarbon").config(map=settings).getOrCreate()
