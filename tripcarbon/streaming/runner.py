"""Stream files from an input directory and write micro-batches to stored tables exactly once."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tripcarbon.sources.filesystem import FileSystem
from tripcarbon.sources.scratch import create_scratch_folder
from tripcarbon.sources.table import StoredTable
from tripcarbon.sources.task_size import bounded_tasks

MAX_BATCH_BYTES = 256 * 2**30


def read_parquet_stream(
    spark: SparkSession, folder: str, schema: StructType
) -> DataFrame:
    """Stream Parquet files recursively from ``folder``. A large backlog is split into several micro-batches."""
    FileSystem(spark, folder).make_folder(folder)
    options = {"recursiveFileLookup": True, "maxBytesPerTrigger": MAX_BATCH_BYTES}
    return spark.readStream.schema(schema).options(**options).parquet(folder)


def start(
    rows: DataFrame,
    table: StoredTable,
    write_batch: Callable[[DataFrame, int], None],
    *,
    output_mode: str = "append",
    interval: str | None = None,
) -> StreamingQuery:
    """Pass each micro-batch not yet committed to ``table`` to ``write_batch``, which must write ``table`` last.

    The checkpoint is stored in the table's directory, so the two stay in sync and a restart resumes
    where the stream stopped. With a trigger ``interval`` such as "5 minutes", the query keeps
    running. Without one, it stops after processing all available data.
    """

    def write_if_uncommitted(batch_df: DataFrame, batch_id: int) -> None:
        if table.holds_batch(batch_id):
            # Spark commits a batch's state only if the batch is computed.
            batch_df.write.format("noop").mode("append").save()
        else:
            write_batch(batch_df, batch_id)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        rows.writeStream.foreachBatch(write_if_uncommitted)
        .outputMode(output_mode)
        .trigger(**trigger)
    )
    return writer.option("checkpointLocation", f"{table.path}/_stream").start()


def start_append_query(
    rows: DataFrame, table: StoredTable, interval: str | None = None
) -> StreamingQuery:
    """Append every row of a stream to ``table``."""

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.append(batch_df, batch_id=batch_id)

    table.create(rows.schema)
    return start(rows, table, append_batch, interval=interval)


def start_upsert_query(
    aggregates: DataFrame,
    table: StoredTable,
    keys: Sequence[str],
    interval: str | None = None,
) -> StreamingQuery:
    """Keep ``table`` in sync with a streaming aggregation by upserting the groups updated in each micro-batch."""

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(batch_df, keys, batch_id=batch_id)

    table.create(aggregates.schema)
    return start(
        aggregates, table, upsert_batch, output_mode="update", interval=interval
    )


def replay_batches(
    history: DataFrame,
    batch_key: Column,
    job: Callable[[DataFrame], list[StreamingQuery]],
) -> None:
    """Replay historical rows through a streaming job, one ``batch_key`` value at a time.

    The job is started for each value and runs to completion, as it would under a scheduler.
    """
    spark = history.sparkSession
    scratch_dir = create_scratch_folder(spark)
    staging_dir = f"{scratch_dir}/waiting"
    input_dir = f"{scratch_dir}/inbox"
    with bounded_tasks(history):
        history.withColumn("delivery", batch_key).write.partitionBy("delivery").parquet(
            staging_dir
        )
    fs = FileSystem(spark, scratch_dir)
    fs.make_folder(input_dir)
    for name in fs.names(staging_dir) or [None]:
        if name:
            fs.move(f"{staging_dir}/{name}", f"{input_dir}/{name}")
        await_all_queries(job(read_parquet_stream(spark, input_dir, history.schema)))


def await_all_queries(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        while not all([query.awaitTermination(timeout=1) for query in queries]):
            pass
    finally:
        for query in queries:
            query.stop()


@contextmanager
def reused(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for reuse within a micro-batch. Cached partitions are recomputed if an executor is lost."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
