"""Tables of billions of small entries, keyed by a 64-bit hash and shuffled in blocks.

With one row per entry, shuffle overhead would exceed the payload. Instead, each row is a block: the entries
from one producer for one ``shard`` of the key space, with each column packed into a binary value. Stored
tables are bucketed so that a lookup shuffles only the requested keys.
"""

import uuid
from collections.abc import Callable, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import DTypeLike
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, lit, pmod, sort_array

from tripcarbon.llm.words import lengths_to_offsets, argsort_hashes
from tripcarbon.sources.scratch import releasing_shuffles

LOOKUP_REQUEST_SCHEMA = "shard long, key binary, asker long"

# A task holds one shard at a time. More shards reduce memory use, but each producer emits a block per shard.
_SHARDS_PER_BUCKET = 2

# Blocks are large and unique, so disable dictionary encoding and don't buffer 100 rows per page size check.
BLOCK_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.enable.dictionary": "false",
    "parquet.page.size.row.check.min": "1",
    "parquet.block.size": str(32 * 2**20),
}


def generate_shard_ids(spark: SparkSession, num_buckets: int) -> list[int]:
    """Return sorted shard IDs that Spark hashes evenly across buckets. Consecutive IDs would cause skew."""
    lowest_ids = F.slice(sort_array(collect_list("id")), 1, _SHARDS_PER_BUCKET).alias(
        "shards"
    )
    buckets_df = (
        spark.range(32 * num_buckets)
        .groupBy(pmod(F.hash("id"), lit(num_buckets)))
        .agg(lowest_ids)
    )
    return sorted(shard for row in buckets_df.collect() for shard in row.shards)


def partition_by_key_range(
    keys: np.ndarray, shards: Sequence[int], **columns: np.ndarray
) -> pa.RecordBatch:
    """Partition ``columns`` by sorted ``keys`` into one block per non-empty shard. Shards are equal key ranges."""
    sizes = np.bincount((((keys >> 32) * np.uint64(len(shards))) >> 32).view(np.int64))
    shard_indices = np.flatnonzero(sizes)
    blocks = {
        name: pack_blocks(values, sizes[shard_indices])
        for name, values in columns.items()
    }
    return pa.record_batch({"shard": np.take(shards, shard_indices), **blocks})


def pack_blocks(values: np.ndarray, sizes: np.ndarray | None = None) -> pa.Array:
    """Pack values into consecutive binary blocks of the given sizes, or into a single block by default."""
    offsets = (
        lengths_to_offsets([len(values)] if sizes is None else sizes) * values.itemsize
    ).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def unpack_blocks(blocks: pa.Array | pa.ChunkedArray, dtype: DTypeLike) -> np.ndarray:
    """Concatenate binary blocks into a single array of ``dtype``."""
    return np.frombuffer(b"".join(blocks.to_numpy(zero_copy_only=False)), dtype)


def build_lookup_requests(
    requester_id: int, keys: np.ndarray, shards: Sequence[int]
) -> pa.RecordBatch:
    """Build ``lookup_blocks`` requests for sorted, distinct ``keys``. A hot key is sent once per requester."""
    blocks = partition_by_key_range(keys, shards, key=keys)
    return blocks.append_column(
        "asker", pa.array(np.full(len(blocks), requester_id, np.int64))
    )


def lookup_blocks(
    requests_df: DataFrame,
    table_df: DataFrame,
    get_keys: Callable[[pa.Table], np.ndarray],
    columns: Mapping[str, DTypeLike],
) -> DataFrame:
    """Return blocks of the table's ``columns`` for each request block, with zeros for missing keys.

    When sorted by ``shard``, the results for each requester (``asker``) align with its keys.
    """

    def lookup_shard(requests: pa.Table, shard_table: pa.Table) -> pa.Table:
        lookup_keys = unpack_blocks(requests["key"], np.uint64)
        indices = _find_key_indices(lookup_keys, get_keys(shard_table))
        sizes = pc.binary_length(requests["key"]).to_numpy() // lookup_keys.itemsize
        blocks = {
            name: pack_blocks(
                np.pad(unpack_blocks(shard_table[name], dtype), (0, 1))[indices], sizes
            )
            for name, dtype in columns.items()
        }
        return pa.table(
            {"asker": requests["asker"], "shard": requests["shard"], **blocks}
        )

    schema = ", ".join(
        ["asker long", "shard long", *(f"{name} binary" for name in columns)]
    )
    return (
        requests_df.groupBy("shard")
        .cogroup(table_df.groupBy("shard"))
        .applyInArrow(lookup_shard, schema)
    )


def write_bucketed(
    df: DataFrame, path: str, bucket_column: str, num_buckets: int
) -> None:
    """Write bucketed Parquet files to a new directory. Spark needs a catalog entry only during the write."""
    table_name = _generate_temp_table_name()
    with releasing_shuffles(df.sparkSession):
        df.write.bucketBy(num_buckets, bucket_column).saveAsTable(
            table_name, "parquet", path=path, **BLOCK_WRITE_OPTIONS
        )
    df.sparkSession.sql(f"DROP TABLE {table_name}")


def read_bucketed(
    spark: SparkSession, path: str, schema: str, bucket_column: str, num_buckets: int
) -> DataFrame:
    """Read ``write_bucketed`` output as a bucketed table, so grouping by ``bucket_column`` avoids a shuffle."""
    table_name = _generate_temp_table_name()
    escaped_path = path.replace("\\", "\\\\").replace("'", "\\'")
    bucket_clause = f"CLUSTERED BY ({bucket_column}) INTO {num_buckets} BUCKETS"
    spark.sql(
        f"CREATE TABLE {table_name} ({schema}) USING parquet {bucket_clause} LOCATION '{escaped_path}'"
    )
    try:
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")


def _find_key_indices(lookup_keys: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """The row of each wanted key among the distinct ``keys``, or the row after the last if it is missing."""
    sort_indices = np.append(argsort_hashes(keys), len(keys))
    sorted_keys = np.pad(keys, (0, 1))[sort_indices]
    positions = np.searchsorted(sorted_keys[:-1], lookup_keys)
    return np.where(
        sorted_keys[positions] == lookup_keys, sort_indices[positions], len(keys)
    )


def _generate_temp_table_name() -> str:
    return f"blocks_{uuid.uuid4().hex}"
