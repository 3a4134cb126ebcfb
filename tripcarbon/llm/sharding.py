"""Hash sharding with a fixed number of virtual slots.

Each record hashes to one of thousands of slots, and a small slot map assigns each slot to a shard. Shards
are balanced and rebalanced by updating the map, so only records in reassigned slots move. Every update
creates a new version, and readers can use any version to locate the records written with it.
"""

import bisect
import heapq
import json
import math
import uuid
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, pmod, row_number, when, xxhash64

from tripcarbon.llm.columns import (
    array_literal,
    pack_columns,
    stored_size_bytes,
    unpack_columns,
)
from tripcarbon.sources.filesystem import FileSystem

# Approximate number of buckets, across all shards, used to assign row numbers in parallel.
_NUM_SORT_BUCKETS = 2**15


@dataclass(frozen=True)
class SlotMap:
    """A versioned mapping from virtual slots to shards.

    Records with equal ``key`` columns hash to the same slot. The exception is the skewed slots in ``spread``,
    which exceeded the target shard size: their records are rehashed, salted with the ``identity`` columns.
    """

    version: int
    shards: int
    owners: tuple[int, ...]
    key: tuple[str, ...]
    identity: tuple[str, ...]
    spread: tuple[int, ...] = ()

    def slot(self) -> Column:
        num_slots = lit(len(self.owners))
        base_slot = pmod(xxhash64(*self.key), num_slots)
        salted_slot = pmod(xxhash64(*self.key, *self.identity), num_slots)
        return (
            when(base_slot.isin(list(self.spread)), salted_slot)
            .otherwise(base_slot)
            .cast("int")
        )

    def owner(self, slot: Column) -> Column:
        return array_literal(self.owners, "int")[slot]


class SlotMapStore:
    """Stores slot maps in a folder, one JSON file per version. Existing versions are never overwritten."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._folder = folder.rstrip("/")
        self._files = FileSystem(spark, folder)

    def versions(self) -> list[int]:
        return sorted(
            int(name.removesuffix(".json")) for name in self._files.names(self._folder)
        )

    def save(self, slot_map: SlotMap) -> None:
        temp_path = f"{self._folder}/_{uuid.uuid4().hex}"
        self._files.write_text(temp_path, json.dumps(asdict(slot_map)))
        self._files.move(temp_path, f"{self._folder}/{slot_map.version}.json")

    def load(self, version: int | None = None) -> SlotMap:
        """Load the given version, defaulting to the latest."""
        fields = json.loads(
            self._files.read_text(
                f"{self._folder}/{version or self.versions()[-1]}.json"
            )
        )
        return SlotMap(
            **{
                name: tuple(value) if isinstance(value, list) else value
                for name, value in fields.items()
            }
        )


def plan_slots(
    docs: DataFrame,
    num_shards: int,
    *,
    num_slots: int = 4096,
    key: Sequence[str] = ("text",),
    identity: Sequence[str] = ("doc_id",),
) -> SlotMap:
    """Build an initial slot map with ``num_shards`` shards of nearly equal byte size.

    The default key co-locates duplicate texts.
    """
    if not 0 < num_shards <= num_slots:
        raise ValueError(f"{num_slots} slots cannot fill {num_shards} shards")
    slot_map = SlotMap(1, num_shards, (-1,) * num_slots, tuple(key), tuple(identity))
    slot_bytes = compute_slot_bytes(docs, slot_map)
    target_shard_bytes = sum(slot_bytes) / num_shards
    if skewed_slots := tuple(
        slot for slot, size in enumerate(slot_bytes) if size > target_shard_bytes
    ):
        slot_map = replace(slot_map, spread=skewed_slots)
        slot_bytes = compute_slot_bytes(docs, slot_map)
    return replace(
        slot_map, owners=_balance_slots(slot_map.owners, slot_bytes, num_shards)
    )


def rebalance(
    docs: DataFrame, slot_map: SlotMap, num_shards: int | None = None
) -> SlotMap:
    """Return the next slot map version, rebalanced for the current documents and an optional new shard count.

    Records keep their slots, and slots are reassigned only from overloaded or removed shards.
    """
    num_shards = num_shards or slot_map.shards
    owners = _balance_slots(
        slot_map.owners, compute_slot_bytes(docs, slot_map), num_shards
    )
    return replace(
        slot_map, version=slot_map.version + 1, shards=num_shards, owners=owners
    )


def compute_slot_bytes(docs: DataFrame, slot_map: SlotMap) -> list[int]:
    """Return the size of each slot in bytes. Each task shuffles at most one row per slot."""
    bytes_by_slot = dict(
        docs.groupBy(slot_map.slot()).agg(F.sum(stored_size_bytes())).collect()
    )
    return [bytes_by_slot.get(slot, 0) for slot in range(len(slot_map.owners))]


def assign_shards(docs: DataFrame, slot_map: SlotMap) -> DataFrame:
    """Add ``virtual_slot``, ``shard`` and ``position``, a contiguous zero-based index within the shard in hash order.

    A null text has the same size as an empty one, and nulls are hashed like any other value. Duplicate rows
    are preserved and get consecutive positions.
    """
    sort_key = xxhash64(lit("order"), *slot_map.identity, "text")
    packed_df = pack_columns(docs, slot=slot_map.slot(), order=sort_key).withColumns(
        {
            "shard": slot_map.owner(col("slot")),
            "lane": pmod("order", lit(math.ceil(_NUM_SORT_BUCKETS / slot_map.shards))),
        }
    )
    bucket_offset = F.sum("count").over(
        Window.partitionBy("shard").orderBy("lane")
    ) - col("count")
    offsets_df = (
        packed_df.groupBy("shard", "lane")
        .count()
        .select("shard", "lane", bucket_offset.alias("offset"))
    )
    rank = row_number().over(Window.partitionBy("shard", "lane").orderBy("order"))
    indexed_df = packed_df.join(broadcast(offsets_df), ["shard", "lane"]).withColumn(
        "position", col("offset") + rank - 1
    )
    return unpack_columns(
        indexed_df,
        virtual_slot=col("slot"),
        shard=col("shard"),
        position=col("position"),
    )


def write_shards(docs: DataFrame, slot_map: SlotMap, folder: str) -> None:
    """Write Parquet partitioned by shard to ``folder``, which must not exist, and save the map in ``_slot_map``."""
    assign_shards(docs, slot_map).write.partitionBy("shard").parquet(folder)
    SlotMapStore(docs.sparkSession, f"{folder}/_slot_map").save(slot_map)


def _balance_slots(
    owners: Sequence[int], slot_bytes: Sequence[int], num_shards: int
) -> tuple[int, ...]:
    """Release excess slots from overloaded shards, then greedily give unassigned slots to the least-loaded shards."""
    # Give empty slots a small weight so that future records are also distributed evenly.
    weights = [size + 1 / len(slot_bytes) for size in slot_bytes]
    target_load = sum(weights) / num_shards
    slots_by_shard: list[list[int]] = [[] for _ in range(num_shards)]
    unassigned_slots: list[int] = []
    for slot in sorted(range(len(owners)), key=weights.__getitem__):
        (
            slots_by_shard[owners[slot]]
            if 0 <= owners[slot] < num_shards
            else unassigned_slots
        ).append(slot)

    load_heap = []
    for shard, slots in enumerate(slots_by_shard):
        shard_load = sum(weights[slot] for slot in slots)
        while num_movable := bisect.bisect_right(
            slots, shard_load - target_load, key=weights.__getitem__
        ):
            unassigned_slots.append(slots.pop(num_movable - 1))
            shard_load -= weights[unassigned_slots[-1]]
        heapq.heappush(load_heap, (shard_load, shard))

    new_owners = list(owners)
    for slot in sorted(unassigned_slots, key=weights.__getitem__, reverse=True):
        shard_load, new_owners[slot] = load_heap[0]
        heapq.heapreplace(load_heap, (shard_load + weights[slot], new_owners[slot]))
    return tuple(new_owners)
