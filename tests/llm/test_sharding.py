from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    preserves_conflicting_columns,
    make_documents,
    with_conflicting_columns,
)
from tripcarbon.llm.sharding import (
    SlotMapStore,
    assign_shards,
    plan_slots,
    rebalance,
    compute_slot_bytes,
    write_shards,
)

TEXTS = [f"{i} " + "é" * (i % 97) for i in range(3000)]


def positions_are_contiguous(rows):
    positions_by_shard = defaultdict(list)
    for row in rows:
        positions_by_shard[row.shard].append(row.position)
    return all(
        sorted(positions) == list(range(len(positions)))
        for positions in positions_by_shard.values()
    )


def test_duplicates_are_colocated_unless_they_exceed_shard_size(spark, many_partitions):
    docs_df = make_documents(
        spark, [*TEXTS, *["a few copies"] * 20, *["copies " * 15] * 1500]
    )
    rows = assign_shards(docs_df, plan_slots(docs_df, 8)).collect()
    shard_bytes = Counter()
    for row in rows:
        shard_bytes[row.shard] += len(row.text.encode()) + 1
    assert sorted(shard_bytes) == list(range(8))
    assert max(shard_bytes.values()) - min(shard_bytes.values()) < 20
    assert len({row.shard for row in rows if row.text == "a few copies"}) == 1
    assert len(rows) == 4520 and positions_are_contiguous(rows)


@pytest.mark.parametrize("shards", [7, 9])
def test_rebalance_keeps_data_movement_near_minimum(spark, shards):
    docs_df = make_documents(spark, TEXTS)
    old_map = plan_slots(docs_df, 8)
    new_map = rebalance(docs_df, old_map, shards)
    slot_bytes = compute_slot_bytes(docs_df, old_map)
    moved_bytes = sum(
        size
        for size, old, new in zip(
            slot_bytes, old_map.owners, new_map.owners, strict=True
        )
        if old != new
    )
    shard_bytes = [
        sum(
            size
            for size, owner in zip(slot_bytes, new_map.owners, strict=True)
            if owner == shard
        )
        for shard in range(shards)
    ]
    assert moved_bytes < 1.02 * sum(slot_bytes) / max(shards, 8)
    assert shard_bytes == pytest.approx([sum(slot_bytes) / shards] * shards, rel=0.01)
    assert new_map.version == 2


def test_write_shards_saves_versioned_slot_map(spark, tmp_path):
    docs_df = make_documents(spark, TEXTS[:50])
    output_dir = str(tmp_path / "shards")
    initial_map = plan_slots(docs_df, 2)
    write_shards(docs_df, initial_map, output_dir)
    store = SlotMapStore(spark, f"{output_dir}/_slot_map")
    store.save(rebalanced_map := rebalance(docs_df, store.load(), 3))
    assert (store.versions(), store.load(1), store.load()) == (
        [1, 2],
        initial_map,
        rebalanced_map,
    )
    assert (
        spark.read.parquet(output_dir)
        .filter(col("shard") == initial_map.owner(initial_map.slot()))
        .count()
        == 50
    )
    with pytest.raises(FileExistsError):
        store.save(initial_map)


def test_edge_case_and_duplicate_rows_get_unique_positions(spark):
    docs_df = with_conflicting_columns(
        make_documents(
            spark, [*EDGE_CASE_TEXTS, (None, None), (None, None), (1, ""), (1, "other")]
        )
    )
    rows = assign_shards(docs_df, plan_slots(docs_df, 16)).collect()
    assert (
        len(rows) == 12
        and positions_are_contiguous(rows)
        and preserves_conflicting_columns(rows)
    )
