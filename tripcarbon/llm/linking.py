"""Verification of candidate buckets by exact Jaccard similarity, linking sets into connected components.

Sets are compared by matrix multiplication in tiles of bounded size, and each tile emits only a spanning
forest of its edges. Candidate document pairs are never materialised as rows.

1. Each set is assigned to a tile of its leader, the smallest id that shares a bucket with it. A large leader
   group is split over many tiles, and each member is hashed to two of them so that the tiles overlap.
2. A bucket is resolved if its members now form one component or have all been compared. In every other bucket,
   members outside the largest component (outliers) are compared with all other members.

Every pair in a bucket is therefore either compared or already connected. A cluster of near-duplicates takes
time linear in its size, and only its outliers are compared exhaustively.
"""

import itertools
from collections.abc import Callable, Iterator, Sequence
from fractions import Fraction
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    flatten,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from tripcarbon.operators.components import find_component_roots, union_find_roots
from tripcarbon.operators.salting import join_salted
from tripcarbon.sources.scratch import ScratchSpace

# A block holds about this many sets, and fewer if they are large. A tile is one or two blocks.
MAX_SETS_PER_BLOCK = 64
MAX_ELEMENTS_PER_BLOCK = 2**19

_MATRIX_COLUMNS = 2**13


def find_verified_edges(
    members: DataFrame,
    load_sets: Callable[[DataFrame], DataFrame],
    threshold: float,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return edges (``a``, ``b``) connecting exactly the sets that share a bucket and meet the Jaccard ``threshold``.

    Each row of ``members`` has an ``id``, its set's ``size`` and a ``bucket``. ``load_sets`` maps a DataFrame of ids
    to one of ``id`` and distinct ``elements``; it receives only ids that share a bucket.
    """
    shared_buckets = members.groupBy("bucket").agg(
        F.min("id").alias("first"), count("*").alias("members")
    )
    shared_buckets = scratch.keep(shared_buckets.filter(col("members") > 1))
    block_load = (1 / MAX_SETS_PER_BLOCK + col("size") / MAX_ELEMENTS_PER_BLOCK).cast(
        "decimal(18, 9)"
    )
    candidates = join_salted(members, shared_buckets, ["bucket"], "id", count="members")
    candidates = scratch.keep(
        candidates.select("bucket", "id", "first", block_load.alias("load"))
    )

    leader_tiles = scratch.keep(_assign_leader_tiles(candidates))
    sets = scratch.keep(load_sets(leader_tiles.select("id")))
    edges = scratch.keep(_find_tile_edges(leader_tiles, sets, threshold))

    roots = find_component_roots(edges, scratch).withColumnRenamed("node", "id")
    components = leader_tiles.join(roots, "id", "left").select(
        "id", "home", coalesce("root", "id").alias("group")
    )
    unresolved_tiles = _assign_unresolved_bucket_tiles(
        scratch.keep(candidates.join(components, "id")), scratch
    )
    return edges.unionByName(
        scratch.keep(_find_tile_edges(unresolved_tiles, sets, threshold))
    )


def compute_jaccard_matches(sets: Sequence[np.ndarray], threshold: float) -> np.ndarray:
    """Return a boolean matrix of the pairs whose Jaccard similarity meets ``threshold``, using integer arithmetic."""
    sizes = np.array([len(elements) for elements in sets])
    elements = np.concatenate(sets)
    set_indices = np.repeat(np.arange(len(sets)), sizes)
    sort_order = np.argsort(elements)
    is_duplicate = np.diff(elements[sort_order]) == 0
    equals_prev = np.append(False, is_duplicate)
    equals_next = np.append(is_duplicate, False)
    # Only elements shared by several sets contribute to an intersection, so only those get a matrix column.
    set_indices = set_indices[sort_order][equals_prev | equals_next]
    columns = np.cumsum(equals_next & ~equals_prev)[equals_prev | equals_next] - 1
    intersection_sizes = np.zeros((len(sets), len(sets)), np.int64)
    split_indices = np.flatnonzero(np.diff(columns // _MATRIX_COLUMNS)) + 1
    for row_indices, col_indices in zip(
        np.split(set_indices, split_indices),
        np.split(columns % _MATRIX_COLUMNS, split_indices),
        strict=True,
    ):
        incidence = np.zeros((len(sets), col_indices.max(initial=0) + 1), np.float32)
        incidence[row_indices, col_indices] = 1
        intersection_sizes += (incidence @ incidence.T).astype(np.int64)
    np.fill_diagonal(intersection_sizes, sizes)
    min_ratio = Fraction(threshold).limit_denominator()
    return min_ratio.denominator * intersection_sizes >= min_ratio.numerator * (
        sizes[:, None] + sizes - intersection_sizes
    )


def _assign_leader_tiles(candidates: DataFrame) -> DataFrame:
    """Assign each ``id`` its first-pass ``tiles``, with one of them as its primary tile (``home``)."""
    id_if_leader = when(bool_or(col("first") == col("id")), col("id"))
    members = (
        candidates.groupBy("id")
        .agg(
            F.max("load").alias("load"),
            array_distinct(array_compact(array(F.min("first"), id_if_leader))).alias(
                "of"
            ),
        )
        .select("id", "load", explode("of").alias("leader"))
    )
    leader_stats = members.groupBy("leader").agg(
        ceil(F.sum("load")).alias("blocks"), count("*").alias("members")
    )
    tiles = [xxhash64("leader", _assign_block("blocks", seed)) for seed in (1, 2)]
    return (
        join_salted(members, leader_stats, ["leader"], "id", count="members")
        .groupBy("id")
        .agg(
            array_distinct(flatten(collect_list(array(*tiles)))).alias("tiles"),
            min_by(tiles[0], "leader").alias("home"),
        )
    )


def _assign_unresolved_bucket_tiles(
    candidates: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Assign ``tiles`` per ``id`` to compare an unresolved bucket's outliers with each other and with its core."""
    component_stats = candidates.groupBy("bucket", "group").agg(
        F.sum("load").alias("load"),
        count("*").alias("members"),
        F.min("home").alias("least_home"),
        F.max("home").alias("greatest_home"),
    )
    is_unresolved = (count("*") > 1) & (F.min("least_home") < F.max("greatest_home"))
    bucket_stats = component_stats.groupBy("bucket").agg(
        is_unresolved.alias("unsettled"),
        F.sum("members").alias("members"),
        F.max(struct("load", "group"))["group"].alias("core"),
        ceil(F.max("load")).alias("core_blocks"),
        ceil(F.sum("load") - F.max("load")).cast("long").alias("misfit_blocks"),
    )
    members = join_salted(
        candidates,
        scratch.keep(bucket_stats.filter("unsettled")),
        ["bucket"],
        "id",
        count="members",
    )
    # Blocks of the core (the largest component) have negative ids and are paired only with outlier blocks.
    in_core = col("group") == col("core")
    block_id = when(in_core, -1 - _assign_block("core_blocks")).otherwise(
        _assign_block("misfit_blocks")
    )
    paired_block_ids = sequence(
        when(in_core, 0).otherwise(-col("core_blocks")).cast("long"),
        col("misfit_blocks") - 1,
    )
    tiles = transform(
        paired_block_ids,
        lambda paired_id: xxhash64(
            "bucket", least(block_id, paired_id), greatest(block_id, paired_id)
        ),
    )
    return members.groupBy("id").agg(flatten(collect_list(tiles)).alias("tiles"))


def _assign_block(num_blocks_col: str, seed: int = 0) -> Column:
    return pmod(xxhash64(lit(seed), "id"), col(num_blocks_col).cast("long"))


def _find_tile_edges(
    tile_assignments: DataFrame, sets: DataFrame, threshold: float
) -> DataFrame:
    tiled_sets = sets.join(tile_assignments, "id").select(
        explode("tiles").alias("tile"), "id", "elements"
    )

    def find_spanning_edges(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        edges: set[tuple[int, int]] = set()
        for _, tile_rows in itertools.groupby(_iter_rows(batches), itemgetter(0)):
            _, ids, elements = zip(*tile_rows, strict=True)
            roots = union_find_roots(
                np.array(np.nonzero(compute_jaccard_matches(elements, threshold))),
                len(ids),
            )
            edges.update(
                (ids[root], member)
                for member, root in zip(ids, roots, strict=True)
                if ids[root] != member
            )
        endpoints = np.array(list(edges), np.int64).reshape(-1, 2)
        yield pa.record_batch({"a": endpoints[:, 0], "b": endpoints[:, 1]})

    return (
        tiled_sets.repartition("tile")
        .sortWithinPartitions("tile", "id")
        .mapInArrow(find_spanning_edges, "a long, b long")
        .distinct()
    )


def _iter_rows(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, int, np.ndarray]]:
    for batch in batches:
        values, offsets = (
            batch["elements"].values.to_numpy(),
            batch["elements"].offsets.to_pylist(),
        )
        sets = (values[start:end] for start, end in itertools.pairwise(offsets))
        yield from zip(
            batch["tile"].to_pylist(), batch["id"].to_pylist(), sets, strict=True
        )
