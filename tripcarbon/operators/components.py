"""Find connected components in graphs whose edges link nodes that are close in sort order."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least

from tripcarbon.sources.scratch import ScratchSpace
from tripcarbon.tasks import runs_in_tasks

_EDGES_PER_TASK = 100_000


def find_component_roots(
    edges: DataFrame, scratch: ScratchSpace | None = None
) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    ``edges`` has columns ``a`` and ``b``, which must be numbers or flat structs without nulls. Edges are
    sorted and split into Arrow batches that are solved independently. Only boundary nodes, which get
    multiple roots, remain to be merged, so each pass shrinks a chain by a factor of the batch size.
    The result is materialized in ``scratch`` if given, otherwise for the lifetime of the application.
    """
    with ScratchSpace(edges.sparkSession) as temp_scratch:
        roots = _find_roots_recursively(temp_scratch.keep(edges), temp_scratch).where(
            col("node") != col("root")
        )
        return (scratch or ScratchSpace(edges.sparkSession)).keep(roots)


def replace_by_root(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its root, leaving nodes missing from ``roots`` unchanged."""
    joined = df.join(
        roots.select(col("node").alias(column), col("root").alias("_root")),
        column,
        "left",
    )
    return joined.withColumn(column, coalesce("_root", column)).select(df.columns)


def _find_roots_recursively(edges: DataFrame, scratch: ScratchSpace) -> DataFrame:
    directed_edges = edges.select(
        greatest("a", "b").alias("node"), least("a", "b").alias("root")
    )
    # Scale partitions to the edge count, or later passes could be so sparse that no batch connects any two edges.
    num_partitions = edges.count() // _EDGES_PER_TASK + 1
    sorted_edges = directed_edges.orderBy("node", "root").coalesce(num_partitions)
    batch_roots = scratch.keep(
        sorted_edges.mapInArrow(_find_roots_per_batch, directed_edges.schema)
    )
    roots = batch_roots.groupBy("node").agg(F.min("root").alias("root"))
    root_pairs = batch_roots.withColumnRenamed("root", "a").join(
        roots.withColumnRenamed("root", "b"), "node"
    )
    boundary_edges = scratch.keep(
        root_pairs.where(col("a") != col("b")).select("a", "b").distinct()
    )
    return (
        roots
        if boundary_edges.isEmpty()
        else replace_by_root(
            roots, "root", _find_roots_recursively(boundary_edges, scratch)
        )
    )


@runs_in_tasks
def _find_roots_per_batch(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Map each node to the smallest node connected to it within the same batch of edges."""
    for batch in batches:
        endpoints = pa.concat_arrays(batch.columns)
        node_fields = pa.table({"node": endpoints}).flatten().to_pandas()
        node_ids = node_fields.groupby(list(node_fields.columns)).ngroup().to_numpy()
        nodes = endpoints.take(np.unique(node_ids, return_index=True)[1])
        roots = union_find_roots(node_ids.reshape(2, -1), len(nodes))
        yield pa.record_batch([nodes, nodes.take(roots)], schema=batch.schema)


def union_find_roots(endpoints: np.ndarray, num_nodes: int) -> np.ndarray:
    """Return each node's root using union-find with path compression, linking larger root IDs to smaller ones."""
    parent = np.arange(num_nodes)
    while (parent[endpoints[0]] != parent[endpoints[1]]).any():
        np.minimum.at(
            parent, parent[endpoints].max(axis=0), parent[endpoints].min(axis=0)
        )
        while (parent[parent] != parent).any():
            parent = parent[parent]
    return parent
