"""Joining trips to a table that is usually, but not certainly, small."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from tripcarbon.sources.scratch import materialize

BROADCAST_THRESHOLD_BYTES = 16 * 2**20


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "left",
    broadcast_bytes: int = BROADCAST_THRESHOLD_BYTES,
) -> DataFrame:
    """Join on equal keys, broadcasting ``lookup`` only if its size allows.

    The optimizer's estimate is good for a stored table but far too high for an aggregate, so a
    lookup that seems large is written out and measured. One that really is large is joined by a
    shuffle, in which adaptive execution splits the hot keys.
    """
    if estimated_size_exceeds(lookup, broadcast_bytes):
        lookup = materialize(lookup)
        if estimated_size_exceeds(lookup, broadcast_bytes):
            return rows.join(lookup.hint("merge"), list(on), how)
    return rows.join(broadcast(lookup), list(on), how)


def estimated_size_exceeds(
    rows: DataFrame, limit_bytes: int = BROADCAST_THRESHOLD_BYTES
) -> bool:
    """Whether the optimizer, going by file sizes, expects more than ``limit_bytes``. Runs no job."""
    return (
        int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        > limit_bytes
    )
