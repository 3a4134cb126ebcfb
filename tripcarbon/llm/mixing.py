"""Mixing sources to target weights by Poisson replication. SQL functions only.

A source that should fill more of the mixture than it does of the corpus gets a repetition rate above 1.
Each of its documents appears a Poisson number of times with that mean. The draw is a hash of the
document's id, so it needs no coordination within a source and is the same on every run and retry.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    ceil,
    coalesce,
    col,
    element_at,
    explode,
    floor,
    greatest,
    isnull,
    lit,
    sequence,
    shiftrightunsigned,
    size,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from tripcarbon.llm.columns import (
    evaluate_once,
    pack_columns,
    stored_size_bytes,
    unpack_columns,
)
from tripcarbon.operators.lookup import join_lookup
from tripcarbon.sources.scratch import ScratchSpace, materialize

# Counts this many standard deviations from the mean are rarer than the smallest step of a draw.
_POISSON_TAIL_SIGMAS = 9


def compute_sampling_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    *,
    exponent: float = 0.5,
    scale: float = 1.0
) -> DataFrame:
    """Each ``source`` with its ``bytes``, its ``target_share`` of the mixture's bytes and its repetition ``rate``.

    Shares are proportional to ``weights``, in which a missing source has weight 0 and ``None`` names the
    documents without a source. Without weights they are proportional to ``bytes ** exponent``, which lifts
    small sources. The mixture is expected to be ``scale`` times as large as the corpus.
    """
    if scale < 0 or any(weight < 0 for weight in (weights or {}).values()):
        raise ValueError("Weights and scale must not be negative")
    weight = F.pow("bytes", exponent)
    if weights is not None:
        named = (
            when(col("source").eqNullSafe(source), float(value))
            for source, value in weights.items()
        )
        weight = coalesce(*named, lit(0.0))
    with ScratchSpace(docs.sparkSession) as scratch:
        sources = scratch.keep(
            docs.groupBy("source").agg(F.sum(stored_size_bytes()).alias("bytes"))
        )
        all_bytes, all_weight = sources.agg(F.sum("bytes"), F.sum(weight)).first()
        share = weight / (all_weight or 1.0)
        rate = share * scale * (all_bytes or 0) / col("bytes")
        return materialize(
            sources.select(
                "source", "bytes", share.alias("target_share"), rate.alias("rate")
            )
        )


def mix_sources(docs: DataFrame, rates: DataFrame, *, seed: int = 0) -> DataFrame:
    """Repeat each document by its source's ``rate`` and shuffle all copies. Adds ``copy``, from 0, and ``shuffle_key``.

    The result is ordered by the key. A source without a rate gives nothing. Rows that share a ``doc_id`` share
    their draw, and a row without one is drawn by its text.
    """
    identity = xxhash64(lit(seed), "doc_id", when(isnull("doc_id"), col("text")))
    uniform = (shiftrightunsigned(identity, 11) + 0.5) / 2.0**53
    # Inside a struct, a null source equals itself.
    rows = pack_columns(docs, identity=identity, uniform=uniform, key=struct("source"))
    least, cumulative = _poisson_cdf(col("rate"))
    tables = rates.select(
        struct("source").alias("key"),
        least.alias("least"),
        cumulative.alias("cumulative"),
    )
    count = col("least") + size(
        F.filter("cumulative", lambda probability: probability < col("uniform"))
    )
    counted = join_lookup(rows, tables, ["key"], "inner").select(
        "row", "identity", count.alias("count")
    )
    numbers = when(col("count") > 0, sequence(lit(0), col("count") - 1))
    copies = counted.withColumn("copy", explode(numbers))
    return unpack_columns(
        copies, copy=col("copy"), shuffle_key=xxhash64("identity", "copy")
    ).orderBy("shuffle_key")


def _poisson_cdf(mean: Column) -> tuple[Column, Column]:
    """The least count that can be drawn, and the cumulative probabilities from there on.

    Masses are built up from that count by their ratios and then normalised, since exp(-mean) underflows.
    """
    least = greatest(floor(mean - _POISSON_TAIL_SIGMAS * sqrt(mean)), lit(0))
    most = ceil(mean + _POISSON_TAIL_SIGMAS * (sqrt(mean) + 1))

    def state(mass: Column, sums: Column) -> Column:
        return struct(mass.alias("mass"), sums.alias("sums"))

    def add_count(before: Column, count: Column) -> Column:
        mass = before.mass * mean / count
        return state(
            mass, array_append(before.sums, element_at(before.sums, -1) + mass)
        )

    sums = aggregate(
        sequence(least + 1, most), state(lit(1.0), array(lit(1.0))), add_count
    ).sums
    return least, evaluate_once(
        sums,
        lambda all_sums: transform(all_sums, lambda s: s / element_at(all_sums, -1)),
    )
