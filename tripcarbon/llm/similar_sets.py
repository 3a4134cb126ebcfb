"""Document clustering by set similarity, with pluggable set extraction and bucketing."""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    inline,
    isnotnull,
)

from tripcarbon.llm.columns import text_or_empty
from tripcarbon.llm.linking import find_verified_edges
from tripcarbon.llm.words import to_long_arrays, make_text_udf
from tripcarbon.operators.components import find_component_roots
from tripcarbon.operators.salting import join_salted
from tripcarbon.sources.scratch import ScratchSpace, materialize


def group_similar(
    docs: DataFrame,
    extract_sets: Callable[[pa.Array], Sequence[np.ndarray]],
    get_bucket_keys: Callable[[np.ndarray], np.ndarray],
    threshold: float,
) -> DataFrame:
    """Return each row's ``doc_id``, set ``size`` and ``component_id``, the smallest id in its connected component.

    ``extract_sets`` returns each text's sorted distinct hashes, and ``get_bucket_keys`` returns the blocking keys
    used to find a set's candidate matches. Identical sets are first deduplicated by digest, so only one of them
    goes through candidate generation.
    """

    def summarize_sets(texts: pa.Array) -> pa.StructArray:
        sets = extract_sets(texts)
        fields = {
            "size": pa.array([len(elements) for elements in sets], pa.int64()),
            "digest": pa.array(
                [xxhash.xxh3_128_digest(elements) for elements in sets], pa.binary()
            ),
            "buckets": to_long_arrays(
                [
                    get_bucket_keys(elements) if len(elements) else elements
                    for elements in sets
                ]
            ),
        }
        return pa.record_batch(fields).to_struct_array()

    texts_df = docs.select(
        col("doc_id").cast("long").alias("id"), text_or_empty().alias("text")
    )
    summary = make_text_udf(
        summarize_sets, "size long, digest binary, buckets array<long>"
    )("text")
    elements = make_text_udf(
        lambda batch: to_long_arrays(extract_sets(batch)), "array<long>"
    )("text")

    def compute_full_sets(ids_df: DataFrame) -> DataFrame:
        return (
            texts_df.join(ids_df, "id", "left_semi")
            .distinct()
            .select("id", elements.alias("elements"))
        )

    with ScratchSpace(docs.sparkSession) as scratch:
        summaries_df = scratch.keep(texts_df.select("id", inline(array(summary))))
        valid_df = summaries_df.filter(isnotnull("id") & (col("size") > 0))
        canonical_df = valid_df.groupBy("digest").agg(
            F.min("id").alias("original"), count("*").alias("copies")
        )
        canonical_df = scratch.keep(canonical_df.filter(col("copies") > 1))
        duplicates_df = join_salted(
            valid_df.select("id", "digest"),
            canonical_df,
            ["digest"],
            "id",
            count="copies",
        )
        duplicates_df = scratch.keep(duplicates_df.filter(col("id") != col("original")))

        deduped_df = valid_df.dropDuplicates(["id", "digest"]).join(
            duplicates_df, ["id", "digest"], "left_anti"
        )
        bucket_members_df = deduped_df.select(
            "id", "size", explode("buckets").alias("bucket")
        )
        edges_df = find_verified_edges(
            bucket_members_df, compute_full_sets, threshold, scratch
        )
        roots_df = find_component_roots(
            edges_df.union(duplicates_df.select("original", "id")), scratch
        ).withColumnRenamed("node", "id")
        components_df = summaries_df.join(roots_df, "id", "left").select(
            "id", "size", coalesce("root", "id")
        )
        return materialize(components_df.toDF("doc_id", "size", "component_id"))
