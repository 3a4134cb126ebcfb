"""Build training shards from raw documents: language ID, deduplication, decontamination, mixing and sharding.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus directory. All stages except the last
preserve the input columns, regardless of their names. Each stage processes texts without truncation and
returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, row_number, xxhash64

from tripcarbon.llm.columns import pack_columns, unpack_columns
from tripcarbon.llm.decontamination import decontaminate
from tripcarbon.llm.language_id import fit_languages, identify_languages, is_recognized
from tripcarbon.llm.mixing import mix_sources, compute_sampling_rates
from tripcarbon.llm.near_dedup import drop_near_duplicates
from tripcarbon.llm.queries import NUM_SHARDS, read_table
from tripcarbon.llm.sharding import assign_shards, plan_slots
from tripcarbon.sources.scratch import ScratchSpace, materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or match none of the corpus's labelled languages.

    Null and empty texts are dropped. Documents with a null ``lang`` are excluded from training but still classified.
    Duplicate rows are either all kept or all dropped.
    """
    identified_df = identify_languages(
        pack_columns(docs, text=col("text")), fit_languages(docs)
    )
    return unpack_columns(identified_df.filter(is_recognized()))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest ID in each group.

    If several rows share that ID, one is kept. Null IDs and texts without words never match other documents.
    """
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop every document that overlaps a benchmark item, since the text around a question may leak its answer.

    Null and empty texts are kept. Duplicate rows are either all kept or all dropped.
    """
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"), max_coverage=0.0)


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Resample and shuffle documents so each source's share is proportional to the square root of its byte size.

    Documents with a null source count as one source. Rows with the same ID, or with a null ID and the same text,
    use the same random draw.
    """
    packed_df = pack_columns(
        docs, **{name: col(name) for name in ("doc_id", "text", "source")}
    )
    return unpack_columns(mix_sources(packed_df, compute_sampling_rates(docs)))


def deal_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row a ``shard`` and ``position``. Duplicates first get a ``copy`` index to spread them out.

    All rows are kept, including those with nulls. These columns and ``virtual_slot`` overwrite any of the same name.
    """
    copy_index = (
        row_number().over(
            Window.partitionBy("doc_id", xxhash64("text")).orderBy("source")
        )
        - 1
    )
    numbered_df = materialize(docs.withColumn("copy", copy_index))
    key_columns = ["doc_id", "text", "copy"]
    return assign_shards(
        numbered_df,
        plan_slots(numbered_df, NUM_SHARDS, key=key_columns, identity=key_columns),
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_to_target_weights),
    ("sharding", deal_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus. Each output is kept as Parquet on shared storage until the next is written."""
    docs = read_table(spark, sf_dir, "documents")
    previous_scratch = None
    for _, stage in STAGES:
        scratch = ScratchSpace(spark)
        docs = scratch.keep(stage(spark, docs, sf_dir))
        if previous_scratch:
            previous_scratch.release()
        previous_scratch = scratch
    return docs
