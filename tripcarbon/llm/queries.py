"""Queries that run each operator on a full corpus table with production settings.

The corpus folder contains ``documents`` (doc_id, text, lang, source, n_chars), ``benchmark`` (item_id, text),
``labels`` (doc_id, toxic) and ``pages`` (page_id, url), each stored as ``NAME.parquet``.
"""

from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    transform,
)

from tripcarbon.llm.columns import assign_cv_fold, stored_size_bytes, text_or_empty
from tripcarbon.llm.decontamination import find_contamination
from tripcarbon.llm.identifiers import PII_DETECTORS
from tripcarbon.llm.katz import fit_katz
from tripcarbon.llm.katz_scoring import score_texts
from tripcarbon.llm.language_id import fit_languages, identify_languages
from tripcarbon.llm.mixing import mix_sources, compute_sampling_rates
from tripcarbon.llm.near_dedup import find_near_duplicate_groups
from tripcarbon.llm.sanitization import TERM_KIND, sanitize
from tripcarbon.llm.sharding import SlotMapStore, assign_shards, plan_slots
from tripcarbon.llm.toxicity import fit_toxicity, score_toxicity
from tripcarbon.sources.scratch import create_scratch_folder

NUM_SHARDS = 16


def read_table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def get_reference_sql(name: str) -> str:
    """Return the reference DuckDB SQL for a query. It expects views named after the tables."""
    return (
        resources.files(__package__)
        .joinpath("sql", f"{name}.sql")
        .read_text(encoding="utf-8")
    )


def personal_data(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's PII counts by kind, its PII and revealing-term spans, and its sanitized text."""

    def serialize_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter("spans", lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return sanitize(
        read_table(spark, tables, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        *(count_spans(detector.kind) for detector in PII_DETECTORS),
        sha2(
            serialize_spans(F.filter("spans", lambda span: span.kind != TERM_KIND)), 256
        ).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
        "sanitized_text",
    )


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Predict each document's language. One of five folds is held out of training to measure accuracy."""
    docs = read_table(spark, tables, "documents").withColumn(
        "held_out", assign_cv_fold() == 0
    )
    model = fit_languages(docs.filter(~col("held_out")))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score", "phrase_length"
    )


def benchmark_overlap(spark: SparkSession, tables: str) -> DataFrame:
    """Count each document's words that overlap benchmark passages, and summarize the matching benchmark items."""
    overlap_df = find_contamination(
        read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark")
    )
    return overlap_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("items").cast("long").alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def language_model_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's log10 probability under a Katz backoff model trained on four of five folds."""
    docs = read_table(spark, tables, "documents")
    is_held_out = assign_cv_fold() == 1
    model = fit_katz(docs.filter(~is_held_out), create_scratch_folder(spark))
    return score_texts(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's toxicity probability. Labels from one of five folds are held out of training."""
    docs = read_table(spark, tables, "documents")
    is_held_out = assign_cv_fold() == 0
    model = fit_toxicity(docs, read_table(spark, tables, "labels").filter(~is_held_out))
    return score_toxicity(docs, model).select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted"
    )


def document_shards(spark: SparkSession, tables: str) -> DataFrame:
    """Assign each document to one of 16 shards of nearly equal byte size. ``slot`` is its position in the shard."""
    docs = read_table(spark, tables, "documents")
    store = SlotMapStore(spark, create_scratch_folder(spark))
    store.save(plan_slots(docs, NUM_SHARDS))
    slot_map = store.load()
    enriched_df = docs.withColumns(
        {
            "size": stored_size_bytes(),
            "text_crc32": crc32(text_or_empty().cast("binary")),
        }
    )
    return assign_shards(enriched_df, slot_map).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        col("position").alias("slot"),
        lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
        lit(slot_map.version).alias("map_version"),
    )


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's near-duplicate group, at a similarity threshold of 0.85, and whether it is kept."""
    return find_near_duplicate_groups(
        read_table(spark, tables, "documents"), threshold=0.85
    )


def source_mixture(spark: SparkSession, tables: str) -> DataFrame:
    """Return a shuffled, corpus-sized mixture that weights each source by the square root of its byte size."""
    docs = read_table(spark, tables, "documents")
    return mix_sources(docs, compute_sampling_rates(docs))
