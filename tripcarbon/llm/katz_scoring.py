"""Distributed text scoring with a Katz model that is too large for a single machine.

Texts are tokenised once and stored in chunks. Each chunk's distinct n-grams and histories are looked up
in the model's shards, and the responses are used to evaluate the backoff recursion for every token.
"""

import functools
import itertools
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tripcarbon.llm.block_tables import (
    BLOCK_WRITE_OPTIONS,
    LOOKUP_REQUEST_SCHEMA,
    build_lookup_requests,
    pack_blocks,
    read_bucketed,
    unpack_blocks,
    write_bucketed,
)
from tripcarbon.llm.columns import text_or_empty
from tripcarbon.llm.katz import (
    CHUNK_BYTES,
    HISTORY_SUM_DTYPES,
    KatzModel,
    NgramStats,
    compute_ngram_subkeys,
    tokenize,
)
from tripcarbon.llm.words import chain, distinct, factorize_hashes, iter_text_slices
from tripcarbon.sources.scratch import ScratchSpace, materialize


def score_texts(docs: DataFrame, model: KatzModel) -> DataFrame:
    """Return each row's ``doc_id``, ``n_tokens``, in-vocabulary token count (``n_known``) and two log10 probabilities.

    ``score`` is the Katz model's score for the whole text. ``base_score`` is a unigram baseline with add-0.5
    smoothing; the difference between the two shows how much a text gains from context.
    A null or empty text yields only the end token. IDs are passed through unchanged and may be null or duplicated.
    """
    spark = docs.sparkSession
    id_type = docs.select("doc_id").dtypes[0][1]
    chunk_schema = f"chunk long, doc_ids array<{id_type}>, lengths binary, vocabulary binary, codes binary"
    levels = model.levels
    num_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    with ScratchSpace(spark) as scratch:
        # Chunking depends on row order, so write the chunks to disk before requests and responses refer to them.
        path = scratch.new_path()
        texts = docs.select("doc_id", text_or_empty().alias("text"))
        write_bucketed(
            texts.mapInArrow(_make_chunks, chunk_schema), path, "chunk", num_buckets
        )
        chunks = read_bucketed(spark, path, chunk_schema, "chunk", num_buckets)

        # Query one table at a time, so that only one table's lookup requests are on disk at once.
        responses = []
        for length in range(len(levels), 0, -1):
            lookups = [
                model.look_up_counts(
                    _build_chunk_requests(
                        chunks, _compute_ngram_keys, length, model.shards
                    ),
                    length,
                )
            ]
            if length > 1:
                lookups.append(
                    model.look_up_histories(
                        _build_chunk_requests(
                            chunks, _compute_history_keys, length, model.shards
                        ),
                        length,
                    )
                )
            responses += [
                scratch.keep(lookup, **BLOCK_WRITE_OPTIONS).withColumn(
                    "length", lit(length)
                )
                for lookup in lookups
            ]

        all_responses = functools.reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True), responses
        )
        by_chunk = chunks.groupBy("chunk").cogroup(all_responses.groupBy("asker"))
        output_schema = f"doc_id {id_type}, n_tokens long, n_known long, base_score double, score double"
        return materialize(
            by_chunk.applyInArrow(
                lambda chunk, chunk_responses: _score_chunk(
                    chunk, chunk_responses, levels
                ),
                output_schema,
            )
        )


def _make_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    chunk_ids = itertools.count(TaskContext.get().partitionId() << 32)
    for batch in batches:
        for text_slice in iter_text_slices(batch["text"], CHUNK_BYTES):
            tokens, lengths = tokenize(batch["text"][text_slice])
            encoded = pa.array(tokens).dictionary_encode()
            yield pa.record_batch(
                {
                    "chunk": [next(chunk_ids)],
                    "doc_ids": pa.ListArray.from_arrays(
                        [0, len(lengths)], batch["doc_id"][text_slice]
                    ),
                    "lengths": pack_blocks(lengths),
                    "vocabulary": pack_blocks(encoded.dictionary.to_numpy()),
                    "codes": pack_blocks(encoded.indices.to_numpy()),
                }
            )


def _compute_chunk_subkeys(
    chunk: pa.Table | pa.RecordBatch, length: int
) -> tuple[np.ndarray, np.ndarray]:
    tokens = unpack_blocks(chunk["vocabulary"], np.uint64)[
        unpack_blocks(chunk["codes"], np.int32)
    ]
    return compute_ngram_subkeys(
        tokens, unpack_blocks(chunk["lengths"], np.int64), length
    )


def _compute_ngram_keys(chunk: pa.Table | pa.RecordBatch, length: int) -> np.ndarray:
    return chain(*_compute_chunk_subkeys(chunk, length))


def _compute_history_keys(chunk: pa.Table | pa.RecordBatch, length: int) -> np.ndarray:
    return _compute_chunk_subkeys(chunk, length)[0]


def _build_chunk_requests(
    chunks: DataFrame,
    key_fn: Callable[..., np.ndarray],
    length: int,
    shards: Sequence[int],
) -> DataFrame:
    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, chunk_id in enumerate(batch["chunk"].to_pylist()):
                yield build_lookup_requests(
                    chunk_id, distinct(key_fn(batch[row : row + 1], length)), shards
                )

    return chunks.drop("doc_ids").mapInArrow(build_requests, LOOKUP_REQUEST_SCHEMA)


def _score_chunk(
    chunk: pa.Table, responses: pa.Table, levels: Sequence[NgramStats]
) -> pa.Table:
    def get_token_values(
        keys: np.ndarray, length: int, column_dtypes: dict[str, type]
    ) -> list[np.ndarray]:
        blocks = responses.filter(
            (pc.field("length") == length)
            & pc.field(next(iter(column_dtypes))).is_valid()
        )
        blocks, codes = blocks.sort_by("shard"), factorize_hashes(keys)[2]
        return [
            unpack_blocks(blocks[name], dtype)[codes]
            for name, dtype in column_dtypes.items()
        ]

    unigram_stats = levels[0]
    (unigram_counts,) = get_token_values(
        _compute_ngram_keys(chunk, 1), 1, {"count": np.int64}
    )
    # A history with no discounted counts frees no mass for backoff, so add a pseudocount of one unseen word.
    lower_order_total = unigram_stats.tokens + (unigram_stats.freed() == 0)
    oov_pseudocount = (unigram_stats.freed() or 1) / unigram_stats.unseen()
    probability = (
        np.where(
            unigram_counts > 0,
            unigram_stats.discounted(unigram_counts),
            oov_pseudocount,
        )
        / lower_order_total
    )
    for length, stats in enumerate(levels[1:], 2):
        (counts,) = get_token_values(
            _compute_ngram_keys(chunk, length), length, {"count": np.int64}
        )
        total, freed, covered = get_token_values(
            _compute_history_keys(chunk, length), length, HISTORY_SUM_DTYPES
        )
        total += freed == 0
        freed += freed == 0
        backoff_counts = freed / (1 - covered / lower_order_total) * probability
        probability = (
            np.where(counts > 0, stats.discounted(counts), backoff_counts) / total
        )
        lower_order_total = total

    lengths = unpack_blocks(chunk["lengths"], np.int64)
    base_probability = (unigram_counts + 0.5) / (
        unigram_stats.tokens + 0.5 * (sum(unigram_stats.spectrum) + 1)
    )
    terms = {
        "n_known": np.sign(unigram_counts),
        "base_score": np.log10(base_probability),
        "score": np.log10(probability),
    }
    sums = {
        name: np.add.reduceat(values, np.cumsum(lengths) - lengths)
        for name, values in terms.items()
    }
    return pa.table(
        {"doc_id": pc.list_flatten(chunk["doc_ids"]), "n_tokens": lengths, **sums}
    )
