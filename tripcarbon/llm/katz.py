"""An n-gram language model with Good-Turing discounts and backoff (Katz, 1987).

    P(w | h) = d(c) c / total(h)     if w followed the history h c times, c > 0
               alpha(h) P(w | h')    otherwise, where h' is h without its oldest word

``alpha(h)`` redistributes exactly the mass freed by discounting to the words never observed after h. N-gram
counts and per-history sums are stored in hash-sharded tables and are never collected on one machine.
Texts are split on ASCII whitespace, with A-Z lowercased and one end token appended per text.
"""

import json
import math
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tripcarbon.llm.block_tables import (
    LOOKUP_REQUEST_SCHEMA,
    build_lookup_requests,
    partition_by_key_range,
    lookup_blocks,
    generate_shard_ids,
    pack_blocks,
    read_bucketed,
    unpack_blocks,
    write_bucketed,
)
from tripcarbon.llm.columns import text_or_empty
from tripcarbon.llm.words import (
    WHITESPACE,
    Words,
    chain,
    distinct,
    factorize_hashes,
    iter_text_slices,
    argsort_hashes,
)
from tripcarbon.sources.filesystem import FileSystem

# Counts above this are considered reliable and are not discounted.
MAX_DISCOUNTED_COUNT = 5
# Approximate chunk size for counting and scoring. N-grams are deduplicated within each chunk before the shuffle.
CHUNK_BYTES = 10 * 2**20

_START, _END = np.uint64(1), np.uint64(2)
_COUNTS_SCHEMA = "shard long, history binary, shorter binary, count binary, tokens long, spectrum array<long>"
_HISTORIES_SCHEMA = (
    "shard long, history binary, total binary, freed binary, covered binary"
)
HISTORY_SUM_DTYPES = dict.fromkeys(("total", "freed", "covered"), np.float64)


@dataclass(frozen=True)
class NgramStats:
    """Statistics for all n-grams of one order: the total count (``tokens``) and counts of counts (``spectrum``).

    The last entry of ``spectrum`` covers all n-grams that occur more than ``MAX_DISCOUNTED_COUNT + 1`` times.
    """

    tokens: int
    spectrum: Sequence[int]

    def discounts(self) -> list[float]:
        """Return the discount coefficients (the fraction retained) for counts of 1, 2 and so on.

        Katz's formula needs steadily decreasing counts of counts. It is applied up to the highest cutoff for which
        all coefficients are strictly between 0 and 1. If there is none, low counts get an absolute discount of 0.5.
        """
        singletons = self.spectrum[0]
        for cutoff in range(MAX_DISCOUNTED_COUNT, 1, -1):
            if (
                all(self.spectrum[: cutoff + 1])
                and (correction := (cutoff + 1) * self.spectrum[cutoff] / singletons)
                < 1
            ):
                good_turing_ratios = (
                    (c + 1) * self.spectrum[c] / (c * self.spectrum[c - 1])
                    for c in range(1, cutoff + 1)
                )
                coefficients = [
                    (ratio - correction) / (1 - correction)
                    for ratio in good_turing_ratios
                ]
                if all(0 < coefficient < 1 for coefficient in coefficients):
                    return coefficients
        return [1 - 0.5 / count for count in range(1, MAX_DISCOUNTED_COUNT + 1)]

    def discounted(self, counts: np.ndarray) -> np.ndarray:
        return counts * np.array([0.0, *self.discounts(), 1.0]).take(
            counts, mode="clip"
        )

    def freed(self) -> float:
        """Return the total count mass removed by discounting."""
        return sum(
            (1 - coefficient) * count * self.spectrum[count - 1]
            for count, coefficient in enumerate(self.discounts(), 1)
        )

    def unseen(self) -> int:
        """Return how many unseen words share the freed mass: just enough to make each rarer than a singleton."""
        return math.ceil(self.freed() / self.discounts()[0]) + 1


@dataclass(frozen=True)
class KatzModel:
    """A Katz backoff model whose tables are stored in ``folder``. ``levels[0]`` holds the unigram statistics."""

    folder: str
    buckets: int
    shards: Sequence[int]
    levels: Sequence[NgramStats]

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "KatzModel":
        metadata = json.loads(
            FileSystem(spark, folder).read_text(f"{folder}/model.json")
        )
        return cls(
            folder,
            metadata["buckets"],
            metadata["shards"],
            [NgramStats(**level) for level in metadata["levels"]],
        )

    @property
    def train_tokens(self) -> int:
        return self.levels[0].tokens

    def look_up_counts(self, requests: DataFrame, length: int) -> DataFrame:
        """Look up the ``count`` of each requested n-gram."""
        return lookup_blocks(
            requests,
            self.counts(requests.sparkSession, length),
            _compute_ngram_keys,
            {"count": np.int64},
        )

    def look_up_histories(self, requests: DataFrame, length: int) -> DataFrame:
        """Look up the sums listed in ``HISTORY_SUM_DTYPES`` for each requested n-gram history."""
        path = f"{self.folder}/histories_{length}"
        table = read_bucketed(
            requests.sparkSession, path, _HISTORIES_SCHEMA, "shard", self.buckets
        )
        return lookup_blocks(
            requests,
            table,
            lambda stored: unpack_blocks(stored["history"], np.uint64),
            HISTORY_SUM_DTYPES,
        )

    def counts(self, spark: SparkSession, length: int) -> DataFrame:
        return read_bucketed(
            spark,
            f"{self.folder}/counts_{length}",
            _COUNTS_SCHEMA,
            "shard",
            self.buckets,
        )


def fit_katz(docs: DataFrame, folder: str, *, order: int = 2) -> KatzModel:
    """Count all n-grams of up to ``order`` tokens in the full texts and write the model to a new or empty ``folder``.

    A null or empty text yields only the end token, and texts are not deduplicated. With no input, every word
    is out of vocabulary. The tables have one bucket per shuffle partition.
    """
    spark = docs.sparkSession
    fs = FileSystem(spark, folder)
    if fs.names(folder):
        raise FileExistsError(f"{folder} is not empty")
    texts = docs.select(text_or_empty().alias("text"))
    num_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    model = KatzModel(folder, num_buckets, generate_shard_ids(spark, num_buckets), [])
    for length in range(1, order + 1):
        write_bucketed(
            _count_ngrams(texts, length, model),
            f"{folder}/counts_{length}",
            "shard",
            num_buckets,
        )
        model = replace(
            model,
            levels=[*model.levels, _compute_ngram_stats(model.counts(spark, length))],
        )
        if length > 1:
            write_bucketed(
                _aggregate_histories(spark, length, model),
                f"{folder}/histories_{length}",
                "shard",
                num_buckets,
            )
    fs.write_text(f"{folder}/model.json", json.dumps(asdict(model)))
    return model


def tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token hashes of all texts and the token count of each text."""
    tokens, lengths = [], []
    for text_slice in iter_text_slices(texts):
        words = Words.split(texts[text_slice], WHITESPACE)
        tokens.append(np.insert(words.hashes(), words.offsets[1:], _END))
        lengths.append(words.lengths + 1)
    return np.concatenate(tokens), np.concatenate(lengths)


def compute_ngram_subkeys(
    tokens: np.ndarray, lengths: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return history (last token dropped) and suffix (first token dropped) keys for the n-gram ending at each token.

    The full n-gram key is the ``chain`` of the two. Histories at the beginning of a text are padded with start tokens.
    """
    history, suffix = np.zeros_like(tokens), tokens
    for _ in range(length - 1):
        suffix = chain(history, suffix)
        history = np.roll(suffix, 1)
        history[np.cumsum(lengths) - lengths] = _START
    return history, suffix


def _count_ngrams(texts: DataFrame, length: int, model: KatzModel) -> DataFrame:
    """Return one block per shard with its distinct n-grams and their counts."""
    shards = model.shards

    def count_chunk_ngrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text_slice in iter_text_slices(batch["text"], CHUNK_BYTES):
                history, suffix = compute_ngram_subkeys(
                    *tokenize(batch["text"][text_slice]), length
                )
                keys, unique_indices, codes = factorize_hashes(chain(history, suffix))
                yield partition_by_key_range(
                    keys,
                    shards,
                    history=history[unique_indices],
                    shorter=suffix[unique_indices],
                    count=np.bincount(codes),
                )

    def merge_partial_counts(blocks: pa.Table) -> pa.Table:
        history = unpack_blocks(blocks["history"], np.uint64)
        suffix = unpack_blocks(blocks["shorter"], np.uint64)
        _, unique_indices, codes = factorize_hashes(chain(history, suffix))
        counts = np.bincount(codes, unpack_blocks(blocks["count"], np.int64)).astype(
            np.int64
        )
        # Sort by history, since runs of equal values compress very well.
        sort_order = argsort_hashes(history[unique_indices])
        spectrum = np.bincount(
            np.minimum(counts, MAX_DISCOUNTED_COUNT + 2),
            minlength=MAX_DISCOUNTED_COUNT + 3,
        )[1:]
        return pa.table(
            {
                "shard": blocks["shard"][:1],
                "history": pack_blocks(history[unique_indices[sort_order]]),
                "shorter": pack_blocks(suffix[unique_indices[sort_order]]),
                "count": pack_blocks(counts[sort_order]),
                "tokens": [counts.sum()],
                "spectrum": [spectrum],
            }
        )

    blocks = texts.mapInArrow(
        count_chunk_ngrams, "shard long, history binary, shorter binary, count binary"
    )
    return (
        blocks.repartition(model.buckets, "shard")
        .groupBy("shard")
        .applyInArrow(merge_partial_counts, _COUNTS_SCHEMA)
    )


def _compute_ngram_stats(counts: DataFrame) -> NgramStats:
    sums = counts.agg(
        F.sum("tokens"),
        *(F.sum(col("spectrum")[i]) for i in range(MAX_DISCOUNTED_COUNT + 2)),
    ).first()
    tokens, *spectrum = (value or 0 for value in sums)
    return NgramStats(tokens, spectrum)


def _aggregate_histories(
    spark: SparkSession, length: int, model: KatzModel
) -> DataFrame:
    """Aggregate n-grams by history: their ``total`` count, the mass ``freed`` by discounting, and the discounted counts
    of their lower-order n-grams (``covered``), which backoff must exclude.
    """
    shards = model.shards
    stats = model.levels[length - 1]
    lower_order_stats = model.levels[length - 2]

    def build_suffix_requests(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, shard in enumerate(batch["shard"].to_pylist()):
                yield build_lookup_requests(
                    shard,
                    distinct(unpack_blocks(batch["shorter"][row : row + 1], np.uint64)),
                    shards,
                )

    def compute_partial_sums(stored: pa.Table, responses: pa.Table) -> pa.Table:
        counts = unpack_blocks(stored["count"], np.int64)
        _, _, suffix_codes = factorize_hashes(
            unpack_blocks(stored["shorter"], np.uint64)
        )
        covered = lower_order_stats.discounted(
            unpack_blocks(responses.sort_by("shard")["count"], np.int64)
        )[suffix_codes]
        keys, _, codes = factorize_hashes(unpack_blocks(stored["history"], np.uint64))
        terms = {
            "total": counts,
            "freed": counts - stats.discounted(counts),
            "covered": covered,
        }
        sums = {name: np.bincount(codes, values) for name, values in terms.items()}
        return pa.table(partition_by_key_range(keys, shards, history=keys, **sums))

    def merge_partial_sums(blocks: pa.Table) -> pa.Table:
        keys, _, codes = factorize_hashes(unpack_blocks(blocks["history"], np.uint64))
        sums = {
            name: pack_blocks(
                np.bincount(codes, unpack_blocks(blocks[name], np.float64))
            )
            for name in HISTORY_SUM_DTYPES
        }
        return pa.table(
            {"shard": blocks["shard"][:1], "history": pack_blocks(keys), **sums}
        )

    requests = (
        model.counts(spark, length)
        .select("shard", "shorter")
        .mapInArrow(build_suffix_requests, LOOKUP_REQUEST_SCHEMA)
    )
    responses = model.look_up_counts(requests, length - 1)
    by_shard = (
        model.counts(spark, length).groupBy("shard").cogroup(responses.groupBy("asker"))
    )
    blocks = by_shard.applyInArrow(compute_partial_sums, _HISTORIES_SCHEMA)
    return (
        blocks.repartition(model.buckets, "shard")
        .groupBy("shard")
        .applyInArrow(merge_partial_sums, _HISTORIES_SCHEMA)
    )


def _compute_ngram_keys(stored: pa.Table) -> np.ndarray:
    return chain(
        unpack_blocks(stored["history"], np.uint64),
        unpack_blocks(stored["shorter"], np.uint64),
    )
