"""Near-duplicate removal using min-max hashing (Ji et al., 2013).

Under a random permutation, the probability that two sets have the same minimum equals their Jaccard
similarity, and the same holds for the maximum. Using both halves the hash evaluations per signature and,
since the two are negatively correlated, slightly reduces the variance of the estimate. Documents that match
on an LSH band become candidate pairs, and every edge is verified against the full sets of word shingles.
"""

import functools

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, isnotnull, isnull, row_number, to_json, xxhash64

from tripcarbon.llm.columns import pack_columns, unpack_columns
from tripcarbon.llm.similar_sets import group_similar
from tripcarbon.llm.words import WHITESPACE, Words, lead_within_text, chain, distinct

_SHINGLE_BATCH_SIZE = 1024


class MinMaxHasher:
    """Computes signatures of ``bands * rows`` values from half as many permutations.

    Two sets with similarity s have no matching band with probability ``(1 - s ** rows) ** bands``. With the
    defaults, that is 3 in 10,000 at s = 0.8, 1 in a million at 0.85, and 84 in 100 at 0.5.
    """

    def __init__(self, bands: int = 44, rows: int = 8, seed: int = 0) -> None:
        if bands % 2:
            raise ValueError(
                "The number of bands must be even: half hold minima and half maxima"
            )
        rng = np.random.default_rng(seed)
        factors, self._offsets = rng.integers(
            2**32, size=(2, bands * rows // 2, 1), dtype=np.uint32
        )
        self._factors = factors | 1
        self._band_factors = (
            rng.integers(2**64, size=(bands, rows), dtype=np.uint64) | 1
        )

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Return the minimum hash under each permutation, followed by the maximum under each."""
        batch_mins, batch_maxes = [], []
        for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
            permuted = self._factors * shingles[
                start : start + _SHINGLE_BATCH_SIZE
            ].astype(np.uint32)
            permuted += self._offsets
            batch_mins.append(permuted.min(axis=1))
            batch_maxes.append(permuted.max(axis=1))
        return np.concatenate(
            [
                functools.reduce(np.minimum, batch_mins),
                functools.reduce(np.maximum, batch_maxes),
            ]
        )

    def band_keys(self, shingles: np.ndarray) -> np.ndarray:
        """Return one hash per band. Values within a band come from different permutations, so they are independent."""
        return (
            self.signature(shingles).reshape(self._band_factors.shape)
            * self._band_factors
        ).sum(axis=1)


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the distinct hashes of each text's ``width``-word shingles. A shorter text yields a single shingle."""
    words = Words.split(texts, WHITESPACE)
    hashes = words.hashes()
    shingles = functools.reduce(
        chain, (lead_within_text(hashes, words.offsets, step) for step in range(width))
    )
    counts = np.maximum(words.lengths - width + 1, words.lengths > 0)
    return [
        distinct(shingles[start : start + count])
        for start, count in zip(words.offsets[:-1], counts, strict=True)
    ]


def find_near_duplicate_groups(
    docs: DataFrame,
    *,
    threshold: float = 0.8,
    width: int = 5,
    hasher: MinMaxHasher | None = None
) -> DataFrame:
    """Group near-duplicates, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    Text is tokenized on ASCII whitespace, with A-Z lowercased. Two documents match if their shingle sets have
    a Jaccard similarity of at least ``threshold``. Groups are the connected components of those matches. The
    smallest id in each group is its ``component_id`` and is marked as ``kept``.

    Null texts and texts without words have no shingles and no matches. Rows with a null id have no group and
    are kept. Rows that share an id are treated as one document, with the matches of all its texts.
    """
    hasher = hasher or MinMaxHasher()
    groups_df = group_similar(
        docs, functools.partial(shingle_sets, width=width), hasher.band_keys, threshold
    )
    is_canonical = col("doc_id").eqNullSafe(col("component_id"))
    return groups_df.select(
        "doc_id",
        col("size").alias("n_shingles"),
        "component_id",
        is_canonical.alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, *, threshold: float = 0.8, width: int = 5
) -> DataFrame:
    """Keep one row per ``find_near_duplicate_groups`` group, plus all rows with a null id. Columns are unchanged."""
    duplicates_df = find_near_duplicate_groups(
        docs, threshold=threshold, width=width
    ).filter(~col("kept"))
    packed_df = pack_columns(
        docs.filter(isnotnull("doc_id")), doc_id=col("doc_id").cast("long")
    )
    is_first = (
        row_number().over(
            Window.partitionBy("doc_id").orderBy(xxhash64(to_json("row")))
        )
        == 1
    )
    deduped_df = (
        packed_df.join(duplicates_df, "doc_id", "left_anti")
        .withColumn("first", is_first)
        .filter("first")
    )
    return unpack_columns(deduped_df).union(docs.filter(isnull("doc_id")))
