"""SpotSigs fingerprints (Theobald et al., 2008).

Articles and auxiliary verbs are frequent in prose and rare in menus and advertisements, so they serve as
anchors. A signature is an anchor plus the chain of content words that follows it. A text's signature set
therefore represents its prose at a fraction of the size.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_join,
    coalesce,
    greatest,
    least,
    lit,
    size,
    transform,
    try_divide,
    when,
)

from tripcarbon.llm.columns import evaluate_once
from tripcarbon.llm.similar_sets import group_similar
from tripcarbon.llm.words import (
    NON_ALPHANUMERIC,
    Words,
    to_long_arrays,
    chain,
    get_distinct_per_text,
    make_text_udf,
)

# Articles and forms of "to be" and "to have" in English, German, French and Spanish.
ANCHORS = """
    a an the is are was were be been has have had
    der die das den dem ein eine ist sind war hat
    le la les un une est sont
    el los las una es son
"""
# Prepositions, conjunctions, pronouns and negations in the same languages. Chains skip these and the anchors.
STOP_WORDS = """
    of and to in that it for on with as by this at from or not
    und von zu mit sich im des für auf nicht als
    de et en du que pour qui dans par sur au pas avec
    y se del por con no su para al lo
"""


@dataclass(frozen=True)
class SpotSigs:
    """Configurable spot signature extractor. The word lists are whitespace-separated.

    A word with no anchor in the preceding ``patience`` words becomes a fallback anchor. This gives headings,
    lists and unsupported languages signatures too, so only a text without words has none.
    """

    anchors: str = ANCHORS
    stop_words: str = STOP_WORDS
    chain_length: int = 2
    patience: int = 40

    def sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's sorted distinct signature hashes. Chains are truncated at the end of the text."""
        words = Words.split(texts, NON_ALPHANUMERIC)
        hashes = words.hashes()
        positions = np.arange(len(words.codes))
        is_anchor = words.among(frozenset(self.anchors.encode().split()))
        last_anchor = np.maximum.accumulate(np.where(is_anchor, positions, -1))
        is_fallback = last_anchor < np.maximum(
            positions - self.patience, np.repeat(words.offsets[:-1], words.lengths)
        )
        anchor_positions = np.flatnonzero(is_anchor | is_fallback)
        offsets = np.searchsorted(anchor_positions, words.offsets)
        text_ends = np.repeat(words.offsets[1:], np.diff(offsets))

        content_positions = np.flatnonzero(
            ~is_anchor & ~words.among(frozenset(self.stop_words.encode().split()))
        )
        chain_starts = np.searchsorted(
            content_positions, anchor_positions, side="right"
        )
        content_positions = np.pad(
            content_positions, (0, self.chain_length), constant_values=len(positions)
        )
        signatures = hashes[anchor_positions]
        for step in range(self.chain_length):
            next_positions = content_positions[chain_starts + step]
            signatures = chain(
                signatures,
                hashes.take(next_positions, mode="clip") * (next_positions < text_ends),
            )
        return get_distinct_per_text(signatures, offsets)

    def fingerprint(self, text: Column) -> Column:
        """Return all of a text's signatures as a sorted ``array<long>``, or an empty array for a null text."""
        return make_text_udf(
            lambda texts: to_long_arrays(self.sets(texts)), "array<long>"
        )(text)


def jaccard_similarity(left: Column, right: Column, threshold: float = 0.0) -> Column:
    """Return the Jaccard similarity of two fingerprints (1 if both are empty), or null if below ``threshold``.

    The ratio of their sizes is an upper bound, so the intersection is skipped when that ratio is too low.
    """
    sizes = size(left), size(right)

    def compute_similarity(overlap: Column) -> Column:
        jaccard = coalesce(try_divide(overlap, sizes[0] + sizes[1] - overlap), lit(1.0))
        return when(jaccard >= threshold, jaccard)

    passes_length_filter = (
        coalesce(try_divide(least(*sizes), greatest(*sizes)), lit(1.0)) >= threshold
    )
    return when(
        passes_length_filter,
        evaluate_once(size(array_intersect(left, right)), compute_similarity),
    )


def fingerprint_to_hex(fingerprint: Column) -> Column:
    """Format a fingerprint as space-separated hexadecimal signatures."""
    return array_join(transform(fingerprint, lambda signature: F.hex(signature)), " ")


def match_fingerprints(
    docs: DataFrame, threshold: float = 0.8, spot_sigs: SpotSigs = SpotSigs()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_signatures`` and ``component_id``, the smallest id in its connected component.

    Documents match if their ``jaccard_similarity`` is at least ``threshold``, with no false negatives. Candidates
    are limited to adjacent length partitions and to the leading signatures of each set (prefix filtering).
    Texts without words and rows with a null id have no matches. Rows that share an id are treated as one document.
    """
    if not 0 < threshold <= 1:
        raise ValueError(f"A threshold lies above 0 and up to 1, not at {threshold}")
    # Matching sets differ in length by less than this factor, so they are at most one partition apart.
    growth_factor = 1.01 / threshold

    def get_bucket_keys(signatures: np.ndarray) -> np.ndarray:
        partition = int(math.log(len(signatures), growth_factor))
        # A match lacks at most a fraction 1 - threshold of this set, so the smallest shared signature is in the prefix.
        prefix = signatures[: math.ceil((1 - threshold) * len(signatures)) + 1]
        return np.concatenate([chain(prefix, partition), chain(prefix, partition + 1)])

    return group_similar(
        docs, spot_sigs.sets, get_bucket_keys, threshold
    ).withColumnRenamed("size", "n_signatures")
