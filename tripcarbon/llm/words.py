"""Tokenize Arrow batches of text and hash word n-grams inside a Spark task."""

import itertools
import string
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

SPACE = ord(" ")
WHITESPACE = string.whitespace.encode()
NON_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

SLICE_BYTES = 2**21
# Keep UDF slices small: a worker retains most of its peak memory, and workers are reused across pipeline stages.
_UDF_SLICE_BYTES = 2**19


@dataclass(frozen=True)
class Words:
    """The flattened, dictionary-encoded words of a batch of texts. Text ``i`` spans ``offsets[i]:offsets[i + 1]``."""

    vocabulary: list[bytes]
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array, separators: bytes) -> "Words":
        """Lowercase A-Z and split on the given ASCII separators. A null text has no words."""
        normalized, text_offsets = normalize_ascii(texts, separators)
        in_word = np.frombuffer(normalized, np.uint8) != SPACE
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        starts, ends = boundaries[::2], boundaries[1::2]
        buffers = [
            None,
            pa.py_buffer(lengths_to_offsets(ends - starts)),
            pa.py_buffer(normalized.translate(None, b" ")),
        ]
        encoded = pa.Array.from_buffers(
            pa.large_binary(), len(starts), buffers
        ).dictionary_encode()
        vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        return cls(
            vocabulary,
            encoded.indices.to_numpy(),
            np.searchsorted(starts, text_offsets),
        )

    @property
    def lengths(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_words(self.vocabulary)[self.codes]

    def among(self, word_set: frozenset[bytes]) -> np.ndarray:
        """Return a boolean mask of the words that are in ``word_set``."""
        return np.fromiter(
            map(word_set.__contains__, self.vocabulary), bool, len(self.vocabulary)
        )[self.codes]


def normalize_ascii(texts: pa.Array, separators: bytes) -> tuple[bytes, np.ndarray]:
    """Lowercase A-Z, replace separators with spaces and space-pad each text; return the concatenated UTF-8 and offsets."""
    space = pa.scalar(b" ", pa.large_binary())
    empty = pa.scalar(b"", pa.large_binary())
    padded = pc.binary_join_element_wise(
        space, texts.cast(pa.large_binary()).fill_null(empty), space, empty
    )
    offsets = lengths_to_offsets(pc.binary_length(padded).to_numpy())
    table = bytes.maketrans(separators, b" " * len(separators)).lower()
    return padded.buffers()[2][: offsets[-1]].to_pybytes().translate(table), offsets


def lengths_to_offsets(lengths: np.ndarray | Sequence[int]) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def hash_words(words: Sequence[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def chain(first: np.ndarray, second: np.ndarray | int) -> np.ndarray:
    """Combine each ordered pair of hashes into one hash, using the SplitMix64 constants."""
    mixed = first * np.uint64(0x9E3779B97F4A7C15) + second
    mixed ^= mixed >> 30
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> 27
    return mixed


def lead_within_text(values: np.ndarray, offsets: np.ndarray, steps: int) -> np.ndarray:
    """Return the value ``steps`` positions ahead within each text, or 0 past the end of that text."""
    shifted = np.roll(values, -steps)
    for step in range(1, steps + 1):
        tail_indices = offsets[1:] - step
        shifted[tail_indices[tail_indices >= offsets[:-1]]] = 0
    return shifted


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. For hashes, sorting is several times faster than ``np.unique``."""
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


def argsort_hashes(hashes: np.ndarray) -> np.ndarray:
    """Return the same indices as a stable ``np.argsort``, several times faster.

    Sorting values is much cheaper than an argsort, so each value's index is packed into its low bits.
    A final merge sort only has to reorder the few hashes that differ in those bits alone.
    """
    index_mask = np.uint64(2 ** len(hashes).bit_length() - 1)
    packed = hashes & ~index_mask
    packed |= np.arange(len(hashes), dtype=np.uint32)
    packed.sort()
    packed &= index_mask
    order = packed.view(np.int64)
    return order[np.argsort(hashes[order], kind="stable")]


def factorize_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct hashes, their first-occurrence indices and the inverse indices."""
    order = argsort_hashes(hashes)
    sorted_hashes = hashes[order]
    is_first = np.ones(len(hashes), bool)
    is_first[1:] = sorted_hashes[1:] != sorted_hashes[:-1]
    codes = np.empty(len(hashes), np.int32)
    codes[order] = np.cumsum(is_first, dtype=np.int32) - 1
    return sorted_hashes[is_first], order[is_first], codes


def get_distinct_per_text(values: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """Return the sorted distinct values of each text."""
    return [distinct(values[start:end]) for start, end in itertools.pairwise(offsets)]


def to_long_arrays(hash_arrays: Sequence[np.ndarray]) -> pa.Array:
    """Convert hash arrays to an Arrow list array that Spark reads as ``array<long>``."""
    values = np.concatenate([np.empty(0, np.uint64), *hash_arrays]).view(np.int64)
    return pa.ListArray.from_arrays(
        lengths_to_offsets([len(hashes) for hashes in hash_arrays]).astype(np.int32),
        values,
    )


def iter_text_slices(
    texts: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Split a batch at text boundaries into slices of about ``slice_bytes`` bytes, to bound intermediate array sizes."""
    starts = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy() + 1)[
        :-1
    ]
    boundaries = np.flatnonzero(np.diff(starts // slice_bytes)) + 1
    return itertools.starmap(
        slice, itertools.pairwise([0, *boundaries.tolist(), len(texts)])
    )


def make_text_udf(
    function: Callable[..., pa.Array], result_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``function`` to slices of a text column and any additional columns."""

    def apply_in_slices(*columns: pa.Array) -> pa.Array:
        slices = iter_text_slices(columns[0], _UDF_SLICE_BYTES)
        results = pa.concat_arrays(
            [
                function(*(column[row_slice] for column in columns))
                for row_slice in slices
            ]
        )
        pa.default_memory_pool().release_unused()
        return results

    return arrow_udf(apply_in_slices, result_type)
