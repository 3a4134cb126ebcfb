import itertools

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import plain_words, spaced_words
from tripcarbon.llm.suffix_automaton import SuffixAutomaton
from tripcarbon.llm.words import (
    NON_ALPHANUMERIC,
    WHITESPACE,
    Words,
    factorize_hashes,
    iter_text_slices,
    argsort_hashes,
)

TEXTS = st.lists(
    st.none() | st.text("aB é\t\n\x0b\x1c.-\x00\u00a0😀", max_size=12), max_size=6
)


@given(TEXTS)
@settings(deadline=None)
def test_batch_tokenization_matches_per_text_tokenization(texts):
    for separators, tokenize in (
        (WHITESPACE, spaced_words),
        (NON_ALPHANUMERIC, plain_words),
    ):
        words = Words.split(pa.array(["skipped", *texts], pa.string())[1:], separators)
        tokens = [words.vocabulary[code].decode() for code in words.codes]
        assert [
            tokens[start:end] for start, end in itertools.pairwise(words.offsets)
        ] == list(map(tokenize, texts))


@given(TEXTS)
def test_slices_cover_each_row_exactly_once(texts):
    batch = pa.array(texts, pa.string())
    assert [
        text
        for row_slice in iter_text_slices(batch, 10)
        for text in batch[row_slice].to_pylist()
    ] == texts


@given(
    st.lists(
        st.integers(0, 9)
        | st.integers(2**64 - 9, 2**64 - 1)
        | st.integers(0, 2**64 - 1)
    )
)
def test_argsort_and_factorize_match_numpy_even_if_only_low_bits_differ(values):
    hashes = np.array(values, np.uint64)
    assert argsort_hashes(hashes).tolist() == np.argsort(hashes, kind="stable").tolist()
    expected = np.unique(hashes, return_index=True, return_inverse=True)
    assert [array.tolist() for array in factorize_hashes(hashes)] == [
        array.tolist() for array in expected
    ]


@given(st.lists(st.text("abc", max_size=12), max_size=4), st.text("abcd", max_size=20))
def test_suffix_automaton_finds_longest_match_ending_at_each_position(
    sequences, stream
):
    automaton = SuffixAutomaton()
    for sequence in sequences:
        automaton.add(sequence)
    expected = [
        max(
            n
            for n in range(end + 1)
            if n == 0
            or any(stream[end - n : end] in sequence for sequence in sequences)
        )
        for end in range(1, len(stream) + 1)
    ]
    assert [length for _, length in automaton.longest_matches(stream)] == expected
    assert len(automaton.moves) <= 2 * sum(map(len, sequences)) + 1
