import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    preserves_conflicting_columns,
    make_documents,
    apply_random_edits,
    brute_force_components,
    generate_words,
    spaced_words,
    with_conflicting_columns,
)
from tripcarbon.llm.linking import find_verified_edges, compute_jaccard_matches
from tripcarbon.llm.near_dedup import (
    MinMaxHasher,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tripcarbon.sources.literals import create_literal_df
from tripcarbon.sources.scratch import ScratchSpace


def shingles(text):
    words = spaced_words(text)
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, 1))
        if words
    }


def test_min_and_max_hashes_both_estimate_jaccard_similarity():
    hasher = MinMaxHasher()
    rng = np.random.default_rng(1)
    matches = []
    for _ in range(100):
        union = rng.integers(2**64, size=2500, dtype=np.uint64)
        matches.append(hasher.signature(union[:2000]) == hasher.signature(union[500:]))
    assert np.mean(matches, axis=0).reshape(2, -1).mean(axis=1) == pytest.approx(
        [0.6, 0.6], abs=0.015
    )
    assert np.reshape(matches, (-1, 8)).all(axis=1).mean() == pytest.approx(
        0.6**8, rel=0.3
    )


@given(
    st.lists(st.frozensets(st.integers(-9, 9), min_size=1), min_size=1, max_size=6),
    st.integers(1, 100),
)
@settings(deadline=None)
def test_jaccard_matches_are_exact(sets, min_pct):
    matches = compute_jaccard_matches(
        [np.array(sorted(elements)) for elements in sets], min_pct / 100
    )
    assert matches.tolist() == [
        [100 * len(a & b) >= min_pct * len(a | b) for b in sets] for a in sets
    ]


def test_large_sets_are_compared_without_truncation():
    sets = [np.arange(85_000), np.arange(100_000), np.arange(15_001, 100_000)]
    assert compute_jaccard_matches(sets, 0.85)[1].tolist() == [True, True, False]


def test_finds_all_edges_in_bucket_spanning_multiple_tiles(spark):
    sets_df = create_literal_df(
        spark, [(i, [i % 200]) for i in range(400)], "id long, elements array<long>"
    )
    members_df = sets_df.select("id", lit(1).alias("size"), lit(0).alias("bucket"))
    with ScratchSpace(spark) as scratch:
        edges = find_verified_edges(
            members_df, lambda ids_df: sets_df.join(ids_df, "id"), 0.9, scratch
        ).collect()
    assert set(map(tuple, edges)) == {(i, i + 200) for i in range(200)}


def test_groups_match_brute_force_components(spark):
    dense_cluster = [
        apply_random_edits(generate_words(1, 120), seed, seed % 4)
        for seed in range(400)
    ]
    sliding_windows = [
        generate_words(2, 400)[start : start + 100] for start in range(0, 200, 6)
    ]
    unique_words = [f"n{i}" for i in range(24)]
    boundary_cases = [unique_words, unique_words[:21], unique_words[4:]]
    texts = [
        " ".join(words)
        for words in (
            *reversed(dense_cluster),
            *sliding_windows,
            *boundary_cases,
            ["A", "b"],
            ["a\tB"],
            ["a"],
        )
    ]
    texts += [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    sets = list(map(shingles, texts))
    expected = [
        (n, len(sets[n]), group, n == group)
        for n, group in enumerate(brute_force_components(sets, 85))
    ]
    assert (
        list(
            map(
                tuple,
                collect_sorted_by_id(
                    find_near_duplicate_groups(
                        make_documents(spark, texts), threshold=0.85
                    )
                ),
            )
        )
        == expected
    )


def test_keeps_one_row_per_group_with_duplicate_negative_and_null_ids(spark):
    rows = [
        (5, "same"),
        (-3, "same"),
        (-3, "same"),
        (7, None),
        (7, None),
        (8, ""),
        (None, "same"),
        (None, "same"),
    ]
    docs = with_conflicting_columns(
        make_documents(spark, [*rows, (9, "same"), (9, "bridge"), (10, "bridge")])
    )
    deduplicated = collect_sorted_by_id(drop_near_duplicates(docs))
    assert [(row.doc_id, row.text) for row in deduplicated] == [
        (-3, "same"),
        (7, None),
        (8, ""),
        *[(None, "same")] * 2,
    ]
    assert preserves_conflicting_columns(deduplicated)
