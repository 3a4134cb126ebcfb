import random

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    apply_random_edits,
    brute_force_components,
    plain_words,
    generate_words,
)
from tripcarbon.llm.spot_signatures import (
    SpotSigs,
    fingerprint_to_hex,
    jaccard_similarity,
    match_fingerprints,
)
from tripcarbon.sources.literals import create_literal_df

SENTENCES = st.lists(st.sampled_from(["The", "is", "of", "cat", "dog,", "ü"])).map(
    " ".join
)


def signatures_by_loop(text, rules=SpotSigs()):
    anchors = set(rules.anchors.split())
    words = plain_words(text)
    skip_words = anchors | set(rules.stop_words.split())
    return {
        (
            word,
            *[next_word for next_word in words[i + 1 :] if next_word not in skip_words][
                : rules.chain_length
            ],
        )
        for i, word in enumerate(words)
        if word in anchors or not anchors & set(words[max(i - rules.patience, 0) : i])
    }


@given(st.lists(SENTENCES, min_size=2, max_size=4))
@settings(deadline=None)
def test_signatures_match_reference_implementation(texts):
    rules = SpotSigs(patience=3)
    actual = rules.sets(pa.array(texts))
    expected = [signatures_by_loop(text, rules) for text in texts]
    assert list(map(len, actual)) == list(map(len, expected))
    assert len(np.intersect1d(actual[0], actual[-1])) == len(expected[0] & expected[-1])


def test_fingerprints_are_independent_of_row_position(spark):
    docs_df = make_documents(spark, [*EDGE_CASE_TEXTS, *reversed(EDGE_CASE_TEXTS)])
    fingerprints = [
        row.spots
        for row in collect_sorted_by_id(
            docs_df.withColumn(
                "spots", fingerprint_to_hex(SpotSigs().fingerprint(col("text")))
            )
        )
    ]
    assert fingerprints == fingerprints[::-1]
    assert fingerprints[:4] == [""] * 4 and len(set(fingerprints)) == 5


def test_jaccard_similarity_with_and_without_threshold_pruning(spark):
    rows = [([], []), ([1], []), ([1, 2, 3], [2, 3, 4]), ([1], [1, 2, 3, 4])]
    pairs_df = create_literal_df(spark, rows, "a array<long>, b array<long>")
    similarities = pairs_df.select(
        jaccard_similarity(col("a"), col("b")),
        jaccard_similarity(col("a"), col("b"), 0.5),
    ).collect()
    assert list(map(tuple, similarities)) == [
        (1.0, 1.0),
        (0.0, None),
        (0.5, 0.5),
        (0.25, None),
    ]


def test_fingerprint_components_match_brute_force(spark):
    rng = random.Random(0)
    originals = [
        [rng.choice(["the", word, word]) for word in generate_words(seed, 20 * seed)]
        for seed in range(1, 9)
    ]
    texts = [
        None,
        "",
        *(
            " ".join(apply_random_edits(words, n, n)[n:])
            for words in originals
            for n in (0, 1, 2, 4, 9, 14)
        ),
    ]
    expected = brute_force_components(list(map(signatures_by_loop, texts)), 70)
    assert 12 < len(set(expected)) < 40
    assert [
        row.component_id
        for row in collect_sorted_by_id(
            match_fingerprints(make_documents(spark, texts), 0.7)
        )
    ] == expected
