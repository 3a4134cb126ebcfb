import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    preserves_conflicting_columns,
    make_documents,
    plain_words,
    with_conflicting_columns,
)
from tripcarbon.llm.decontamination import (
    BenchmarkIndex,
    decontaminate,
    find_contamination,
)
from tripcarbon.sources.literals import create_literal_df

QUESTION = "Which of these twelve words is the longest word in this question"
PHRASES = st.lists(
    st.lists(st.sampled_from(["a", "B", "c.", "é"]), max_size=12).map(" ".join),
    max_size=4,
)


def make_benchmark_df(spark, items):
    return create_literal_df(spark, items, "item_id long, text string")


@given(PHRASES, PHRASES.filter(bool), st.integers(1, 5))
@settings(deadline=None, max_examples=300)
def test_index_search_matches_brute_force_ngram_search(items, texts, ngram_size):
    index = BenchmarkIndex(
        [str(item_id) for item_id in range(len(items))],
        pa.array(items, pa.string()),
        ngram_size,
    )
    results = index.search(
        pa.array(texts), pa.array([{"items": [], "spans": []}] * len(texts))
    ).to_pylist()
    for words, result in zip(map(plain_words, texts), results, strict=True):
        hit_positions, matched_ids = set(), set()
        for item_id, item in enumerate(map(plain_words, items)):
            size = min(ngram_size, len(item))
            ngrams = [
                item[start : start + size]
                for start in range(len(item) - size + 1)
                if item
            ]
            for start in range(len(words)):
                if words[start : start + size] in ngrams:
                    hit_positions.update(range(start, start + size))
                    matched_ids.add(str(item_id))
        assert [
            i
            for span in result["spans"]
            for i in range(span["first_word"], span["end_word"])
        ] == sorted(hit_positions)
        assert (result["n_words"], result["items"]) == (len(words), sorted(matched_ids))


def test_chunked_benchmark_gives_same_result(spark):
    benchmark_df = make_benchmark_df(
        spark,
        [
            *[(9, QUESTION)] * 2,
            (10, "this question now"),
            (None, "x"),
            (1, None),
            (2, "?"),
        ],
    )
    docs = with_conflicting_columns(
        make_documents(
            spark, [*EDGE_CASE_TEXTS, (None, f"😀 So: {QUESTION.upper()}? Now then.")]
        )
    )
    rows = collect_sorted_by_id(find_contamination(docs, benchmark_df))
    assert rows == collect_sorted_by_id(
        find_contamination(docs, benchmark_df, automaton_bytes=30)
    )
    assert [row.n_hit for row in rows] == [0, 0, 0, 0, 1, 0, 0, 0, 13]
    assert (rows[0].n_words, rows[0].clean_text, rows[4]["items"]) == (0, None, [])
    assert (rows[-1]["items"], rows[-1].clean_text) == (["10", "9"], "😀 So: … then.")
    assert preserves_conflicting_columns(rows)


def test_redacts_matches_and_drops_documents_above_max_coverage(spark):
    padding = "filler " * 48
    docs = with_conflicting_columns(
        make_documents(
            spark, [None, "", "clean", padding + QUESTION, f"too much: {QUESTION}"]
        )
    )
    clean_df = decontaminate(docs, make_benchmark_df(spark, [(1, QUESTION)]))
    assert clean_df.columns == docs.columns
    assert [row.text for row in collect_sorted_by_id(clean_df)] == [
        None,
        "",
        "clean",
        padding + "…",
    ]
    assert decontaminate(docs, make_benchmark_df(spark, [])).count() == 5
