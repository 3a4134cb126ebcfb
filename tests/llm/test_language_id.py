import math
import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    preserves_conflicting_columns,
    make_documents,
    with_conflicting_columns,
)
from tripcarbon.llm.language_id import (
    PIECE_BYTES,
    LanguageModel,
    fit_languages,
    identify_languages,
    is_recognized,
)
from tripcarbon.sources.literals import create_literal_df

SAMPLES = {
    "en": "the word of the day is that weather",
    "de": "das wort des tages ist schönes wetter",
}


def brute_force_phrase_count(text, sample):
    text, sample = (
        re.sub(rb"[^a-z\x80-\xff]+", b" ", f" {value} ".encode().lower())
        for value in (text, sample)
    )
    count = 0
    for start in range(0, len(text), PIECE_BYTES):
        chunk = text[start : start + PIECE_BYTES]
        while chunk:
            chunk = chunk[
                max(
                    n for n in range(1, len(chunk) + 1) if n == 1 or chunk[:n] in sample
                ) :
            ]
            count += 1
    return count


@given(
    st.text("abé ", max_size=40),
    st.lists(st.text("aBcé .", max_size=30), min_size=1, max_size=3),
)
@settings(deadline=None, max_examples=50)
def test_phrase_counts_match_brute_force_greedy_parse(sample, texts):
    texts = [*texts, "".join(texts) * 12]
    counts, _ = LanguageModel.from_samples({"xx": sample}).phrases(pa.array(texts))
    assert counts[:, 0].tolist() == [
        brute_force_phrase_count(text, sample) for text in texts
    ]


def test_classifies_full_text_and_handles_edge_cases(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "das wort " * 50 + "the weather " * 500,
        "Καλημέρα κόσμε",
        (None, "schönes wetter"),
    ]
    docs = with_conflicting_columns(make_documents(spark, texts))
    rows = collect_sorted_by_id(
        identify_languages(docs, LanguageModel.from_samples(SAMPLES)).withColumn(
            "kept", is_recognized()
        )
    )
    assert [(row.lang_pred, row.score, row.kept) for row in rows[:4]] == [
        ("und", 0.0, False)
    ] * 4
    assert all(row.lang_pred in SAMPLES and 0 < row.score <= 1 for row in rows[4:])
    assert [row.kept and row.lang_pred for row in rows[-3:]] == ["en", False, "de"]
    assert preserves_conflicting_columns(rows)


def test_breaks_ties_alphabetically():
    model = LanguageModel.from_samples({"b": "same text", "a": "same text"})
    expected = {
        "lang_pred": "a",
        "score": 0.5,
        "phrase_length": 6.0,
        "min_phrase_length": 2.0,
    }
    assert model.predict(pa.array(["text"])).to_pylist() == [
        {**expected, "bits": pytest.approx(math.log2(11 + 256))}
    ]


def test_drops_unknown_languages_in_same_script_and_keeps_labelled_texts(
    spark, medium_tables
):
    # Synthetic samples: Italian, Dutch, placeholder text and a hex dump.
    unknown_texts = [
        "La mattina presto il mercato della città si riempie di gente che cerca frutta fresca e pane appena "
        "sfornato, mentre i venditori raccontano storie antiche ai bambini curiosi che corrono tra le bancarelle.",
        "Gisteren zijn we met de trein naar het strand gereden, waar de kinderen de hele middag in het zand "
        "speelden en hun ouders onder een grote parasol een boek lazen over de geschiedenis van het land.",
        "Lorem ipsum dolor sit amet, consectetur adipiscing elit, sed do eiusmod tempor incididunt ut labore.",
        bytes(range(256)).hex(" "),
    ]
    labelled_df = spark.read.parquet(f"{medium_tables}/documents.parquet")
    docs = labelled_df.select("doc_id", "text").union(
        make_documents(spark, unknown_texts)
    )
    dropped = (
        identify_languages(docs, fit_languages(labelled_df))
        .filter(~is_recognized())
        .collect()
    )
    assert sorted(row.text for row in dropped) == sorted(unknown_texts)
    assert all(
        row.phrase_length > 2 for row in dropped if row.text in unknown_texts[:3]
    )


def test_duplicate_passages_in_sample_do_not_raise_min_phrase_length():
    assert LanguageModel.from_samples({"en": f"{SAMPLES['en']} " * 500}).floors == {
        "en": 2.0
    }


def test_multi_pass_prediction_matches_single_pass(spark):
    # Synthetic one-word languages. The last ties with the first, which is scored in a different pass.
    words = [f"{consonant}{vowel}" * 4 for consonant in "bcdfghjk" for vowel in "aeiou"]
    samples = {f"l{index:02}": word for index, word in enumerate([*words, words[0]])}
    model = fit_languages(
        create_literal_df(
            spark, list(samples.items()), "lang string, text string"
        ).coalesce(2)
    )
    texts = [*words, f"{words[3]} {words[38]}"]
    *rows, null_row = collect_sorted_by_id(
        identify_languages(
            with_conflicting_columns(make_documents(spark, [*texts, None])), model
        )
    )
    assert list(model.samples) == list(samples)
    assert [row.lang_pred for row in rows[:40]] == list(samples)[:40]
    for row, expected in zip(
        rows, model.predict(pa.array(texts)).to_pylist(), strict=True
    ):
        del expected["bits"]
        assert row.lang_pred == expected.pop("lang_pred")
        assert {name: row[name] for name in expected} == pytest.approx(
            expected, rel=1e-12
        )
    assert (null_row.lang_pred, null_row.score) == ("und", 0.0)
    assert preserves_conflicting_columns(rows)


def test_fit_ignores_duplicate_and_unlabelled_rows(spark):
    rows = [
        *SAMPLES.items(),
        *[("en", SAMPLES["en"])] * 300,
        (None, "sans langue"),
        ("fr", None),
        ("es", "123"),
    ]
    labelled_df = create_literal_df(spark, rows, "lang string, text string")
    actual = fit_languages(labelled_df).parsers
    expected = LanguageModel.from_samples(SAMPLES).parsers
    assert list(actual) == ["de", "en"]
    assert all(
        (actual[language].table == expected[language].table).all()
        for language in SAMPLES
    )
    empty_model = fit_languages(labelled_df.filter("lang IS NULL"))
    assert (
        identify_languages(make_documents(spark, ["text"]), empty_model)
        .first()
        .lang_pred
        == "und"
    )
