"""The insults in this module are synthetic test data."""

import math

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    preserves_conflicting_columns,
    make_documents,
    generate_words,
    with_conflicting_columns,
)
from tripcarbon.llm.toxicity import FtrlParams, fit_toxicity, score_toxicity
from tripcarbon.sources.literals import create_literal_df

# The toxic patterns are a unigram and a skip-gram whose two words are non-toxic alone or in reverse order.
LABELLED_SUFFIXES = [
    ("snarfle", 1),
    ("utter {} turnip", 1),
    ("turnip {} utter", 0),
    ("utter", 0),
    ("turnip", 0),
    ("", 0),
]


def example(number):
    template, label = LABELLED_SUFFIXES[number % len(LABELLED_SUFFIXES)]
    words = generate_words(number, 20, 200)
    return (
        " ".join([*words[:10], template.format(f"filler{number}"), *words[10:]]),
        label,
    )


def make_labels_df(spark, rows):
    return create_literal_df(spark, rows, "doc_id long, toxic int")


def test_ftrl_step_matches_update_rule_and_keeps_weak_features_at_zero():
    ftrl = FtrlParams(alpha=0.5, beta=1, l1=0.2, l2=0.1, epochs=1)
    weights = ftrl.fit([np.array([0, 1])], [1.0], np.array([2.0, 0.3, 5.0]))
    assert weights.tolist() == pytest.approx([(1 - 0.2) / ((1 + 1) / 0.5 + 0.1), 0, 0])


@pytest.mark.parametrize("learner_bytes", [2**20, 60_000])
def test_model_learns_unigrams_and_skip_grams_and_scores_edge_case_rows(
    spark, learner_bytes
):
    texts, labels = zip(*map(example, range(1800)), strict=True)
    docs_df = with_conflicting_columns(
        make_documents(spark, [*texts, *EDGE_CASE_TEXTS, (None, texts[0])])
    )
    train_labels_df = make_labels_df(
        spark,
        [
            *enumerate(labels[:1500]),
            (0, 1),
            (1500, None),
            (None, 1),
            (1800, 0),
            (10**6, 1),
        ],
    )
    model = fit_toxicity(docs_df, train_labels_df, learner_bytes=learner_bytes)
    rows = collect_sorted_by_id(score_toxicity(docs_df, model))
    assert (
        np.mean([row.predicted == labels[row.doc_id] for row in rows[1500:1800]]) > 0.97
    )
    assert len(model.weights) < 500
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    assert [row.score for row in rows[1800:1804]] == pytest.approx(
        [1 / (1 + math.exp(-model.bias))] * 4
    )
    assert rows[-1].score == rows[0].score
    assert preserves_conflicting_columns(rows)


def test_model_trained_without_labels_predicts_non_toxic(spark):
    docs_df = make_documents(spark, ["snarfle", None])
    rows = collect_sorted_by_id(
        score_toxicity(docs_df, fit_toxicity(docs_df, make_labels_df(spark, [])))
    )
    assert [(row.score, row.predicted) for row in rows] == [(0.0, 0), (0.0, 0)]
