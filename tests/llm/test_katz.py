import math
from collections import Counter, defaultdict

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    generate_words,
    spaced_words,
    with_conflicting_columns,
)
from tripcarbon.llm.katz import KatzModel, NgramStats, fit_katz
from tripcarbon.llm.katz_scoring import score_texts

ORDER = 3
START, END, UNKNOWN = " start", " end", " unknown"
TRAINING = [
    *(" ".join(generate_words(seed, 60, 3000)) for seed in range(60)),
    *["always the same words"] * 9,
    None,
    "",
]


class ReferenceKatzModel:
    """Dictionary-based reference implementation of Katz backoff, following the textbook definition."""

    def __init__(self, texts):
        self.followers = defaultdict(Counter)
        for text in texts:
            for history, word in self.events(text):
                for start in range(ORDER):
                    self.followers[history[start:]][word] += 1
        self.levels = []
        for length in range(ORDER):
            counts = [
                n
                for history, seen in self.followers.items()
                if len(history) == length
                for n in seen.values()
            ]
            self.levels.append(
                NgramStats(
                    sum(counts),
                    [sum(min(n, 7) == r for n in counts) for r in range(1, 8)],
                )
            )

    @staticmethod
    def events(text):
        tokens = [START] * (ORDER - 1) + spaced_words(text) + [END]
        return [
            (tuple(tokens[end - ORDER + 1 : end]), tokens[end])
            for end in range(ORDER - 1, len(tokens))
        ]

    def distribution(self, history):
        """Return the probability of each known word, and of a single unknown word, given ``history``."""
        discounts = dict(enumerate(self.levels[len(history)].discounts(), 1))
        counts = self.followers[history]
        total = counts.total() + all(
            count not in discounts for count in counts.values()
        )
        seen_probs = {
            word: discounts.get(count, 1) * count / total
            for word, count in counts.items()
        }
        if not history:
            return {
                **seen_probs,
                UNKNOWN: (1 - sum(seen_probs.values())) / self.levels[0].unseen(),
            }
        backoff_probs = self.distribution(history[1:])
        alpha = (1 - sum(seen_probs.values())) / (
            1 - sum(backoff_probs[word] for word in seen_probs)
        )
        return {
            word: seen_probs.get(word, alpha * backoff_probs[word])
            for word in backoff_probs
        }

    def score(self, text):
        log_prob = 0
        for (history, word), count in Counter(self.events(text)).items():
            probs = self.distribution(history)
            log_prob += count * math.log10(probs.get(word, probs[UNKNOWN]))
        return log_prob


@pytest.fixture(scope="module")
def model(spark, tmp_path_factory):
    model_dir = str(tmp_path_factory.mktemp("katz") / "model's folder")
    fit_katz(make_documents(spark, TRAINING), model_dir, order=ORDER)
    return KatzModel.load(spark, model_dir)


def test_scores_match_reference_model(spark, model, small_batches):
    reference = ReferenceKatzModel(TRAINING)
    held_out = [" ".join(generate_words(seed, 6, 3000)) for seed in range(100, 160)]
    texts = [
        *TRAINING[:2],
        *held_out,
        "Always the same never",
        *EDGE_CASE_TEXTS,
        (999, "w1"),
        (999, "w1"),
        (None, "w2"),
    ]
    rows = collect_sorted_by_id(
        score_texts(with_conflicting_columns(make_documents(spark, texts)), model)
    )
    assert list(model.levels) == reference.levels
    unigrams = reference.followers[()]
    for row, text in zip(rows, [*texts[:-3], "w1", "w1", "w2"], strict=True):
        counts = [unigrams[word] for _, word in reference.events(text)]
        base_score = sum(
            math.log10((count + 0.5) / (unigrams.total() + 0.5 * (len(unigrams) + 1)))
            for count in counts
        )
        assert (row.n_tokens, row.n_known) == (len(counts), sum(map(bool, counts)))
        assert (row.base_score, row.score) == pytest.approx(
            (base_score, reference.score(text)), rel=1e-9
        )


@pytest.mark.parametrize(
    "history",
    [(START, START), ("w1", "w2"), ("the", "same"), ("never", "w1"), ("no", "never")],
)
def test_conditional_probabilities_sum_to_one(history):
    reference = ReferenceKatzModel(TRAINING)
    probs = reference.distribution(history)
    assert sum(probs.values()) + (reference.levels[0].unseen() - 1) * probs[
        UNKNOWN
    ] == pytest.approx(1)


def test_good_turing_discounted_mass_equals_singleton_count():
    stats = NgramStats(0, [1000, 300, 140, 80, 50, 35, 200])
    assert len(stats.discounts()) == 5
    assert stats.discounts()[0] == pytest.approx((0.6 - 0.21) / (1 - 0.21))
    assert stats.freed() == pytest.approx(1000)
    assert NgramStats(0, [3, 0, 9, 0, 0, 0, 0]).discounts()[:2] == [0.5, 0.75]


def test_fit_refuses_to_overwrite_model_and_leaves_no_catalog_entry(spark, model):
    with pytest.raises(FileExistsError):
        fit_katz(make_documents(spark, ["text"]), model.folder)
    assert not [table for table in spark.catalog.listTables() if not table.isTemporary]


def test_model_fit_on_empty_corpus_has_no_known_tokens(spark, tmp_path):
    row = score_texts(
        make_documents(spark, ["two words"]),
        fit_katz(make_documents(spark, []), str(tmp_path / "model")),
    ).first()
    assert tuple(row) == (0, 3, 0, 0.0, 0.0)
