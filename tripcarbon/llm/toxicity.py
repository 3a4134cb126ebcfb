"""Toxicity scoring with logistic regression trained by FTRL-proximal (McMahan et al., 2013).

Each text is represented by the set of its hashed words, word stems, bigrams and skip-grams. Each feature has
its own learning rate, and L1 regularization leaves only a few thousand non-zero weights, which are serialized
with every task. Scoring takes a single pass with no shuffle.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, count, lit, pmod, xxhash64

from tripcarbon.llm.columns import stored_size_bytes, text_or_empty, with_struct_fields
from tripcarbon.llm.words import (
    NON_ALPHANUMERIC,
    Words,
    lead_within_text,
    chain,
    hash_words,
    get_distinct_per_text,
    iter_text_slices,
    make_text_udf,
)
from tripcarbon.sources.scratch import ScratchSpace

# Words and stems hash into the lower half of the feature space, and word pairs into the upper. The bias is last.
NUM_FEATURES = 2**22
BIAS_INDEX = NUM_FEATURES

_STEM_CHARS = 4
_PAIR_SCALE = 0.5
_PRIOR_EXAMPLES = 50


@dataclass(frozen=True)
class FtrlParams:
    """FTRL hyperparameters: the learning rate schedule, L1 and L2 penalties, and number of epochs.

    The per-feature learning rate is ``alpha / (beta + sqrt(summed squared gradients))``.
    """

    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 0.5
    l2: float = 0.1
    epochs: int = 3

    def fit(
        self,
        examples: Sequence[np.ndarray],
        labels: Sequence[float],
        feature_values: np.ndarray,
    ) -> np.ndarray:
        """Train on the examples in order and return the weights. Active feature ``i`` equals ``feature_values[i]``."""
        z = np.zeros_like(feature_values)
        grad_sq_sums = np.zeros_like(feature_values)
        for _ in range(self.epochs):
            for feature_ids, label in zip(examples, labels, strict=True):
                x = feature_values[feature_ids]
                old_sq_sums = grad_sq_sums[feature_ids]
                weights = self._weights(z[feature_ids], old_sq_sums)
                gradient = (_sigmoid(weights @ x) - label) * x
                new_sq_sums = old_sq_sums + gradient**2
                z[feature_ids] += (
                    gradient
                    - (np.sqrt(new_sq_sums) - np.sqrt(old_sq_sums))
                    / self.alpha
                    * weights
                )
                grad_sq_sums[feature_ids] = new_sq_sums
        return self._weights(z, grad_sq_sums)

    def _weights(self, z: np.ndarray, grad_sq_sums: np.ndarray) -> np.ndarray:
        return (np.clip(z, -self.l1, self.l1) - z) / (
            (self.beta + np.sqrt(grad_sq_sums)) / self.alpha + self.l2
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A sparse logistic regression model: sorted feature indices, their non-zero weights and the bias."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, texts: pa.Array) -> pa.StructArray:
        features, offsets = extract_hashed_features(texts)
        positions = np.flatnonzero(np.isin(features, self.features, kind="table"))
        text_indices = np.searchsorted(offsets, positions, side="right") - 1
        text_indices, feature_ids = np.divmod(
            np.unique(text_indices * NUM_FEATURES + features[positions]), NUM_FEATURES
        )
        margins = np.bincount(
            text_indices,
            self.weights[np.searchsorted(self.features, feature_ids)],
            len(texts),
        )
        scores = _sigmoid(margins + self.bias)
        return pa.record_batch(
            {"score": scores, "predicted": (scores >= 0.5).astype(np.int32)}
        ).to_struct_array()


def fit_toxicity(
    docs: DataFrame,
    labels_df: DataFrame,
    *,
    max_examples: int = 60_000,
    learner_bytes: int = 32 * 2**20,
    ftrl: FtrlParams = FtrlParams(),
) -> ToxicityModel:
    """Train a model to predict ``labels_df.toxic`` from a hash-based sample of at most ``max_examples`` labelled ids.

    The sample is partitioned across learners, one per task with about ``learner_bytes`` of text each, and their
    weights are averaged. Null labels are ignored, and duplicate texts count once, with their mean label.
    With no training examples, the model scores every text 0.
    """
    valid_labels_df = labels_df.select("doc_id", col("toxic").cast("double")).dropna()
    sample_df = valid_labels_df.orderBy(xxhash64("doc_id"), "doc_id", "toxic").limit(
        max_examples
    )
    texts_df = docs.select("doc_id", text_or_empty().alias("text")).join(
        broadcast(sample_df), "doc_id"
    )
    with ScratchSpace(docs.sparkSession) as scratch:
        examples_df = scratch.keep(
            texts_df.groupBy("text").agg(avg("toxic").alias("toxic"))
        )
        num_learners = math.ceil(
            (examples_df.agg(F.sum(stored_size_bytes())).first()[0] or 1)
            / learner_bytes
        )

        def train_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            yield _train_learner(batches, ftrl)

        grouped_examples = examples_df.withColumn("turn", xxhash64("text")).groupBy(
            pmod("turn", lit(num_learners))
        )
        weights_df = grouped_examples.applyInArrow(
            train_group, "feature int, weight double"
        )
        weight_sums_df = weights_df.groupBy("feature").agg(
            F.sum("weight").alias("weight"), count("*").alias("learners")
        )
        table = weight_sums_df.toArrow().sort_by("feature")
    if table.num_rows == 0:
        return ToxicityModel(np.empty(0, np.int32), np.empty(0), -math.inf)
    weights = table["weight"].to_numpy() / table["learners"][-1].as_py()
    return ToxicityModel(
        table["feature"].to_numpy()[:-1], weights[:-1], float(weights[-1])
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the toxicity probability of the full text, and ``predicted``: 1 if ``score >= 0.5``, else 0.

    Null and empty texts have no features and are scored from the bias alone.
    """
    return with_struct_fields(
        docs, make_text_udf(model.score, "score double, predicted int")(text_or_empty())
    )


def extract_hashed_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of four hashed features per word, and each text's start offset in that array."""
    words = Words.split(texts, NON_ALPHANUMERIC)
    hashes = words.hashes()
    # Inflected forms of an insult share a prefix, so training on one form generalizes to the others.
    stems = hash_words(
        [
            word.decode(errors="replace")[:_STEM_CHARS].encode() + b"-"
            for word in words.vocabulary
        ]
    )
    bigrams = chain(hashes, lead_within_text(hashes, words.offsets, 1))
    skip_grams = chain(chain(hashes, 1), lead_within_text(hashes, words.offsets, 2))
    half = NUM_FEATURES // 2
    features = (
        np.column_stack([hashes, stems[words.codes], bigrams, skip_grams]) & (half - 1)
    ).astype(np.int32)
    features[:, 2:] += half
    return features.ravel(), words.offsets * features.shape[1]


def _train_learner(
    batches: Iterator[pa.RecordBatch], ftrl: FtrlParams
) -> pa.RecordBatch:
    """Train a single learner and return its non-zero weights and bias."""
    sort_keys, examples, labels = [], [], []
    for batch in batches:
        sort_keys += batch["turn"].to_pylist()
        labels += batch["toxic"].to_pylist()
        for text_slice in iter_text_slices(batch["text"]):
            feature_sets = get_distinct_per_text(
                *extract_hashed_features(batch["text"][text_slice])
            )
            examples += [
                np.append(feature_ids, np.int32(BIAS_INDEX))
                for feature_ids in feature_sets
            ]
    order = np.argsort(sort_keys)
    examples, labels = [examples[i] for i in order], [labels[i] for i in order]
    feature_values = _compute_log_count_ratios(examples, labels)
    weights = ftrl.fit(examples, labels, feature_values) * feature_values
    features = np.append(np.flatnonzero(weights[:BIAS_INDEX]), BIAS_INDEX).astype(
        np.int32
    )
    return pa.record_batch(
        {"feature": features, "weight": weights[features].astype(np.float64)}
    )


def _compute_log_count_ratios(
    examples: Sequence[np.ndarray], labels: Sequence[float]
) -> np.ndarray:
    """Compute feature values as log-count ratios of toxic to non-toxic texts (Wang and Manning, 2012).

    A toxic text has a few discriminative words among hundreds. With uniform feature values, the neutral words
    would also gain weight.
    """
    toxic_rate = (sum(labels) + 1) / (len(labels) + 2)
    toxic_counts, non_toxic_counts = np.full(
        (2, NUM_FEATURES + 1), _PRIOR_EXAMPLES, np.float32
    )
    for feature_ids, label in zip(examples, labels, strict=True):
        toxic_counts[feature_ids] += label / toxic_rate
        non_toxic_counts[feature_ids] += (1 - label) / (1 - toxic_rate)
    feature_values = np.maximum(np.log(toxic_counts / non_toxic_counts), 0)
    feature_values[NUM_FEATURES // 2 :] *= _PAIR_SCALE
    feature_values[BIAS_INDEX] = 1
    return feature_values


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margin))
