"""Language identification by cross-parsing (Ziv and Merhav, 1993).

A text is split greedily into the longest phrases that occur in a language's sample text. Encoding a phrase
costs about log2(sample length) bits, so the phrase count estimates the text's cross-entropy, and the
language that needs the fewest bits is predicted. Scoring takes one pass per batch of languages, with no shuffle.
"""

import itertools
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    array_join,
    broadcast,
    col,
    collect_list,
    explode,
    isnotnull,
    least,
    lit,
    regexp_extract_all,
    row_number,
    shiftrightunsigned,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tripcarbon.llm.columns import pack_columns, text_or_empty, unpack_columns
from tripcarbon.llm.suffix_automaton import ROOT_STATE, SuffixAutomaton
from tripcarbon.llm.words import (
    SPACE,
    normalize_ascii,
    lengths_to_offsets,
    make_text_udf,
)
from tripcarbon.sources.literals import create_literal_df
from tripcarbon.sources.scratch import materialize

UNDETERMINED = "und"

_NON_LETTERS = bytes(code for code in range(128) if not chr(code).isalpha())
# Texts are split into pieces of this many bytes for vectorised parsing. Phrases never cross a piece boundary.
PIECE_BYTES = 256
# Softmax temperature that reduces overconfidence, since few texts are as regular as the sample suggests.
_BITS_PER_DOUBLING = 6
# A mean phrase length below this indicates only letter-by-letter matching, which any language can achieve.
_LITERAL_COST = 2.0
# A mean phrase length of at least this indicates a duplicated passage, which carries no language signal.
_MIN_COPY_LENGTH = 16
# Thresholds lie this fraction of the way from _LITERAL_COST to the held-out phrase length, to allow for names and code.
_THRESHOLD_FRACTION = 0.25
# Extra phrases allowed per text, so that one unusual word does not determine the result for a very short text.
_PHRASE_COUNT_SLACK = 2

_PREDICTION_SCHEMA = "lang_pred string, score double, phrase_length double, min_phrase_length double, bits double"


@dataclass(frozen=True)
class PhraseParser:
    """A sample's suffix automaton as a transition table. A byte that cannot extend the match starts a new phrase.

    Each entry is twice the next state's row offset, with the low bit set if the transition starts a phrase.
    """

    column_of: np.ndarray
    table: np.ndarray
    start: int
    bits_per_phrase: float

    @classmethod
    def of(cls, sample: bytes) -> "PhraseParser":
        automaton = SuffixAutomaton()
        automaton.add(sample)
        byte_to_column = np.zeros(256, np.int32)
        byte_to_column[sorted(set(sample))] = np.arange(len(set(sample))) + 1
        width = int(byte_to_column.max()) + 1
        # The last state extends no match. It is used at the start of a text and after a byte missing from the sample.
        reset_state = len(automaton.moves)
        edges = [
            (state, *transition)
            for state, transitions in enumerate(automaton.moves)
            for transition in transitions.items()
        ]
        states, symbols, targets = np.array(edges, np.int32).reshape(-1, 3).T
        table = np.full((reset_state + 1, width), 2 * width * reset_state + 1, np.int32)
        table[:, byte_to_column[symbols[states == ROOT_STATE]]] = (
            2 * width * targets[states == ROOT_STATE] + 1
        )
        table[states, byte_to_column[symbols]] = 2 * width * targets
        return cls(
            byte_to_column,
            table.ravel(),
            width * reset_state,
            float(np.log2(len(sample) + 256)),
        )

    def count_phrases(
        self, byte_matrix: np.ndarray, active_counts: np.ndarray
    ) -> np.ndarray:
        """Count phrases per column of ``byte_matrix``. Row ``i`` has data in its first ``active_counts[i]`` columns."""
        state_offsets = np.full(byte_matrix.shape[1], self.start, np.int32)
        phrase_counts = np.zeros(byte_matrix.shape[1], np.int32)
        for byte_row, num_active in zip(byte_matrix, active_counts, strict=True):
            entries = self.table.take(
                state_offsets[:num_active] + self.column_of.take(byte_row[:num_active])
            )
            phrase_counts[:num_active] += entries & 1
            state_offsets = entries >> 1
        return phrase_counts


@dataclass(frozen=True)
class LanguageModel:
    """Each language's normalised sample and minimum mean phrase length (``floors``), sorted by language name."""

    samples: Mapping[str, bytes]
    floors: Mapping[str, float]

    @classmethod
    def from_samples(cls, samples: Mapping[str, str]) -> "LanguageModel":
        texts = {
            language: _normalize(pa.array([samples[language]]))[0].tobytes()
            for language in sorted(samples)
        }
        return cls(
            texts,
            {
                language: _estimate_min_phrase_length(text)
                for language, text in texts.items()
            },
        )

    @cached_property
    def parsers(self) -> Mapping[str, PhraseParser]:
        return {
            language: PhraseParser.of(sample)
            for language, sample in self.samples.items()
        }

    def __getstate__(self) -> dict:
        """Include the parsers in the pickled state so that each task does not rebuild them."""
        return {**vars(self), "parsers": self.parsers}

    def split(self, batch_size: int) -> Iterator["LanguageModel"]:
        """Split the model into submodels of at most ``batch_size`` languages, preserving order."""
        for batch in itertools.batched(self.samples.items(), batch_size):
            yield LanguageModel(
                dict(batch), {language: self.floors[language] for language, _ in batch}
            )

    def phrases(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the phrase count for each text (row) and language (column), and each text's length in bytes."""
        data, offsets = _normalize(texts)
        lengths = np.diff(offsets)
        piece_counts = -(-lengths // PIECE_BYTES)
        text_indices = np.repeat(np.arange(len(texts)), piece_counts)
        starts = offsets[text_indices] + PIECE_BYTES * (
            np.arange(len(text_indices))
            - lengths_to_offsets(piece_counts)[text_indices]
        )
        sizes = np.minimum(PIECE_BYTES, offsets[text_indices + 1] - starts)
        longest_first = np.argsort(-sizes, kind="stable")
        windows = np.lib.stride_tricks.sliding_window_view(
            np.pad(data, (0, PIECE_BYTES)), PIECE_BYTES
        )
        byte_matrix = np.ascontiguousarray(windows[starts[longest_first]].T)
        active_counts = np.searchsorted(-sizes[longest_first], -np.arange(PIECE_BYTES))
        phrase_counts = [
            parser.count_phrases(byte_matrix, active_counts)
            for parser in self.parsers.values()
        ]
        return (
            np.column_stack(
                [
                    np.bincount(text_indices[longest_first], counts, len(texts))
                    for counts in phrase_counts
                ]
            ),
            lengths,
        )

    def predict(self, texts: pa.Array) -> pa.StructArray:
        phrase_counts, lengths = self.phrases(texts)
        bits = phrase_counts * [
            parser.bits_per_phrase for parser in self.parsers.values()
        ]
        best_indices = bits.argmin(axis=1)
        odds = np.exp2((bits.min(axis=1, keepdims=True) - bits) / _BITS_PER_DOUBLING)
        thresholds = np.array([self.floors[language] for language in self.parsers])[
            best_indices
        ]
        fields = {
            "lang_pred": pa.array(list(self.parsers)).take(best_indices),
            "score": 1 / odds.sum(axis=1),
            "phrase_length": lengths
            / phrase_counts[np.arange(len(texts)), best_indices],
            "min_phrase_length": np.maximum(
                _LITERAL_COST, lengths / (lengths / thresholds + _PHRASE_COUNT_SLACK)
            ),
            "bits": bits.min(axis=1),
        }
        return pa.record_batch(fields).to_struct_array()


def fit_languages(
    labelled_docs: DataFrame, *, excerpts: int = 250, excerpt_chars: int = 256
) -> LanguageModel:
    """Fit each ``lang`` on a bounded sample of ``excerpts`` distinct excerpts of ``excerpt_chars`` characters.

    Excerpts are sampled by hash across the language's full texts, so row order and duplicates have no effect. Rows
    with a null language or no letters are ignored. Any number of languages is supported.
    """
    excerpt_array = regexp_extract_all("text", lit(f"(?s).{{1,{excerpt_chars}}}"), 0)
    candidates = (
        labelled_docs.filter(isnotnull("lang"))
        .select("lang", explode(excerpt_array).alias("text"))
        .filter(_has_letter())
    )
    distinct_counts = (
        candidates.groupBy("lang").agg(approx_count_distinct("text")).collect()
    )
    # Prefilter to a few times the target sample size, so the cost of ranking does not grow with the corpus.
    sample_fractions = [
        (lang, 4 * (excerpts + 10) / count) for lang, count in distinct_counts
    ]
    candidates = candidates.join(
        broadcast(
            create_literal_df(
                labelled_docs.sparkSession,
                sample_fractions,
                "lang string, chance double",
            )
        ),
        "lang",
    )
    uniform = shiftrightunsigned(xxhash64("text"), 11) / 2.0**53
    rank = row_number().over(Window.partitionBy("lang").orderBy(uniform, "text"))
    sampled = (
        candidates.filter(uniform < col("chance"))
        .distinct()
        .withColumn("rank", rank)
        .filter(col("rank") <= excerpts)
    )
    sample_text = array_join(
        sort_array(collect_list(struct("rank", "text")))["text"], " "
    )
    return LanguageModel.from_samples(
        dict(sampled.groupBy("lang").agg(sample_text).collect())
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, *, languages_per_pass: int = 32
) -> DataFrame:
    """Add ``lang_pred``, a confidence ``score`` from 0 to 1, and the mean ``phrase_length`` in bytes.

    ``min_phrase_length`` is the threshold that a text of that size must reach to count as the predicted language.
    Predictions use only the text, without truncation. A text that is null or has no letters gets ``und`` and zeros,
    as does every text if the model has no languages. Ties go to the language whose name sorts first.

    Each language uses about 20 MB per task, so models with more than ``languages_per_pass`` run in several passes.
    """
    metric_names = ("score", "phrase_length", "min_phrase_length")
    zeros = (lit(0.0).alias(name) for name in (*metric_names, "bits"))
    packed = pack_columns(
        docs,
        best=struct(lit(UNDETERMINED).alias("lang_pred"), *zeros),
        has_letter=_has_letter(),
    )
    best, current = col("best"), col("found")
    for pass_index, submodel in enumerate(model.split(languages_per_pass)):
        # Materialise between passes so that executors hold only one batch of parsers in memory at a time.
        packed = materialize(packed) if pass_index else packed
        prediction = make_text_udf(submodel.predict, _PREDICTION_SCHEMA)(
            text_or_empty("row.text")
        )
        updated_best = when(
            col("has_letter"),
            _merge_predictions(best, current) if pass_index else current,
        ).otherwise(best)
        packed = (
            packed.withColumn("found", explode(array(prediction)))
            .withColumn("best", updated_best)
            .drop("found")
        )
    return unpack_columns(
        packed, **{name: best[name] for name in ("lang_pred", *metric_names)}
    )


def is_recognized() -> Column:
    """Check whether a text resembles the predicted language's training texts, beyond sharing their alphabet."""
    return (col("lang_pred") != UNDETERMINED) & (
        col("phrase_length") >= col("min_phrase_length")
    )


def _merge_predictions(previous: Column, current: Column) -> Column:
    """Return the prediction with fewer bits (``previous`` on ties), renormalising its score over both language sets."""
    min_bits = least(previous.bits, current.bits)
    odds = sum(
        F.pow(2.0, (min_bits - prediction.bits) / _BITS_PER_DOUBLING) / prediction.score
        for prediction in (previous, current)
    )
    return (
        when(current.bits < previous.bits, current)
        .otherwise(previous)
        .withField("score", 1 / odds)
    )


def _estimate_min_phrase_length(sample: bytes) -> float:
    """Estimate a long text's minimum mean phrase length by parsing the sample's last 20% against the rest.

    The estimate is based on the 10th percentile of the held-out pieces, so that boilerplate does not inflate it.
    """
    split_index = len(sample) * 4 // 5
    held_out_pieces = [
        sample[end - PIECE_BYTES : end]
        for end in range(split_index + PIECE_BYTES, len(sample) + 1, PIECE_BYTES)
    ]
    if not held_out_pieces:
        return _LITERAL_COST
    phrase_counts, lengths = LanguageModel(
        {UNDETERMINED: sample[:split_index]}, {}
    ).phrases(pa.array(held_out_pieces))
    phrase_lengths = [
        length for length in lengths / phrase_counts[:, 0] if length < _MIN_COPY_LENGTH
    ] or [_LITERAL_COST]
    return _LITERAL_COST + _THRESHOLD_FRACTION * max(
        0.0, float(np.quantile(phrase_lengths, 0.1)) - _LITERAL_COST
    )


def _has_letter() -> Column:
    return text_or_empty().rlike(r"\p{L}")


def _normalize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts' bytes and offsets, with A-Z lowercased and runs of ASCII non-letters collapsed to one space."""
    normalized, offsets = normalize_ascii(texts, _NON_LETTERS)
    data = np.frombuffer(normalized, np.uint8)
    is_repeated_space = (data == SPACE) & (np.roll(data, 1) == SPACE)
    is_repeated_space[offsets[:-1]] = False
    return data[~is_repeated_space], offsets - np.searchsorted(
        np.flatnonzero(is_repeated_space), offsets
    )
