"""Detect and remove benchmark contamination in training documents.

Benchmark items are tokenized into words and indexed in a generalised suffix automaton. Scanning a document
with the automaton gives the longest benchmark match ending at each word, regardless of the number of items.
Documents are not shuffled.
"""

import itertools
import math
import re
from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    explode,
    from_json,
    lit,
    pmod,
    xxhash64,
)

from tripcarbon.llm.columns import (
    pack_columns,
    stored_size_bytes,
    text_or_empty,
    unpack_columns,
)
from tripcarbon.llm.spans import replace_spans
from tripcarbon.llm.suffix_automaton import ROOT_STATE, SuffixAutomaton
from tripcarbon.llm.words import NON_ALPHANUMERIC, Words, make_text_udf
from tripcarbon.sources.scratch import materialize

# The marker is tokenized as a word, so the words around a removed span cannot form a new match.
REMOVAL_MARKER = "…"

_WORD_PATTERN = re.compile(f"[^{re.escape(NON_ALPHANUMERIC.decode())}]+")
_SPAN_TYPE = pa.struct(
    [(name, pa.int32()) for name in ("start", "end", "first_word", "end_word")]
)
_MATCH_SCHEMA = "n_words long, items array<string>, spans array<struct<start int, end int, first_word int, end_word int>>"


class BenchmarkIndex:
    """An index of benchmark n-grams of ``window`` words. Shorter items are indexed in full."""

    def __init__(
        self, item_ids: Sequence[str | None], texts: pa.Array, window: int
    ) -> None:
        words = Words.split(texts, NON_ALPHANUMERIC)
        encoded_items = [
            words.codes[start:end].tolist()
            for start, end in itertools.pairwise(words.offsets)
        ]
        self._symbols = {word: code for code, word in enumerate(words.vocabulary)}
        self._shortest = min([window, *(len(item) for item in encoded_items if item)])
        self._automaton = automaton = SuffixAutomaton()
        for item in encoded_items:
            automaton.add(item)

        # Track each state's nearest suffix state with an indexed n-gram, plus that n-gram's length and item IDs.
        self._nearest = [ROOT_STATE] * len(automaton.moves)
        self._length: dict[int, int] = {}
        self._items: dict[int, set[str | None]] = defaultdict(set)
        item_states = [
            [state for state, _ in automaton.longest_matches(item)]
            for item in encoded_items
        ]
        short_item_end_states = {
            states[-1] for states in item_states if 0 < len(states) < window
        }
        for state in sorted(
            range(1, len(automaton.moves)), key=automaton.depth.__getitem__
        ):
            depth = automaton.depth[state]
            link = automaton.link[state]
            if (
                state in short_item_end_states
                or automaton.depth[link] < window <= depth
            ):
                self._nearest[state], self._length[state] = state, min(depth, window)
            else:
                self._nearest[state] = self._nearest[link]
        for item_id, states in zip(item_ids, item_states, strict=True):
            for state in states[min(window, len(states)) - 1 :]:
                self._items[self._nearest[state]].add(item_id)

    def search(
        self, texts: pa.Array, previous_matches: pa.StructArray
    ) -> pa.StructArray:
        """Return each text's word count, and its matched item IDs and spans merged with ``previous_matches``."""
        words = Words.split(texts, NON_ALPHANUMERIC)
        item_ids = previous_matches.field("items").to_pylist()
        spans = previous_matches.field("spans").to_pylist()
        for row, matches in self._hits(words).items():
            matched_ids = set(item_ids[row]).union(
                *(self._items[state] for state in {state for state, _ in matches})
            )
            item_ids[row] = sorted(matched_ids - {None})
            word_ranges = [(end - self._length[state], end) for state, end in matches]
            word_ranges += [
                (span["first_word"], span["end_word"]) for span in spans[row]
            ]
            spans[row] = _word_ranges_to_spans(texts[row].as_py(), word_ranges)
        fields = [
            words.lengths,
            pa.array(item_ids, pa.list_(pa.string())),
            pa.array(spans, pa.list_(_SPAN_TYPE)),
        ]
        return pa.StructArray.from_arrays(fields, ["n_words", "items", "spans"])

    def _hits(self, words: Words) -> dict[int, list[tuple[int, int]]]:
        """Return the state and exclusive end word offset of each matched n-gram, keyed by row index."""
        vocab_symbols = map(self._symbols.get, words.vocabulary, itertools.repeat(-1))
        symbols = np.fromiter(vocab_symbols, np.int32, len(words.vocabulary))[
            words.codes
        ]
        matches_by_row = defaultdict(list)
        for row, start, stop in self._runs(symbols >= 0, words.offsets):
            longest_matches = self._automaton.longest_matches(
                symbols[start:stop].tolist()
            )
            for end, (state, length) in enumerate(
                longest_matches, start - int(words.offsets[row]) + 1
            ):
                while (state := self._nearest[state]) != ROOT_STATE:
                    if self._length[state] <= length:
                        matches_by_row[row].append((state, end))
                    state = self._automaton.link[state]
        return matches_by_row

    def _runs(
        self, in_vocab: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Return ``(row, start, stop)`` for each run of in-vocabulary words long enough to match.

        An out-of-vocabulary word resets the automaton, so only these runs need to be scanned.
        """
        continues_run = np.concatenate(
            [[False], in_vocab[1:] & in_vocab[:-1], [False]]
        )[: len(in_vocab) + 1]
        continues_run[offsets] = False
        starts = np.flatnonzero(in_vocab & ~continues_run[:-1])
        stops = np.flatnonzero(in_vocab & ~continues_run[1:]) + 1
        meets_min_length = stops - starts >= self._shortest
        row_indices = (
            np.searchsorted(offsets, starts[meets_min_length], side="right") - 1
        )
        return zip(
            row_indices.tolist(),
            starts[meets_min_length].tolist(),
            stops[meets_min_length].tolist(),
            strict=True,
        )


def find_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    *,
    window: int = 10,
    automaton_bytes: int = 2 * 2**20,
) -> DataFrame:
    """Annotate documents with the overlap between their full text and ``benchmark_df`` (``item_id``, ``text``).

    Text is tokenized on ASCII punctuation and whitespace, and A-Z is lowercased. A word is contaminated if it
    is part of a ``window``-word n-gram from an item, or of a full match of a shorter item. The added columns
    are ``n_words``, ``n_hit`` (contaminated word count), ``items`` (sorted item IDs as strings), ``spans``
    (contaminated ranges in code points) and ``clean_text`` (each span replaced by ``REMOVAL_MARKER``).

    Null text has no words and stays null. Items without words match nothing. Items with a null ID match but
    are omitted from ``items``. A benchmark larger than ``automaton_bytes`` is matched in multiple passes.
    """
    empty_matches = from_json(
        lit('{"n_words": 0, "items": [], "spans": []}'), _MATCH_SCHEMA
    )
    matches_df = pack_columns(docs_df, found=empty_matches)
    for pass_number, index in enumerate(
        _build_indexes(benchmark_df, window, automaton_bytes)
    ):
        # Materialize between passes so that executors hold only one automaton in memory at a time.
        matches_df = materialize(matches_df) if pass_number else matches_df
        matches = make_text_udf(index.search, _MATCH_SCHEMA)(
            text_or_empty("row.text"), "found"
        )
        matches_df = matches_df.select("row", explode(array(matches)).alias("found"))
    spans = col("found.spans")
    text = col("row.text")
    return unpack_columns(
        matches_df,
        n_words=col("found.n_words"),
        n_hit=aggregate(
            spans,
            lit(0).cast("long"),
            lambda acc, span: acc + span.end_word - span.first_word,
        ),
        items=col("found.items"),
        spans=spans,
        clean_text=replace_spans(text, spans, lambda _: lit(REMOVAL_MARKER)),
    )


def decontaminate(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    *,
    window: int = 10,
    max_coverage: float = 0.2,
) -> DataFrame:
    """Remove benchmark matches, and drop documents whose contaminated word fraction exceeds ``max_coverage``.

    The input columns are preserved. Documents without matches, including null and empty ones, are unchanged.
    """
    matches_df = find_contamination(
        pack_columns(docs_df, text=col("text")), benchmark_df, window=window
    )
    return unpack_columns(
        matches_df.filter(col("n_hit") <= max_coverage * col("n_words")),
        text=col("clean_text"),
    )


def _build_indexes(
    benchmark_df: DataFrame, window: int, automaton_bytes: int
) -> Iterator[BenchmarkIndex]:
    """Hash-partition the items and yield one index per partition of about ``automaton_bytes`` of text."""
    items_df = benchmark_df.select(
        col("item_id").cast("string"), text_or_empty().alias("text")
    ).distinct()
    num_partitions = math.ceil(
        (items_df.agg(F.sum(stored_size_bytes())).first()[0] or 1) / automaton_bytes
    )
    for partition_id in range(num_partitions):
        table = items_df.filter(
            pmod(xxhash64("item_id", "text"), lit(num_partitions)) == partition_id
        ).toArrow()
        yield BenchmarkIndex(
            table["item_id"].to_pylist(), table["text"].combine_chunks(), window
        )


def _word_ranges_to_spans(
    text: str, word_ranges: list[tuple[int, int]]
) -> list[dict[str, int]]:
    """Merge overlapping or adjacent word ranges and convert them to character spans."""
    merged_ranges: list[list[int]] = []
    for start, end in sorted(word_ranges):
        if merged_ranges and start <= merged_ranges[-1][1]:
            merged_ranges[-1][1] = max(merged_ranges[-1][1], end)
        else:
            merged_ranges.append([start, end])
    word_spans = [word.span() for word in _WORD_PATTERN.finditer(text)]
    return [
        {
            "start": word_spans[start][0],
            "end": word_spans[end - 1][1],
            "first_word": start,
            "end_word": end,
        }
        for start, end in merged_ranges
    ]
