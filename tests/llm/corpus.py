"""Helpers for building small test corpora. All texts are synthetic."""

import itertools
import random
import re
import string

from pyspark.sql.functions import lit

from tripcarbon.sources.literals import create_literal_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "?!",
    "x",
    "İß 😀 \u00a0ǅ\x00",
    "word " * 30_000,
    "z" * 100_000,
]

# Names that collide with the operators' temporary columns, plus one that needs quoting.
CONFLICTING_COLUMNS = [
    "row",
    "count",
    "key",
    "id",
    "found",
    "first",
    "order",
    "lane",
    "entities",
    "text_key",
    "_salt",
    "a.b",
]

_ASCII_LOWER_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def make_documents(spark, texts):
    """Build a documents DataFrame from (id, text) pairs or plain texts, which use their zero-based index as ID."""
    rows = [
        text if isinstance(text, tuple) else (doc_id, text)
        for doc_id, text in enumerate(texts)
    ]
    return create_literal_df(spark, rows, "doc_id long, text string").coalesce(2)


def with_conflicting_columns(df):
    return df.select("*", *(lit("mine").alias(name) for name in CONFLICTING_COLUMNS))


def preserves_conflicting_columns(rows):
    return all(row[name] == "mine" for row in rows for name in CONFLICTING_COLUMNS)


def collect_sorted_by_id(df):
    return sorted(df.collect(), key=lambda row: (row.doc_id is None, row.doc_id))


def generate_words(seed, length, vocab_size=5000):
    """Generate random words with a Zipf-like frequency distribution."""
    rng = random.Random(seed)
    return [f"w{int(vocab_size ** rng.random())}" for _ in range(length)]


def apply_random_edits(words, seed, num_edits):
    rng, words = random.Random(seed), list(words)
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{seed}x{position}"
    return words


def spaced_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_ASCII_LOWER_TABLE))


def plain_words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_ASCII_LOWER_TABLE)
    )


def brute_force_components(sets, min_pct):
    """Label each set with the smallest index in its connected component, using all-pairs Jaccard similarity."""
    labels = list(range(len(sets)))
    for a, b in itertools.combinations(range(len(sets)), 2):
        if (
            labels[a] != labels[b]
            and sets[a]
            and 100 * len(sets[a] & sets[b]) >= min_pct * len(sets[a] | sets[b])
        ):
            low, high = sorted((labels[a], labels[b]))
            labels = [low if label == high else label for label in labels]
    return labels
