"""Judging URLs by rules and, where no rule fits, by a logistic regression. SQL functions only.

The features are the hashed character n-grams of the host and of the path. Judging is one projection
without a shuffle, so a host with a third of all pages costs nothing extra.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_distinct,
    coalesce,
    col,
    concat,
    exp,
    inline,
    lit,
    pmod,
    regexp_extract,
    regexp_extract_all,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from tripcarbon.llm.columns import (
    array_literal,
    ascii_lower,
    evaluate_once,
    pack_columns,
    text_or_empty,
    unpack_columns,
)
from tripcarbon.sources.scratch import ScratchSpace

ALLOW, BLOCK = "allow", "block"
NGRAM_SIZES = (3, 4, 5)

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
# Feature vectors have length 1 and the bias adds another, so the loss curves by at most a half.
_LEARNING_RATE = 2.0


@dataclass(frozen=True)
class UrlRule:
    """A verdict for a host and its subdomains, on the paths that start with ``path``."""

    verdict: str
    host: str
    path: str = ""

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(
                f"A verdict is {ALLOW!r} or {BLOCK!r}, not {self.verdict!r}"
            )

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


@dataclass(frozen=True)
class UrlModel:
    """A weight for each hash bucket, followed by the bias."""

    weights: tuple[float, ...]

    def block_probability(self, features: Column) -> Column:
        weights = array_literal(self.weights, "double")
        margin = aggregate(
            features,
            lit(0.0),
            lambda total, gram: total + weights[gram.bucket] * gram.value,
        )
        return 1 / (1 + exp(-margin))


def fit_url_model(
    labelled: DataFrame,
    *,
    buckets: int = 2**14,
    steps: int = 50,
    l2: float = 1e-4,
    max_examples: int = 20_000,
) -> UrlModel:
    """Learn ``blocked`` from ``url`` by accelerated gradient descent, one aggregation per step.

    At most ``max_examples`` distinct rows are used, drawn by hash. Rows with a null teach nothing, and a
    model that has seen no row blocks nothing.
    """
    known = labelled.select("url", col("blocked").cast("int")).dropna().distinct()
    drawn = known.orderBy(xxhash64("url"), "url", "blocked").limit(max_examples)
    weights = lookahead = (0.0,) * (buckets + 1)
    with ScratchSpace(labelled.sparkSession) as scratch:
        features = extract_url_features(*extract_host_and_path(col("url")), buckets)
        examples = scratch.keep(
            drawn.select("blocked", features.alias("features"))
        ).coalesce(1)
        count = max(examples.count(), 1)
        for step in range(steps):
            error = UrlModel(lookahead).block_probability(col("features")) - col(
                "blocked"
            )
            terms = examples.withColumn("error", error).select(
                "error", inline("features")
            )
            gradient = dict(
                terms.groupBy("bucket")
                .agg(F.sum(col("error") * col("value")) / count)
                .collect()
            )
            moved = tuple(
                w - _LEARNING_RATE * (gradient.get(bucket, 0.0) + l2 * w)
                for bucket, w in enumerate(lookahead)
            )
            lookahead = tuple(
                new + step / (step + 3) * (new - old)
                for new, old in zip(moved, weights, strict=True)
            )
            weights = moved
    return UrlModel(weights)


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[UrlRule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Add each ``url``'s ``host``, ``path``, the ``rule`` that decides, the ``verdict`` and the model's ``score``.

    The longest fitting rule wins, and of equally long ones, one that blocks. Without a rule, a score above
    ``threshold`` blocks. A URL that is null or has no ``://`` has an empty host and path and gets the score
    of the bias alone.
    """
    rows = pack_columns(
        pages,
        **dict(
            zip(
                ("host", "path"),
                extract_host_and_path(text_or_empty("url")),
                strict=True,
            )
        ),
    )
    host, path = col("host"), col("path")
    rows = rows.withColumn(
        "score",
        model.block_probability(
            extract_url_features(host, path, len(model.weights) - 1)
        ),
    )
    ranked = sorted(rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK))
    learnt = when(col("score") > threshold, BLOCK).otherwise(ALLOW)
    return unpack_columns(
        rows,
        host=host,
        path=path,
        rule=coalesce(
            *(when(rule.fits(host, path), rule.name) for rule in ranked),
            lit(None).cast("string"),
        ),
        verdict=coalesce(
            *(when(rule.fits(host, path), rule.verdict) for rule in ranked), learnt
        ),
        score=col("score"),
    )


def extract_host_and_path(url: Column) -> tuple[Column, Column]:
    """What follows the first ``://`` up to a ``/``, with A-Z lowered, and the rest up to a ``?`` or ``#``."""
    return ascii_lower(regexp_extract(url, _HOST_AND_PATH_PATTERN, 1)), regexp_extract(
        url, _HOST_AND_PATH_PATTERN, 2
    )


def extract_url_features(host: Column, path: Column, buckets: int) -> Column:
    """The ``bucket`` and ``value`` of each distinct n-gram, scaled to length 1, and of the bias."""

    def grams(part: Column, name: str, size: int) -> Column:
        overlapping = regexp_extract_all(part, lit(f"(?s)(?=(.{{{size}}}))."), 1)
        return transform(
            overlapping, lambda gram: pmod(F.hash(lit(name), gram), lit(buckets))
        )

    def feature(bucket: Column, value: Column) -> Column:
        return struct(bucket.alias("bucket"), value.alias("value"))

    parts = {"host": host, "path": ascii_lower(path)}
    present = array_distinct(
        concat(
            *(grams(parts[name], name, size) for name in parts for size in NGRAM_SIZES)
        )
    )
    scaled = evaluate_once(
        present,
        lambda found: transform(
            found, lambda bucket: feature(bucket, 1 / sqrt(F.size(found)))
        ),
    )
    return array_append(scaled, feature(lit(buckets), lit(1.0)))
