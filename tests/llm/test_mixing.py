import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    preserves_conflicting_columns,
    make_documents,
    with_conflicting_columns,
)
from tripcarbon.llm.mixing import mix_sources, compute_sampling_rates
from tripcarbon.sources.literals import create_literal_df


@pytest.fixture
def docs(spark):
    """Return equal-sized documents: 16,000 from the web, 1,000 from books and 1,000 with a null source."""
    source = when(col("id") < 16_000, "web").when(col("id") < 17_000, "books")
    return (
        spark.range(18_000)
        .select("id", lit("some text"), source)
        .toDF("doc_id", "text", "source")
    )


def make_rates_df(spark, rates_by_source):
    return create_literal_df(
        spark, rates_by_source.items(), "source string, rate double"
    )


def test_output_matches_target_shares_and_is_shuffled(docs):
    rows = mix_sources(
        docs, compute_sampling_rates(docs, {"web": 3, None: 1, "absent": 5}, scale=2)
    ).collect()
    assert Counter(row.source for row in rows) == pytest.approx(
        {"web": 27_000, None: 9000}, rel=0.03
    )
    assert sum(row.source is None for row in rows[:2000]) == pytest.approx(
        500, rel=0.15
    )
    assert [row.shuffle_key for row in rows] == sorted(
        {row.shuffle_key for row in rows}
    )


def test_default_shares_are_proportional_to_sqrt_of_byte_size(docs):
    actual = {
        row.source: (row.target_share, row.rate)
        for row in compute_sampling_rates(docs).collect()
    }
    assert actual["web"] == pytest.approx((4 / 6, 0.75))
    assert actual["books"] == actual[None] == pytest.approx((1 / 6, 3))


def test_counts_are_poisson_and_do_not_depend_on_partitioning(spark, docs):
    rows = mix_sources(docs, make_rates_df(spark, {"web": 1.5})).collect()
    assert (
        rows
        == mix_sources(
            docs.repartition(3), make_rates_df(spark, {"web": 1.5})
        ).collect()
    )
    histogram = Counter(Counter(row.doc_id for row in rows).values())
    for count in range(1, 5):
        assert histogram[count] == pytest.approx(
            16_000 * math.exp(-1.5) * 1.5**count / math.factorial(count), rel=0.1
        )


def test_large_sampling_rate_does_not_underflow(spark, docs):
    mixed_df = mix_sources(
        docs.filter("doc_id < 200"), make_rates_df(spark, {"web": 2000.0})
    )
    counts = [row["count"] for row in mixed_df.groupBy("doc_id").count().collect()]
    assert np.mean(counts) == pytest.approx(2000, rel=0.01)
    assert np.var(counts) == pytest.approx(2000, rel=0.3)


def test_upsamples_edge_case_rows(spark):
    edge_case_df = make_documents(
        spark, [*EDGE_CASE_TEXTS, (None, "no id"), (99, "twice"), (99, "twice")]
    )
    edge_case_df = with_conflicting_columns(
        edge_case_df.withColumn("source", lit(None).cast("string"))
    )
    rows = mix_sources(
        edge_case_df, compute_sampling_rates(edge_case_df, scale=12)
    ).collect()
    assert {row.text for row in rows} == {*EDGE_CASE_TEXTS, "no id", "twice"}
    assert set(Counter(row.copy for row in rows if row.doc_id == 99).values()) == {2}
    assert preserves_conflicting_columns(rows)
    assert (
        mix_sources(edge_case_df, compute_sampling_rates(edge_case_df, {})).count() == 0
    )
    with pytest.raises(ValueError, match="negative"):
        compute_sampling_rates(edge_case_df, {"web": -1})
