import hashlib
import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.comparison import assert_same_rows, run_sql
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    preserves_conflicting_columns,
    with_conflicting_columns,
)
from tests.llm.test_sanitization import find_reference_spans, brute_force_term_spans
from tripcarbon.llm import queries
from tripcarbon.sources.literals import create_literal_df
from tripcarbon.sources.scratch import materialize

NATIVE_QUERIES = [
    queries.personal_data,
    queries.document_shards,
    queries.source_mixture,
]
NON_NATIVE_QUERIES = [
    queries.document_languages,
    queries.benchmark_overlap,
    queries.language_model_scores,
    queries.toxicity_scores,
    corpus_pipeline.run,
]


def join_with_table(result_df, tables_dir, name):
    return result_df.toPandas().merge(
        pq.read_table(f"{tables_dir}/{name}.parquet").to_pandas(), on="doc_id"
    )


@pytest.fixture(scope="module")
def empty_tables(small_tables, tmp_path_factory):
    tables_dir = tmp_path_factory.mktemp("empty")
    for name in ("documents", "benchmark", "labels"):
        pq.write_table(
            pq.read_table(f"{small_tables}/{name}.parquet")[:0],
            tables_dir / f"{name}.parquet",
        )
    return str(tables_dir)


@pytest.mark.parametrize(
    "query", NATIVE_QUERIES + NON_NATIVE_QUERIES, ids=lambda query: query.__name__
)
def test_empty_tables_give_empty_results(spark, empty_tables, query):
    result_df = query(spark, empty_tables)
    assert result_df.collect() == []
    assert (
        query in NON_NATIVE_QUERIES
        or "Python" not in result_df._jdf.queryExecution().optimizedPlan().toString()
    )


@pytest.mark.parametrize(
    "query", [queries.benchmark_overlap, queries.near_duplicate_documents]
)
def test_query_matches_reference_sql(spark, small_tables, query):
    assert_same_rows(
        query(spark, small_tables),
        run_sql(queries.get_reference_sql(query.__name__), small_tables),
    )


def test_personal_data_reports_pii_spans_and_leaves_other_documents_unchanged(
    spark, medium_tables
):
    result_pdf = join_with_table(
        queries.personal_data(spark, medium_tables), medium_tables, "documents"
    )
    for row in result_pdf.itertuples():
        spans = [
            f"{kind}:{start}:{end}"
            for start, end, kind in find_reference_spans(row.text)
        ]
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert row.n_email + row.n_ip + row.n_card + row.n_phone == len(spans)
        assert [
            span
            for span in row.spans.split(",")
            if span and not span.startswith("term")
        ] == spans
        assert (row.sanitized_text == row.text) == (not spans)
    actual = [
        [span for span in spans.split(",") if span.startswith("term")]
        for spans in result_pdf.spans
    ]
    expected = brute_force_term_spans(result_pdf.text.tolist())
    assert any(actual) and actual == [
        [f"term:{start}:{end}" for start, end in spans] for spans in expected
    ]


def test_language_id_is_accurate_on_held_out_documents(spark, medium_tables):
    result_pdf = join_with_table(
        queries.document_languages(spark, medium_tables), medium_tables, "documents"
    )
    assert result_pdf.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in result_pdf.doc_id
    ]
    assert (result_pdf.lang_pred == result_pdf.lang)[result_pdf.held_out].mean() > 0.97


def test_language_model_outperforms_baseline_on_held_out_documents(
    spark, medium_tables
):
    scores_pdf = queries.language_model_scores(spark, medium_tables).toPandas()
    assert set(scores_pdf.train_tokens) == {
        scores_pdf.n_tokens[~scores_pdf.held_out].sum()
    }
    assert (
        scores_pdf.score[scores_pdf.held_out].sum()
        > scores_pdf.base_score[scores_pdf.held_out].sum()
    )


def test_held_out_toxic_documents_score_higher(spark, medium_tables):
    held_out_pdf = join_with_table(
        queries.toxicity_scores(spark, medium_tables), medium_tables, "labels"
    ).query("held_out")
    toxic_scores, non_toxic_scores = (
        held_out_pdf.score[held_out_pdf.toxic == label].to_numpy() for label in (1, 0)
    )
    assert (toxic_scores[:, None] > non_toxic_scores).mean() > 0.9
    assert (held_out_pdf.predicted == held_out_pdf.toxic).mean() > 0.9


def test_shard_sizes_differ_by_less_than_median_document_size(spark, medium_tables):
    result_pdf = join_with_table(
        queries.document_shards(spark, medium_tables), medium_tables, "documents"
    )
    shard_sizes = result_pdf.groupby("shard")["size"].sum()
    assert (
        len(shard_sizes) == 16
        and shard_sizes.max() - shard_sizes.min() < result_pdf["size"].median()
    )
    assert result_pdf.text_crc32.tolist() == [
        zlib.crc32(text.encode()) for text in result_pdf.text
    ]


def test_each_pipeline_stage_outputs_expected_documents(spark, small_tables):
    original_df = queries.read_table(spark, small_tables, "documents")
    docs_df = original_df.union(
        spark.sql("VALUES (-1, NULL, NULL, NULL, NULL), (-2, '12345', 'en', 'web', 5)")
    )
    stage_ids = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == original_df.dtypes
        docs_df = materialize(stage(spark, docs_df, small_tables))
        stage_ids[name] = sorted(
            row.doc_id for row in docs_df.select("doc_id").collect()
        )

    groups_pdf = run_sql(
        queries.get_reference_sql("near_duplicate_documents").replace("85 *", "80 *"),
        small_tables,
    ).to_pandas()
    overlap_pdf = run_sql(
        queries.get_reference_sql("benchmark_overlap"), small_tables
    ).to_pandas()
    assert stage_ids["language_id"] == sorted(groups_pdf.doc_id)
    assert stage_ids["near_dedup"] == sorted(groups_pdf.doc_id[groups_pdf.kept])
    assert stage_ids["decontamination"] == sorted(
        set(stage_ids["near_dedup"]) - set(overlap_pdf.doc_id[overlap_pdf.contaminated])
    )
    assert set(stage_ids["mixing"]) < set(stage_ids["decontamination"]) and len(
        set(stage_ids["mixing"])
    ) < len(stage_ids["mixing"])
    assert stage_ids["sharding"] == stage_ids["mixing"]
    assert docs_df.select("shard", "position").distinct().count() == len(
        stage_ids["mixing"]
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_preserves_input_columns(
    spark, small_tables, name, stage
):
    duplicate_row = (99, "the same made-up row", "en", "web", 20)
    null_id_row = (None, "the same made-up row", *[None] * 3)
    input_rows = [
        *(
            (doc_id, text, "en", None, None)
            for doc_id, text in enumerate(EDGE_CASE_TEXTS)
        ),
        *[duplicate_row] * 2,
        null_id_row,
    ]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    docs_df = with_conflicting_columns(
        create_literal_df(spark, input_rows, schema).coalesce(2)
    )
    result_df = stage(spark, docs_df, small_tables)
    output_rows = result_df.collect()
    assert result_df.columns[
        : len(docs_df.columns)
    ] == docs_df.columns and preserves_conflicting_columns(output_rows)
    assert output_rows and {row[:5] for row in output_rows} <= set(input_rows)

    input_counts, output_counts = (
        Counter(row[0] for row in rows) for rows in (input_rows, output_rows)
    )
    if name == "mixing":
        assert output_counts[99] % 2 == 0
    else:
        assert output_counts == input_counts - Counter(
            {"language_id": [0, 1, 2, 3], "near_dedup": [99]}.get(name)
        )
