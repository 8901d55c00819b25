"""Tests for top-k lexical search against a SQL reference that scores every query-document pair."""

from __future__ import annotations

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from standin.llm import score_bounds
from standin.llm.lexical_search import LexicalIndex
from standin.llm.lexical_search_sql import TOP_DOCUMENTS_SQL
from standin.llm.queries import benchmark_search
from standin.llm.score_bounds import Postings, find_top_k_documents
from standin.llm.spans import counts_to_offsets
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_document_rows,
    make_edge_case_rows,
    generate_text,
    with_clashing_columns,
)
from tests.support import (
    assert_same_rows,
    make_df,
    sample_folder,
    collect_sorted_tuples,
)


def score_with_duckdb(docs, queries):
    with duckdb.connect() as connection:
        connection.register("documents", docs)
        connection.register("benchmark", queries)
        return connection.sql(TOP_DOCUMENTS_SQL).to_arrow_table()


def items(spark, rows):
    return with_clashing_columns(make_df(spark, "item_id bigint, text string", rows))


def as_postings(impacts: np.ndarray) -> Postings:
    """Convert a term-document matrix to impact-ordered posting lists. A zero means no posting."""
    docs_by_term = [
        np.flatnonzero(row)[np.argsort(-row[row > 0], kind="stable")] for row in impacts
    ]
    values = np.concatenate(
        [row[doc_ids] for row, doc_ids in zip(impacts, docs_by_term)]
    )
    min_impacts = np.where(impacts > 0, impacts, impacts.max()).min(axis=0)
    return Postings(
        counts_to_offsets([len(doc_ids) for doc_ids in docs_by_term]),
        np.concatenate(docs_by_term),
        values,
        min_impacts,
    )


@settings(max_examples=300, deadline=None)
@given(
    st.integers(0, 2**32),
    st.integers(1, 6),
    st.integers(1, 60),
    st.integers(1, 12),
    st.sampled_from([1, 3, 1000]),
)
def test_top_k_matches_exact_ranking_with_ties(seed, n_terms, n_docs, k, max_impact):
    rng = np.random.default_rng(seed)
    impacts = rng.integers(1, max_impact + 1, (n_terms, n_docs)) * (
        rng.random((n_terms, n_docs)) < 0.5
    )
    impacts[:, rng.integers(n_docs)] = 1
    weights = rng.integers(1, 4, n_terms)
    scores = weights @ impacts
    expected = sorted(np.flatnonzero(scores), key=lambda doc: -scores[doc])[:k]
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(score_bounds, "FIRST_READ", 1)
        top_k = find_top_k_documents(
            as_postings(impacts), np.arange(n_terms), weights, k
        )
    assert (
        top_k.docs.tolist() == expected
        and top_k.scores.tolist() == scores[expected].tolist()
    )


def test_terminates_early_once_top_k_is_determined():
    impacts = np.tile(np.arange(20_000, 0, -1), (3, 1))
    top_k = find_top_k_documents(
        as_postings(impacts), np.arange(3), np.array([1, 2, 3]), 10
    )
    assert top_k.docs.tolist() == list(range(10)) and top_k.n_read < impacts.size / 100


def test_ranking_matches_sql_on_sample_benchmark(spark):
    folder = sample_folder("sf0.01")
    tables = (
        pq.read_table(f"{folder}/{name}.parquet") for name in ("documents", "benchmark")
    )
    result_df = benchmark_search(spark, folder)
    assert result_df.dtypes == [
        ("item_id", "bigint"),
        ("rank", "int"),
        ("doc_id", "bigint"),
        ("score", "bigint"),
    ]
    assert_same_rows(result_df, score_with_duckdb(*tables))


def test_ranking_matches_sql_on_edge_cases_and_duplicates_with_small_shards_and_blocks(
    large_scale_spark,
):
    duplicate_text = generate_text(7, 40)
    texts = [
        duplicate_text if doc_id % 3 == 0 else generate_text(doc_id, 5 + doc_id % 90)
        for doc_id in range(3000)
    ]
    docs_df = make_documents_df(
        large_scale_spark, make_document_rows(texts)[::-1] + make_edge_case_rows()
    )
    query_texts = [
        duplicate_text,
        generate_text(9002, 80),
        generate_text(9003, 80),
        generate_text(1, 50_000),
        "KA ka Ka unknown",
        "ΟΔΟΣ straße",
        *EDGE_CASE_TEXTS,
    ]
    queries_df = items(
        large_scale_spark,
        [*enumerate(query_texts), (0, duplicate_text), (None, "lo mi")],
    )
    result_df = LexicalIndex.build(docs_df, shard_postings=1).search(
        queries_df, block_terms=20_000
    )
    assert_same_rows(
        result_df, score_with_duckdb(docs_df.toArrow(), queries_df.toArrow())
    )
    assert collect_sorted_tuples(
        result_df.where("item_id = 0 AND rank <= 2"), "rank", "doc_id"
    ) == [(1, 0), (1, 0), (2, 3), (2, 3)]


def test_index_is_reusable_and_empty_input_returns_no_rows(spark):
    index = LexicalIndex.build(
        make_documents_df(
            spark, [(None, "a b", None, None), (5, "a b", None, None), (6, "c", "", "")]
        )
    )
    assert collect_sorted_tuples(
        index.search(items(spark, [(1, "a")])), "rank", "doc_id"
    ) == [(1, 5), (2, None)]
    assert collect_sorted_tuples(
        index.search(items(spark, [(1, "c b")]), k=1), "rank", "doc_id"
    ) == [(1, 6)]
    assert index.search(items(spark, [])).collect() == []
    assert (
        LexicalIndex.build(make_documents_df(spark, []))
        .search(items(spark, [(1, "a")]))
        .collect()
        == []
    )
