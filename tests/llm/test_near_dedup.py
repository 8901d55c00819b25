"""Tests for near-duplicate grouping against a brute-force pairwise reference."""

from itertools import combinations

import pytest

from standin.llm import near_dedup
from standin.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from standin.operators import joins
from tests.llm.corpus import (
    make_documents_df,
    replace_random_words,
    make_document_rows,
    make_edge_case_rows,
    generate_text,
)
from tests.support import collect_sorted_tuples


def shingles(text):
    tokens = (text or "").encode().lower().split()
    return {
        tuple(tokens[start : start + 5])
        for start in range(max(len(tokens) - 4, bool(tokens)))
    }


def brute_force_dedup(texts, threshold_percent):
    shingle_sets, component_ids = [shingles(text) for text in texts], list(
        range(len(texts))
    )
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        if left and 100 * len(left & right) >= threshold_percent * len(left | right):
            low, high = sorted((component_ids[i], component_ids[j]))
            component_ids = [low if label == high else label for label in component_ids]
    return [
        (doc_id, len(shingle_sets[doc_id]), label, label == doc_id)
        for doc_id, label in enumerate(component_ids)
    ]


def make_near_duplicate_texts():
    """Build a cluster with outliers, a cluster without its original, a chain, a shared passage, and borderline pairs."""
    cluster = [
        replace_random_words(generate_text(1, 200), seed, seed % 6)
        for seed in range(90)
    ]
    variants_only = [
        replace_random_words(generate_text(2, 180), seed, 2) for seed in range(100, 160)
    ]
    chain_words = [f"w{i}" for i in range(500)]
    chain = [" ".join(chain_words[start : start + 120]) for start in range(0, 200, 8)]
    shared_passage = [
        f"{generate_text(3, 120)} {generate_text(seed, 30)}" for seed in range(200, 240)
    ]
    numbered_words = [f"n{i}" for i in range(105)]
    at_threshold = [
        " ".join(numbered_words[:104]),
        " ".join(numbered_words[:89]),
        " ".join(numbered_words[16:104]),
    ]
    return [
        *cluster,
        *variants_only,
        *chain,
        *shared_passage,
        *at_threshold,
        "A b",
        "a\tB",
        "b a",
        "É",
        "é",
        "",
        "",
        None,
    ]


@pytest.mark.parametrize(("percent", "hot_rows"), [(80, joins.MIN_HOT_ROWS), (85, 10)])
def test_groups_match_brute_force_with_small_tiles(
    large_scale_spark, monkeypatch, percent, hot_rows
):
    monkeypatch.setattr(joins, "MIN_HOT_ROWS", hot_rows)
    texts = make_near_duplicate_texts()
    config = SimilarityConfig(percent / 100, block_shingles=3000)
    groups_df = find_near_duplicate_groups(
        make_documents_df(large_scale_spark, make_document_rows(texts)), config
    )
    assert collect_sorted_tuples(groups_df) == brute_force_dedup(texts, percent)


def test_tight_cluster_and_shared_passage_skip_tiled_comparison(spark, monkeypatch):
    monkeypatch.delattr(near_dedup, "_tile_links")
    texts = [
        replace_random_words(generate_text(1, 400), seed, 1) for seed in range(300)
    ]
    texts += [
        f"{generate_text(3, 120)} {generate_text(seed, 60)}" for seed in range(200, 300)
    ]
    assert (
        find_near_duplicate_groups(make_documents_df(spark, make_document_rows(texts)))
        .where("kept")
        .count()
        == 101
    )


def test_edge_case_rows_are_retained_except_duplicate_ids(spark):
    rows = make_edge_case_rows()
    docs_df = make_documents_df(
        spark, [*rows, (5, generate_text(9003, 80), "en", "web")]
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert [doc_id for (doc_id,) in collect_sorted_tuples(deduped_df, "doc_id")] == [
        None,
        None,
        *sorted({row[0] for row in rows} - {None}),
    ]


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_groups(make_documents_df(spark, [])).collect() == []


def test_config_uses_sqrt_of_table_count_and_rejects_invalid_threshold():
    config = SimilarityConfig(0.85)
    assert (config.halves, config.halves**2) == (13, 169)
    with pytest.raises(ValueError):
        SimilarityConfig(1.5)
