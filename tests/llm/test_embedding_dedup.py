"""Tests for embedding deduplication against brute-force pairwise cosine similarity."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from standin.llm.components import local_connected_components
from standin.llm.embedding_dedup import CosineSearchConfig, find_near_duplicate_vectors
from standin.llm.queries import embedding_duplicates
from tests.llm.corpus import sort_rows, with_clashing_columns
from tests.support import sample_folder, collect_sorted_tuples

EMBEDDING_DIM = 24


def make_embeddings_df(
    spark, rows: Sequence[tuple], element_type: pa.DataType = pa.float64()
):
    ids, vectors = zip(*rows) if rows else ([], [])
    extra_columns = {
        name: pa.nulls(len(ids), pa.int32())
        for name in ("label", "node", "fingerprint", "n_links")
    }
    table = pa.table(
        {
            "vec_id": pa.array(ids, pa.int64()),
            "embedding": pa.array(vectors, pa.list_(element_type)),
        }
        | extra_columns
    )
    return with_clashing_columns(spark.createDataFrame(table))


def brute_force_dedup(rows: Sequence[tuple], threshold: float = 0.95) -> list[tuple]:
    adjacency = np.zeros((len(rows), len(rows)), bool)
    valid_indices = [
        i
        for i, (_, v) in enumerate(rows)
        if v and all(x is not None and math.isfinite(x) for x in v) and any(v)
    ]
    for dim in {len(rows[i][1]) for i in valid_indices}:
        indices = [i for i in valid_indices if len(rows[i][1]) == dim]
        unit_vectors = np.array(
            [np.array(rows[i][1]) / math.hypot(*rows[i][1]) for i in indices]
        )
        adjacency[np.ix_(indices, indices)] = unit_vectors @ unit_vectors.T >= threshold
    np.fill_diagonal(adjacency, False)
    roots = local_connected_components(len(rows), *np.nonzero(adjacency))
    min_id_by_root = {}
    for root, (vec_id, _) in zip(roots, rows):
        if vec_id is not None:
            min_id_by_root[root] = min(vec_id, min_id_by_root.get(root, vec_id))
    results = [
        (vec_id, int(n), min_id_by_root.get(root))
        for (vec_id, _), n, root in zip(rows, adjacency.sum(axis=1), roots)
    ]
    return sort_rows(
        [(*row, row[0] is not None and row[0] == row[2]) for row in results]
    )


def make_vector_with_cosine(
    vector: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    """Return a random unit vector with the given cosine similarity to ``vector``."""
    unit = vector / np.linalg.norm(vector)
    orthogonal = rng.standard_normal(len(vector))
    orthogonal -= (orthogonal @ unit) * unit
    return cosine * unit + math.sqrt(1 - cosine**2) * orthogonal / np.linalg.norm(
        orthogonal
    )


def make_embedding_rows(vectors: Sequence[np.ndarray]) -> list[tuple]:
    return [(vec_id, vector.tolist()) for vec_id, vector in enumerate(vectors)]


def test_matches_brute_force_on_sample_data(spark):
    folder = sample_folder("sf0.1")
    table = pq.read_table(f"{folder}/embeddings.parquet")
    rows = list(zip(table["vec_id"].to_pylist(), table["embedding"].to_pylist()))
    assert collect_sorted_tuples(
        embedding_duplicates(spark, folder)
    ) == brute_force_dedup(rows)


def test_finds_pairs_just_above_threshold_but_not_below(spark):
    rng = np.random.default_rng(1)
    centres = rng.standard_normal((1500, EMBEDDING_DIM))
    neighbours = [
        make_vector_with_cosine(centre, (0.950001, 0.949999)[index % 2], rng)
        for index, centre in enumerate(centres)
    ]
    rows = make_embedding_rows([*centres, *neighbours])
    expected = brute_force_dedup(rows)
    assert sum(n_links for _, n_links, *_ in expected) == 1500
    config = CosineSearchConfig(window=64, passes_per_job=20)
    assert (
        collect_sorted_tuples(
            find_near_duplicate_vectors(make_embeddings_df(spark, rows), config)
        )
        == expected
    )


def test_single_pass_has_partial_recall(spark):
    rng = np.random.default_rng(2)
    centres = rng.standard_normal((1500, EMBEDDING_DIM))
    rows = make_embedding_rows(
        [*centres, *(make_vector_with_cosine(centre, 0.951, rng) for centre in centres)]
    )
    result_df = find_near_duplicate_vectors(
        make_embeddings_df(spark, rows), CosineSearchConfig(window=64, miss_rate=0.9)
    )
    assert 0.4 < result_df.selectExpr("avg(n_links)").first()[0] < 0.9


def test_counts_each_link_exactly_once_when_cluster_exceeds_window(large_scale_spark):
    rng = np.random.default_rng(3)
    centre = rng.standard_normal(EMBEDDING_DIM)
    chain = [rng.standard_normal(EMBEDDING_DIM)]
    cluster = [
        make_vector_with_cosine(centre, rng.uniform(0.95, 0.999), rng)
        for _ in range(300)
    ]
    for _ in range(40):
        chain.append(make_vector_with_cosine(chain[-1], 0.96, rng))
    rows = make_embedding_rows(
        [
            *rng.standard_normal((300, EMBEDDING_DIM)),
            *cluster,
            *chain,
            *[cluster[0]] * 300,
            *chain[:5],
        ]
    )
    config = CosineSearchConfig(
        window=16, tile_rows=100, miss_rate=1e-7, passes_per_job=14
    )
    assert collect_sorted_tuples(
        find_near_duplicate_vectors(make_embeddings_df(large_scale_spark, rows), config)
    ) == brute_force_dedup(rows)


def test_handles_edge_case_vectors_and_ids(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [(vec_id, vector) for vec_id, vector in enumerate(invalid_vectors * 2)]
    rows += [(20, [1.0, 1.0])] * 2 + [
        (21, [1e300, 1.1e300]),
        (22, [1e-310, 1e-310]),
        (None, [2.0, 2.0]),
        (None, None),
    ]
    rows += [
        (30, [-1.0, -1.0]),
        (30, [1.0, 1.0, 0.0]),
        (None, [1.0, -1.0]),
        (-(2**62), [1.0] * 20_000),
    ]
    rows += [(2**62, [1.0] * 19_999 + [2.0])]
    actual = collect_sorted_tuples(
        find_near_duplicate_vectors(make_embeddings_df(spark, rows))
    )
    assert actual == brute_force_dedup(rows)
    assert {
        (None, 4, 20, False),
        (22, 4, 20, False),
        (2, 0, 2, True),
        (2**62, 1, -(2**62), False),
    } <= set(actual)


def test_empty_input_returns_no_rows(spark):
    assert (
        find_near_duplicate_vectors(
            make_embeddings_df(spark, [], pa.float32())
        ).collect()
        == []
    )


@pytest.mark.parametrize("vectors", [0, 500, 10**6, 10**10])
def test_miss_rate_is_bounded_at_every_input_size(vectors):
    config = CosineSearchConfig()
    bits = config.run_bits(vectors)
    assert vectors / 2**bits <= config.window / 2
    assert (1 - (1 - math.acos(0.95) / math.pi) ** bits) ** config.passes(
        bits
    ) <= config.miss_rate
