"""Tests for tokenisation, sharded lookups, connected components and other helpers against plain Python."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from standin.llm.chunks import CHUNK_BYTES, CHUNK_ROWS, chunks
from standin.llm.components import connected_components
from standin.llm.documents import explode_range
from standin.llm.hash_arrays import ShardedLookupTable
from standin.llm.spans import TextBuffer
from tests.llm.corpus import words
from tests.support import make_df, collect_sorted_tuples


@given(
    st.lists(
        st.none() | st.text("ab \n\té\x00 ") | st.text("ab", min_size=40, max_size=70)
    )
)
def test_tokenisation_matches_regex_and_hashes_identify_words(texts):
    spans = TextBuffer(pa.array(texts, pa.string())).words()
    expected = [word for text in texts for word in words(text)]
    assert [
        raw.decode() for raw in spans.strings(np.arange(len(expected))).to_pylist()
    ] == expected
    assert spans.counts.tolist() == [len(words(text)) for text in texts]
    assert (
        len(set(zip(expected, spans.hashes)))
        == len(set(expected))
        == len(set(spans.hashes))
    )


def test_chunks_respect_size_limits_and_preserve_all_rows():
    texts = (
        [None] * 3000 + ["x" * (CHUNK_BYTES // 3)] * 5 + ["y" * 2 * CHUNK_BYTES, "z"]
    )
    parts = [
        chunk["text"].to_pylist()
        for chunk in chunks([pa.record_batch({"text": texts})])
    ]
    assert [text for part in parts for text in part] == texts
    assert max(map(len, parts)) == CHUNK_ROWS
    assert all(
        len(part) == 1 or sum(len(text or "") for text in part) <= CHUNK_BYTES
        for part in parts
    )


def test_sharded_lookup_finds_all_keys_and_returns_zero_for_missing_keys(
    spark, tmp_path
):
    entries_df = spark.range(1, 501).select(
        F.xxhash64("id").alias("key"), F.col("id").alias("value")
    )
    lookup_table = ShardedLookupTable.write(
        entries_df, str(tmp_path / "with space"), shard_entries=40
    )
    keys, values = (np.array(column) for column in zip(*entries_df.collect()))
    assert len(lookup_table.shards) == 16
    actual = lookup_table.look_up(
        np.concatenate([keys, keys + 1, keys]).view(np.uint64)
    )
    assert actual.tolist() == [*values, *[0] * 500, *values]


@pytest.mark.parametrize("task_edges", [60, 10_000])
def test_finds_chain_and_star_components_regardless_of_task_edge_limit(
    large_scale_spark, task_edges
):
    chain = random.Random(1).sample(range(-50, 50), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(100, 200)),
        (2000, 2000),
    ]
    result_df = connected_components(
        make_df(large_scale_spark, "a bigint, b bigint", edges), task_edges
    )
    expected = [(node, -50) for node in range(-50, 50)] + [
        (node, 100) for node in [*range(100, 200), 999]
    ]
    assert collect_sorted_tuples(result_df) == [*expected, (2000, 2000)]


def test_explode_range_numbers_rows_consecutively_across_chunks(spark):
    counts_df = make_df(spark, "times bigint", [(0,), (1,), (70_000,)])
    grouped = explode_range(counts_df, "n", F.col("times"), spread=True).groupBy(
        "times"
    )
    assert collect_sorted_tuples(grouped.agg(F.count_distinct("n"), F.max("n"))) == [
        (1, 1, 0),
        (70_000, 70_000, 69_999),
    ]
