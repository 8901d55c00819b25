"""Tests for source mixing targets and quotas against a block-by-block reference allocation."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from standin.llm.mixing import Mix, MixSettings
from standin.llm.queries import plan_mix
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    words,
)
from tests.support import make_df, collect_sorted_tuples

SOURCE_DOC_COUNTS = {"B": 200, "a": 3, "b": 30, "é": 60, "😀": 10}
ROWS = [
    (
        1000 * source_index + doc_index,
        generate_text(doc_index, 5 + doc_index * 7 % 60),
        "en",
        source,
    )
    for source_index, (source, count) in enumerate(SOURCE_DOC_COUNTS.items())
    for doc_index in range(count)
]


def compute_target_word_counts(word_counts, weights):
    capped = set()
    while True:
        remaining_words = sum(word_counts.values()) - sum(
            3 * word_counts[source] for source in capped
        )
        words_per_weight = remaining_words / sum(
            weights[source] for source in word_counts.keys() - capped
        )
        over_cap = {
            source
            for source in word_counts
            if weights[source] * words_per_weight > 3 * word_counts[source]
        }
        if over_cap <= capped:
            return {
                source: min(3 * word_counts[source], weights[source] * words_per_weight)
                for source in word_counts
            }
        capped |= over_cap


def count_words_by_source(rows):
    return {
        source: sum(len(words(row[1])) for row in rows if row[3] == source)
        for source in {row[3] for row in rows}
    }


def test_sources_meet_targets_regardless_of_row_order_and_partitioning(
    spark, large_scale_spark
):
    rows = [*ROWS, *make_edge_case_rows(5000), (7777, None, "en", "wordless")]
    source_names = ["B", "a", "b", "web", "wordless", "é", "😀", None]
    word_counts = count_words_by_source(rows)
    expected = compute_target_word_counts(
        word_counts, {name: i % 3 + 1 for i, name in enumerate(source_names)}
    )

    allocation_df = plan_mix(make_documents_df(spark, rows)).taken()
    assert (
        allocation_df.count()
        == len(rows)
        == allocation_df.where("taken BETWEEN 0 AND 3 * size").count()
    )
    for source, size, target, total in (
        allocation_df.groupBy("source", "source_size", "target").sum("taken").collect()
    ):
        assert (size, target, total) == (
            word_counts[source],
            pytest.approx(expected[source]),
            pytest.approx(target, abs=4),
        )
    assert collect_sorted_tuples(
        plan_mix(
            make_documents_df(large_scale_spark, rows[::-1]).repartition(5)
        ).taken()
    ) == collect_sorted_tuples(allocation_df)


@pytest.mark.parametrize("last_weight", [1.7, 1.0], ids=["distinct", "tied"])
def test_shard_quotas_match_sainte_lague_and_are_applied(spark, last_weight):
    weights = {"B": 1.0, "a": 3.1, "b": 2.3, "é": last_weight, "😀": 0.0}
    docs_df = make_documents_df(spark, ROWS)
    weights_df = make_df(
        spark,
        "source string, weight double",
        [item for item in weights.items() if item[1]],
    )
    mix = Mix.plan(
        docs_df,
        weights_df,
        MixSettings(
            blocks=sum(count_words_by_source(ROWS).values()) // 12, shard_blocks=50
        ),
    )
    assert mix.block_words == 12

    targets = compute_target_word_counts(count_words_by_source(ROWS), weights)
    allocated_blocks = Counter()
    expected_quotas = Counter()
    for block in range(round(sum(targets.values()) / 12)):
        next_source = max(
            sorted(targets),
            key=lambda source: targets[source] / (2 * allocated_blocks[source] + 1),
        )
        allocated_blocks[next_source] += 1
        expected_quotas[block // 50, next_source] += 1
    assert {
        (shard, source): blocks for shard, source, blocks, _ in mix.quotas().collect()
    } == expected_quotas

    mixed_df = mix.apply(docs_df)
    copies_df = mix.taken().select(
        "doc_id", F.floor(F.col("taken") / F.col("size") + 0.5).alias("copies")
    )
    assert mixed_df.columns == docs_df.columns
    assert collect_sorted_tuples(
        mixed_df.groupBy("doc_id").count()
    ) == collect_sorted_tuples(copies_df.where("copies > 0"))
    offset_rows = mix.tape_positions().where("source = 'b'").orderBy("start").collect()
    assert [row.start for row in offset_rows] == [
        0,
        *(row.start + row.size for row in offset_rows[:-1]),
    ]


def test_reading_order_balances_shards_and_spaces_repeats_one_epoch_apart(spark):
    docs_df = make_documents_df(spark, ROWS)
    weights_df = make_df(
        spark, "source string, weight double", [("B", 1.0), ("é", 1.0)]
    )
    mix = Mix.plan(docs_df, weights_df, MixSettings(blocks=1000, shard_blocks=260))
    ordered_rows = sorted(mix.reading_order().collect())
    assert [row.position for row in ordered_rows] == list(range(len(ordered_rows)))
    assert sorted((row.doc_id,) for row in ordered_rows) == collect_sorted_tuples(
        mix.apply(docs_df), "doc_id"
    )
    for shard in range(4):
        word_counts = [
            sum(
                row.size
                for row in ordered_rows
                if (row.shard, row.source) == (shard, source)
            )
            for source in "Bé"
        ]
        assert word_counts[0] == pytest.approx(word_counts[1], rel=0.1)
    upsampled_ids = [row.doc_id for row in ordered_rows if row.source == "é"]
    assert (
        upsampled_ids[: SOURCE_DOC_COUNTS["é"]]
        == upsampled_ids[SOURCE_DOC_COUNTS["é"] : 2 * SOURCE_DOC_COUNTS["é"]]
    )


def test_different_seeds_sample_different_documents(spark):
    docs_df = make_documents_df(spark, ROWS)
    weights_df = make_df(spark, "source string, weight double", [("B", 1.0)])
    first_df, second_df = (
        Mix.plan(docs_df, weights_df, MixSettings(share=0.3, seed=seed)).apply(docs_df)
        for seed in (1, 2)
    )
    assert collect_sorted_tuples(first_df, "doc_id") != collect_sorted_tuples(
        second_df, "doc_id"
    )


def test_empty_input_returns_no_rows(spark):
    assert plan_mix(make_documents_df(spark, [])).taken().collect() == []
