"""Tests for line deduplication against a brute-force pairwise reference."""

import random
from fractions import Fraction
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from standin.llm import line_dedup
from standin.llm.line_dedup import dedup_lines
from standin.operators import joins
from tests.llm.corpus import (
    make_documents_df,
    replace_random_words,
    sort_rows,
    make_document_rows,
    make_edge_case_rows,
    generate_text,
    words,
)
from tests.support import make_df, collect_sorted_tuples


def is_similar(left, right, threshold):
    overlap = len(left & right)
    return overlap * threshold.denominator >= threshold.numerator * (
        len(left) + len(right) - overlap
    )


def brute_force_dedup(rows, threshold):
    ratio = Fraction(str(threshold))
    seen = set()
    results = {}
    for doc_id, text in sort_rows(list({row[:2] for row in rows})):
        lines, removed = [] if text is None else text.split("\n"), []
        for i, line in enumerate(lines):
            if tokens := frozenset(words(line.lower())):
                if any(is_similar(tokens, other, ratio) for other in seen):
                    removed.append(i)
                seen.add(tokens)
        deduped_text = "\n".join(
            line for i, line in enumerate(lines) if i not in removed
        )
        results[doc_id, text] = (
            doc_id,
            None if text is None else deduped_text,
            len(lines),
            len(removed),
            removed,
        )
    return sort_rows([results[row[:2]] for row in rows])


def make_near_duplicate_lines():
    """Build texts from lines of varying length and copies with a few words removed, added or replaced."""
    rng, lines = random.Random(5), []
    for seed, length in enumerate([1, 2, 4, 5, 6, 9, 12, 20, 40, 85, 95, 110, 400] * 3):
        line = generate_text(seed, length)
        lines += [line, line.upper(), f"{line} more", "\t".join(line.split()[1:]), ""]
        lines += [
            replace_random_words(
                line, rng.randrange(10**6), rng.randint(0, length // 8 + 1)
            )
            for _ in range(12)
        ]
    rng.shuffle(lines)
    return ["\n".join(lines[start : start + 6]) for start in range(0, len(lines), 6)]


@pytest.mark.parametrize(
    ("threshold", "hot_rows"), [(0.8, joins.MIN_HOT_ROWS), (0.5, 20)]
)
def test_dedup_lines_matches_brute_force(
    large_scale_spark, monkeypatch, threshold, hot_rows
):
    monkeypatch.setattr(joins, "MIN_HOT_ROWS", hot_rows)
    rows = make_edge_case_rows(50_000) + make_document_rows(make_near_duplicate_lines())
    assert collect_sorted_tuples(
        dedup_lines(make_documents_df(large_scale_spark, rows), threshold)
    ) == brute_force_dedup(rows, threshold)


def test_null_and_blank_texts_are_unchanged(spark):
    rows = make_document_rows([None, "", " \n\t\n", "\n"])
    assert collect_sorted_tuples(
        dedup_lines(make_documents_df(spark, rows))
    ) == brute_force_dedup(rows, 0.8)


def test_prefix_contains_rarest_words_of_line(spark):
    lines_df = make_df(
        spark,
        "place int, line string",
        [(i, f"the rare{i} and of to") for i in range(50)],
    )
    signatures_df = line_dedup._materialize_signatures(
        lines_df, line_dedup._JaccardBounds(Fraction(1))
    )
    assert (
        len({word for ((word,),) in collect_sorted_tuples(signatures_df, "prefix")})
        == 50
    )


def test_rarity_table_uses_one_byte_per_bucket_and_avoids_collect(spark, monkeypatch):
    lines_df = make_df(
        spark, "line string", [("often often twice",), ("often twice once often",)]
    )
    with monkeypatch.context() as patched:
        patched.setattr(type(lines_df), "collect", None)
        rarity_df = line_dedup._build_rarity_table(lines_df)
    assert rarity_df.dtypes == [("rarities", "array<tinyint>")]
    buckets = (
        line_dedup._rarity_bucket(F.xxhash64(F.lit(word)))
        for word in ("never", "once", "twice", "often")
    )
    levels_df = rarity_df.select(
        F.size("rarities"), *(F.col("rarities")[bucket] for bucket in buckets)
    )
    assert collect_sorted_tuples(levels_df) == [(line_dedup.RARITY_BUCKETS, 0, 0, 2, 4)]


def test_small_bitmap_flips_one_bit_per_word(spark):
    word_sets_df = spark.range(1, 65).selectExpr(
        "id", "sequence(-64L, id - 65) AS words"
    )
    bitmaps_df = word_sets_df.selectExpr(
        "id", f"{line_dedup._small_bitmap_sql(range(64))} AS bitmap"
    )
    assert [bitmap % 2**64 for _, bitmap in collect_sorted_tuples(bitmaps_df)] == [
        2**size - 1 for size in range(1, 65)
    ]


def test_whitespace_separators_are_normalized_to_spaces(spark):
    texts_df = make_df(
        spark, "text string", [(f"One{separator}two",) for separator in " \t\v\f\r"]
    )
    assert set(
        collect_sorted_tuples(
            texts_df.select(line_dedup._normalize_text("text").alias("text"))
        )
    ) == {("one two",)}


def test_near_duplicate_cluster_avoids_all_pairs_verification(spark, monkeypatch):
    original_verify = line_dedup._verified
    pair_counts = []

    def verify_spy(pairs, sets, bounds):
        pair_counts.append(pairs.count())
        return original_verify(pairs, sets, bounds)

    monkeypatch.setattr(line_dedup, "_verified", verify_spy)
    docs_df = make_documents_df(
        spark,
        make_document_rows(
            [
                replace_random_words(generate_text(1, 60), seed, 1)
                for seed in range(1000)
            ]
        ),
    )
    assert collect_sorted_tuples(
        dedup_lines(docs_df).where("n_removed = 0"), "doc_id"
    ) == [(0,)]
    assert sum(pair_counts) < 5000


def test_materialize_signatures_tokenizes_once_and_releases_cache(spark, monkeypatch):
    cached_before = set(spark.sparkContext._jsc.getPersistentRDDs())
    monkeypatch.setattr(
        line_dedup, "_hashes", hashes_spy := Mock(wraps=line_dedup._hashes)
    )
    lines_df = make_df(
        spark, "place int, line string", [(0, "one  two one"), (1, " "), (2, "three")]
    )
    signatures_df = line_dedup._materialize_signatures(
        lines_df, line_dedup._JaccardBounds(Fraction(4, 5))
    )
    assert collect_sorted_tuples(signatures_df, "place", "size") == [(0, 2), (2, 1)]
    hashes_spy.assert_called_once()
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_before


@pytest.mark.parametrize(
    "ratio", [Fraction(4, 5), Fraction(1, 5), Fraction(1)], ids=str
)
def test_size_bands_preserve_candidates_and_prune_mismatched_sizes(spark, ratio):
    bounds = line_dedup._JaccardBounds(ratio)
    columns = ["id AS line_id", "int(id) AS size", "0L AS low", "0L AS high"]
    signatures_df = spark.range(1, 80).selectExpr(*columns)
    signatures_df = signatures_df.withColumn(
        "prefix", F.sequence(F.lit(-1), -bounds.prefix_length(F.col("size")))
    )

    def collect_matches(postings_df, condition):
        joined_df = postings_df.alias("own").join(
            postings_df.alias("other"), F.expr("own.word = other.word") & condition
        )
        return set(
            collect_sorted_tuples(
                joined_df.selectExpr(
                    "own.size", "other.size AS other_size", "own.index"
                )
            )
        )

    banded_df = line_dedup._build_prefix_postings(signatures_df, bounds)
    is_candidate = bounds.plausible("own", "other")
    unbanded_df = signatures_df.select(
        "*", F.posexplode("prefix").alias("index", "word")
    )
    assert (
        collect_matches(banded_df, is_candidate)
        == collect_matches(unbanded_df, is_candidate)
        != set()
    )
    assert not collect_matches(
        banded_df, F.col("own.size") > 2 * bounds.largest_partner(F.col("other.size"))
    )


def test_hash_collision_within_line_does_not_cause_self_match(spark):
    schema = "line_id bigint, word bigint, size int, index int, low bigint, high bigint, position bigint"
    postings_df = make_df(
        spark,
        schema,
        [(7, 1, 20, 0, 0, 0, 0), (7, 1, 20, 1, 0, 0, 1), (8, 1, 20, 0, 0, 0, 2)],
    )
    assert collect_sorted_tuples(
        line_dedup._find_candidate_pairs(
            postings_df, postings_df, line_dedup._JaccardBounds(Fraction(4, 5))
        )
    ) == [(8, 7)]


def test_empty_input_returns_no_rows(spark):
    assert dedup_lines(make_documents_df(spark, [])).collect() == []
