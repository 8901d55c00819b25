"""Tests for spelling variant grouping against a brute-force pairwise reference."""

from __future__ import annotations

import random
import re
import string
from collections import Counter
from collections.abc import Iterable, Mapping
from itertools import combinations, permutations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from standin.llm import count_trie
from standin.llm.count_trie import CountTrie, PackedWords
from standin.llm.spelling import (
    LATIN_LETTERS,
    VariantRules,
    group_variants,
    extract_word_occurrences,
)
from tests.llm.corpus import (
    make_documents_df,
    sort_rows,
    make_document_rows,
    make_edge_case_rows,
    with_clashing_columns,
)
from tests.support import make_df, collect_sorted_tuples

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def is_within_one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    shorter, longer = sorted([a, b], key=len)
    return len(longer) == len(shorter) + 1 and any(
        longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer))
    )


def reference_spelling_groups(
    counts: Mapping[str, int], pairs: Iterable[tuple[str, str]]
) -> list[tuple]:
    neighbors = {word: [] for word in counts}
    for a, b in pairs:
        neighbors[a].append(b)
        neighbors[b].append(a)
    top_neighbors = {
        word: min(candidates, key=lambda neighbor: (-counts[neighbor], neighbor))
        for word, candidates in neighbors.items()
        if candidates
    }
    parents = {
        word: neighbor
        for word, neighbor in top_neighbors.items()
        if counts[neighbor] >= 2 * counts[word]
    }

    def find_root(word: str) -> str:
        return find_root(parents[word]) if word in parents else word

    rows = [
        (
            w,
            parents.get(w),
            find_root(w),
            n,
            len(neighbors[w]),
            counts.get(parents.get(w)),
        )
        for w, n in counts.items()
    ]
    return sort_rows(rows)


def brute_force_spelling_groups(
    words: Iterable[str | None], rules: VariantRules = VariantRules()
) -> list[tuple]:
    counts = Counter(word for word in words if len(word or "") >= rules.min_length)
    counts = {word: n for word, n in counts.items() if n >= rules.min_count}
    return reference_spelling_groups(
        counts, (pair for pair in combinations(counts, 2) if is_within_one_edit(*pair))
    )


def make_words_df(spark, words):
    return with_clashing_columns(
        make_df(spark, "word string, n int, root int", [(word, 0, 0) for word in words])
    )


@settings(max_examples=200, deadline=None)
@given(
    st.sets(st.text("abé😀", min_size=1, max_size=6), min_size=1, max_size=60),
    st.integers(1, 4),
)
def test_trie_finds_each_one_edit_pair_exactly_once(vocabulary, num_groups):
    word_list = sorted(vocabulary)
    packed_words = PackedWords(pa.array(word_list))
    vectors = packed_words.vectors(np.arange(0x20000) % num_groups, num_groups)
    matches = CountTrie(packed_words, vectors).near(
        packed_words, vectors, np.zeros(len(word_list), int)
    )
    pairs = sorted(
        tuple(sorted((word_list[a], word_list[b])))
        for batch in matches
        for a, b in zip(*batch)
    )
    assert pairs == [
        pair for pair in combinations(word_list, 2) if is_within_one_edit(*pair)
    ]


def test_large_anagram_leaf_is_verified_in_batches_without_comparing_all_pairs(
    monkeypatch,
):
    word_list = [*map("".join, permutations("abcdefg")), "abcdefh", "abcdef"]
    packed_words = PackedWords(pa.array(word_list))
    batch_sizes = []
    original_one_edit = count_trie._one_edit
    monkeypatch.setattr(count_trie, "VERIFIED_LETTERS", 5_000)
    monkeypatch.setattr(
        count_trie,
        "_one_edit",
        lambda *args: batch_sizes.append(len(args[1])) or original_one_edit(*args),
    )
    vectors = packed_words.vectors(np.arange(128) % 8, 8)
    matches = CountTrie(packed_words, vectors).near(
        packed_words, vectors, np.zeros(len(word_list), int)
    )
    assert sum(len(a) for a, _ in matches) == 9
    assert max(batch_sizes) < 1_000 and sum(batch_sizes) < len(word_list) ** 2 / 100


@pytest.mark.parametrize("block_words", [VariantRules.block_words, 3])
def test_dense_vocabulary_matches_brute_force_across_block_sizes(
    large_scale_spark, block_words
):
    rng = random.Random(1)
    vocabulary = sorted(
        {"".join(rng.choices("abcdé", k=rng.randint(4, 6))) for _ in range(1200)}
    )
    vocabulary += map("".join, permutations("abcdz"))
    words = [
        word
        for word in vocabulary
        for _ in range(rng.choice([2, 3, 3, 6, 6, 12, 25, 50]))
    ]
    rules = VariantRules(block_words=block_words)
    expected = brute_force_spelling_groups(words, rules)
    assert any(
        parent is not None and parent != root for _, parent, root, *_ in expected
    )
    assert (
        collect_sorted_tuples(
            group_variants(make_words_df(large_scale_spark, words), rules)
        )
        == expected
    )


def test_ties_break_lexicographically_and_long_chains_resolve_to_root(spark):
    chain = ["b" * i + "a" * (9 - i) for i in range(10)]
    words = [word for i, word in enumerate(chain) for _ in range(3 << i)]
    words += (
        ["colur"] * 3
        + ["colour"] * 6
        + ["color"] * 6
        + ["colér"] * 5
        + [None, "", "tiny"] * 3
    )
    rows = collect_sorted_tuples(group_variants(make_words_df(spark, words)))
    assert rows == brute_force_spelling_groups(words)
    assert ("colur", "color", "color", 3, 3, 6) in rows and (
        "colér",
        None,
        "colér",
        5,
        2,
        None,
    ) in rows
    assert {root for word, _, root, *_ in rows if word in chain} == {chain[-1]}


def test_edge_case_documents_and_long_words_are_not_truncated(spark):
    long_word = "ab" * 20_000
    rows = make_edge_case_rows(30_000) + make_document_rows(
        [f"{long_word} ÉCOLE×2 école École " * 6, f"{long_word[:-1]}C Écoles" * 1] * 3
    )
    words = [
        word.translate(LOWER)
        for _, text, *_ in rows
        for word in re.findall(LATIN_LETTERS, text or "")
    ]
    actual = collect_sorted_tuples(
        group_variants(extract_word_occurrences(make_documents_df(spark, rows)))
    )
    assert actual == brute_force_spelling_groups(words)
    assert (f"{long_word[:-1]}c", long_word, long_word, 3, 1, 18) in actual


def test_empty_input_returns_no_rows(spark):
    assert (
        group_variants(extract_word_occurrences(make_documents_df(spark, []))).collect()
        == []
    )


def test_rejects_min_ratio_that_allows_cycles():
    with pytest.raises(ValueError, match="min_ratio"):
        VariantRules(min_ratio=1)
