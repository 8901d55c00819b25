"""A trie of letter-count vectors for finding words at edit distance one.

Letters are bucketed into a few groups, and a word's vector holds its letter count per group. Level
``i`` of the trie branches on the count of group ``i``, so words with the same vector share a leaf. One
edit decrements at most one count and increments at most one, so each query has an edit budget of one
deficit and one surplus. The surplus is only allowed after the deficit, because all remaining pairs
are found when the other word is the query.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from standin.functions.hashing import mix64
from standin.llm.spans import (
    hash_ranges,
    counts_to_offsets,
    offsets_to_segment_ids,
    ranges,
)

# Edit states (the budget a query has used) and the count delta allowed next in each state.
NOTHING, DEFICIT, BOTH = range(3)
NEXT_CHANGE = {NOTHING: -1, DEFICIT: 1}

# Approximate number of letters compared per verification batch.
VERIFIED_LETTERS = 1 << 20


class PackedWords:
    """Non-empty words stored as a contiguous array of code points."""

    def __init__(self, words: pa.Array) -> None:
        strings = words.to_pylist()
        self.raw = "".join(strings).encode("utf-32-le")
        self.letters = np.frombuffer(self.raw, "<u4")
        self.offsets = counts_to_offsets([len(word) for word in strings])
        self.lengths = np.diff(self.offsets)

    def vectors(self, letter_groups: np.ndarray, n_groups: int) -> np.ndarray:
        """Return each word's letter counts by group. ``letter_groups`` is indexed by code point."""
        flat_indices = (
            offsets_to_segment_ids(self.offsets) * n_groups
            + letter_groups[self.letters]
        )
        return np.bincount(
            flat_indices, minlength=len(self.lengths) * n_groups
        ).reshape(-1, n_groups)

    def halves(self, shorter_by: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """Hash each word's prefix and suffix, sized as the halves of a word with ``shorter_by`` fewer letters."""
        starts = self.offsets[:-1]
        ends = self.offsets[1:]
        lengths = self.lengths - shorter_by
        prefix_lengths = lengths // 2
        prefix_hashes = hash_ranges(self.raw, 4 * starts, 4 * (starts + prefix_lengths))
        return prefix_hashes, hash_ranges(
            self.raw, 4 * (ends - lengths + prefix_lengths), 4 * ends
        )


class CountTrie:
    """A trie that indexes words by letter counts. ``vectors`` may omit the upper levels shared by all words."""

    def __init__(self, words: PackedWords, vectors: np.ndarray) -> None:
        self._words, self._levels = words, []
        nodes = np.zeros(len(vectors), np.int64)
        for counts in vectors.T:
            branches, nodes = np.unique(_branch_key(nodes, counts), return_inverse=True)
            self._levels.append(branches)
        # An edit leaves one half of a word intact, so index each leaf's words by half to avoid a linear scan.
        self._halves = words.halves()
        keys = [_leaf_key(nodes, half) for half in self._halves]
        self._by_half = [(np.sort(key), np.argsort(key)) for key in keys]

    def near(
        self, words: PackedWords, vectors: np.ndarray, states: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield index pairs of ``words`` and trie words one edit apart, given edit ``states`` from the upper levels."""
        query_ids, leaves, states = map(
            np.concatenate, zip(*self._leaves(vectors, states))
        )
        is_shorter = states == DEFICIT
        halves_by_length = zip(words.halves(shorter_by=1), words.halves())
        halves = [
            np.where(is_shorter, short[query_ids], full[query_ids])
            for short, full in halves_by_length
        ]
        for side, (half, (keys, word_ids)) in enumerate(zip(halves, self._by_half)):
            query_keys = _leaf_key(leaves, half)
            starts = np.searchsorted(keys, query_keys)
            hits = np.flatnonzero(keys[np.minimum(starts, len(keys) - 1)] == query_keys)
            counts = np.searchsorted(keys, query_keys[hits], "right") - starts[hits]
            for batch in _split_by_size(
                counts * words.lengths[query_ids[hits]], VERIFIED_LETTERS
            ):
                probes = np.repeat(hits[batch], counts[batch])
                candidates = word_ids[ranges(starts[hits[batch]], counts[batch])]
                if side:
                    is_new = halves[0][probes] != self._halves[0][candidates]
                    probes = probes[is_new]
                    candidates = candidates[is_new]
                is_match = _one_edit(
                    words,
                    query_ids[probes],
                    self._words,
                    candidates,
                    states[probes] == NOTHING,
                )
                yield query_ids[probes[is_match]], candidates[is_match]

    def _leaves(
        self, vectors: np.ndarray, states: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Traverse depth first, yielding ``(query_ids, leaves, states)`` for the queries that reach a leaf.

        Queries that take the same sequence of exact and edit transitions are processed as one batch.
        """
        deltas = np.array([NEXT_CHANGE[NOTHING], NEXT_CHANGE[DEFICIT]])
        stack = [(0, np.arange(len(vectors)), np.zeros(len(vectors), np.int64), states)]
        while stack:
            level, query_ids, nodes, states = stack.pop()
            if level == len(self._levels) or not len(query_ids):
                yield query_ids, nodes, states
                continue
            branches = self._levels[level]
            exact_keys = _branch_key(nodes, vectors[query_ids, level])
            editable = np.flatnonzero(states != BOTH)
            transitions = (query_ids, exact_keys, states), (
                query_ids[editable],
                exact_keys[editable] + deltas[states[editable]],
                states[editable] + 1,
            )
            for next_query_ids, query_keys, next_states in transitions:
                children = np.minimum(
                    np.searchsorted(branches, query_keys), len(branches) - 1
                )
                hits = np.flatnonzero(branches[children] == query_keys)
                stack.append(
                    (level + 1, next_query_ids[hits], children[hits], next_states[hits])
                )


def _branch_key(nodes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    return (nodes << 32) + counts


def _leaf_key(leaves: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    return mix64(leaves.astype(np.uint64)) + hashes


def _split_by_size(sizes: np.ndarray, target_size: int) -> list[np.ndarray]:
    """Split the indices of ``sizes`` into consecutive batches that each total about ``target_size``."""
    return np.split(
        np.arange(len(sizes)),
        np.flatnonzero(np.diff(counts_to_offsets(sizes)[:-1] // target_size)) + 1,
    )


def _one_edit(
    longer: PackedWords,
    a: np.ndarray,
    shorter: PackedWords,
    b: np.ndarray,
    is_symmetric: np.ndarray,
) -> np.ndarray:
    """Check whether substituting or deleting one letter of word ``a`` gives word ``b``.

    Pairs found in both directions are deduplicated by matching only when ``a`` has the smaller differing letter.
    """
    lengths = shorter.lengths[b]
    length_diffs = longer.lengths[a] - shorter.lengths[b]
    pair_ids = offsets_to_segment_ids(counts_to_offsets(lengths))
    char_offsets = ranges(np.zeros_like(lengths), lengths)
    positions = longer.offsets[a][pair_ids] + char_offsets
    letters = shorter.letters[shorter.offsets[b][pair_ids] + char_offsets]
    prefix_mismatches = np.flatnonzero(
        longer.letters.take(positions, mode="clip") != letters
    )
    suffix_mismatches = np.flatnonzero(
        longer.letters.take(positions + length_diffs[pair_ids], mode="clip") != letters
    )
    first_mismatch = lengths.copy()
    last_mismatch = np.full(len(b), -1)
    is_smaller = np.zeros(len(b), bool)
    np.minimum.at(
        first_mismatch, pair_ids[prefix_mismatches], char_offsets[prefix_mismatches]
    )
    np.maximum.at(
        last_mismatch, pair_ids[suffix_mismatches], char_offsets[suffix_mismatches]
    )
    is_smaller[pair_ids[prefix_mismatches]] = (
        longer.letters.take(positions[prefix_mismatches], mode="clip")
        < letters[prefix_mismatches]
    )
    return np.where(
        length_diffs == 0,
        (first_mismatch == last_mismatch) & (is_smaller | ~is_symmetric),
        (length_diffs == 1) & (last_mismatch < first_mismatch),
    )
