"""Top-k retrieval within a shard using the No Random Access (NRA) algorithm (Fagin, Lotem and Naor, 2003)."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from standin.llm.spans import counts_to_offsets, ranges

# Number of postings read per list in the first round, and the growth factor for each subsequent round.
FIRST_READ = 64
READ_GROWTH = 3


class Postings(NamedTuple):
    """Concatenated posting lists, each sorted by descending impact. ``floors`` holds each document's minimum impact."""

    offsets: np.ndarray
    docs: np.ndarray
    impacts: np.ndarray
    floors: np.ndarray


class TopKResult(NamedTuple):
    """Top documents and their exact scores in descending score order, plus the number of postings read."""

    docs: np.ndarray
    scores: np.ndarray
    n_read: int


def find_top_k_documents(
    postings: Postings, lists: np.ndarray, weights: np.ndarray, k: int
) -> TopKResult:
    """Return the top ``k`` documents with a positive weighted impact sum, breaking ties by lowest document index.

    A document's partial score is its lower bound. The upper bound adds the next weighted impact of
    each list that may still contain it. A candidate is pruned once its upper bound cannot beat the
    k-th largest lower bound, and the scan stops only when the bounds are equal for all remaining candidates.
    """
    cursors = postings.offsets[lists]
    ends = postings.offsets[lists + 1]
    scores = np.zeros(len(postings.floors), np.int64)
    is_candidate = np.ones(len(postings.floors), bool)
    candidates = np.arange(len(scores))
    should_read = np.ones(len(lists), bool)
    seen_docs = seen_lists = np.empty(0, np.intp)
    batch_size, n_read = FIRST_READ, 0
    while True:
        counts = np.minimum(ends - cursors, batch_size) * should_read
        positions = ranges(cursors, counts)
        hits = np.flatnonzero(is_candidate[postings.docs[positions]])
        docs = postings.docs[positions[hits]]
        list_indices = np.searchsorted(counts.cumsum(), hits, "right")
        np.add.at(
            scores, docs, weights[list_indices] * postings.impacts[positions[hits]]
        )
        seen_docs = np.concatenate([seen_docs, docs])
        seen_lists = np.concatenate([seen_lists, list_indices])
        cursors = cursors + counts
        batch_size = batch_size * READ_GROWTH
        n_read = n_read + len(positions)

        # A list cannot contribute to a document once it is exhausted or drops below the document's minimum impact.
        next_impacts = np.where(
            cursors < ends, postings.impacts[np.minimum(cursors, ends - 1)], -1
        )
        order = np.argsort(next_impacts)
        gains = weights * next_impacts
        min_impacts = postings.floors[candidates]
        in_bound = next_impacts[seen_lists] >= postings.floors[seen_docs]
        seen_docs = seen_docs[in_bound]
        seen_lists = seen_lists[in_bound]
        seen_gains = np.zeros(len(scores), np.int64)
        np.add.at(seen_gains, seen_docs, gains[seen_lists])
        cum_gains = counts_to_offsets(gains[order])
        low = scores[candidates]
        high = (
            low
            + cum_gains[-1]
            - cum_gains[np.searchsorted(next_impacts[order], min_impacts)]
            - seen_gains[candidates]
        )

        keep_mask = (high > 0) & _can_reach_top_k(low, high, k)
        is_candidate[candidates[~keep_mask]] = False
        candidates = candidates[keep_mask]
        if (high == low)[keep_mask].all():
            ranked_docs = candidates[np.argsort(-scores[candidates], kind="stable")]
            return TopKResult(ranked_docs, scores[ranked_docs], n_read)
        seen_lists = seen_lists[is_candidate[seen_docs]]
        seen_docs = seen_docs[is_candidate[seen_docs]]
        eligible_counts = np.searchsorted(
            np.sort(min_impacts[keep_mask]), next_impacts, "right"
        )
        should_read = eligible_counts > np.bincount(seen_lists, minlength=len(lists))


def _can_reach_top_k(low: np.ndarray, high: np.ndarray, k: int) -> np.ndarray:
    """Return a mask of the score intervals that can still rank in the top ``k``, breaking ties by lowest index."""
    if len(low) <= k:
        return np.ones(len(low), bool)
    threshold = np.partition(low, -k)[-k]
    kth_index = np.flatnonzero(low == threshold)[
        k - 1 - np.count_nonzero(low > threshold)
    ]
    return high + (np.arange(len(low)) <= kth_index) > threshold
