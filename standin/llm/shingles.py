"""Word shingle sets and their MinHash signatures."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from standin.functions.hashing import mix64
from standin.llm.spans import (
    Spans,
    TextBuffer,
    counts_to_offsets,
    sliding_hashes,
    within_one_text,
)


@dataclass(frozen=True)
class Shingles:
    """64-bit shingle hashes for a batch of texts. Text ``i`` maps to ``hashes[offsets[i] : offsets[i + 1]]``."""

    offsets: np.ndarray
    hashes: np.ndarray

    @classmethod
    def of_words(cls, words: Spans, width: int) -> Shingles:
        """Hash every n-gram of ``width`` words. A shorter text yields a single shingle, or none if it has no words."""
        counts = words.counts
        ngram_hashes = sliding_hashes(words.hashes, width)[
            within_one_text(words.owners, width)
        ]
        ngram_counts = np.maximum(counts - width + 1, 0)
        is_short = (counts > 0) & (counts < width)
        short_ids = np.flatnonzero(is_short)
        short_hashes = [
            sliding_hashes(
                words.hashes[words.bounds[i] : words.bounds[i + 1]], counts[i]
            )[0]
            for i in short_ids
        ]
        hashes = np.insert(
            ngram_hashes,
            counts_to_offsets(ngram_counts)[short_ids],
            np.array(short_hashes, np.uint64),
        )
        return cls(counts_to_offsets(ngram_counts + is_short), mix64(hashes))

    @classmethod
    def sets_of(cls, texts: pa.Array, width: int) -> Shingles:
        """Return the sorted, deduplicated shingle hashes of each text after ASCII lowercasing."""
        shingles = cls.of_words(TextBuffer(pc.ascii_lower(texts)).words(), width)
        for start, end in pairwise(shingles.offsets.tolist()):
            shingles.hashes[start:end].sort()
        is_first = np.ones(len(shingles.hashes) + 1, bool)
        is_first[1:-1] = shingles.hashes[1:] != shingles.hashes[:-1]
        is_first[shingles.offsets] = True
        unique_indices = np.flatnonzero(is_first[:-1])
        return cls(
            np.searchsorted(unique_indices, shingles.offsets),
            shingles.hashes[unique_indices],
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def minhashes(self, n_hashes: int) -> np.ndarray:
        """Return MinHash signatures with shape ``(n_hashes, n_texts)``. Texts without shingles get all zeros."""
        non_empty = np.flatnonzero(self.counts)
        starts = self.offsets[non_empty]
        signatures = np.zeros((n_hashes, len(self.counts)), np.uint64)
        permuted = np.empty_like(self.hashes)
        for row, multiplier in enumerate(
            mix64(np.arange(1, n_hashes + 1, dtype=np.uint64)) | np.uint64(1)
        ):
            np.multiply(self.hashes, multiplier, out=permuted)
            signatures[row, non_empty] = np.minimum.reduceat(permuted, starts)
        return mix64(signatures)
