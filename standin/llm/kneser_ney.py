"""An n-gram language model with interpolated modified Kneser-Ney smoothing (Chen and Goodman, 1998).

Spark counts words and n-grams over all texts. The counts are stored as sorted hash arrays that
scoring tasks binary search, which avoids a join between the model and the texts.

A token is a 32-bit id for a word or its shape. The backoff mass of the lowest order is distributed
uniformly over all possible ids, so an out-of-vocabulary word is as unlikely in a small corpus as in
a large one. Two rules, applied at every corpus size, let a model score its own training corpus:

- Each cluster of near-duplicate texts has a total weight of 1. Otherwise the model would memorize
  heavily duplicated texts.
- Singleton n-grams are pruned and their counts passed to the lower order. Otherwise the only text
  that contains one would inflate its own probability.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from enum import Enum
from functools import partial, reduce
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from standin.functions.hashing import mix64
from standin.llm.chunks import Columns, map_text_column, to_list_array
from standin.llm.hash_arrays import ShardedLookupTable
from standin.llm.ngram_counts import (
    NgramCounts,
    count_ngrams,
    iter_count_batches,
    widened,
)
from standin.llm.shingles import Shingles
from standin.llm.spans import Spans, TextBuffer, factorize, counts_to_offsets, ranges
from standin.sources.scratch import materialize, scratch_scope

Hashes = TypeVar("Hashes", Column, np.ndarray)

# Discounts for counts of 1, 2 and 3 or more, used when the corpus is too small to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)
# Word n-grams are counted in this many passes, so their shuffle files never exceed the size of the stored texts.
WORD_SLICES = 2

_NUM_FINGERPRINTS = 6
_FINGERPRINT_WORDS = 5
_ROTATION_BITS = 21
_BEGIN, _END = 1, 2
_FIRST_BYTE_CLASSES = np.array(
    [
        1 + bytes([value]).isupper() + 2 * bytes([value]).isdigit()
        for value in range(256)
    ]
)


class TokenMode(Enum):
    """How a word is tokenized: in full, or by shape (whether it starts with a capital or digit, plus its last byte)."""

    WORDS = "words"
    SHAPES = "shapes"

    def of(self, words: Spans) -> np.ndarray:
        if self is TokenMode.WORDS:
            return words.hashes
        data = np.frombuffer(words.raw, np.uint8)
        return _FIRST_BYTE_CLASSES[data[words.starts]] << 8 | data[words.ends - 1]


@dataclass(frozen=True)
class Corpus:
    """The training ``texts`` and the sizes of their near-duplicate clusters (``families``)."""

    texts: DataFrame
    families: ShardedLookupTable
    n_ngrams: int

    @classmethod
    def of(cls, docs: DataFrame, folder: str) -> Corpus:
        texts = docs.select("text")
        sketches = materialize(
            map_text_column(texts, _sketch_texts, "n_ngrams long, keys array<long>"),
            "fingerprints",
        )
        n_ngrams = sketches.agg(F.sum("n_ngrams")).first()[0] or 0
        return cls(
            texts, ShardedLookupTable.write(_family_sizes(sketches), folder), n_ngrams
        )


def extract_ngrams(
    words: Spans, order: int, tokens: TokenMode = TokenMode.WORDS
) -> np.ndarray:
    """Return a token matrix with one row per n-gram position and one column per n-gram.

    Each text yields an n-gram ending at each word, plus one ending at the end-of-text token.
    """
    padded_offsets = counts_to_offsets(words.counts + order)
    padded_tokens = np.full(padded_offsets[-1], _BEGIN, np.uint32)
    padded_tokens[padded_offsets[1:] - 1] = _END
    padded_tokens[ranges(padded_offsets[:-1] + order - 1, words.counts)] = tokens.of(
        words
    )
    starts = ranges(padded_offsets[:-1], words.counts + 1)
    return np.stack([padded_tokens[starts + position] for position in range(order)])


@dataclass(frozen=True)
class LanguageModel:
    """A model that stores, per order, each n-gram's discounted count and each context's total and backoff mass."""

    order: int
    tokens: TokenMode
    statistics: ShardedLookupTable

    @classmethod
    def fit(
        cls,
        corpus: Corpus,
        folder: str,
        order: int = 2,
        min_count: int = 2,
        tokens: TokenMode = TokenMode.WORDS,
    ) -> LanguageModel:
        """Fit the model on all texts in ``corpus`` and write it to ``folder``.

        N-grams seen fewer than ``min_count`` times are pruned, so 1 disables pruning. Each pruned
        occurrence counts as a distinct continuation, which is exact for a ``min_count`` of up to 2.
        """
        if order < 2:
            raise ValueError("the order must be at least 2")
        texts = corpus.texts
        token_cols = [f"token_{position}" for position in range(order)]
        build_ngrams = partial(_build_weighted_ngrams, corpus.families, order, tokens)
        with scratch_scope(texts.sparkSession):
            if tokens is TokenMode.WORDS:
                counts = count_ngrams(
                    texts,
                    build_ngrams,
                    token_cols,
                    corpus.n_ngrams,
                    min_count,
                    WORD_SLICES,
                )
                weights = _lower_order_weights_from_texts(
                    texts, build_ngrams, token_cols[1:]
                )
            else:
                # There are so few distinct shape n-grams that storing the rare ones is cheaper than rescanning the texts.
                counts = count_ngrams(texts, build_ngrams, token_cols, corpus.n_ngrams)
                weights = _lower_order_weights_from_counts(counts, token_cols)
            lower_order = materialize(
                _count_lower_order_ngrams(weights, counts, token_cols), "shorter-ngrams"
            )

            # Any context count not covered by its stored n-grams was pruned, and is treated as singleton n-grams.
            pruned = (
                lower_order.toDF(*token_cols[:-1], *lower_order.columns[-2:])
                .where(F.col("pruned") > 0)
                .drop("count")
            )
            entries, counts = [
                _compute_order_statistics(counts, token_cols, min_count, pruned)
            ], lower_order.where(F.col("count") > 0)
            while len(token_cols := token_cols[1:]) > 1:
                entries.append(_compute_order_statistics(counts, token_cols, min_count))
                # Lower orders use continuation counts: the number of distinct tokens that precede the n-gram.
                counts = materialize(
                    counts.groupBy(*token_cols[1:]).count(), "continuations"
                )
            entries.append(_compute_order_statistics(counts, token_cols, min_count))
            return cls(
                order,
                tokens,
                ShardedLookupTable.write(reduce(DataFrame.union, entries), folder),
            )

    def probabilities(self, ngrams: Sequence[np.ndarray]) -> np.ndarray:
        """Return the conditional probability of each n-gram's last token given its context."""
        probability = np.full(len(ngrams[0]), 2.0**-32)
        for start in reversed(range(len(ngrams))):
            keys = _statistic_keys(
                ngrams[start:], lambda seed: np.array([seed]), _combine_hash_array
            )
            discounted, total, backoff = (self.statistics.look_up(key) for key in keys)
            probability = np.where(
                total > 0,
                (discounted + backoff * probability) / np.maximum(total, 1),
                probability,
            )
        return probability

    def perplexities(self, words: Spans) -> np.ndarray:
        """Return each text's per-token perplexity, including the end-of-text token."""
        ngrams = widened(extract_ngrams(words, self.order, self.tokens))
        codes, unique_indices = factorize(reduce(_combine_hash_array, ngrams))
        neg_log_probs = -np.log(
            self.probabilities([tokens[unique_indices] for tokens in ngrams])
        )[codes]
        return np.exp(
            np.add.reduceat(neg_log_probs, counts_to_offsets(words.counts + 1)[:-1])
            / (words.counts + 1)
        )


def estimate_discounts(counts_of_counts: Sequence[int]) -> tuple[float, ...]:
    """Estimate the discounts for counts of 1, 2 and 3 or more from the number of n-grams with counts 1 to 4."""
    if not all(counts_of_counts):
        return FALLBACK_DISCOUNTS
    n = dict(enumerate(counts_of_counts, start=1))
    scale = n[1] / (n[1] + 2 * n[2])
    discounts = tuple(
        count - (count + 1) * scale * n[count + 1] / n[count] for count in (1, 2, 3)
    )
    return discounts if min(discounts) > 0 else FALLBACK_DISCOUNTS


def _fingerprints(words: Spans) -> np.ndarray:
    return Shingles.of_words(words, _FINGERPRINT_WORDS).minhashes(_NUM_FINGERPRINTS)


def _sketch_texts(texts: pa.Array) -> Columns:
    words = TextBuffer(texts).words()
    keys = _fingerprints(words).T.ravel().view(np.int64)
    return {
        "n_ngrams": words.counts + 1,
        "keys": to_list_array(_NUM_FINGERPRINTS * np.arange(len(texts) + 1), keys),
    }


def _family_sizes(sketches: DataFrame) -> DataFrame:
    sizes = (
        sketches.select(F.explode("keys").alias("key"))
        .groupBy("key")
        .agg(F.count("*").alias("value"))
    )
    return sizes.where((F.col("value") > 1) & (F.col("key") != 0))


def _compute_text_weights(words: Spans, families: ShardedLookupTable) -> np.ndarray:
    """Weight each text by the inverse size of its near-duplicate cluster.

    Weights are rounded up to a multiple of 2**-20 so that sums are exact in any order. The cluster size
    comes from the second most frequent fingerprint, as the most frequent may be due to a common phrase.
    """
    sizes = families.look_up(_fingerprints(words).ravel()).reshape(
        _NUM_FINGERPRINTS, -1
    )
    return np.ceil(2**20 / np.maximum(np.sort(sizes, axis=0)[-2], 1)) / 2**20


def _build_weighted_ngrams(
    families: ShardedLookupTable, order: int, tokens: TokenMode, texts: pa.Array
) -> NgramCounts:
    words = TextBuffer(texts).words()
    return NgramCounts(
        extract_ngrams(words, order, tokens),
        np.repeat(_compute_text_weights(words, families), words.counts + 1),
    )


def _lower_order_weights_from_texts(
    texts: DataFrame,
    build_ngrams: Callable[[pa.Array], NgramCounts],
    suffix_cols: Sequence[str],
) -> DataFrame:
    """Compute (n-1)-gram weights (``votes``) from the texts. Each is an n-gram suffix, except for the start padding."""

    def compute_weights(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tokens, weights in map(
            NgramCounts.joined, iter_count_batches(batches, build_ngrams)
        ):
            is_padding = (tokens[:-1] == _BEGIN).all(axis=0)
            tokens, weights = NgramCounts.merged(
                [
                    NgramCounts(tokens[1:], weights),
                    NgramCounts(tokens[:-1, is_padding], weights[is_padding]),
                ]
            )
            yield pa.record_batch(
                dict(zip(suffix_cols, widened(tokens).view(np.int64)))
                | {"votes": weights}
            )

    return texts.mapInArrow(
        compute_weights,
        "".join(f"{name} long, " for name in suffix_cols) + "votes double",
    )


def _lower_order_weights_from_counts(
    counts: DataFrame, token_cols: Sequence[str]
) -> DataFrame:
    """Compute (n-1)-gram weights (``votes``) from the unpruned n-gram counts."""
    padding = counts.where(F.col(token_cols[-2]) == _to_stored_token(_BEGIN)).select(
        *token_cols[:-1], "count"
    )
    return counts.select(*token_cols[1:], F.col("count").alias("votes")).union(padding)


def _to_stored_token(token: int) -> int:
    return int(widened(np.array([token])).view(np.int64)[0])


def _count_lower_order_ngrams(
    weights: DataFrame, stored_counts: DataFrame, token_cols: Sequence[str]
) -> DataFrame:
    """Compute ``pruned`` and ``count`` for each (n-1)-gram from its ``weights`` and the ``stored_counts``.

    ``pruned`` is the total count of the pruned n-grams that have it as a prefix. ``count`` is its
    continuation count: the number of distinct n-grams that have it as a suffix.
    """
    suffix_cols = token_cols[1:]
    count = F.col("count")
    prefix_counts = stored_counts.select(*token_cols[:-1], count).toDF(
        *suffix_cols, "begun"
    )
    suffix_repeats = stored_counts.select(*suffix_cols, (count - 1).alias("repeats"))
    combined = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True),
        [weights, prefix_counts, suffix_repeats],
    ).fillna(0)
    total = F.greatest(F.rint(F.sum("votes")).cast("long"), F.lit(1))
    last_token = F.col(suffix_cols[-1])
    return combined.groupBy(*suffix_cols).agg(
        F.when(last_token == _to_stored_token(_END), 0)
        .otherwise(F.greatest(total - F.sum("begun"), F.lit(0)))
        .alias("pruned"),
        F.when(last_token == _to_stored_token(_BEGIN), 0)
        .otherwise(F.greatest(total - F.sum("repeats"), F.lit(1)))
        .alias("count"),
    )


def _compute_order_statistics(
    counts: DataFrame,
    token_cols: Sequence[str],
    min_count: int,
    pruned: DataFrame | None = None,
) -> DataFrame:
    """Return the ``(key, value)`` entries for one order. Fully pruned contexts back off entirely and need no entry."""
    count = F.col("count")
    counts = counts.select(*token_cols, "count", F.lit(0).alias("pruned"))
    combined = (
        counts
        if pruned is None
        else counts.unionByName(pruned, allowMissingColumns=True).fillna({"count": 0})
    )
    counts_of_counts = (
        F.count_if(count == k) + (F.sum("pruned") if k == 1 else 0)
        for k in (1, 2, 3, 4)
    )
    discount = F.get(
        F.lit(list(estimate_discounts(combined.agg(*counts_of_counts).first()))),
        F.least(count, F.lit(3)).cast("int") - 1,
    )
    discounted = F.when(count >= min_count, count - discount)
    ngram_key, total_key, backoff_key = _statistic_keys(
        [F.col(name) for name in token_cols],
        lambda seed: F.lit(int(seed.view(np.int64))),
        _combine_hash_column,
    )
    context_aggs = F.sum(count + F.col("pruned")).alias("total"), F.sum(
        discounted
    ).alias("kept")
    contexts = (
        combined.groupBy(*token_cols[:-1]).agg(*context_aggs).where(F.col("kept") > 0)
    )
    context_entries = F.create_map(
        total_key, F.col("total"), backoff_key, F.col("total") - F.col("kept")
    )
    ngram_entries = counts.where(count >= min_count).select(
        ngram_key.alias("key"), discounted.alias("value")
    )
    return ngram_entries.union(contexts.select(F.explode(context_entries)))


def _statistic_keys(
    tokens: Sequence[Hashes],
    make_literal: Callable[[np.uint64], Hashes],
    combine_hash: Callable[[Hashes, Hashes], Hashes],
) -> list[Hashes]:
    """Return the lookup keys for an n-gram's discounted count and its context's total count and backoff mass.

    The same hash arithmetic is applied to Spark columns on write and to NumPy arrays on lookup.
    """
    seeds = mix64(np.arange(3, dtype=np.uint64) + np.uint64(len(tokens) << 32))
    return [
        reduce(combine_hash, key_tokens, make_literal(seed))
        for key_tokens, seed in zip((tokens, tokens[:-1], tokens[:-1]), seeds)
    ]


def _combine_hash_array(key: np.ndarray, token: np.ndarray) -> np.ndarray:
    return (
        key << np.uint64(_ROTATION_BITS) | key >> np.uint64(64 - _ROTATION_BITS)
    ) ^ token


def _combine_hash_column(key: Column, token: Column) -> Column:
    return (
        F.shiftleft(key, _ROTATION_BITS)
        .bitwiseOR(F.shiftrightunsigned(key, 64 - _ROTATION_BITS))
        .bitwiseXOR(token)
    )
