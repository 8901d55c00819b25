"""Exact n-gram counting. Most n-grams occur only once, so they cannot be combined before the shuffle.

Shuffled as individual rows, they would be several times larger than the input text. Tasks instead emit
sorted, compressed runs, one per shard of the hash space, and Spark groups the runs by shard.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial, reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from standin.functions.hashing import mix64
from standin.llm.chunks import chunks
from standin.llm.spans import factorize
from standin.shipping import ship_package
from standin.sources.scratch import materialize

# Approximate number of n-grams a task aggregates per batch, and also the target shard size.
BATCH_NGRAMS = 1 << 20


class NgramCounts(NamedTuple):
    """N-grams as 32-bit ``tokens`` (one row per token position) and their weighted ``counts``."""

    tokens: np.ndarray
    counts: np.ndarray

    @classmethod
    def joined(cls, parts: Sequence[NgramCounts]) -> NgramCounts:
        return cls(*(np.concatenate(columns, axis=-1) for columns in zip(*parts)))

    @classmethod
    def merged(cls, parts: Sequence[NgramCounts]) -> NgramCounts:
        """Merge ``parts``, summing the counts for each distinct n-gram."""
        tokens, counts = cls.joined(parts)
        ngram_ids, unique_indices = factorize(_hashes(tokens))
        return cls(tokens.take(unique_indices, axis=1), np.bincount(ngram_ids, counts))


def widened(tokens: np.ndarray) -> np.ndarray:
    """Hash tokens to uniformly distributed 64-bit values."""
    return mix64(tokens.astype(np.uint64))


def iter_count_batches(
    batches: Iterable[pa.RecordBatch], count_fn: Callable[[pa.Array], NgramCounts]
) -> Iterator[list[NgramCounts]]:
    """Yield the counts for a task's ``text`` chunks in batches of about ``BATCH_NGRAMS`` n-grams."""
    buffer = []
    for chunk in chunks(batches):
        buffer.append(count_fn(chunk["text"]))
        if sum(len(part.counts) for part in buffer) >= BATCH_NGRAMS:
            yield buffer
            buffer = []
    if buffer:
        yield buffer


def count_ngrams(
    texts: DataFrame,
    count_fn: Callable[[pa.Array], NgramCounts],
    token_columns: Sequence[str],
    n_ngrams: int,
    min_count: int = 1,
    n_slices: int = 1,
) -> DataFrame:
    """Materialize the ``widened`` tokens and ``count`` of each n-gram whose count is at least ``min_count``.

    Counts are first rounded and clamped to at least 1. ``count_fn`` extracts the n-grams from a chunk of
    ``text``, and ``n_ngrams`` is the total across all chunks. Sharding hashes the full n-gram after map-side
    aggregation, so frequent words and n-grams do not cause skew. The hash space is processed in ``n_slices``
    slices, with one pass over the texts each, so only one slice's runs are on disk at a time.
    """
    ship_package(texts.sparkSession)
    shuffle_partitions = int(
        texts.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    n_shards = max(math.ceil(n_ngrams / n_slices / BATCH_NGRAMS), shuffle_partitions)

    def emit_runs(
        slice_index: int, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        def count_chunk_in_slice(chunk: pa.Array) -> NgramCounts:
            tokens, counts = count_fn(chunk)
            indices = np.flatnonzero(
                tokens.sum(axis=0, dtype=np.uint32) % n_slices == slice_index
            )
            return NgramCounts(tokens.take(indices, axis=1), counts.take(indices))

        return (
            _serialize_by_shard(NgramCounts.merged(parts), n_shards)
            for parts in iter_count_batches(
                batches, count_chunk_in_slice if n_slices > 1 else count_fn
            )
        )

    def merge_runs(runs: pa.Table) -> pa.Table:
        tokens, counts = NgramCounts.merged(
            [_deserialize_counts(run, len(token_columns)) for run in runs.to_pylist()]
        )
        counts = np.maximum(np.rint(counts), 1).astype(np.int64)
        columns = dict(
            zip(token_columns, widened(tokens[:, counts >= min_count]).view(np.int64))
        )
        return pa.table(columns | {"count": counts[counts >= min_count]})

    def count_slice(slice_index: int) -> DataFrame:
        runs = texts.mapInArrow(
            partial(emit_runs, slice_index), "shard long, size long, content binary"
        )
        schema = "".join(f"{column} long, " for column in token_columns) + "count long"
        return materialize(
            runs.groupBy("shard").applyInArrow(merge_runs, schema), "ngrams"
        )

    return reduce(DataFrame.union, map(count_slice, range(n_slices)))


def _hashes(tokens: np.ndarray) -> np.ndarray:
    return reduce(lambda acc, token: mix64(acc) ^ token, tokens.astype(np.uint64))


def _serialize_by_shard(ngrams: NgramCounts, n_shards: int) -> pa.RecordBatch:
    shards = mix64(_hashes(ngrams.tokens)) % np.uint64(n_shards)
    sort_indices = np.argsort(shards << np.uint64(32) | ngrams.tokens[0])
    tokens = ngrams.tokens.take(sort_indices, axis=1)
    counts = ngrams.counts[sort_indices]
    shards = shards[sort_indices].view(np.int64)
    bounds = np.flatnonzero(np.diff(shards, prepend=-1, append=-1))
    payloads = (
        counts[start:end].tobytes() + tokens[:, start:end].tobytes()
        for start, end in pairwise(bounds)
    )
    compressed = [pa.compress(payload, "zstd", asbytes=True) for payload in payloads]
    return pa.record_batch(
        {"shard": shards[bounds[:-1]], "size": np.diff(bounds), "content": compressed}
    )


def _deserialize_counts(run: dict, order: int) -> NgramCounts:
    size = run["size"]
    payload = pa.decompress(
        run["content"], size * (8 + 4 * order), "zstd", asbytes=True
    )
    tokens = np.frombuffer(payload, np.uint32, offset=8 * size).reshape(order, size)
    return NgramCounts(tokens, np.frombuffer(payload, float, size))
