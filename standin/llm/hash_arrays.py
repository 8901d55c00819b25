"""A scalable lookup table from 64-bit hashes to numbers, sharded into sorted arrays that tasks binary search."""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from standin.llm.array_files import open_array, write_array
from standin.llm.spans import factorize
from standin.shipping import ship_package
from standin.sources.files import Location
from standin.sources.scratch import materialize

SHARD_ENTRIES = 1 << 20
# Per-task shard cache limits. Fetched shards use task memory; shards memory-mapped from a mounted file system do not.
MAX_FETCHED_SHARDS = 32
MAX_MAPPED_SHARDS = 4096


@dataclass(frozen=True)
class ShardedLookupTable:
    """Sorted keys and their values, sharded by the leading ``shard_bits`` bits of the key.

    Only this metadata is serialized with a task. The arrays never pass through the driver, and
    each task caches a bounded number of shards at a time.
    """

    folder: str
    shard_bits: int
    shards: tuple[int, ...]

    @classmethod
    def write(
        cls, entries: DataFrame, folder: str, shard_entries: int = SHARD_ENTRIES
    ) -> ShardedLookupTable:
        """Write ``entries(key, value)`` to ``folder``. Keys must be unique and uniformly distributed."""
        spark = entries.sparkSession
        ship_package(spark)
        uri = Location(spark, folder).uri()
        entries = materialize(
            entries.select("key", F.col("value").cast("float")), "entries"
        )
        shard_bits = max(
            1, math.ceil(math.log2(max(entries.count(), 1) / shard_entries))
        )

        def write_shard(shard: pa.Table) -> pa.Table:
            keys = shard["key"].to_numpy().view(np.uint64)
            sort_order = np.argsort(keys)
            shard_id = shard["shard"][0].as_py()
            write_array(f"{uri}/{shard_id}.keys", keys[sort_order].astype("<u8"))
            write_array(
                f"{uri}/{shard_id}.values",
                shard["value"].to_numpy()[sort_order].astype("<f4"),
            )
            return pa.table({"shard": [shard_id]})

        sharded = entries.withColumn(
            "shard", F.shiftrightunsigned("key", 64 - shard_bits)
        )
        written_shards = (
            sharded.groupBy("shard").applyInArrow(write_shard, "shard long").collect()
        )
        return cls(uri, shard_bits, tuple(sorted(row.shard for row in written_shards)))

    def look_up(self, keys: np.ndarray) -> np.ndarray:
        """Return the value for each key, or 0 if the key is missing."""
        codes, unique_indices = factorize(keys)
        sort_order = np.argsort(keys[unique_indices])
        query_keys = keys[unique_indices[sort_order]]
        shard_ids = (query_keys >> np.uint64(64 - self.shard_bits)).view(np.int64)
        starts = np.searchsorted(shard_ids, self.shards)
        ends = np.searchsorted(shard_ids, self.shards, "right")
        results = np.zeros(len(query_keys))
        for shard_id, start, end in zip(self.shards, starts, ends):
            if start < end:
                shard_keys, values = self._open_shard(shard_id)
                indices = np.minimum(
                    np.searchsorted(shard_keys, query_keys[start:end]),
                    len(shard_keys) - 1,
                )
                results[sort_order[start:end]] = np.where(
                    shard_keys[indices] == query_keys[start:end], values[indices], 0
                )
        return results[codes]

    @cached_property
    def _open_shard(self) -> Callable[[int], tuple[np.ndarray, np.ndarray]]:
        folder = self.folder

        @lru_cache(
            MAX_MAPPED_SHARDS if folder.startswith("file:") else MAX_FETCHED_SHARDS
        )
        def open_shard(shard_id: int) -> tuple[np.ndarray, np.ndarray]:
            return open_array(f"{folder}/{shard_id}.keys", "<u8"), open_array(
                f"{folder}/{shard_id}.values", "<f4"
            )

        return open_shard

    def __reduce__(self) -> tuple[type, tuple]:
        return ShardedLookupTable, (self.folder, self.shard_bits, self.shards)
