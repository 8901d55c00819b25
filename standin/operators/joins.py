"""Join large DataFrames to lookup tables, using broadcasting or salting to handle key skew."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from standin.operators.partitions import table_sizes
from standin.sources.scratch import materialize

# Maximum uncompressed size of a broadcast table, as a multiple of the broadcast threshold.
MAX_DECOMPRESSION_RATIO = 10

MIN_SALTS = 2
MAX_SALTS = 64

# A key is hot if its row count exceeds both MIN_HOT_ROWS and 1 / MAX_HOT_KEYS of all rows.
MIN_HOT_ROWS = 100_000
MAX_HOT_KEYS = 10_000

_SALT_COLUMN = "_salt"
_SALT_COUNT_COLUMN = "_salts"
_SALT_HASH_COLUMNS = ("supplier_id", "product_id", "period")


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows`` to ``lookup``, which has one or a few rows per key, avoiding skewed tasks.

    The lookup is broadcast only if its size is known to be within the session's
    ``spark.sql.autoBroadcastJoinThreshold``. Sizes are known for materialized tables and for filters,
    unions and aggregates of them, so materialize any lookup produced by a join.

    A larger lookup is joined on the keys plus a salt. This spreads a hot key, such as a national
    supplier or a top category, across many tasks. It also gives both sides a dedicated shuffle that
    nothing downstream depends on, which adaptive query execution needs to split any remaining skewed
    partition. A merge hint forces the shuffle: Spark estimates the lookup's size after column pruning
    and ignores the salt replication, so it could otherwise collect every replica for a broadcast.

    Every key is salted by default. If ``key_counts`` provides a row ``count`` per key, only hot keys
    are salted, each in proportion to its row count.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a lookup cannot be joined with {how!r}")
    if fits_one_task(lookup):
        return rows.join(F.broadcast(lookup), list(keys), how)
    if key_counts is None:
        num_salts = F.lit(_salt_count(rows, lookup))
    elif (hot_key_salts := hot_keys(key_counts, keys)) is None:
        return rows.join(lookup.hint("merge"), list(keys), how)
    else:
        rows, lookup = (
            df.join(hot_key_salts, list(keys), "left") for df in (rows, lookup)
        )
        num_salts = F.coalesce(_SALT_COUNT_COLUMN, F.lit(1))
    # Hashing the partition ID spreads even duplicate rows across salts and, unlike a random number,
    # is deterministic across task retries.
    salt_hash = F.xxhash64(
        F.spark_partition_id(),
        *(name for name in _SALT_HASH_COLUMNS if name in rows.columns),
    )
    salted = rows.withColumn(
        _SALT_COLUMN, F.pmod(salt_hash, num_salts).cast("int")
    ).drop(_SALT_COUNT_COLUMN)
    replicated_lookup = lookup.withColumn(
        _SALT_COLUMN, F.explode(F.sequence(F.lit(0), num_salts - 1))
    ).drop(_SALT_COUNT_COLUMN)
    return salted.join(
        replicated_lookup.hint("merge"), [*keys, _SALT_COLUMN], how
    ).drop(_SALT_COLUMN)


def hot_keys(key_counts: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return hot keys and their salt counts, or None. The result is broadcast, as it has under ``MAX_HOT_KEYS`` rows."""
    total_count, max_count = key_counts.agg(F.sum("count"), F.max("count")).first()
    threshold = max((total_count or 0) / MAX_HOT_KEYS, MIN_HOT_ROWS)
    if (max_count or 0) <= threshold:
        return None
    num_salts = F.ceil(F.col("count") / threshold).cast("int").alias(_SALT_COUNT_COLUMN)
    return F.broadcast(
        materialize(
            key_counts.where(F.col("count") > threshold).select(*keys, num_salts),
            "hot-keys",
        )
    )


def fits_one_task(rows: DataFrame) -> bool:
    """Return whether Spark's size estimate for ``rows`` is within the session's broadcast threshold.

    The estimate reflects compressed file sizes. If it is anywhere near the threshold, the rows are
    also counted to rule out a small file that is too large once decompressed.
    """
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    compressed_bytes = _estimated_bytes(rows)
    if compressed_bytes > threshold:
        return False
    if compressed_bytes * MAX_DECOMPRESSION_RATIO <= threshold:
        return True
    return (
        rows.count() * rows._jdf.schema().defaultSize()
        <= threshold * MAX_DECOMPRESSION_RATIO
    )


def _salt_count(rows: DataFrame, lookup: DataFrame) -> int:
    """Choose a bounded salt count that makes the replicated lookup about the same size as ``rows``."""
    if rows.isStreaming:
        return MAX_SALTS
    return max(
        MIN_SALTS,
        min(MAX_SALTS, sum(table_sizes(rows)) // max(_estimated_bytes(lookup), 1)),
    )


def _estimated_bytes(rows: DataFrame) -> int:
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
