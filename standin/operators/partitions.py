"""Size-based partitioning for stages that need far more memory than their shuffle size suggests."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from standin.sources.scratch import materialize

# About 600,000 sales rows in Parquet. Inputs that need only a few tasks keep Spark's default partitioning.
TASK_BYTES = 4 << 20
FEW_TASKS = 2
# A sales scan task holds partial aggregates or a shuffle buffer, which take many times the input's size on disk.
SPLIT_BYTES = 16 << 20
# The same applies to reducers that merge partial aggregates, which Spark would otherwise size at 64 MB.
REDUCER_BYTES = 8 << 20

REDUCER_SIZE_SETTING = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
REDUCER_COUNT_SETTING = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def read_in_small_splits(
    spark: SparkSession, read_fn: Callable[[SparkSession], DataFrame]
) -> DataFrame:
    """Read with ``read_fn`` using input splits of at most ``SPLIT_BYTES``. Parquet row groups are never split.

    A scan resolves its split size at execution time from the session that opened the files. Large
    tables are therefore opened in a cloned session, leaving the caller's configuration unchanged.
    """
    df = read_fn(spark)
    jvm_session = spark._jsparkSession
    if (
        min(
            sum(table_sizes(df)),
            jvm_session.sessionState().conf().filesMaxPartitionBytes(),
        )
        <= SPLIT_BYTES
    ):
        return df
    return _bind_to_session(
        spark,
        read_fn(
            _clone_session(spark, {"spark.sql.files.maxPartitionBytes": SPLIT_BYTES})
        ),
    )


def materialize_in_small_tasks(rows: DataFrame, label: str) -> DataFrame:
    """Materialize ``rows``, scaling the shuffle partition count with large inputs to keep reducers small.

    An aggregation's shuffle is sized only by session configuration, so the job runs in a cloned session.
    """
    spark = rows.sparkSession
    num_tasks = task_count(rows)
    if num_tasks is None:
        return materialize(rows, label)
    advisory_bytes = (
        spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
            spark.conf.get(REDUCER_SIZE_SETTING)
        )
    )
    num_partitions = spark._jsparkSession.sessionState().conf().numShufflePartitions()
    cloned_session = _clone_session(
        spark,
        {
            REDUCER_SIZE_SETTING: min(advisory_bytes, REDUCER_BYTES),
            REDUCER_COUNT_SETTING: max(num_partitions, num_tasks),
        },
    )
    return _bind_to_session(
        spark, materialize(_bind_to_session(cloned_session, rows), label)
    )


def task_count(rows: DataFrame) -> int | None:
    """Return a task count based on one task per ``TASK_BYTES`` of input, or None if its size is small or unknown."""
    spark = rows.sparkSession
    unknown_size = spark._jsparkSession.sessionState().conf().defaultSizeInBytes()
    num_tasks = math.ceil(
        sum(size for size in table_sizes(rows) if size < unknown_size) / TASK_BYTES
    )
    return (
        max(num_tasks, spark.sparkContext.defaultParallelism)
        if num_tasks > FEW_TASKS
        else None
    )


def repartition_by_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Hash-partition large inputs by ``keys`` to bound memory when grouping by those keys or a superset.

    Use this when partial aggregation barely reduces an input split, where Spark would hold nearly the
    whole split in a hash table before the shuffle.
    """
    num_tasks = task_count(rows)
    return rows if num_tasks is None else rows.repartition(num_tasks, *keys)


def repartition_by_key_ranges(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Range-partition large inputs by ``keys``. This scans the input twice.

    Unlike ``repartition_by_keys``, each task gets few values of the first key, so it writes to few directories.
    """
    num_tasks = task_count(rows)
    return rows if num_tasks is None else rows.repartitionByRange(num_tasks, *keys)


def table_sizes(rows: DataFrame) -> list[int]:
    """Return the size in bytes of each table that ``rows`` scans, according to Spark's plan statistics."""
    leaves = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    return [
        int(leaves.apply(index).stats().sizeInBytes()) for index in range(leaves.size())
    ]


def _clone_session(spark: SparkSession, settings: Mapping[str, int]) -> SparkSession:
    cloned_session = SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession()
    )
    for name, value in settings.items():
        cloned_session.conf.set(name, value)
    return cloned_session


def _bind_to_session(spark: SparkSession, rows: DataFrame) -> DataFrame:
    """Return a DataFrame with the same logical plan, bound to ``spark``."""
    plan = rows._jdf.queryExecution().analyzed()
    return DataFrame(
        spark._jvm.org.apache.spark.sql.classic.Dataset.ofRows(
            spark._jsparkSession, plan
        ),
        spark,
    )
