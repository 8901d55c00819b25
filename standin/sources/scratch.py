"""Scratch storage for intermediate results, under the shared directory set by ``spark.checkpoint.dir``."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from datetime import date
from threading import Lock
from typing import TypeVar
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from standin.session import session_setting
from standin.sources.files import Location, TemporaryFolder
from standin.sources.schemas import schema_to_ddl, empty

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Value = TypeVar("Value", str, int, date)

_roots: WeakKeyDictionary[SparkContext, dict[str | None, str]] = WeakKeyDictionary()
_roots_lock = Lock()
_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path that all executors can access, valid until the application or scratch scope ends."""
    return f"{_scope.get() or application_folder(spark)}/{prefix}-{uuid4().hex[:12]}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch tables this thread created in the block. Required for long-running jobs."""
    scope_dir = TemporaryFolder(spark, application_folder(spark), "scope")
    token = _scope.set(scope_dir.path)
    try:
        yield
    finally:
        _scope.reset(token)
        scope_dir.remove()


def materialize(
    df: DataFrame, prefix: str, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Write ``df`` to a scratch table with the given Parquet ``options`` and read it back.

    Downstream steps can reuse the result and survive executor loss without recomputing it, and
    have its size available when choosing a join strategy.
    """
    spark = df.sparkSession
    path = scratch_path(spark, prefix)
    df.write.options(**options or {}).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_steps(
    spark: SparkSession, compute: Callable[[], DataFrame], prefix: str
) -> DataFrame:
    """Run a multi-step computation and keep only its final result as a scratch table.

    Shuffle files are deleted after each step, and intermediate scratch tables after the last step.
    """
    path = scratch_path(spark, prefix)
    with scratch_scope(spark), session_setting(spark, SHUFFLE_CLEANUP_SETTING, "true"):
        df = compute()
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_partitions(
    df: DataFrame, column: str, values: Sequence[Value]
) -> dict[Value, DataFrame]:
    """Write ``df`` once, partitioned by ``column``, and return a scratch table for each of ``values``.

    Values must be numbers, dates or strings that need no escaping in a partition path.
    """
    spark = df.sparkSession
    path = scratch_path(spark, column)
    df.write.partitionBy(column).parquet(path)
    written_dirs = Location(spark, path).names()
    schema = dict(df.drop(column).dtypes)

    def read_partition(dir_name: str) -> DataFrame:
        return (
            spark.read.schema(schema_to_ddl(schema)).parquet(f"{path}/{dir_name}")
            if dir_name in written_dirs
            else empty(spark, schema)
        )

    return {value: read_partition(f"{column}={value}") for value in values}


def enable_checkpoints(spark: SparkSession) -> None:
    """Set a checkpoint directory, if none is set, so that iterative training can truncate its lineage."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(f"{application_folder(spark)}/checkpoints")


def application_folder(spark: SparkSession) -> str:
    """Return this application's scratch directory on shared storage, which is deleted on exit."""
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    with _roots_lock:
        roots = _roots.setdefault(spark.sparkContext, {})
        if configured_dir not in roots:
            root = TemporaryFolder(
                spark, configured_dir or _fallback_folder(spark.sparkContext), "standin"
            )
            root.remove_at_exit()
            roots[configured_dir] = root.path
        return roots[configured_dir]


def _fallback_folder(sc: SparkContext) -> str:
    if checkpoint_dir := sc.getCheckpointDir():
        return checkpoint_dir
    if sc.master == "local" or sc.master.startswith("local["):
        return tempfile.gettempdir()
    raise ValueError(f"set {CHECKPOINT_SETTING} to a folder that all executors share")
