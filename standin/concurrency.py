"""Run independent Spark jobs concurrently to make use of idle cores."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")


def run_concurrently(
    spark: SparkSession, tasks: Iterable[Callable[[], Result]], max_workers: int = 4
) -> list[Result]:
    """Run ``tasks`` on up to ``max_workers`` threads and return their results in submission order.

    Tasks inherit the caller's job group and tags, so cancelling the caller cancels them. The first
    failure is raised after running tasks finish; tasks that are still pending are cancelled.
    """
    pool = ThreadPoolExecutor(max_workers)
    try:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(task))
            for task in tasks
        ]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)
