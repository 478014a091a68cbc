"""Submit independent Spark jobs concurrently so that small jobs don't leave the cluster idle."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_THREADS = 8


def run_concurrently(
    spark: SparkSession, tasks: Iterable[Callable[[], Any]]
) -> list[Any]:
    """Run the tasks in a thread pool and return their results in submission order.

    Each task inherits the caller's job group, tags and context variables.
    """
    with ThreadPoolExecutor(MAX_THREADS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(task))
            for task in tasks
        ]
        return [future.result() for future in futures]
