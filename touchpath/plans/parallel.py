"""Concurrent submission of independent Spark jobs, so straggler tasks don't leave the cluster idle."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

THREADS = 8


def run_in_parallel(
    spark: SparkSession, tasks: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run tasks in threads that inherit the caller's job group and scratch scope, and wait for all results."""
    with ThreadPoolExecutor(THREADS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(task))
            for task in tasks
        ]
    return [future.result() for future in futures]
