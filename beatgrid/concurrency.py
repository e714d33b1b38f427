"""Helpers for running independent Spark jobs concurrently, so that small jobs do not leave the cluster idle."""

from __future__ import annotations

import functools
import threading
from collections.abc import Callable, Iterable
from concurrent.futures import Future, ThreadPoolExecutor
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

_MAX_CONCURRENT_JOBS = 8


def submit_background_task(spark: SparkSession, task: Callable[[], T]) -> Future[T]:
    """Start a task in a background thread that inherits the caller's job group and scheduler pool."""
    pool = ThreadPoolExecutor(1)
    future = pool.submit(inheritable_thread_target(spark)(task))
    pool.shutdown(wait=False)
    return future


def run_concurrently(spark: SparkSession, tasks: Iterable[Callable[[], T]]) -> list[T]:
    """Run tasks concurrently and return their results. An exception is raised only after all tasks finish."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(task)) for task in tasks
        ]
    return [future.result() for future in futures]


def once(build: Callable[[Any], T]) -> Callable[[Any], T]:
    """Memoize a single-argument function so that it runs once per instance, even when called from multiple threads."""

    @functools.wraps(build)
    def wrapper(instance: Any) -> T:
        lock, cache = (
            vars(instance)
            .setdefault("_once", {})
            .setdefault(build, (threading.Lock(), []))
        )
        with lock:
            if not cache:
                cache.append(build(instance))
        return cache[0]

    return wrapper
