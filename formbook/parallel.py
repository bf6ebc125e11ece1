"""Run independent Spark jobs concurrently so that straggler tasks do not leave the cluster idle."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from operator import call
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_MAX_CONCURRENT_JOBS = 4


def parallel_map[T, R](
    spark: SparkSession, job: Callable[[T], R], items: Iterable[T]
) -> list[R]:
    """Apply ``job`` to each item concurrently and return the results in input order.

    Jobs inherit the caller's job group and scheduler pool.
    """
    return list(parallel_imap(spark, job, items))


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run the jobs concurrently and return their results. No job may depend on another's output."""
    return parallel_map(spark, call, jobs)


def parallel_imap[T, R](
    spark: SparkSession, job: Callable[[T], R], items: Iterable[T]
) -> Iterator[R]:
    """Like :func:`parallel_map`, but yield the preceding results before raising a job's error."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
    return (future.result() for future in futures)
