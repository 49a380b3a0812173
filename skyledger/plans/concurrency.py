"""Run independent Spark jobs concurrently, so one can use the cluster while another commits its files."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_MAX_CONCURRENT_JOBS = 8


def run_concurrently(
    spark: SparkSession, jobs: Mapping[str, Callable[[], Any]]
) -> dict[str, Any]:
    """Run all ``jobs`` to completion and return their results by name, or raise the first error in submission order."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(job))
            for name, job in jobs.items()
        }
    return {name: future.result() for name, future in futures.items()}


@contextmanager
def alongside(spark: SparkSession, job: Callable[[], Any]) -> Iterator[None]:
    """Run ``job`` in a background thread during the ``with`` block. Wait for it on exit, even if the block raises."""
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inheritable_thread_target(spark)(job))
        yield
    future.result()
