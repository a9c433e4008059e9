"""Run independent Spark jobs concurrently so that small jobs do not leave executors idle."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from itertools import islice
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

N_THREADS = 16
MAX_PENDING_CALLS = 4096
# Each running job occupies a driver thread in both Python and the JVM.
MAX_CONCURRENT_JOBS = 256

Item = TypeVar("Item")
Result = TypeVar("Result")


@contextmanager
def meanwhile(
    spark: SparkSession, action: Callable, *arguments: object
) -> Iterator[None]:
    """Run ``action`` in a background thread. On exit, wait for it and propagate any exception."""
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inheritable_thread_target(spark)(action), *arguments)
        yield
        future.result()


def run_jobs(spark: SparkSession, actions: Sequence[Callable[[], object]]) -> None:
    """Run single-task actions concurrently, at most one per core, and wait for all to finish."""
    with ThreadPoolExecutor(
        min(spark.sparkContext.defaultParallelism, MAX_CONCURRENT_JOBS)
    ) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        for future in futures:
            future.result()


def map_in_threads(
    func: Callable[[Item], Result], items: Iterable[Item]
) -> Iterator[Result]:
    """Map an I/O-bound function over ``items`` in a thread pool, in batches to bound memory."""
    items = iter(items)
    with ThreadPoolExecutor(N_THREADS) as pool:
        while batch := list(islice(items, MAX_PENDING_CALLS)):
            yield from pool.map(func, batch)
