"""Run Spark jobs concurrently, so that small jobs do not leave the cluster idle, or with a timeout."""

from __future__ import annotations

import threading
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")


def map_concurrently(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    threads: int = 8,
) -> list[Result]:
    """Apply ``action`` to each item in a thread pool and return the results in order, or raise the first exception.

    Each call inherits the caller's context, job group and tags, so cancelling the caller cancels it too.
    """
    with ThreadPoolExecutor(threads) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
    return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run zero-argument callables with :func:`map_concurrently` and return their results in order."""
    return map_concurrently(spark, lambda action: action(), actions)


@contextmanager
def time_limit(spark: SparkSession, seconds: float) -> Iterator[None]:
    """Cancel the block's Spark jobs after ``seconds`` and raise the resulting failure as ``TimeoutError``."""
    sc = spark.sparkContext
    job_tag = f"time-limit-{uuid.uuid4().hex}"
    finished = threading.Event()
    timed_out = threading.Event()

    def cancel_on_timeout() -> None:
        # A query runs as a series of jobs, so keep cancelling in case an attempt falls between two of them.
        while not finished.wait(1 if timed_out.is_set() else seconds):
            timed_out.set()
            sc.cancelJobsWithTag(job_tag)

    sc.addJobTag(job_tag)
    threading.Thread(target=cancel_on_timeout, daemon=True).start()
    try:
        yield
    except Exception as error:
        if timed_out.is_set():
            raise TimeoutError(f"Cancelled after {seconds} seconds") from error
        raise
    finally:
        finished.set()
        sc.removeJobTag(job_tag)
