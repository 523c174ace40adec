"""Submit independent Spark jobs concurrently so that small jobs don't leave the cluster idle."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import cache
from threading import Lock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Name = TypeVar("Name")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 8


class JobsFailedError(RuntimeError):
    """Raised when any job in a group fails. ``errors`` maps job names to their exceptions."""

    def __init__(self, errors: Mapping[object, BaseException]):
        super().__init__(
            "; ".join(f"{name}: {error}" for name, error in errors.items())
        )
        self.errors = dict(errors)


def run_concurrently(
    spark: SparkSession, jobs: Mapping[Name, Callable[[], Result]]
) -> dict[Name, Result]:
    """Run all jobs to completion, then return their results or raise one error for all failures."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = {
            name: pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
            for name, job in jobs.items()
        }
    errors = {
        name: future.exception()
        for name, future in futures.items()
        if future.exception()
    }
    if errors:
        raise JobsFailedError(errors) from next(iter(errors.values()))
    return {name: future.result() for name, future in futures.items()}


def compute_once(compute: Callable[[], Result]) -> Callable[[], Result]:
    """Memoize ``compute`` across threads: the first caller runs it while the others block."""
    lock, cached_compute = Lock(), cache(compute)

    def get_result() -> Result:
        with lock:
            return cached_compute()

    return get_result
