"""Submit independent Spark jobs concurrently to improve cluster utilization during short stages."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

MAX_THREADS = 8


def run_concurrently(
    spark: SparkSession, func: Callable[..., Result], arg_tuples: Sequence[tuple]
) -> list[Result]:
    """Return ``func(*args)`` for each tuple, in input order. Jobs inherit the caller's job group and tags."""
    with ThreadPoolExecutor(MAX_THREADS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), *args)
            for args in arg_tuples
        ]
        return [future.result() for future in futures]
