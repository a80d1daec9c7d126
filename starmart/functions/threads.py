"""Run independent Spark actions concurrently to improve cluster utilization."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")


def with_local_properties(spark: SparkSession, func: Callable) -> Callable:
    """Wrap ``func`` to inherit the caller's job group and scheduler pool. Wrap once per thread."""
    return inheritable_thread_target(spark)(func)


def parallel_map(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``func`` to a few items, one thread each, and return the results in input order."""
    items = list(items)
    if len(items) < 2:
        return [func(item) for item in items]
    with ThreadPoolExecutor(max_workers=len(items)) as pool:
        futures = [
            pool.submit(with_local_properties(spark, func), item) for item in items
        ]
    return [future.result() for future in futures]
