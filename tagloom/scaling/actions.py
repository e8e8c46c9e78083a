"""Helpers for sizing tasks, running Spark actions concurrently, and limiting driver collects."""

from __future__ import annotations

import contextvars
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession

from tagloom.errors import ParameterTooLargeError

T = TypeVar("T")

BYTES_PER_TASK = 4 * 1024 * 1024
MAX_BYTES_PER_TASK = 16 * 1024 * 1024
MAX_CONCURRENT_ACTIONS = 8


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_task_count(spark: SparkSession, n_bytes: int) -> int:
    """Estimate a task count that uses every core and scales with the data size.

    The count is capped at the number of shuffle partitions, unless that would make tasks large
    enough to spill.
    """
    target_tasks = max(spark.sparkContext.defaultParallelism, n_bytes // BYTES_PER_TASK)
    return max(
        min(target_tasks, shuffle_partitions(spark)), n_bytes // MAX_BYTES_PER_TASK
    )


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent actions concurrently so that small jobs do not leave executors idle.

    Results are returned in input order. Each action inherits the caller's job group.
    """
    make_inheritable = inheritable_thread_target(spark)
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(contextvars.copy_context().run, make_inheritable(action))
            for action in actions
        ]
        return [future.result() for future in futures]


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small parameter table to the driver.

    Raises ``ParameterTooLargeError`` rather than truncating if it has more than ``limit`` rows.
    """
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ParameterTooLargeError(f"more than {limit} {description}")
    return rows
