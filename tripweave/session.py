"""SparkSession configuration tuned for these jobs, and parallelism helpers."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed partitions (hub stops, shuttle routes) even at the cost of an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Use a shuffled hash join to avoid sorting when all build-side partitions fit this size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Sketches are only a few kilobytes each, so a task can hold many before falling back to a sort.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "16384",
    # Iterative and streaming jobs rerun the same stages, so keep their generated code cached.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Concurrent writers avoid a sort when writing to only a few partition directories.
    "spark.sql.maxConcurrentOutputFileWriters": "8",
    "spark.sql.session.timeZone": "UTC",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Memory and shuffle partitions are left to the cluster config."""
    builder = SparkSession.builder.appName("tripweave").config(
        map={**SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_task_count(spark: SparkSession, row_count: int, rows_per_task: int) -> int:
    """Return the task count for about `rows_per_task` rows each, at least `defaultParallelism`."""
    return max(
        spark.sparkContext.defaultParallelism, math.ceil(row_count / rows_per_task)
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently, so that small jobs can use idle cores."""
    with_job_properties = inheritable_thread_target(spark)
    with ThreadPoolExecutor(max(1, len(actions))) as pool:
        futures = [
            pool.submit(copy_context().run, with_job_properties(a)) for a in actions
        ]
        return [future.result() for future in futures]
