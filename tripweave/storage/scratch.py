"""Intermediate tables in the cluster's shared checkpoint folder.

A materialized table survives executor loss, truncates lineage in iterative jobs, and gives the
optimizer accurate size statistics, which determine whether a later join can broadcast it.
"""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import partial
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tripweave.session import run_concurrently
from tripweave.storage import files

# Dictionary encoding takes a third of the write time, which is not worth it for short-lived tables.
_WRITE_OPTIONS = {
    "parquet.enable.dictionary": "false",
    "parquet.size.statistics.enabled": "false",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
}

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_run_folders: dict[tuple[str, str], files.OwnedFolder] = {}
_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def _shared_folder(spark: SparkSession) -> str:
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if folder:
        return folder
    if context.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return tempfile.gettempdir()


def _scratch_folder(spark: SparkSession) -> str:
    """Return the current `scratch_scope` folder, falling back to the application's folder."""
    shared_folder = _shared_folder(spark)
    run_key = (spark.sparkContext.applicationId, shared_folder)
    if run_key not in _run_folders:
        _run_folders[run_key] = folder = files.OwnedFolder(spark, shared_folder)
        folder.remove_at_exit()
    return _scope_folder.get() or _run_folders[run_key].path


def scratch_path(spark: SparkSession) -> str:
    """Return a unique path that is cleaned up when the `scratch_scope` or application exits."""
    return f"{_scratch_folder(spark)}/{uuid4().hex}"


@contextmanager
def _use_scratch_folder(folder: files.OwnedFolder) -> Iterator[None]:
    token = _scope_folder.set(folder.path)
    try:
        yield
    finally:
        _scope_folder.reset(token)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch tables on exit, to limit disk usage in long-running jobs."""
    folder = files.OwnedFolder(spark, _scratch_folder(spark))
    try:
        with _use_scratch_folder(folder):
            yield
    finally:
        folder.remove()


def materialize(rows: DataFrame, *partition_by: str) -> DataFrame:
    """Write `rows` to a scratch table and return a DataFrame that reads it back."""
    return _write(rows, scratch_path(rows.sparkSession), *partition_by)


def _write(rows: DataFrame, path: str, *partition_by: str) -> DataFrame:
    rows.write.options(**_WRITE_OPTIONS).parquet(path, partitionBy=partition_by or None)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_step_result(
    step: Callable[..., DataFrame], rows: DataFrame, *args: Any
) -> DataFrame:
    """Materialize the result of `step(rows, *args)` and clean up the step's intermediate data.

    Its scratch tables are deleted, and Spark removes its shuffle files immediately instead of
    waiting for garbage collection. A multi-step job then only needs disk for its largest step.
    """
    spark = rows.sparkSession
    path = scratch_path(spark)
    previous_cleanup = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        with scratch_scope(spark):
            return _write(step(rows, *args), path)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_cleanup)


def materialize_all(*tables: DataFrame) -> list[DataFrame]:
    """Materialize several tables concurrently."""
    return run_concurrently(
        tables[0].sparkSession, *[partial(materialize, df) for df in tables]
    )


def materialize_with_metric(rows: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
    """Materialize `rows` and return the result with an aggregate computed in the same pass."""
    observation = Observation()
    materialized = materialize(rows.observe(observation, metric.alias("value")))
    return materialized, observation.get["value"]


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize `rows` and return the result with its row count."""
    return materialize_with_metric(rows, F.count("*"))


def iterate_while(
    rows: DataFrame, step: Callable[[DataFrame], DataFrame], condition: Column
) -> DataFrame:
    """Repeatedly apply `step` to `rows` while the aggregate `condition` is true.

    Each iteration is materialized and deleted once the next is written, so neither the query plan
    nor the scratch folder grows with the number of iterations.
    """
    spark, previous_folder = rows.sparkSession, None
    while True:
        folder = files.OwnedFolder(spark, _scratch_folder(spark))
        with _use_scratch_folder(folder):
            rows, should_continue = materialize_with_metric(
                step(rows) if previous_folder else rows, condition
            )
        if previous_folder:
            previous_folder.remove()
        if not should_continue:
            return rows
        previous_folder = folder
