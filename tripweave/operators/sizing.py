"""Shuffle partition sizing based on row counts.

Spark sizes tasks by the compressed size of their files or shuffle blocks. Rows of IDs and times take
ten times that or more when sorted or hashed, so steps that buffer rows repartition by row count.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from tripweave.operators.skew import find_skewed_keys
from tripweave.session import estimate_task_count

# Target number of narrow rows per task.
MAX_TASK_ROWS_SETTING = "spark.tripweave.maxTaskRows"
_MAX_TASK_ROWS = 500_000

# Takes a DataFrame and keys, and returns the same rows partitioned by those keys.
Repartitioner = Callable[..., DataFrame]


def no_repartition(rows: DataFrame, *keys: str | Column) -> DataFrame:
    """Return `rows` unchanged, leaving partition sizing to Spark."""
    return rows


def make_repartitioner(spark: SparkSession, row_count: int) -> Repartitioner:
    """Return a repartitioner for up to `row_count` rows, or `no_repartition` if they fit one task."""
    max_task_rows = int(spark.conf.get(MAX_TASK_ROWS_SETTING, None) or _MAX_TASK_ROWS)
    if row_count <= max_task_rows:
        return no_repartition
    num_partitions = estimate_task_count(spark, row_count, max_task_rows)
    return lambda rows, *keys: rows.repartition(num_partitions, *keys)


def skew_aware_group_by(rows: DataFrame, *keys: str) -> GroupedData:
    """Group stored `rows` for string or struct aggregates, for which Spark sorts all input.

    If a group is skewed, its rows from each input partition are partially aggregated in a separate
    task.
    """
    repartition = make_repartitioner(rows.sparkSession, rows.count())
    if repartition is no_repartition or find_skewed_keys(rows, keys) is None:
        return repartition(rows, *keys).groupBy(*keys)
    return repartition(
        rows.withColumn("_input", F.spark_partition_id()), *keys, "_input"
    ).groupBy(*keys)
