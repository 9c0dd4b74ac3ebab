"""Exact medians and percentiles of integer seconds.

Spark's `median` keeps a group's distinct values in a buffer that cannot spill. This module stores
them as rows with counts, so even the largest group sorts only one row per distinct value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from tripweave.operators.sizing import Repartitioner, no_repartition


def distribution(
    df: DataFrame,
    keys: Sequence[str],
    value: Column,
    repartition: Repartitioner = no_repartition,
) -> GroupedData:
    """Group `df` for the aggregates below, with one row per `value` and its count as `weight`.

    Pass `repartition` when groups are so small that few values repeat and aggregation barely
    reduces the row count.
    """
    values = repartition(
        df.select(*keys, value.cast("bigint").alias("value")), *keys, "value"
    )
    value_counts = values.groupBy(*keys, "value").agg(F.count("*").alias("weight"))
    return weighted_distribution(repartition(value_counts, *keys), keys)


def weighted_distribution(value_counts: DataFrame, keys: Sequence[str]) -> GroupedData:
    """Like `distribution`, for rows that already have `value` and `weight`. Nulls are not ranked."""
    non_null_weight = F.sum(F.when(F.col("value").isNotNull(), F.col("weight")))
    window = Window.partitionBy(*keys).orderBy("value")
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    rank_cols = {
        "_last_rank": non_null_weight.over(running_window),
        "_ranks": non_null_weight.over(full_window),
    }
    return value_counts.withColumns(rank_cols).groupBy(*keys)


def percentile(percent: int) -> Column:
    """Return the nearest-rank percentile: the value at rank ceil(n * percent / 100)."""
    return F.min(
        F.when(F.col("_last_rank") * 100 >= F.col("_ranks") * percent, F.col("value"))
    )


def median() -> Column:
    """Return the middle value, or the mean of the two middle values."""
    upper_median = F.min(
        F.when(F.col("_last_rank") * 2 > F.col("_ranks"), F.col("value"))
    )
    return (percentile(50) + upper_median) / 2


def count(condition: Column | None = None) -> Column:
    """Count the original rows, optionally only those whose `value` satisfies `condition`."""
    if condition is None:
        return F.sum("weight")
    return F.sum(F.when(condition, F.col("weight")).otherwise(0))


def total() -> Column:
    """Sum the values of the original rows."""
    return F.sum(F.col("value") * F.col("weight"))
