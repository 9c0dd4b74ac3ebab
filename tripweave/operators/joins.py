"""Joins and unions."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Row count above which a table is too large to broadcast. Affects only speed and memory usage.
MAX_BROADCAST_ROWS_SETTING = "spark.tripweave.maxBroadcastRows"
_MAX_BROADCAST_ROWS = 250_000


def is_large(df: DataFrame) -> bool:
    """Return whether `df` has too many rows to broadcast. Triggers a count."""
    configured_limit = df.sparkSession.conf.get(MAX_BROADCAST_ROWS_SETTING, None)
    return df.count() > int(configured_limit or _MAX_BROADCAST_ROWS)


def avoid_broadcast_if_large(df: DataFrame, source: DataFrame) -> DataFrame:
    """Add a shuffle hash join hint to `df` if the `source` it derives from is large.

    Spark decides to broadcast based on compressed file size, where an ID may take a byte or two.
    Millions of IDs take a hundred times that space as a broadcast hash table.
    """
    return df.hint("shuffle_hash") if is_large(source) else df


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    match_nulls: bool = False,
) -> DataFrame:
    """Join a possibly skewed `df` to `lookup` on columns with the same names.

    Spark broadcasts `lookup` if it is under the broadcast threshold. Otherwise, adaptive query
    execution (AQE) splits skewed partitions, but only if both sides come directly from a shuffle
    and nothing downstream relies on the join's partitioning. An aggregation on the join key, before
    or after the join, prevents that. Null-safe equality is planned on derived keys that no
    aggregation shares, so this join can always be split. Null keys still do not match unless
    `match_nulls` is set.
    """
    keys = [on] if isinstance(on, str) else list(on)
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    conditions = [f"{key} <=> {alias}" for key, alias in key_aliases.items()]
    if not match_nulls:
        conditions += [f"{alias} IS NOT NULL" for alias in key_aliases.values()]
    lookup = lookup.toDF(*[key_aliases.get(name, name) for name in lookup.columns])
    return df.join(lookup, F.expr(" AND ".join(conditions)), how).drop(
        *key_aliases.values()
    )


def semi_join(left: DataFrame, right: DataFrame, *keys: str) -> DataFrame:
    """Return the rows of `left` whose `keys` occur in `right`. Either side may be skewed."""
    return lookup_join(left, right.select(*keys).distinct(), keys, "left_semi")


def deduplicate_with_counts(df: DataFrame, *columns: str) -> DataFrame:
    """Return distinct values of `columns` with row counts in `copies`, to avoid join fan-out."""
    return df.groupBy(*columns).agg(F.count("*").alias("copies"))


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def sum_across_tables(keys: Sequence[str], *tables: DataFrame) -> DataFrame:
    """Add up the other columns of the tables by `keys`, null being a key too.

    This is a full outer join of their totals in a single shuffle, with 0 where one has no row.
    """
    unioned = union_by_name(tables)
    return unioned.groupBy(*keys).agg(
        *[_sum_or_zero(n) for n in unioned.columns if n not in keys]
    )


def count_distinct_across_tables(
    keys: Sequence[str], *tables: DataFrame, summed: Sequence[str] = ()
) -> DataFrame:
    """Like `sum_across_tables`, but count the distinct values of columns not listed in `summed`.

    Each row may have at most one such column non-null. All counts then share two shuffles, avoiding
    the per-count row expansion that Spark uses for multiple distinct aggregates.
    """
    unioned = union_by_name(tables)
    sum_exprs = [_sum_or_zero(name) for name in summed]
    count_cols = [name for name in unioned.columns if name not in (*keys, *summed)]
    deduplicated = (
        unioned.groupBy(*keys, *count_cols).agg(*sum_exprs)
        if summed
        else unioned.distinct()
    )
    return deduplicated.groupBy(*keys).agg(
        *[F.count(name).alias(name) for name in count_cols], *sum_exprs
    )


def _sum_or_zero(name: str) -> Column:
    return F.expr(f"coalesce(sum({name}), 0) AS {name}")
