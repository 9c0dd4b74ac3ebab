"""Skewed key detection and salted joins."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripweave.operators.joins import lookup_join
from tripweave.session import shuffle_partitions
from tripweave.storage.scratch import materialize, materialize_with_count

# Row count above which a group is skewed. If unset, a group is skewed when it exceeds both the
# average shuffle partition size and `_SMALL_GROUP_ROWS`. Either way, only performance is affected.
MAX_GROUP_ROWS_SETTING = "spark.tripweave.maxGroupRows"
_SMALL_GROUP_ROWS = 200_000

# Expected sample size for a group at the threshold, enough to estimate its size to about 5%.
_SAMPLED_ROWS = 400


def find_skewed_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return the `keys` of skewed groups, estimated from a sample, or None if there are none."""
    spark = df.sparkSession
    configured_limit = spark.conf.get(MAX_GROUP_ROWS_SETTING, None)
    limit = int(configured_limit or _SMALL_GROUP_ROWS)
    fraction = min(1.0, _SAMPLED_ROWS / limit)
    sample = df.select(*keys).sample(fraction, seed=0)
    large_groups = sample.groupBy(*keys).count().filter(f"count > {limit * fraction}")
    if not large_groups.take(1):
        return None
    if not configured_limit:
        large_groups = large_groups.filter(
            F.col("count") > sample.count() / shuffle_partitions(spark)
        )
    skewed_keys, count = materialize_with_count(large_groups.drop("count"))
    return skewed_keys if count else None


def skew_left_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    skewed_keys: DataFrame | None,
) -> DataFrame:
    """Left-join `left` to `right`, which may have any number of rows for each of `skewed_keys`.

    Adaptive query execution (AQE) splits only the left side of a left join. For skewed keys, the
    rows of `right` are therefore salted and the rows of `left` are replicated for every salt.
    """
    if skewed_keys is None:
        return lookup_join(left, right, keys, "left")
    non_skewed_sides = [
        lookup_join(side, skewed_keys, keys, "left_anti") for side in (left, right)
    ]
    skewed_left, skewed_right = (
        lookup_join(side, skewed_keys, keys, "left_semi") for side in (left, right)
    )
    num_salts = shuffle_partitions(right.sparkSession)
    # Materialize the random salts so that retried tasks see the same values.
    salted_right = materialize(
        skewed_right.withColumn("_salt", F.floor(F.rand(0) * num_salts))
    )
    skewed_left = skewed_left.withColumn(
        "_salt", F.expr(f"explode(sequence(0L, {num_salts - 1}))")
    )
    joined = lookup_join(
        skewed_left.repartition(num_salts, *keys, "_salt"),
        salted_right,
        [*keys, "_salt"],
    )
    return lookup_join(*non_skewed_sides, keys, "left").unionByName(
        joined.drop("_salt")
    )


def fanout_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner-join `left` to `right`, where each left row may match many right rows.

    AQE detects skew from a join's input size, so it misses keys that are large only in the output.
    This join salts the rows of `left` that have skewed keys.
    """
    return make_fanout_joiner(left, keys)(right)


def make_fanout_joiner(
    left: DataFrame, keys: Sequence[str]
) -> Callable[[DataFrame], DataFrame]:
    """Return a reusable `fanout_join` function for `left`, detecting skewed keys only once."""
    skewed_keys = find_skewed_keys(left.dropna(subset=list(keys)), keys)
    if skewed_keys is None:
        return lambda right: lookup_join(left, right, keys)
    num_salts = shuffle_partitions(left.sparkSession)
    salt_counts = skewed_keys.withColumn("_salts", F.lit(num_salts))

    def add_salt(side: DataFrame, salt_expr: str) -> DataFrame:
        with_salt_counts = lookup_join(side, salt_counts, keys, "left").fillna(
            {"_salts": 1}
        )
        return with_salt_counts.withColumn("_salt", F.expr(salt_expr)).drop("_salts")

    # Materialize the random salts so that retried tasks see the same values.
    salted_left = materialize(add_salt(left, "int(rand(0) * _salts)"))
    repartitioned = salted_left.repartition(num_salts, *keys, "_salt")
    all_salts_expr = "explode(sequence(0, _salts - 1))"
    return lambda right: repartitioned.join(
        add_salt(right, all_salts_expr), [*keys, "_salt"]
    ).drop("_salt")
