import math
import random
import statistics
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, collect_rows
from tripweave.operators import ordered, quantiles
from tripweave.operators.components import connected_components
from tripweave.operators.joins import lookup_join, sum_across_tables
from tripweave.operators.search import compute_min_costs
from tripweave.operators.skew import (
    MAX_GROUP_ROWS_SETTING,
    skew_left_join,
    find_skewed_keys,
)


@pytest.mark.parametrize("session", ["spark", "cramped_spark"])
def test_group_scans_match_sequential_reference(request, session):
    spark = request.getfixturevalue(session)
    rng = random.Random(1)
    group_sizes = {"hot": 120, None: 60, "small": 4, "single": 1}
    values = {
        key: rng.choices([None, -3, 8], [9, 1, 1], k=n)
        for key, n in group_sizes.items()
    }
    values["empty"] = [None] * 40
    expected = []
    for key, group in values.items():
        for i, value in enumerate(group):
            preceding, prefix, following = (
                [v for v in window if v is not None]
                for window in (group[:i], group[: i + 1], group[i + 1 :])
            )
            running_aggs = (
                (sum(prefix), min(prefix), max(prefix)) if prefix else (None,) * 3
            )
            nearest_non_null = preceding[-1] if preceding else None, (
                following[0] if following else None
            )
            expected.append((key, -i, value, *nearest_non_null, *running_aggs, i + 1))
    df = spark.createDataFrame(
        [row[:3] for row in expected], "key string, place int, value int"
    )
    groups = ordered.SkewAwareGroups(df, "key")
    value = F.col("value")
    result_df = groups.scan(
        df,
        [F.desc("place")],
        before=ordered.previous_non_null(value),
        after=ordered.next_non_null(value),
        total=ordered.running_sum(value),
        least=ordered.running_min(value),
        greatest=ordered.running_max(value),
        nth=ordered.row_number(),
    )
    assert (groups.oversized is not None) == (session == "cramped_spark")
    assert_same_rows(result_df, expected)


def test_join_and_scan_shuffle_once_per_table_without_skew(spark, capsys):
    df = spark.range(100).selectExpr(
        "string(id DIV 10) AS key", "id", "id % 3 AS value"
    )
    names_df = (
        spark.range(10).selectExpr("string(id) AS key", "id AS name").hint("merge")
    )
    groups = ordered.SkewAwareGroups(df, "key")
    joined_df = groups.join(groups.least_rows(df, "id", ["value"]), names_df)
    groups.scan(
        joined_df, ["id"], before=ordered.previous_non_null(F.col("value"))
    ).explain()
    assert capsys.readouterr().out.count("Exchange") == 2


def test_lookup_join_splits_skewed_partition_between_aggregations_on_join_key(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "20k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    df = session.range(90_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS value"
    )
    joined_df = lookup_join(df, df.groupBy("key").count(), "key", "left")
    result_df = (
        joined_df.groupBy("key")
        .agg(F.max("value"), F.max("count").alias("n"))
        .filter("n > 1")
    )
    assert [row.n for row in result_df.collect()] == [30_000]
    assert "skew=true" in result_df._jdf.queryExecution().executedPlan().toString()


def test_skew_left_join_distributes_fan_out_across_partitions(spark):
    session = spark.newSession()
    session.conf.set(MAX_GROUP_ROWS_SETTING, "100")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    left_rows = [("hot", 1), ("hot", 2), ("cold", 3), ("unknown", 4), (None, 5)]
    right_rows = (
        [("hot", "copy")] * 900
        + [(None, "keyless")] * 900
        + [("cold", "a"), ("cold", "b")]
    )
    left_df = session.createDataFrame(left_rows, "key string, n int")
    right_df = session.createDataFrame(right_rows, "key string, text string")
    joined_df = skew_left_join(
        left_df, right_df, ["key"], find_skewed_keys(right_df, ["key"])
    )
    result_rows = collect_rows(joined_df.withColumn("task", F.spark_partition_id()))
    unmatched = [("unknown", 4, None), (None, 5, None)]
    matched = [
        (key, n, text)
        for key, n in left_rows
        for right_key, text in right_rows
        if key and key == right_key
    ]
    assert_same_rows([row[:3] for row in result_rows], matched + unmatched)
    assert max(Counter(row[3] for row in result_rows).values()) < len(result_rows) / 2


def test_null_safe_key_matching_is_opt_in(spark):
    df = spark.createDataFrame([("a", 1), (None, 2), ("", 3)], "key string, n int")
    lookup_df = spark.createDataFrame([("a", 10), (None, 20)], "key string, m int")
    assert_same_rows(lookup_join(df, lookup_df, "key"), [("a", 1, 10)])
    assert_same_rows(
        lookup_join(df, lookup_df, "key", match_nulls=True),
        [("a", 1, 10), (None, 2, 20)],
    )
    assert_same_rows(
        sum_across_tables(["key"], df, lookup_df),
        [("a", 1, 10), (None, 2, 20), ("", 3, 0)],
    )


def test_medians_and_percentiles_are_exact(spark):
    rng = random.Random(2)
    groups = {
        size: sorted(rng.randrange(-5, 6) for _ in range(size)) for size in range(1, 25)
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    df = spark.createDataFrame([*rows, (0, None)], "key int, seconds int")
    result_df = quantiles.distribution(df, ["key"], F.col("seconds")).agg(
        quantiles.median(),
        quantiles.percentile(90),
        quantiles.total(),
        quantiles.count(),
    )
    expected = [
        (
            n,
            float(statistics.median(values)),
            values[math.ceil(9 * n / 10) - 1],
            sum(values),
            n + 1,
        )
        for n, values in groups.items()
    ]
    assert_same_rows(result_df, [*expected, (0, None, None, None, 1)])


def test_connected_components_on_long_chain_and_star_graphs(spark):
    chain = random.Random(3).sample(range(300), 300)
    star = [(2000, leaf) for leaf in range(1000, 1100)]
    edges = [*zip(chain, chain[1:]), *star, *star, (5000, 5000), (None, 7)]
    expected = [(node, 0) for node in range(1, 300)]
    expected += [(node, 1000) for node in [*range(1001, 1100), 2000]]
    assert_same_rows(
        connected_components(spark.createDataFrame(edges, "a int, b int")), expected
    )


def test_min_cost_search_prefers_cheaper_path_with_more_hops(spark):
    edges_df = spark.createDataFrame(
        [(0, 3, 50), (0, 1, 1), (1, 2, 1), (2, 3, 1), (3, 4, 1), (4, 0, 1), (9, 0, 1)],
        "node int, next int, price int",
    )
    costs_df = compute_min_costs(
        spark.createDataFrame([(0, 0)], "node int, cost bigint"),
        ["node"],
        lambda frontier_df: frontier_df.join(edges_df, "node").selectExpr(
            "next node", "cost + price cost"
        ),
    )
    assert_same_rows(costs_df, [(node, node) for node in range(5)])
