"""Approximate betweenness centrality of stops, based on shortest path sampling.

A stop's betweenness is the probability that it is an interior node of a random shortest path
between a random pair of stops (Riondato and Kornaropoulos, 2016), so the error depends on the
sample size and not on the network size. Each path is found by a balanced bidirectional BFS that
expands the frontier with fewer links (Borassi and Natale, 2019). A frontier that reaches a hub
therefore pauses while the other advances, which avoids traversing most of the network.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripweave.operators.joins import lookup_join
from tripweave.storage.files import make_folder
from tripweave.storage.scratch import (
    iterate_while,
    materialize,
    materialize_with_count,
    scratch_path,
)

# A frontier is not expanded if its link count exceeds this limit, i.e. far exceeds the other's.
_LINK_EXPANSION_LIMIT = "64 + 4 * least(forward_links, backward_links)"


def estimate_betweenness(
    stops: DataFrame, links: DataFrame, num_pairs: int, seed: int
) -> DataFrame:
    """Estimate each stop's `betweenness` b, with standard error sqrt(b * (1 - b) / num_pairs)."""
    stops, stop_count = materialize_with_count(stops)
    stop_pairs, pair_count = materialize_with_count(
        _sample_stop_pairs(stops, stop_count, num_pairs, seed)
    )
    interior_stops = _sample_shortest_paths(stop_pairs, links, seed).selectExpr(
        "explode(slice(path, 2, size(path) - 2)) AS stop_id"
    )
    scores = interior_stops.groupBy("stop_id").agg(
        (F.count("*") / max(pair_count, 1)).alias("betweenness")
    )
    return stops.join(scores, "stop_id", "left").fillna({"betweenness": 0.0})


def _sample_stop_pairs(
    stops: DataFrame, stop_count: int, num_pairs: int, seed: int
) -> DataFrame:
    """Sample numbered pairs of distinct stops as the `forward` and `backward` search origins."""
    candidates = stops.selectExpr(
        "stop_id",
        f"explode(sequence(1, {math.ceil(num_pairs / max(stop_count, 1))})) AS ticket",
    )

    def sample_endpoints(direction: str) -> DataFrame:
        hashed = candidates.withColumn(
            "lot", F.xxhash64(F.lit(f"{seed} {direction}"), "stop_id", "ticket")
        )
        sampled = hashed.orderBy("lot").limit(num_pairs)
        pair_id = F.row_number().over(Window.orderBy("lot")).alias("pair")
        return sampled.select(pair_id, F.col("stop_id").alias(direction))

    return (
        sample_endpoints("forward")
        .join(sample_endpoints("backward"), "pair")
        .filter("forward <> backward")
    )


def _sample_shortest_paths(
    stop_pairs: DataFrame, links: DataFrame, seed: int
) -> DataFrame:
    """Uniformly sample one shortest `path` of stop ids for each connected pair.

    `visited` has a row per active search, direction and visited stop. It holds the number of
    shortest paths to the stop (`ways`), one sampled `path`, and the number of unexplored links
    (`pending`).
    """
    edges = links.selectExpr(
        "stack(2, true, from_stop_id, to_stop_id, false, to_stop_id, from_stop_id) "
        "AS (is_forward, stop_id, next_stop_id)"
    )
    node_keys = ["is_forward", "stop_id"]
    degrees = edges.groupBy(*node_keys).agg(F.count("*").alias("pending"))
    next_degrees = degrees.toDF("is_forward", "next_stop_id", "next_pending")
    edges = materialize(
        lookup_join(edges, next_degrees, ["is_forward", "next_stop_id"], "left").fillna(
            0
        )
    )
    origins = stop_pairs.selectExpr(
        "pair", "stack(2, true, forward, false, backward) AS (is_forward, stop_id)"
    )
    visited = lookup_join(origins, degrees, node_keys, "left").selectExpr(
        "pair",
        *node_keys,
        "1D AS ways",
        "array(stop_id) AS path",
        "coalesce(pending, 0) AS pending",
    )
    spark = stop_pairs.sparkSession
    results_dir = scratch_path(stop_pairs.sparkSession)

    def run_iteration(visited: DataFrame) -> DataFrame:
        searches = materialize(_summarize_searches(visited, seed))
        searches.filter("path IS NOT NULL").select("path").write.parquet(
            results_dir, mode="append"
        )
        return _expand_frontiers(
            visited, searches.filter("goes_on").drop("path"), edges, seed
        )

    iterate_while(visited, run_iteration, F.count("*") > 0)
    return spark.read.schema("path array<string>").parquet(
        make_folder(spark, results_dir)
    )


def _summarize_searches(visited: DataFrame, seed: int) -> DataFrame:
    """Return each pair's unexplored link counts by direction, and a `path` if its frontiers met."""
    path_state = "struct(ways, path)"
    per_stop = visited.groupBy("pair", "stop_id").agg(
        F.expr(f"max(if(is_forward, {path_state}, NULL)) AS ahead"),
        F.expr(f"max(if(is_forward, NULL, {path_state})) AS behind"),
        F.expr("sum(if(is_forward, pending, 0)) AS forward_links"),
        F.expr("sum(if(is_forward, 0, pending)) AS backward_links"),
    )
    # Every shortest path has exactly one stop at a given distance from its start, so sampling
    # among meeting stops at the same distance counts each path once.
    sort_key = f"struct(size(path), size(ahead.path), {_weighted_sampling_key('ahead.ways * behind.ways', seed)})"
    full_path = "concat(ahead.path, slice(reverse(behind.path), 2, size(behind.path)))"
    return (
        per_stop.withColumn("path", F.expr(full_path))
        .groupBy("pair")
        .agg(
            F.expr(f"min_by(path, if(path IS NULL, NULL, {sort_key})) AS path"),
            F.expr("sum(forward_links) AS forward_links"),
            F.expr("sum(backward_links) AS backward_links"),
        )
        .selectExpr(
            "*", "path IS NULL AND least(forward_links, backward_links) > 0 AS goes_on"
        )
    )


def _expand_frontiers(
    visited: DataFrame, searches: DataFrame, edges: DataFrame, seed: int
) -> DataFrame:
    """Expand each search's cheaper frontier by one hop, or both if within the expansion limit."""
    active = lookup_join(visited, searches, "pair").selectExpr(
        "*",
        f"if(is_forward, forward_links, backward_links) <= {_LINK_EXPANSION_LIMIT} AS moves",
    )
    existing_paths = active.selectExpr(
        "pair",
        "is_forward",
        "stop_id",
        "ways",
        "path",
        "if(moves, 0, pending) AS pending",
    )
    frontier = active.filter("moves AND pending > 0")
    extended_paths = lookup_join(frontier, edges, ["is_forward", "stop_id"]).selectExpr(
        "pair",
        "is_forward",
        "next_stop_id",
        "ways",
        "array_append(path, next_stop_id)",
        "next_pending",
    )
    state_keys = ["pair", "is_forward", "stop_id"]
    paths_by_length = (
        existing_paths.union(extended_paths)
        .repartition(*state_keys)
        .groupBy(*state_keys, F.size("path").alias("length"))
        .agg(
            F.expr("sum(ways) AS ways"),
            F.expr(f"min_by(path, {_weighted_sampling_key('ways', seed)}) AS path"),
            F.expr("max(pending) AS pending"),
        )
    )
    shortest = F.expr("min_by(struct(ways, path, pending), length) AS best")
    return (
        paths_by_length.groupBy(*state_keys).agg(shortest).select(*state_keys, "best.*")
    )


def _weighted_sampling_key(weight: str, seed: int) -> str:
    """Return a SQL expression for a deterministic weighted sampling key for `path`.

    Taking the minimum key selects a path with probability proportional to `weight`.
    """
    uniform = (
        f"(shiftrightunsigned(xxhash64({seed:d}, pair, path), 12) + 0.5D) / pow(2, 52)"
    )
    return f"-ln({uniform}) / ({weight})"
