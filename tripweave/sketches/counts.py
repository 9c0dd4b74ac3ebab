"""Approximate distinct counts, frequent items and percentiles using Spark's mergeable sketches.

A sketch has a fixed size regardless of group size, so hot keys cost no more than others.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripweave.models.marts import ROUTE_NAME_AND_TYPE
from tripweave.operators.joins import (
    deduplicate_with_counts,
    lookup_join,
    union_by_name,
)
from tripweave.operators.sizing import Repartitioner, make_repartitioner, no_repartition
from tripweave.realtime.observations import RUN_KEYS, observations
from tripweave.storage.scratch import materialize
from tripweave.timetable.calls import trip_routes, get_stop_visits

# 2^13 HyperLogLog registers give a standard error of 1.15%, and near-exact counts for small sets.
_LOG_REGISTERS = 13

# The rank error of an approximate percentile is at most 1 / 2000 of the group's row count.
_PERCENTILE_ACCURACY = 2000

# Table-wide sketches are first merged in this many groups, so no single task merges them all.
_MERGE_GROUPS = 256

# A full sketch uses about as much memory as this many narrow rows.
_ROWS_PER_SKETCH = 32

# Target number of rows joined to each salted sketch replica, to spread hot keys across tasks.
_TAKERS_PER_COPY = 1000


def estimate_route_counts(
    routes: DataFrame, trips: DataFrame, stop_times: DataFrame
) -> DataFrame:
    """Compute the busiest-routes metrics from staged tables, with approximate trip and stop counts.

    Unlike the mart, this shuffles one sketch per route instead of a row per route and stop or trip.
    """
    trip_routes = deduplicate_with_counts(trips, "trip_id", "route_id")
    visits_by_route = lookup_join(stop_times, trip_routes, "trip_id").groupBy(
        "route_id"
    )
    sketches = union_by_name(
        [
            trips.groupBy("route_id").agg(_hll_sketch("trip_id").alias("trips")),
            visits_by_route.agg(
                _hll_sketch("stop_id").alias("stops"), F.sum("copies").alias("events")
            ),
        ]
    )
    route_sketches = lookup_join(
        deduplicate_with_counts(routes, "route_id", *ROUTE_NAME_AND_TYPE),
        sketches,
        "route_id",
        "left",
    )
    return route_sketches.groupBy(*ROUTE_NAME_AND_TYPE).agg(
        F.expr("coalesce(sum(events * copies), 0) AS total_stop_events"),
        F.hll_sketch_estimate(F.hll_union_agg("trips")).alias("approx_trips"),
        F.hll_sketch_estimate(F.hll_union_agg("stops")).alias("approx_stops"),
    )


def estimate_stop_reach(route_stops: DataFrame) -> DataFrame:
    """Estimate how many stops are reachable from each stop directly and with at most one transfer.

    `route_stops` holds distinct (`route_id`, `stop_id`) pairs. A hub connects nearly every pair of
    stops, so enumerating them is infeasible. Instead, sketches of stop sets are propagated from
    routes to stops, back to routes, and to stops again.
    """
    route_stops = materialize(route_stops)
    repartition = make_repartitioner(
        route_stops.sparkSession, route_stops.count() * _ROWS_PER_SKETCH
    )
    degree = F.count("*").alias("givers")

    def propagate(sketches: DataFrame, source_key: str, target_key: str) -> DataFrame:
        by_target = _join_sketches(
            route_stops, sketches, source_key, target_key, repartition
        ).groupBy(target_key)
        return by_target.agg(F.hll_union_agg("stops").alias("stops"), degree)

    by_route = route_stops.groupBy("route_id")
    route_sketches = materialize(
        by_route.agg(_hll_sketch("stop_id").alias("stops"), degree)
    )
    direct_sketches = materialize(propagate(route_sketches, "route_id", "stop_id"))
    transfer_sketches = propagate(
        propagate(direct_sketches, "stop_id", "route_id"), "route_id", "stop_id"
    )
    stop_count = F.hll_sketch_estimate("stops")
    direct_counts = direct_sketches.select(
        "stop_id", F.col("givers").alias("routes"), stop_count.alias("direct_stops")
    )
    return direct_counts.join(
        transfer_sketches.select("stop_id", stop_count.alias("one_change_stops")),
        "stop_id",
    )


def _join_sketches(
    route_stops: DataFrame,
    sketches: DataFrame,
    source_key: str,
    target_key: str,
    repartition: Repartitioner,
) -> DataFrame:
    """Join each route-stop pair to its sketch on `source_key`, salting the join for large inputs.

    The `givers` column of `sketches` must hold the number of pairs for each key. The join grows
    each row from a few bytes to kilobytes, which the task then sorts. Partitioning is explicit
    because Spark would size the tasks by the join input.
    """
    if repartition is no_repartition:
        return lookup_join(
            route_stops, sketches.select(source_key, "stops"), source_key
        )
    num_salts = F.ceil(F.col("givers") / _TAKERS_PER_COPY)
    with_degrees = lookup_join(
        route_stops,
        route_stops.groupBy(source_key).agg(F.count("*").alias("givers")),
        source_key,
    )
    salted_pairs = with_degrees.select(
        source_key, target_key, F.pmod(F.xxhash64(target_key), num_salts).alias("copy")
    )
    all_salts = F.explode(F.sequence(F.lit(0), num_salts - 1)).alias("copy")
    salted_sketches = sketches.select(source_key, "stops", all_salts)
    join_keys = [source_key, "copy"]
    return repartition(salted_pairs, *join_keys).join(
        repartition(salted_sketches, *join_keys).hint("merge"), join_keys
    )


def find_frequent_stops(stop_times: DataFrame, min_share: float) -> DataFrame:
    """Return all stops with at least `min_share` of the stop times, and none below half of that.

    The frequent-items sketch has an error of at most 2.7 / `max_items_tracked` of the row count,
    regardless of row order. It is sized to keep that error under a quarter of `min_share`, and the
    filter threshold is three quarters of `min_share`.
    """
    max_items_tracked = math.ceil(12 / min_share)
    groups = get_stop_visits(stop_times).groupBy(F.spark_partition_id() % _MERGE_GROUPS)
    partial_sketches = groups.agg(
        F.expr(f"approx_top_k_accumulate(stop_id, {max_items_tracked}) AS sketch"),
        F.count("*").alias("rows"),
    )
    # Spark fails when combining zero sketches. Group by a constant so empty input yields no group.
    merged = partial_sketches.groupBy(F.lit("all")).agg(
        F.expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
        F.sum("rows").alias("total_visits"),
    )
    estimates = merged.selectExpr(
        f"inline(approx_top_k_estimate(sketch, {max_items_tracked})) AS (stop_id, approx_visits)",
        "total_visits",
    )
    return estimates.filter(
        F.col("approx_visits") >= 0.75 * min_share * F.col("total_visits")
    )


def estimate_delay_percentiles(trips: DataFrame, updates: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentile delay per route and for the whole network."""
    route_observations = lookup_join(
        observations(updates), trip_routes(trips), "trip_id", "left"
    )
    percentiles = (50, 90, 99)
    probabilities = [p / 100 for p in percentiles]
    # The rollup doubles the row count, and a task with many routes falls back to sorting all rows.
    # Co-locating each run's calls in bounded chunks produces fewer partial sketches.
    repartition = make_repartitioner(updates.sparkSession, 2 * updates.count())
    repartitioned = repartition(
        route_observations, *RUN_KEYS, F.shiftright("stop_sequence", 10)
    )
    delay_stats = repartitioned.rollup("route_id").agg(
        F.when(F.grouping("route_id") == 1, "network")
        .otherwise("route")
        .alias("grain"),
        F.count("*").alias("observations"),
        F.percentile_approx("arrival_delay", probabilities, _PERCENTILE_ACCURACY).alias(
            "delays"
        ),
    )
    delay_columns = [
        f"double(delays[{i}]) AS p{p}_delay_s" for i, p in enumerate(percentiles)
    ]
    return delay_stats.selectExpr("grain", "route_id", "observations", *delay_columns)


def _hll_sketch(column: str) -> Column:
    # Hash each id first because the sketch ignores empty strings, which are valid ids.
    return F.hll_sketch_agg(F.xxhash64(column), _LOG_REGISTERS)
