"""A small feed cut from a large one, with nothing in it that leads outside the cut."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripweave.operators.joins import lookup_join, semi_join
from tripweave.operators.ordered import SkewAwareGroups, row_number
from tripweave.storage.scratch import materialize_all
from tripweave.timetable.calls import trip_routes


def flag_sampled_trips(
    trips: DataFrame, stop_times: DataFrame, one_in: int, seed: int
) -> DataFrame:
    """Every trip, with `sampled` set for exactly one in `one_in` of each route, rounded up.

    The draw orders a route's trips by a seeded hash of their ids, so row order does not affect it.
    """
    routed = trip_routes(trips)
    sizes = routed.groupBy("route_id").agg(F.count("*").alias("route_trips"))
    lengths = stop_times.groupBy("trip_id").agg(F.count("*").alias("stop_time_rows"))
    shuffled = SkewAwareGroups(trips, "route_id").scan(
        routed.withColumn("lot", F.xxhash64(F.lit(seed), "trip_id")),
        ["lot", "trip_id"],
        nth=row_number(),
    )
    sized = lookup_join(shuffled, sizes, "route_id", match_nulls=True)
    return sized.join(lengths, "trip_id", "left").select(
        "trip_id",
        "route_id",
        "route_trips",
        F.coalesce("stop_time_rows", F.lit(0)).alias("stop_time_rows"),
        ((F.col("nth") - 1) * one_in < F.col("route_trips")).alias("sampled"),
    )


def filter_feed_by_trips(
    raw: Mapping[str, DataFrame], trip_ids: DataFrame
) -> dict[str, DataFrame]:
    """The given trips with all their stop times, and the routes and stops that those name."""
    trips, stop_times = materialize_all(
        semi_join(raw["trips"], trip_ids, "trip_id"),
        semi_join(raw["stop_times"], trip_ids, "trip_id"),
    )
    return {
        "routes": semi_join(raw["routes"], trips, "route_id"),
        "stops": semi_join(raw["stops"], stop_times, "stop_id"),
        "trips": trips,
        "stop_times": stop_times,
    }
