"""Find overlapping routes by the Jaccard similarity of their stops.

A self-join on every shared stop would pair up all routes that serve a hub. This module uses
prefix filtering instead (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection",
2008): with each route's stops sorted by ascending frequency, two similar routes must share a stop
in their prefixes. No qualifying pair is missed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripweave.operators.joins import lookup_join
from tripweave.operators.ordered import SkewAwareGroups, row_number
from tripweave.storage.scratch import materialize
from tripweave.timetable.calls import get_distinct_trip_records, get_stop_visits


def route_stops(trips: DataFrame, stop_times: DataFrame) -> DataFrame:
    """Return the distinct (`route_id`, `stop_id`) pairs served by any trip."""
    visits = lookup_join(
        get_stop_visits(stop_times), get_distinct_trip_records(trips), "trip_id"
    )
    return visits.select("route_id", "stop_id").distinct()


def find_similar_routes(route_stops: DataFrame, min_percent: int) -> DataFrame:
    """Return route pairs whose stops have a Jaccard similarity of at least `min_percent`%."""
    if not 0 < min_percent <= 100:
        raise ValueError("min_percent must be from 1 to 100")

    def meets_threshold(overlap: str, size_a: str, size_b: str) -> Column:
        return F.expr(
            f"{100 + min_percent} * {overlap} >= {min_percent} * ({size_a} + {size_b})"
        )

    route_stops = materialize(route_stops)
    ranked = materialize(_rank_stops_by_frequency(route_stops))
    # At a pair's least frequent shared stop, `remaining` is an upper bound on the overlap.
    small_prefixes = ranked.filter(
        meets_threshold("remaining", "size", "size")
    ).selectExpr(
        "stop_id",
        "route_id AS small",
        "size AS small_size",
        "remaining AS small_remaining",
    )
    large_prefixes = ranked.filter(
        f"100 * remaining >= {min_percent} * size"
    ).selectExpr(
        "stop_id",
        "route_id AS large",
        "size AS large_size",
        "remaining AS large_remaining",
    )
    pair_cols = ["small", "large", "small_size", "large_size"]
    candidates = (
        lookup_join(large_prefixes, small_prefixes, "stop_id")
        .filter(
            "small_size < large_size OR (small_size = large_size AND small < large)"
        )
        .filter(
            meets_threshold(
                "least(small_remaining, large_remaining)", "small_size", "large_size"
            )
        )
        .select(*pair_cols)
        .distinct()
    )
    small_route_stops = lookup_join(
        candidates, route_stops.toDF("small", "stop_id"), "small"
    )
    shared_stops = lookup_join(
        small_route_stops,
        route_stops.toDF("large", "stop_id"),
        ["large", "stop_id"],
        "left_semi",
    )
    overlaps = shared_stops.groupBy(*pair_cols).agg(F.count("*").alias("shared_stops"))
    return overlaps.filter(
        meets_threshold("shared_stops", "small_size", "large_size")
    ).selectExpr(
        "least(small, large) AS route_a",
        "greatest(small, large) AS route_b",
        "if(small < large, small_size, large_size) AS stops_a",
        "if(small < large, large_size, small_size) AS stops_b",
        "shared_stops",
        "shared_stops / (small_size + large_size - shared_stops) AS jaccard",
    )


def _rank_stops_by_frequency(route_stops: DataFrame) -> DataFrame:
    """Rank each route's stops by descending frequency (`remaining`) and add the route's `size`."""
    frequencies = route_stops.groupBy("stop_id").agg(F.count("*").alias("routes"))
    route_sizes = route_stops.groupBy("route_id").agg(F.count("*").alias("size"))
    ranked = SkewAwareGroups(route_stops, "route_id").scan(
        lookup_join(route_stops, frequencies, "stop_id"),
        [F.desc("routes"), "stop_id"],
        remaining=row_number(),
    )
    return lookup_join(ranked, route_sizes, "route_id")
