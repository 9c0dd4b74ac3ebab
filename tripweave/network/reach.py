"""Reachability and minimum travel costs between stops.

Trips are never expanded into all pairs of their stops. Each search iteration finds where a trip can
be boarded and derives the reachable downstream stops from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripweave.functions.fingerprint import fingerprint
from tripweave.operators.components import connected_components, with_component
from tripweave.operators.joins import lookup_join, semi_join
from tripweave.operators.ordered import SkewAwareGroups, running_min
from tripweave.operators.search import compute_min_costs
from tripweave.storage.scratch import materialize, materialize_all
from tripweave.timetable.calls import get_stop_visits


def find_stop_components(stops: DataFrame, stop_times: DataFrame) -> DataFrame:
    """Return each stop with its connected component's ID (the minimum stop ID) and size."""
    visits = get_stop_visits(stop_times).select("trip_id", "stop_id")
    anchors = visits.groupBy("trip_id").agg(F.min("stop_id").alias("anchor"))
    components = connected_components(
        lookup_join(visits, anchors, "trip_id").select("stop_id", "anchor")
    )
    all_stops = (
        visits.select("stop_id").union(stops.select("stop_id").dropna()).distinct()
    )
    labelled = with_component(all_stops, "stop_id", components, "component_id")
    sizes = components.groupBy(F.col("component").alias("component_id")).agg(
        (F.count("*") + 1).alias("component_stops")
    )
    return lookup_join(labelled, sizes, "component_id", "left").fillna(
        {"component_stops": 1}
    )


def compute_min_rides(stop_times: DataFrame, origin: str | None = None) -> DataFrame:
    """Return the minimum number of rides from the origin to each stop, or null if unreachable.

    Times are ignored. Trips are deduplicated by stop pattern, so the search runs on a small subset
    of the timetable.
    """
    visits = get_stop_visits(stop_times).filter("stop_sequence IS NOT NULL")
    patterns = visits.groupBy("trip_id").agg(fingerprint("stop_sequence", "stop_id"))
    representative_trips = patterns.groupBy("fingerprint").agg(
        F.min("trip_id").alias("trip_id")
    )
    trip_stops, initial_frontier = materialize_all(
        lookup_join(
            visits, representative_trips.select("trip_id"), "trip_id", "left_semi"
        )
        .groupBy("trip_id", "stop_id")
        .agg(
            F.min("stop_sequence").alias("first_call"),
            F.max("stop_sequence").alias("last_call"),
        ),
        _build_initial_frontier(visits, origin, 0),
    )

    def expand_frontier(reached: DataFrame) -> DataFrame:
        boardings = (
            lookup_join(trip_stops, reached.filter("improved"), "stop_id")
            .groupBy("trip_id")
            .agg(
                F.min("first_call").alias("boarded_at"),
                (F.min("cost") + 1).alias("cost"),
            )
        )
        return lookup_join(trip_stops, boardings, "trip_id").filter(
            "last_call > boarded_at"
        )

    reached = compute_min_costs(initial_frontier, ["stop_id"], expand_frontier)
    all_stops = trip_stops.select("stop_id").distinct()
    return all_stops.join(reached, "stop_id", "left").selectExpr(
        "stop_id", "int(cost) AS rides"
    )


def compute_earliest_arrivals(
    trips: DataFrame,
    stop_times: DataFrame,
    service_id: str,
    start_s: int,
    origin: str | None = None,
) -> DataFrame:
    """Return the earliest arrival at each stop reachable from the origin on one service's trips.

    Conflicting rows are all usable, but a ride cannot arrive before it departs. Each iteration
    sorts only the newly reachable departures and the arrivals that would improve on the best known.
    """
    sequenced_visits = get_stop_visits(stop_times).filter("stop_sequence IS NOT NULL")
    service_visits = semi_join(
        sequenced_visits, trips.filter(F.col("service_id") == service_id), "trip_id"
    )
    visits = materialize(
        service_visits.select(
            "trip_id", "stop_sequence", "stop_id", "arrival_s", "departure_s"
        )
    )
    upcoming_visits = visits.filter(F.greatest("arrival_s", "departure_s") >= start_s)
    by_trip = SkewAwareGroups(upcoming_visits, "trip_id")
    arrival_expr = "if(arrival_s >= cost, NULL, arrival_s)"
    departure_expr = "if(improved AND departure_s >= cost, departure_s, NULL)"
    events_expr = (
        f"stack(2, {arrival_expr}, NULL, NULL, {departure_expr}) AS (cost, departure_s)"
    )

    def expand_frontier(reached: DataFrame) -> DataFrame:
        events = lookup_join(upcoming_visits, reached, "stop_id", "left").selectExpr(
            "trip_id", "stop_sequence", "stop_id", events_expr
        )
        with_boarding_time = by_trip.scan(
            events.filter("coalesce(cost, departure_s) IS NOT NULL"),
            ["stop_sequence", F.asc_nulls_first("departure_s")],
            boarded_s=running_min(F.col("departure_s")),
        )
        return with_boarding_time.filter("cost >= boarded_s")

    reached = compute_min_costs(
        _build_initial_frontier(visits, origin, start_s), ["stop_id"], expand_frontier
    )
    return reached.selectExpr(
        "stop_id", "cost AS arrival_s", f"cost - {start_s:d} AS travel_s"
    )


def _build_initial_frontier(
    visits: DataFrame, origin: str | None, cost: int
) -> DataFrame:
    """Return the origin stop with its initial cost, defaulting to the most visited stop."""
    candidates = visits if origin is None else visits.filter(F.col("stop_id") == origin)
    busiest_stop = (
        candidates.groupBy("stop_id")
        .count()
        .orderBy(F.desc("count"), "stop_id")
        .limit(1)
    )
    return busiest_stop.selectExpr("stop_id", f"bigint({cost:d}) AS cost")
