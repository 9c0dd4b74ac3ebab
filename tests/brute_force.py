"""Brute-force, single-machine reference implementations of the graph algorithms."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterable

import numpy as np

from tests.support import sql, run_reference_sql


def group_by_key(pairs: Iterable[tuple]) -> defaultdict:
    """Group (key, value) pairs into a list of values per key."""
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


def bfs_distances(adjacency: dict, origin: object) -> dict:
    """Return the hop count from the origin to every reachable node, nearest first."""
    distances, queue = {origin: 0}, [origin]
    for node in queue:
        for neighbour in adjacency.get(node, ()):
            if neighbour not in distances:
                distances[neighbour] = distances[node] + 1
                queue.append(neighbour)
    return distances


def great_circle_distance_m(a: tuple[float, float], b: tuple[float, float]) -> float:
    """Return the great-circle distance in metres, computed from the chord length."""

    def to_unit_vector(lat: float, lon: float) -> tuple[float, float, float]:
        lat, lon = math.radians(lat), math.radians(lon)
        return (
            math.cos(lat) * math.cos(lon),
            math.cos(lat) * math.sin(lon),
            math.sin(lat),
        )

    return (
        2 * 6_371_000 * math.asin(math.dist(to_unit_vector(*a), to_unit_vector(*b)) / 2)
    )


def components(dataset_dir: str) -> list[tuple]:
    visits = run_reference_sql(dataset_dir, "visits", "DISTINCT trip_id, stop_id")
    edges = [((trip,), stop) for trip, stop in visits]
    adjacency = group_by_key([*edges, *map(reversed, edges)])
    unassigned = {stop for _, stop in visits} | {
        row[0] for row in run_reference_sql(dataset_dir, "stg_stops")
    }
    rows = []
    while unassigned:
        component = unassigned & set(bfs_distances(adjacency, min(unassigned)))
        component_id = min(component)
        rows += [(stop, component_id, len(component)) for stop in component]
        unassigned -= component
    return rows


def _busiest_stop(stops: Iterable[str]) -> str:
    counts = Counter(stops)
    return min(counts, key=lambda stop: (-counts[stop], stop))


def fewest_rides(dataset_dir: str) -> list[tuple]:
    rows = run_reference_sql(dataset_dir, "visits", "trip_id, stop_sequence, stop_id")
    rows = [row for row in rows if row[1] is not None]
    trips = {
        frozenset(calls)
        for calls in group_by_key((row[0], row[1:]) for row in rows).values()
    }
    rides = {(a, b) for calls in trips for i, a in calls for j, b in calls if i < j}
    ride_counts = bfs_distances(
        group_by_key(rides), _busiest_stop(row[2] for row in rows)
    )
    return [(stop, ride_counts.get(stop)) for stop in {row[2] for row in rows}]


def earliest_arrivals(dataset_dir: str) -> list[tuple]:
    active_trips = set(
        sql(
            dataset_dir, "SELECT trip_id FROM raw_trips WHERE service_id = 'WKD'"
        ).fetchall()
    )
    rows = run_reference_sql(
        dataset_dir, "visits", "trip_id, stop_sequence, stop_id, arrival_s, departure_s"
    )
    rows = [row for row in rows if row[:1] in active_trips and row[1] is not None]
    rides = sorted(
        (departure, a, arrival, b)
        for calls in group_by_key((row[0], row[1:]) for row in rows).values()
        for i, a, _, departure in calls
        for j, b, arrival, _ in calls
        if i < j and None not in (departure, arrival) and departure <= arrival
    )
    earliest = {_busiest_stop(row[2] for row in rows): 28_800}
    previous = None
    while earliest != previous:
        previous = dict(earliest)
        for departure, a, arrival, b in rides:
            if earliest.get(a, math.inf) <= departure:
                earliest[b] = min(arrival, earliest.get(b, arrival))
    return [(stop, time, time - 28_800) for stop, time in earliest.items()]


def _build_stop_graph(dataset_dir: str) -> tuple[list[str], Counter]:
    stops = [
        stop for (stop,) in run_reference_sql(dataset_dir, "calls", "DISTINCT stop_id")
    ]
    hops = run_reference_sql(dataset_dir, "hops", "from_stop_id, to_stop_id")
    return stops, Counter((a, b) for a, b in hops if a != b)


def pagerank(dataset_dir: str) -> dict[str, tuple[int, float]]:
    """Return each stop's outgoing weight and PageRank score by solving the linear system."""
    stops, edges = _build_stop_graph(dataset_dir)
    stop_index = {stop: i for i, stop in enumerate(stops)}
    n_stops = len(stops)
    transition = np.zeros((n_stops, n_stops))
    for (a, b), weight in edges.items():
        transition[stop_index[b], stop_index[a]] = weight
    out_weights = transition.sum(axis=0)
    transition[:, out_weights == 0] = 1
    transition /= transition.sum(axis=0)
    scores = np.linalg.solve(
        np.eye(n_stops) - 0.85 * transition, np.full(n_stops, 0.15 / n_stops)
    )
    return {stop: (int(out_weights[i]), scores[i]) for stop, i in stop_index.items()}


def betweenness(dataset_dir: str) -> dict[str, float]:
    """Compute exact betweenness by counting shortest paths from every stop (Brandes, 2001)."""
    stops, edges = _build_stop_graph(dataset_dir)
    adjacency = group_by_key(edges)
    centrality = dict.fromkeys(stops, 0.0)
    for origin in stops:
        distances = bfs_distances(adjacency, origin)
        shortest_path_edges = [
            (a, b)
            for a in distances
            for b in adjacency[a]
            if distances[b] == distances[a] + 1
        ]
        path_counts = Counter({origin: 1})
        dependency = Counter()
        for a, b in shortest_path_edges:
            path_counts[b] += path_counts[a]
        for a, b in reversed(shortest_path_edges):
            dependency[a] += path_counts[a] / path_counts[b] * (1 + dependency[b])
        for stop in dependency.keys() - {origin}:
            centrality[stop] += dependency[stop] / (len(stops) * (len(stops) - 1))
    return centrality
