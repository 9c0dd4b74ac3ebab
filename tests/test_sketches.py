"""Check sketch estimates against exact results and their documented error bounds."""

import math
from collections import Counter

import pytest

from tests import brute_force
from tests.brute_force import group_by_key
from tests.support import collect_rows, run_reference_sql
from tripweave.sketches import jobs
from tripweave.sketches.counts import find_frequent_stops


@pytest.fixture(params=["mixed", "medium"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def test_route_estimates_match_mart_within_tolerance(spark, folder):
    exact = {
        row[:3]: row[3:6] for row in run_reference_sql(folder, "fct_busiest_routes")
    }
    estimated = {
        row[:3]: row[3:]
        for row in collect_rows(jobs.approx_busiest_routes(spark, folder))
    }
    assert estimated.keys() == exact.keys()
    for route, (trip_count, stop_count, event_count) in exact.items():
        assert estimated[route][0] == event_count
        assert estimated[route][1:] == pytest.approx((trip_count, stop_count), rel=0.05)


def test_delay_percentile_rank_error_is_within_half_a_percent(spark, folder):
    route_by_trip = dict(run_reference_sql(folder, "trip_routes"))
    observations = run_reference_sql(folder, "observations", "trip_id, arrival_delay")
    groups = group_by_key(
        (("route", route_by_trip.get(trip)), delay) for trip, delay in observations
    )
    groups["network", None] = [delay for _, delay in observations]
    rows = collect_rows(jobs.approx_delay_percentiles(spark, folder))
    assert {row[:2]: row[2] for row in rows} == {
        key: len(group) for key, group in groups.items()
    }
    for grain, route, n, *estimates in rows:
        delays = sorted(groups[grain, route])
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = max(math.floor((quantile - 0.005) * n), 1)
            max_rank = min(math.ceil((quantile + 0.005) * n) + 1, n)
            assert delays[min_rank - 1] <= estimate <= delays[max_rank - 1]


def assert_hot_stops(hot_stops: list[tuple], counts: Counter) -> None:
    total = counts.total()
    assert {stop for stop, n in counts.items() if n >= total / 1000} <= {
        row[0] for row in hot_stops
    }
    for stop, estimate, row_count in hot_stops:
        assert row_count == total and counts[stop] >= total / 2000
        assert estimate == pytest.approx(counts[stop], abs=total / 2000)


def test_finds_all_hot_stops(spark, folder):
    counts = Counter(stop for (stop,) in run_reference_sql(folder, "visits", "stop_id"))
    assert_hot_stops(collect_rows(jobs.approx_hot_stops(spark, folder)), counts)


def test_finds_hot_stops_when_cardinality_exceeds_sketch_capacity(spark):
    stop_id_expr = (
        "CASE WHEN id % 3 = 0 THEN 'hub' WHEN id % 900 = 1 THEN '' ELSE string(id) END"
    )
    stop_times = spark.range(180_000, numPartitions=3).selectExpr(
        "'T' AS trip_id",
        f"{stop_id_expr} AS stop_id",
        "'' AS arrival_time",
        "'' AS departure_time",
    )
    counts = Counter(stop for (stop,) in collect_rows(stop_times.select("stop_id")))
    assert_hot_stops(collect_rows(find_frequent_stops(stop_times, 0.001)), counts)


def test_stop_reach_matches_exact_counts_within_tolerance(spark, folder):
    route_stops = run_reference_sql(folder, "route_stops")
    stops_by_route = group_by_key(route_stops)
    routes_by_stop = group_by_key(map(reversed, route_stops))

    def get_directly_reachable(stops):
        routes = {route for stop in stops for route in routes_by_stop[stop]}
        return {stop for route in routes for stop in stops_by_route[route]}

    rows = collect_rows(jobs.approx_stop_reach(spark, folder))
    assert sorted(row[:2] for row in rows) == sorted(
        (s, len(r)) for s, r in routes_by_stop.items()
    )
    for stop, _, *estimates in rows:
        direct = get_directly_reachable([stop])
        assert estimates == pytest.approx(
            [len(direct), len(get_directly_reachable(direct))], rel=0.08
        )


def assert_close_betweenness(spark, folder: str) -> None:
    exact = brute_force.betweenness(folder)
    estimated = dict(collect_rows(jobs.approx_critical_stops(spark, folder)))
    assert estimated.keys() == exact.keys()
    for stop, value in exact.items():
        assert estimated[stop] == pytest.approx(
            value, abs=0.02 + value / 10 if value else 0
        )
