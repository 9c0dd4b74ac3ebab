import math
import random
import statistics
from datetime import date
from itertools import combinations

import pytest
from tests.brute_force import group_by_key
from tests.support import assert_same_rows
from tripweave.network.overlap import find_similar_routes


@pytest.fixture(scope="module")
def crowd() -> dict[str, tuple[float, float]]:
    """Return random stop positions within a few blocks, a third of them with identical coordinates."""
    rng = random.Random(5)
    positions = [
        (44.49 + rng.random() / 120, -79 + rng.random() / 90) for _ in range(300)
    ]
    return {
        f"S{n}": position for n, position in enumerate(positions + positions[:1] * 150)
    }


def make_positions_df(spark, stops):
    return spark.createDataFrame(
        list(stops.items()), "stop_id string, position struct<lat: double, lon: double>"
    )


@pytest.mark.parametrize("percent", [20, 50, 100])
def test_prefix_filtering_finds_all_similar_routes(spark, percent):
    rng = random.Random(6)
    routes = {
        f"R{n}": {"hub", *rng.sample("abcdefghij", rng.randrange(9))} for n in range(80)
    }
    route_stops = [(route, stop) for route, stops in routes.items() for stop in stops]
    similar_df = find_similar_routes(
        spark.createDataFrame(route_stops, ["route_id", "stop_id"]), percent
    )
    expected = [
        (a, b, len(routes[a] & routes[b]))
        for a, b in combinations(sorted(routes), 2)
        if 100 * len(routes[a] & routes[b]) >= percent * len(routes[a] | routes[b])
    ]
    assert_same_rows(similar_df.select("route_a", "route_b", "shared_stops"), expected)
