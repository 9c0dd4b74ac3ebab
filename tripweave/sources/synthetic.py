"""Synthetic feeds of any size for demos, tests and benchmarks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def generate_synthetic_feed(
    spark: SparkSession,
    routes: int = 10,
    stops: int = 50,
    trips: int = 100,
    calls_per_trip: int = 10,
) -> dict[str, DataFrame]:
    """Generate the four feed tables deterministically.

    Stops lie on a diagonal. Trips are assigned round-robin to the bus routes and both directions.
    Each trip calls at the first `calls_per_trip` stops at hourly intervals, starting at 07:00.
    """
    return {
        "routes": spark.range(1, routes + 1).selectExpr(
            "'R' || id AS route_id",
            "'DEMO' AS agency_id",
            "string(id) AS route_short_name",
            "'Route ' || id || ' Long Name' AS route_long_name",
            "'3' AS route_type",
        ),
        "stops": spark.range(1, stops + 1).selectExpr(
            "'S' || id AS stop_id",
            "'Stop ' || id AS stop_name",
            "43.6D + (id - 1) * 0.01D AS stop_lat",
            "-79.4D - (id - 1) * 0.01D AS stop_lon",
        ),
        "trips": spark.range(1, trips + 1).selectExpr(
            f"'R' || ((id - 1) % {routes:d} + 1) AS route_id",
            "'WD' AS service_id",
            "'T' || id AS trip_id",
            "'Headsign ' || id AS trip_headsign",
            "string((id - 1) % 2) AS direction_id",
        ),
        "stop_times": spark.range(trips * calls_per_trip)
        .selectExpr(
            f"id DIV {calls_per_trip:d} + 1 AS trip",
            f"id % {calls_per_trip:d} + 1 AS nth",
        )
        .selectExpr(
            "'T' || trip AS trip_id",
            "(6 + nth) || ':00:00' AS arrival_time",
            "(6 + nth) || ':01:00' AS departure_time",
            "'S' || nth AS stop_id",
            "int(nth) AS stop_sequence",
        ),
    }
