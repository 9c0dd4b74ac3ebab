"""Distinct counts of routes, trips and stops at four aggregation levels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripweave.operators.joins import lookup_join, sum_across_tables
from tripweave.schemas import literal_table

_ROLLUP_COLUMNS = ("route_type", "route_id", "direction_id")


def compute_service_totals(
    routes: DataFrame, trips: DataFrame, stop_times: DataFrame
) -> DataFrame:
    """Compute exact counts at network, mode, route and direction level from staged tables.

    Stop times are reduced to distinct stops per route and direction before the rollup expands rows.
    """
    route_modes = routes.select("route_id", "route_type").distinct()
    trip_records = trips.select("trip_id", "route_id", "direction_id").distinct()
    route_directions = lookup_join(
        route_modes, trip_records.drop("trip_id").distinct(), "route_id", "left"
    )
    route_stops = lookup_join(stop_times, trip_records, "trip_id").select(
        "route_id", "direction_id", "stop_id"
    )
    return sum_across_tables(
        ["grain", *_ROLLUP_COLUMNS],
        literal_table(routes.sparkSession, [("network",)], "grain string"),
        _rollup_distinct_count(route_directions, "route_id", "routes"),
        _rollup_distinct_count(
            lookup_join(trip_records, route_modes, "route_id"), "trip_id", "trips"
        ),
        _rollup_distinct_count(
            lookup_join(route_stops.distinct(), route_modes, "route_id"),
            "stop_id",
            "stops",
        ),
    )


def _rollup_distinct_count(df: DataFrame, column: str, alias: str) -> DataFrame:
    grain = (
        F.when(F.grouping("route_type") == 1, "network")
        .when(F.grouping("route_id") == 1, "mode")
        .when(F.grouping("direction_id") == 1, "route")
        .otherwise("direction")
    )
    grouped = df.withColumn("counted", F.col(column)).rollup(*_ROLLUP_COLUMNS)
    return grouped.agg(grain.alias("grain"), F.count_distinct("counted").alias(alias))
