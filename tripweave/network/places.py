"""Service metrics aggregated by station and by map grid cell."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripweave.functions.geo import grid_cell
from tripweave.network.overlap import route_stops
from tripweave.operators.joins import (
    lookup_join,
    avoid_broadcast_if_large,
    sum_across_tables,
)
from tripweave.session import estimate_task_count
from tripweave.storage.scratch import materialize
from tripweave.timetable.calls import get_stop_visits

_VISITS_PER_TASK = 500_000


def aggregate_service_by_station(
    clusters: DataFrame, stop_times: DataFrame
) -> DataFrame:
    """Return each clustered stop with its station's ID, stop count and distinct trip count."""
    stations = materialize(clusters.selectExpr("stop_id", "cluster_id AS station_id"))
    station_visits = lookup_join(get_stop_visits(stop_times), stations, "stop_id")
    totals = sum_across_tables(
        ["station_id"],
        stations.groupBy("station_id").agg(F.count("*").alias("station_stops")),
        station_visits.groupBy("station_id").agg(
            F.count_distinct("trip_id").alias("station_trips")
        ),
    )
    return lookup_join(stations, totals, "station_id")


def aggregate_service_by_grid_cell(
    positions: DataFrame, trips: DataFrame, stop_times: DataFrame, cells_per_degree: int
) -> DataFrame:
    """Count the stops, served stops, trips and routes in each grid cell that contains a stop."""
    cell_keys = ["cell_y", "cell_x"]
    stops = positions.select("stop_id", *grid_cell(F.col("position"), cells_per_degree))
    served_stops = (
        get_stop_visits(stop_times)
        .select("stop_id", F.lit(True).alias("served"))
        .distinct()
    )
    stop_cells = avoid_broadcast_if_large(stops, positions)
    # Repartition before deduplicating: an input partition has few duplicate (cell, trip) pairs.
    num_partitions = estimate_task_count(
        stop_times.sparkSession, stop_times.count(), _VISITS_PER_TASK
    )
    cell_visits = lookup_join(
        get_stop_visits(stop_times), stop_cells, "stop_id"
    ).select(*cell_keys, "trip_id")
    cell_trips = cell_visits.repartition(
        num_partitions, *cell_keys, "trip_id"
    ).distinct()
    cell_routes = lookup_join(route_stops(trips, stop_times), stop_cells, "stop_id")
    return sum_across_tables(
        cell_keys,
        stops.join(served_stops, "stop_id", "left")
        .groupBy(*cell_keys)
        .agg(F.count("*").alias("stops"), F.count("served").alias("served_stops")),
        cell_trips.groupBy(*cell_keys).agg(F.count("*").alias("trips")),
        cell_routes.groupBy(*cell_keys).agg(
            F.count_distinct("route_id").alias("routes")
        ),
    )
