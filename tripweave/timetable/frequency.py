"""Service span and frequency metrics for stops and routes.

Groups are aggregated to one row per second of the day before sorting. This bounds the sort for a
hot key, such as a hub stop or shuttle route, by the number of seconds in the timetable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripweave.functions.clock import HOUR_S
from tripweave.operators import quantiles
from tripweave.operators.joins import lookup_join
from tripweave.timetable.calls import (
    get_departures,
    get_distinct_trip_records,
    get_stop_visits,
)

_ROUTE_SERVICE_KEYS = ("route_id", "service_id")


def compute_service_spans(stops: DataFrame, stop_times: DataFrame) -> DataFrame:
    """Compute each stop's trip count, first arrival and last departure, comparing times in seconds."""
    stop_stats = (
        get_stop_visits(stop_times)
        .groupBy("stop_id")
        .agg(
            F.count_distinct("trip_id").alias("trips"),
            F.min("arrival_s").alias("first_arrival_s"),
            F.max("departure_s").alias("last_departure_s"),
        )
    )
    spans = (
        stops.select("stop_id").dropna().distinct().join(stop_stats, "stop_id", "left")
    )
    span = F.col("last_departure_s") - F.col("first_arrival_s")
    return spans.fillna({"trips": 0}).withColumn("span_s", span)


def compute_headways(trips: DataFrame, stop_times: DataFrame) -> DataFrame:
    """Compute headway statistics per stop, route, direction and service.

    `expected_wait_s` is the mean wait for a rider arriving at random. Uneven headways increase it.
    """
    keys = ["stop_id", "route_id", "direction_id", "service_id"]
    departures = lookup_join(
        get_departures(stop_times),
        get_distinct_trip_records(trips, *keys[2:]),
        "trip_id",
    )
    previous_departure = F.lag("departure_s").over(
        Window.partitionBy(*keys).orderBy("departure_s")
    )
    # N departures in the same second yield one gap to the previous departure and N - 1 gaps of 0.
    gaps = (
        departures.groupBy(*keys, "departure_s")
        .count()
        .withColumn("gap", F.col("departure_s") - previous_departure)
        .selectExpr(*keys, "stack(2, gap, 1L, 0L, count - 1) AS (value, weight)")
        .filter("value IS NOT NULL AND weight > 0")
        .groupBy(*keys, "value")
        .agg(F.sum("weight").alias("weight"))
    )
    sum_of_squares = F.expr("sum(value * value * weight)")
    return quantiles.weighted_distribution(gaps, keys).agg(
        (quantiles.count() + 1).alias("departures"),
        (quantiles.total() / quantiles.count()).alias("mean_gap_s"),
        quantiles.median().alias("median_gap_s"),
        F.max("value").alias("max_gap_s"),
        F.try_divide(sum_of_squares, 2 * quantiles.total()).alias("expected_wait_s"),
    )


def count_hourly_departures(trips: DataFrame, stop_times: DataFrame) -> DataFrame:
    """Count trips per route, service and start hour, filling gaps between active hours with 0."""
    start_hour = F.floor(F.min("departure_s") / HOUR_S).cast("int").alias("hour")
    trip_starts = (
        get_stop_visits(stop_times)
        .groupBy("trip_id")
        .agg(start_hour)
        .filter("hour IS NOT NULL")
    )
    # A timetable spans at most 100 hours, which bounds the size of the map.
    hourly_counts = (
        lookup_join(
            get_distinct_trip_records(trips, "service_id"), trip_starts, "trip_id"
        )
        .groupBy(*_ROUTE_SERVICE_KEYS, "hour")
        .count()
        .groupBy(*_ROUTE_SERVICE_KEYS)
        .agg(
            F.sequence(F.min("hour"), F.max("hour")).alias("hours"),
            F.map_from_entries(F.collect_list(F.struct("hour", "count"))).alias(
                "counts"
            ),
        )
    )
    return hourly_counts.withColumn("service_hour", F.explode("hours")).selectExpr(
        *_ROUTE_SERVICE_KEYS,
        "service_hour",
        "coalesce(counts[service_hour], 0) AS trips",
    )


def compute_peak_vehicles(trips: DataFrame, stop_times: DataFrame) -> DataFrame:
    """Compute peak concurrent trips, earliest peak time and vehicle hours per route and service."""
    trip_spans = (
        get_stop_visits(stop_times)
        .groupBy("trip_id")
        .agg(
            F.least(F.min("arrival_s"), F.min("departure_s")).alias("start_s"),
            F.greatest(F.max("arrival_s"), F.max("departure_s")).alias("end_s"),
        )
        .filter("start_s < end_s")
    )
    window = Window.partitionBy(*_ROUTE_SERVICE_KEYS).orderBy("time_s")
    active_trip_counts = (
        lookup_join(
            get_distinct_trip_records(trips, "service_id"), trip_spans, "trip_id"
        )
        .selectExpr(
            *_ROUTE_SERVICE_KEYS, "stack(2, start_s, 1, end_s, -1) AS (time_s, step)"
        )
        .groupBy(*_ROUTE_SERVICE_KEYS, "time_s")
        .agg(
            F.sum("step").alias("change"), F.count_if(F.col("step") > 0).alias("starts")
        )
        .withColumn("under_way", F.sum("change").over(window))
    )
    return active_trip_counts.groupBy(*_ROUTE_SERVICE_KEYS).agg(
        F.sum("starts").alias("trips"),
        F.max("under_way").alias("peak_trips"),
        F.min_by("time_s", F.struct(-F.col("under_way"), "time_s")).alias("peak_at_s"),
        (F.expr("sum(-change * time_s)") / HOUR_S).alias("vehicle_hours"),
    )
