"""Data quality checks for timetables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripweave.functions.clock import has_malformed_time
from tripweave.functions.fingerprint import fingerprint
from tripweave.operators.joins import lookup_join
from tripweave.operators.ordered import next_non_null, previous_non_null, row_number
from tripweave.storage.scratch import materialize
from tripweave.timetable.calls import Calls, get_distinct_trip_records, with_distance

# Timetables have one-minute resolution, so shorter run times do not give a meaningful speed.
MIN_RUN_TIME_S = 60


def find_time_faults(calls: Calls) -> DataFrame:
    """Return one row per call and fault, such as malformed, out-of-order or missing endpoint times."""
    with_neighbors = calls.along_trips(
        calls.rows,
        before=previous_non_null(F.col("stop_sequence")),
        after=next_non_null(F.col("stop_sequence")),
        left_at=previous_non_null(F.col("departure_s")),
    )
    checks = {
        "bad_time": has_malformed_time(),
        "untimed_end": F.expr(
            "(before IS NULL OR after IS NULL) AND (arrival_s IS NULL OR departure_s IS NULL)"
        ),
        "departs_before_arrival": F.expr("departure_s < arrival_s"),
        "runs_backwards": F.expr("arrival_s < left_at"),
        "single_call": F.expr("before IS NULL AND after IS NULL"),
    }
    fault = F.explode(
        F.array(*[F.when(condition, name) for name, condition in checks.items()])
    )
    check_results = with_neighbors.select(
        "trip_id", "stop_sequence", "stop_id", fault.alias("fault")
    )
    return check_results.filter("fault IS NOT NULL")


def find_speed_violations(
    calls: Calls, positions: DataFrame, max_speed_kmh: float
) -> DataFrame:
    """Return hops faster than `max_speed_kmh`, which indicate an incorrect stop position or time."""
    hops = with_distance(calls.hops().filter("run_s IS NOT NULL"), positions)
    speed = 3.6 * F.col("distance_m") / F.greatest("run_s", F.lit(MIN_RUN_TIME_S))
    with_speed = hops.drop("from_position", "to_position").withColumn(
        "speed_kmh", speed
    )
    return with_speed.filter(F.col("speed_kmh") > max_speed_kmh)


def find_duplicate_trips(trips: DataFrame, calls: Calls) -> DataFrame:
    """Return trips that share the same route, service, stops and times.

    Timetables are compared by fingerprint to avoid collecting a whole trip into a single value.
    """
    numbered_calls = calls.along_trips(calls.rows, nth=row_number())
    fingerprints = numbered_calls.groupBy("trip_id").agg(
        fingerprint(
            "nth", "stop_id", "coalesce(arrival_s, -1)", "coalesce(departure_s, -1)"
        )
    )
    trip_records = materialize(
        lookup_join(
            get_distinct_trip_records(trips, "service_id"), fingerprints, "trip_id"
        )
    )
    group_keys = ["route_id", "service_id", "fingerprint"]
    groups = trip_records.groupBy(*group_keys).agg(
        F.min("trip_id").alias("kept_trip_id"), F.count("*").alias("group_size")
    )
    return lookup_join(
        trip_records, groups.filter("group_size > 1"), group_keys
    ).select("route_id", "service_id", "trip_id", "kept_trip_id", "group_size")
