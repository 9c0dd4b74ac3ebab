"""Sessionization of vehicle activity.

A session is stored as segments, one per trip, and new reports are aggregated into segments too.
Merging segments within the session gap lets a late-arriving report extend a session or merge two,
and keeps the distinct trip count exact without retaining individual reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripweave.functions.clock import interval
from tripweave.operators.joins import lookup_join
from tripweave.operators.ordered import (
    SkewAwareGroups,
    next_non_null,
    previous_non_null,
    running_max,
    running_min,
)
from tripweave.storage.scratch import materialize
from tripweave.storage.store import TableStore, append, upsert
from tripweave.streaming.batches import TableChanges, deduplicate_updates

SESSIONS_TABLE = "vehicle_sessions"
SESSION_TRIPS_TABLE = "vehicle_session_trips"
PROCESSED_UPDATES_TABLE = "counted_updates"

# An inactivity gap longer than this ends a session.
MAX_GAP_S = 1800

_SESSION_KEYS = ("vehicle_id", "session_start", "session_end")


def build_session_changes(store: TableStore, batch: DataFrame) -> TableChanges:
    """Merge new reports with overlapping or adjacent stored sessions, and upsert the result."""
    valid_reports = batch.filter("vehicle_id IS NOT NULL").selectExpr(
        "update_id",
        "vehicle_id",
        "trip_id",
        "reported_at",
        "date(reported_at) AS report_date",
    )
    updates = deduplicate_updates(
        store, valid_reports, "report_date", PROCESSED_UPDATES_TABLE
    )
    # Safe to pre-aggregate: reports in one tumbling window of MAX_GAP_S always share a session.
    new_segments = materialize(
        updates.groupBy(
            "vehicle_id", "trip_id", F.window("reported_at", f"{MAX_GAP_S} seconds")
        )
        .agg(
            F.min("reported_at").alias("session_start"),
            F.max("reported_at").alias("session_end"),
            F.count("*").alias("updates"),
        )
        .drop("window")
    )
    adjacent = _find_adjacent_sessions(
        store.read_or_empty(SESSION_TRIPS_TABLE, new_segments.schema), new_segments
    )
    segments = materialize(_merge_sessions(new_segments.unionByName(adjacent)))
    sessions = segments.groupBy(*_SESSION_KEYS).agg(
        F.sum("updates").alias("updates"), F.count("trip_id").alias("trips")
    )
    replaced_keys = adjacent.select(*_SESSION_KEYS).distinct()
    return {
        SESSIONS_TABLE: upsert(sessions, replaced_keys),
        SESSION_TRIPS_TABLE: upsert(segments, replaced_keys),
        PROCESSED_UPDATES_TABLE: append(
            updates.select("report_date", "update_id"), "report_date"
        ),
    }


def _find_adjacent_sessions(
    stored_segments: DataFrame, new_segments: DataFrame
) -> DataFrame:
    """Return the stored segments of sessions that could merge with a vehicle's new segments."""
    gap = interval(MAX_GAP_S)
    time_bounds = new_segments.groupBy("vehicle_id").agg(
        (F.min("session_start") - gap).alias("reach_from"),
        (F.max("session_end") + gap).alias("reach_to"),
    )
    # Use a literal cutoff so predicate pushdown can skip the files of older sessions.
    (cutoff,) = new_segments.select(
        (F.min("session_start") - gap).cast("string")
    ).first()
    recent = stored_segments.filter(
        F.col("session_end") >= F.lit(cutoff).cast("timestamp_ntz")
    )
    overlaps_bounds = "session_end >= reach_from AND session_start <= reach_to"
    return (
        lookup_join(recent, time_bounds, "vehicle_id")
        .filter(overlaps_bounds)
        .select(*stored_segments.columns)
    )


def _merge_sessions(segments: DataFrame) -> DataFrame:
    """Merge segments into one row per session and trip, with the full session's start and end."""
    vehicle_groups = SkewAwareGroups(segments, "vehicle_id")
    order_by = ["session_start", "session_end", "trip_id"]
    start = F.col("session_start")
    running_max_end = F.col("covered_to")
    df = segments.groupBy(*_SESSION_KEYS, "trip_id").agg(
        F.sum("updates").alias("updates")
    )
    df = vehicle_groups.scan(
        df,
        order_by,
        covered_to=running_max(F.col("session_end")),
        next_start=next_non_null(start),
    )
    is_session_end = ~(
        F.col("next_start") <= running_max_end + interval(MAX_GAP_S)
    ).eqNullSafe(True)
    df = vehicle_groups.scan(
        df.withColumn("closes_at", F.when(is_session_end, running_max_end)),
        order_by,
        first_start=running_min(start),
        reopened_at=previous_non_null(F.when(is_session_end, F.col("next_start"))),
        closed_at=next_non_null(F.col("closes_at")),
    )
    return df.groupBy(
        "vehicle_id",
        F.coalesce("reopened_at", "first_start").alias("session_start"),
        F.coalesce("closes_at", "closed_at").alias("session_end"),
        "trip_id",
    ).agg(F.sum("updates").alias("updates"))
