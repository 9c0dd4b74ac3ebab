"""Delay metrics per route over one-hour sliding windows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripweave.operators.joins import lookup_join, semi_join
from tripweave.realtime.observations import HAS_OBSERVED_DELAY, LATE_THRESHOLD_S
from tripweave.storage.scratch import materialize
from tripweave.storage.store import TableStore, append, upsert
from tripweave.streaming.batches import (
    TableChanges,
    deduplicate_updates,
    build_date_filter,
)
from tripweave.timetable.calls import trip_routes

WINDOWS_TABLE = "route_delay_windows"
PROCESSED_UPDATES_TABLE = "counted_updates"

_WINDOW_KEYS = ("window_date", "route_id", "window_start")


def build_window_changes(
    store: TableStore, batch: DataFrame, trips: DataFrame
) -> TableChanges:
    """Merge new reports into the stored totals of their windows, regardless of window age."""
    valid_reports = batch.filter(HAS_OBSERVED_DELAY).selectExpr(
        "update_id",
        "trip_id",
        "arrival_delay",
        "reported_at",
        "date(reported_at) AS report_date",
    )
    updates = deduplicate_updates(
        store, valid_reports, "report_date", PROCESSED_UPDATES_TABLE
    )
    with_routes = lookup_join(
        updates, trip_routes(semi_join(trips, batch, "trip_id")), "trip_id", "left"
    )
    deltas = totals = _aggregate_window_totals(
        with_routes.withColumn(
            "window", F.window("reported_at", "60 minutes", "15 minutes")
        ).selectExpr(
            "date(window.start) AS window_date",
            "route_id",
            "window.start AS window_start",
            "1 AS updates",
            f"int(arrival_delay > {LATE_THRESHOLD_S}) AS late_updates",
            "arrival_delay AS total_delay_s",
            "arrival_delay AS max_delay_s",
        )
    )
    if WINDOWS_TABLE in store.tables:
        deltas = materialize(deltas)
        stored = store.read(WINDOWS_TABLE, build_date_filter(deltas, "window_date"))
        stored_totals = lookup_join(
            stored,
            deltas.select(*_WINDOW_KEYS),
            _WINDOW_KEYS,
            "left_semi",
            match_nulls=True,
        )
        totals = _aggregate_window_totals(deltas.unionByName(stored_totals))
    return {
        WINDOWS_TABLE: upsert(totals, deltas.select(*_WINDOW_KEYS), "window_date"),
        PROCESSED_UPDATES_TABLE: append(
            updates.select("report_date", "update_id"), "report_date"
        ),
    }


def read_windows(store: TableStore) -> DataFrame:
    """Return delay metrics per route and window, computing the mean from the stored totals."""
    return store.read(WINDOWS_TABLE).selectExpr(
        "route_id",
        "window_start",
        "updates",
        "late_updates",
        "total_delay_s / updates AS mean_delay_s",
        "max_delay_s",
    )


def _aggregate_window_totals(partial_totals: DataFrame) -> DataFrame:
    sums = [
        F.sum(name).alias(name) for name in ("updates", "late_updates", "total_delay_s")
    ]
    return partial_totals.groupBy(*_WINDOW_KEYS).agg(
        *sums, F.max("max_delay_s").alias("max_delay_s")
    )
