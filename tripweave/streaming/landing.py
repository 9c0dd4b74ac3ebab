"""Deduplicate realtime reports, store them by service date, and quarantine invalid ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripweave.functions.clock import interval
from tripweave.operators.joins import sum_across_tables
from tripweave.storage.store import TableStore, append
from tripweave.streaming.batches import TableChanges, deduplicate_updates

LANDING_TABLE = "trip_updates"
QUARANTINE_TABLE = "quarantined_updates"

# A report counts as late if it reaches the collector more than this long after its event time.
LATE_ARRIVAL_THRESHOLD_S = 300


def build_landing_changes(store: TableStore, batch: DataFrame) -> TableChanges:
    """Append new valid reports to the landing table and quarantine the rest with a `reason`."""
    quarantine_reason = F.expr("""CASE WHEN trip_id IS NULL THEN 'no_trip'
            WHEN service_date IS NULL THEN 'no_service_date'
            WHEN stop_sequence IS NULL AND NOT schedule_relationship <=> 'CANCELED'
                THEN 'no_stop_sequence' END""")
    updates = deduplicate_updates(
        store, batch, "service_date", LANDING_TABLE, QUARANTINE_TABLE
    )
    updates = updates.withColumn("reason", quarantine_reason)
    return {
        LANDING_TABLE: append(
            updates.filter("reason IS NULL").drop("reason"), "service_date"
        ),
        QUARANTINE_TABLE: append(updates.filter("reason IS NOT NULL"), "service_date"),
    }


def build_landing_report(store: TableStore) -> DataFrame:
    """Count stored, quarantined and late-arriving updates per service date."""
    is_late = F.col("received_at") > F.col("reported_at") + interval(
        LATE_ARRIVAL_THRESHOLD_S
    )
    landed = store.read(LANDING_TABLE).select(
        "service_date",
        F.lit(1).alias("stored_updates"),
        is_late.cast("int").alias("late_updates"),
    )
    quarantined = store.read(QUARANTINE_TABLE).selectExpr(
        "service_date", "1 AS quarantined_updates"
    )
    counts = sum_across_tables(["service_date"], landed, quarantined)
    return counts.select(
        "service_date", "stored_updates", "quarantined_updates", "late_updates"
    )
