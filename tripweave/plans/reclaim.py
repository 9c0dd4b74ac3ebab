"""Process an archive backlog in weekly batches to limit raw table storage growth."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripweave.plans.refresh import refresh_raw_tables
from tripweave.schemas import FEED_TABLES, literal_table, raw_name
from tripweave.storage.reclaiming import ReclaimingStore
from tripweave.storage.scratch import scratch_scope

_REPORT_SCHEMA = "week_start date, table_name string, live_rows long, freed_rows long, stored_rows long"


def refresh_by_week(store: ReclaimingStore, archives: DataFrame) -> DataFrame:
    """Refresh the raw tables week by week, oldest first, reclaiming replaced rows after each batch.

    Archives are batched by `published_at`, with weeks starting on Sunday.
    """
    week_start = F.date_sub(F.to_date("published_at"), F.dayofweek("published_at") - 1)
    report_rows = []
    # Only one row per week is collected to the driver, regardless of the number of archives.
    for (week,) in sorted(archives.select(week_start).distinct().collect()):
        start, end = (
            F.lit(day).cast("timestamp_ntz") for day in (week, week + timedelta(7))
        )
        published_at = F.col("published_at")
        with scratch_scope(store.spark):
            refresh_raw_tables(
                store, archives.filter((published_at >= start) & (published_at < end))
            )
        row_counts = store.reclaim(*map(raw_name, FEED_TABLES))
        report_rows += [
            (week, table, *row_counts[raw_name(table)]) for table in FEED_TABLES
        ]
    return literal_table(store.spark, report_rows, _REPORT_SCHEMA)
