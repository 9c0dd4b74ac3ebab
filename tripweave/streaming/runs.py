"""Realtime status of each trip run, and alerts for sustained delays."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripweave.functions.ordering import fields
from tripweave.operators.joins import lookup_join, semi_join
from tripweave.operators.ordered import (
    SkewAwareGroups,
    next_non_null,
    row_number,
    running_sum,
)
from tripweave.realtime.observations import (
    HAS_OBSERVED_DELAY,
    LATE_THRESHOLD_S,
    REPORT_ORDER,
    RUN_KEYS,
)
from tripweave.storage.store import TableStore, append, upsert
from tripweave.streaming.batches import (
    TableChanges,
    deduplicate_updates,
    build_date_filter,
)
from tripweave.timetable.calls import trip_routes

STATUS_TABLE = "trip_status"
PROCESSED_UPDATES_TABLE = "counted_updates"
EPISODES_TABLE = "delay_episodes"
DELAY_REPORTS_TABLE = "delay_reports"

MIN_EPISODE_UPDATES = 3

_LATEST_REPORT_COLUMNS = (
    *REPORT_ORDER,
    "stop_id",
    "vehicle_id",
    "schedule_relationship",
)


def build_status_changes(
    store: TableStore, batch: DataFrame, trips: DataFrame
) -> TableChanges:
    """Merge new reports into each run's stored status, picking the latest report by event time."""
    updates = deduplicate_updates(
        store,
        batch.dropna(subset=list(RUN_KEYS)),
        "service_date",
        PROCESSED_UPDATES_TABLE,
    )
    delay_report = F.when(
        F.col("arrival_delay").isNotNull(), F.struct(*REPORT_ORDER, "arrival_delay")
    )
    new_states = updates.select(
        *RUN_KEYS,
        *_LATEST_REPORT_COLUMNS,
        delay_report.alias("last_delay_report"),
        F.col("arrival_delay").alias("max_delay_s"),
        F.lit(1).cast("bigint").alias("updates"),
    )
    merged = (
        _union_with_stored(store, STATUS_TABLE, new_states)
        .groupBy(*RUN_KEYS)
        .agg(
            F.max(F.struct(*_LATEST_REPORT_COLUMNS)).alias("last"),
            F.max("last_delay_report").alias("last_delay_report"),
            F.max("max_delay_s").alias("max_delay_s"),
            F.sum("updates").alias("updates"),
        )
    )
    routes = trip_routes(semi_join(trips, batch, "trip_id"))
    status = lookup_join(merged, routes, "trip_id", "left").select(
        *RUN_KEYS,
        "route_id",
        *fields(
            "last", "stop_id", "vehicle_id", "schedule_relationship", *REPORT_ORDER
        ),
        F.col("last_delay_report.arrival_delay").alias("last_delay_s"),
        "max_delay_s",
        "updates",
        "last_delay_report",
    )
    return {
        STATUS_TABLE: upsert(
            status, updates.select(*RUN_KEYS).distinct(), "service_date"
        ),
        PROCESSED_UPDATES_TABLE: append(
            updates.select("service_date", "update_id"), "service_date"
        ),
    }


def read_status(store: TableStore) -> DataFrame:
    """Return the latest status of every run, without the columns used only for merging."""
    return store.read(STATUS_TABLE).drop("update_id", "last_delay_report")


def build_episode_changes(store: TableStore, batch: DataFrame) -> TableChanges:
    """Recompute alerts for runs with new reports, since late data can split or merge episodes."""
    valid_reports = batch.dropna(subset=list(RUN_KEYS)).filter(HAS_OBSERVED_DELAY)
    valid_reports = valid_reports.select(*RUN_KEYS, *REPORT_ORDER, "arrival_delay")
    new_reports = deduplicate_updates(
        store, valid_reports, "service_date", DELAY_REPORTS_TABLE
    )
    episodes = find_delay_episodes(
        _union_with_stored(store, DELAY_REPORTS_TABLE, new_reports)
    )
    return {
        EPISODES_TABLE: upsert(
            episodes, new_reports.select(*RUN_KEYS).distinct(), "service_date"
        ),
        DELAY_REPORTS_TABLE: append(new_reports, "service_date"),
    }


def find_delay_episodes(reports: DataFrame) -> DataFrame:
    """Find `MIN_EPISODE_UPDATES` or more consecutive reports over the delay threshold, per run."""
    run_groups = SkewAwareGroups(reports, *RUN_KEYS)
    is_delayed = F.col("arrival_delay") > LATE_THRESHOLD_S
    numbered = run_groups.scan(
        reports,
        REPORT_ORDER,
        series=running_sum((~is_delayed).cast("int")),
        recovery=next_non_null(F.when(~is_delayed, True)),
    )
    episodes = (
        numbered.filter(is_delayed)
        .groupBy(*RUN_KEYS, "series")
        .agg(
            F.min("reported_at").alias("started_at"),
            F.max("reported_at").alias("ended_at"),
            F.count("*").alias("updates"),
            F.max("arrival_delay").alias("peak_delay_s"),
            F.max("recovery").isNotNull().alias("recovered"),
        )
        .filter(F.col("updates") >= MIN_EPISODE_UPDATES)
    )
    episode_columns = ("started_at", "ended_at", "updates", "peak_delay_s", "recovered")
    numbered = run_groups.scan(episodes, ["series"], nth=row_number())
    return numbered.selectExpr(*RUN_KEYS, "int(nth) AS episode", *episode_columns)


def _union_with_stored(store: TableStore, table_name: str, df: DataFrame) -> DataFrame:
    """Union `df` with the table's stored rows for the same runs."""
    if table_name not in store.tables:
        return df
    stored = store.read(table_name, build_date_filter(df, "service_date")).select(
        *df.columns
    )
    return df.unionByName(semi_join(stored, df, *RUN_KEYS))
