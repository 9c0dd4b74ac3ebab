"""Full refresh of the four raw tables from feed archives.

The result is equivalent to loading each feed's archives sequentially in release order, table by
table, with each load overwriting the feed's rows. To avoid that replay, the load log is used to
find the latest archive that loads each table of each feed, and only those rows are written.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripweave.functions.clock import load_time
from tripweave.operators.joins import semi_join, union_by_name
from tripweave.plans.pending import find_unprocessed_archives
from tripweave.schemas import FEED_TABLES, raw_name
from tripweave.sources.archives import (
    ARCHIVE_COLUMNS,
    RELEASE_ORDER,
    UnpackedArchives,
    inspect_members,
    get_latest_releases,
    materialize_records,
    unpack,
)
from tripweave.storage.scratch import materialize
from tripweave.storage.store import TableStore, append, upsert

LOAD_LOG = "load_log"

logger = logging.getLogger(__name__)


def compute_load_outcomes(members: DataFrame) -> DataFrame:
    """Compute each member's load status. Tables after a malformed member are `not_reached`."""
    load_order = F.array_position(F.lit(list(FEED_TABLES)), F.col("table_name"))
    preceding_window = Window.partitionBy("archive_id").orderBy(load_order)
    preceding_window = preceding_window.rowsBetween(Window.unboundedPreceding, -1)
    status = (
        F.when(
            F.max(F.col("status") == "malformed").over(preceding_window), "not_reached"
        )
        .when(F.col("status") == "ok", "loaded")
        .otherwise(F.col("status"))
    )
    is_loaded = F.col("status") == "loaded"
    return members.withColumn("status", status).select(
        *ARCHIVE_COLUMNS,
        "table_name",
        "status",
        F.when(is_loaded, F.col("rows_kept")).alias("rows_loaded"),
        F.when(is_loaded, F.col("rows_dropped")).alias("rows_dropped"),
    )


def get_latest_loads(load_log: DataFrame) -> DataFrame:
    """Return the latest successfully loaded release for each feed and table."""
    return get_latest_releases(
        load_log.filter("status = 'loaded'"), "feed_id", "table_name"
    )


def refresh_raw_tables(store: TableStore, archives: DataFrame) -> None:
    """Load archives not yet in the load log, writing their data and log entries in one commit.

    A late-arriving archive is logged, but overwrites only the tables that no newer archive has
    loaded.
    """
    new_archives = find_unprocessed_archives(archives, store, LOAD_LOG)
    if new_archives is None:
        logger.info("no new archives")
        return
    # Most archives in a backlog are superseded, so compute the log before materializing records.
    is_backlog = new_archives.select(
        F.count("*") > F.count_distinct("feed_id")
    ).first()[0]
    unpacked = None if is_backlog else unpack(new_archives)
    members = (
        unpacked.members if unpacked else materialize(inspect_members(new_archives))
    )
    outcomes = compute_load_outcomes(members)
    load_log = store.read_or_empty(LOAD_LOG, outcomes.schema).unionByName(outcomes)
    loads = materialize(
        get_latest_loads(load_log).join(members, "archive_id", "left_semi")
    )
    unpacked = unpacked or UnpackedArchives(
        members, materialize_records(semi_join(new_archives, loads, "archive_id"))
    )
    loaded_at = load_time()
    changes = {LOAD_LOG: append(outcomes)}
    for table in FEED_TABLES:
        table_loads = loads.filter(F.col("table_name") == table).select(
            "feed_id", "archive_id"
        )
        table_df = unpacked.rows(table, table_loads).withColumn("loaded_at", loaded_at)
        changes[raw_name(table)] = upsert(table_df, table_loads.select("feed_id"))
    store.commit(changes)
    log_statuses(outcomes)


def log_statuses(members: DataFrame) -> None:
    """Log archive counts by table and status."""
    if logger.isEnabledFor(logging.INFO):
        for row in sorted(members.groupBy("table_name", "status").count().collect()):
            logger.info("%s: %s in %d archives", *row)


def build_raw_table_report(store: TableStore) -> DataFrame:
    """Return the latest source archive and current row count for each feed and table."""
    loaded_release = F.when(F.col("status") == "loaded", F.struct(*RELEASE_ORDER))
    source_archives = (
        store.read(LOAD_LOG)
        .groupBy("feed_id", "table_name")
        .agg(F.max(loaded_release)["archive_id"].alias("archive_id"))
    )
    raw_rows = union_by_name(
        store.read(raw_name(table)).select("feed_id", F.lit(table).alias("table_name"))
        for table in FEED_TABLES
    )
    row_counts = raw_rows.groupBy("feed_id", "table_name").agg(
        F.count("*").alias("row_count")
    )
    return source_archives.join(row_counts, ["feed_id", "table_name"], "left").fillna(
        {"row_count": 0}
    )
