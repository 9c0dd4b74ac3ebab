"""Filtering of archives by metadata, before any of their content is read."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripweave.storage.scratch import materialize_with_metric
from tripweave.storage.store import TableStore


def find_unprocessed_archives(
    archives: DataFrame, store: TableStore, log_table: str
) -> DataFrame | None:
    """Return the archives not yet recorded in `log_table`, or None if there are none."""
    if log_table not in store.tables:
        return archives
    return _filter_archives(archives, store.read(log_table), "left_anti")


def find_listed_archives(
    archives: DataFrame, archive_ids: DataFrame
) -> DataFrame | None:
    """Return the archives whose `archive_id` is in `archive_ids`, or None if there are none."""
    return _filter_archives(archives, archive_ids, "left_semi")


def _filter_archives(
    archives: DataFrame, archive_ids: DataFrame, how: str
) -> DataFrame | None:
    metadata = archives.select("archive_id", "received_at")
    selected, min_received_at = materialize_with_metric(
        metadata.join(archive_ids.select("archive_id"), "archive_id", how),
        F.min("received_at").cast("string"),
    )
    if min_received_at is None:
        return None
    # The timestamp predicate is pushed down to the scan, skipping files with only older archives.
    recent = archives.filter(
        F.col("received_at") >= F.lit(min_received_at).cast("timestamp_ntz")
    )
    return recent.join(selected.select("archive_id"), "archive_id", "left_semi")
