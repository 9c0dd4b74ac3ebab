"""Backfill of history tables, each holding one record type from every release of every feed."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tripweave.plans.refresh import log_statuses
from tripweave.sources.archives import ARCHIVE_COLUMNS, unpack
from tripweave.storage.store import TableStore, upsert


def backfill(store: TableStore, archives: DataFrame, table: str) -> DataFrame:
    """Upsert one member of every archive into `all_<table>`, and return that table.

    Rows previously loaded from the same archives are replaced. Archives with no usable member are
    recorded, with the reason, in `archives_without_<table>`.
    """
    unpacked = unpack(archives, [table])
    archive_ids = unpacked.members.select("archive_id")
    skipped = unpacked.members.filter("status <> 'ok'").select(
        *ARCHIVE_COLUMNS, "status"
    )
    store.commit(
        {
            f"all_{table}": upsert(unpacked.rows(table), archive_ids),
            f"archives_without_{table}": upsert(skipped, archive_ids),
        }
    )
    log_statuses(unpacked.members)
    return store.read(f"all_{table}")
