"""Reclaim the storage used by superseded rows during a long-running job."""

from __future__ import annotations

import dataclasses
from collections.abc import Iterable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripweave.operators.joins import union_by_name
from tripweave.session import run_concurrently
from tripweave.storage import files
from tripweave.storage.store import TableState, TableStore


class ReclaimStats(NamedTuple):
    """Counts of rows visible to readers, physically deleted, and still in the table's files."""

    live_rows: int
    freed_rows: int
    stored_rows: int


class ReclaimingStore(TableStore):
    """A table store that can vacuum its own superseded writes.

    Folders from other runs, finished or in progress, are never deleted; `unused_folders` lists the
    finished ones. Vacuuming invalidates earlier snapshots that readers may still be using.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        super().__init__(spark, root)
        self._own: dict[str, files.OwnedFolder] = {}

    def reclaim(self, *names: str) -> dict[str, ReclaimStats]:
        """Delete superseded rows from storage and return statistics for each table.

        Live rows that share a write with superseded ones are rewritten and committed first, so they
        stay readable if the job is interrupted. The latest write, usually the largest, is not
        rewritten.
        """
        initial_counts = self._count((name, self._all_files(name)) for name in names)
        to_compact = [
            t for t in map(self._tables.get, names) if any(w.has_keys for w in t.writes)
        ]
        if to_compact:
            compacted = run_concurrently(
                self.spark, *[partial(self._sift, table) for table in to_compact]
            )
            self._record(compacted, self.batch_id)
        for folder in self._own.keys() & self.unused_folders():
            self._own[folder].remove()
            del self._own[folder]
        live, stored = run_concurrently(
            self.spark,
            lambda: self._count((name, self.read(name)) for name in names),
            lambda: self._count((name, self._all_files(name)) for name in names),
        )
        return {
            n: ReclaimStats(live[n], initial_counts[n] - stored[n], stored[n])
            for n in names
        }

    def _sift(self, table: TableState) -> TableState:
        """Compact all writes before the latest upsert into one and return the new table state."""
        last_upsert_index = max(
            i for i, write in enumerate(table.writes) if write.has_keys
        )
        retained = [
            dataclasses.replace(write, has_keys=False)
            for write in table.writes[last_upsert_index:]
        ]
        live_df = self._live(table).filter(
            ~F.col("write_id").isin([w.id for w in retained])
        )
        compacted = self._write(table.with_writes([]), live_df.drop("write_id"), None)
        return table.with_writes([*compacted.writes, *retained])

    def _all_files(self, name: str) -> DataFrame:
        reader = self.spark.read.schema("nothing int").option(
            "recursiveFileLookup", True
        )
        return reader.parquet(f"{self.root}/{name}/rows")

    def _count(self, tables: Iterable[tuple[str, DataFrame]]) -> dict[str, int]:
        return dict(
            union_by_name(
                df.select(F.lit(n).alias("n"), F.count("*")) for n, df in tables
            ).collect()
        )

    def _new_folder(self, parent: str, name: str) -> str:
        folder = files.OwnedFolder(self.spark, parent, name)
        self._own[folder.path] = folder
        return folder.path

    def _merge_recent(self, table: TableState) -> TableState:
        """Defer compaction of keyed tables to `reclaim`, so it can count the superseded rows."""
        return table if table.key_columns else super()._merge_recent(table)
