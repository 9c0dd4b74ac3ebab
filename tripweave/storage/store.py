"""Output tables with atomic multi-table commits.

Spark's overwrite mode deletes a table before writing the new one, and cannot update two tables
atomically. Here every write goes to a new Parquet folder, and a commit then adds a small manifest
that lists the folders making up each table:

    <root>/_commits/0000000007.json
    <root>/<table>/rows/write_id=<id>/    the rows added by one write
    <root>/<table>/keys/write_id=<id>/    delete keys for the earlier rows that the write replaces

An interrupted run leaves only unreferenced folders. This module never deletes files. Each root
supports one writer at a time and any number of readers.
"""

from __future__ import annotations

import dataclasses
import json
from bisect import bisect_left
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from tripweave.schemas import empty_table
from tripweave.session import run_concurrently
from tripweave.storage import files
from tripweave.storage.scratch import scratch_path

# Minimum number of small writes to compact, so a stream does not accumulate small files.
MERGE_AFTER_WRITES = 8

# Writes of at least this size are compacted only to purge rows that later writes have replaced.
LARGE_WRITE_BYTES = 1 << 30


@dataclass(frozen=True)
class TableChange:
    """A pending change to one table, created by `replace`, `append` or `upsert`."""

    rows: DataFrame
    keeps_old_rows: bool
    replaced_keys: DataFrame | None = None
    by_date: str | None = None


def replace(df: DataFrame, by_date: str | None = None) -> TableChange:
    """Overwrite the table with `df`. `by_date` names a date column to partition by."""
    return TableChange(df, keeps_old_rows=False, by_date=by_date)


def append(df: DataFrame, by_date: str | None = None) -> TableChange:
    """Append `df` to the table, creating the table if it does not exist."""
    return TableChange(df, keeps_old_rows=True, by_date=by_date)


def upsert(df: DataFrame, keys: DataFrame, by_date: str | None = None) -> TableChange:
    """Delete the stored rows that match `keys` using null-safe equality, and insert `df`."""
    return TableChange(df, keeps_old_rows=True, replaced_keys=keys, by_date=by_date)


@dataclass(frozen=True)
class _WriteMetadata:
    id: str
    size_bytes: int
    has_keys: bool


@dataclass(frozen=True)
class TableState:
    """Table metadata recorded in a commit. `columns` maps names to SQL types."""

    name: str
    columns: Mapping[str, str]
    by_date: str | None
    incremental: bool
    key_columns: Sequence[str] = ()
    writes: Sequence[_WriteMetadata] = ()

    def with_writes(self, writes: Sequence[_WriteMetadata]) -> TableState:
        return dataclasses.replace(self, writes=writes)


class TableStore:
    """A snapshot of the tables under one folder, as of opening or this instance's last commit.

    Without a `root`, the tables go to a scratch folder and last as long as the application.
    `version` is the commit number; pass one to read an earlier snapshot. `batch_id` is the last
    committed micro-batch, or -1 if there is none.
    """

    def __init__(
        self, spark: SparkSession, root: str | None = None, version: int | None = None
    ):
        self.spark = spark
        self.root = str(root or scratch_path(spark))
        self.batch_id = -1
        self.version = self._last_version() if version is None else version
        self._tables: dict[str, TableState] = {}
        if self.version:
            self._adopt(
                json.loads(files.read_text(spark, self._commit_file(self.version)))
            )

    @property
    def tables(self) -> list[str]:
        return list(self._tables)

    def read(self, name: str, date_filter: Column | None = None) -> DataFrame:
        """Read a table. A `date_filter` on its `by_date` column prunes partitions."""
        if name not in self._tables:
            raise LookupError(f"no table {name} in {self.root}")
        return self._rows(self._tables[name], date_filter)

    def changed_in(self, name: str) -> int:
        """Return the version that last wrote to a table, or 0 if the table does not exist."""
        return (
            _parse_version(self._tables[name].writes[-1].id)
            if name in self._tables
            else 0
        )

    def is_intact(self, *names: str) -> bool:
        """Return whether the tables' data folders all exist. Older versions may be missing some."""
        folders = [
            f"{n}/rows/write_id={w.id}" for n in names for w in self._tables[n].writes
        ]
        return all(
            files.exists(self.spark, f"{self.root}/{folder}") for folder in folders
        )

    def read_or_empty(self, name: str, schema: StructType) -> DataFrame:
        return (
            self.read(name) if name in self._tables else empty_table(self.spark, schema)
        )

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite one table and return a DataFrame that reads it back."""
        self.commit({name: replace(df)})
        return self.read(name)

    def commit(
        self, changes: Mapping[str, TableChange], batch_id: int | None = None
    ) -> None:
        """Write the changes concurrently, then commit them atomically."""
        updated_tables = run_concurrently(
            self.spark, *[partial(self._apply, *c) for c in changes.items()]
        )
        self._record(updated_tables, self.batch_id if batch_id is None else batch_id)

    def unused_folders(self) -> list[str]:
        """List the folders of superseded and aborted writes, excluding writes in progress."""
        referenced_ids = {
            write.id for table in self._tables.values() for write in table.writes
        }
        folders = files.glob_paths(
            self.spark, f"{self.root}/*/{{rows,keys}}/write_id=*"
        )
        write_ids = {folder: folder.rpartition("=")[2] for folder in folders}
        return [
            f
            for f, w in write_ids.items()
            if w not in referenced_ids and _parse_version(w) <= self.version
        ]

    def _commit_file(self, version: int) -> str:
        return f"{self.root}/_commits/{version:010d}.json"

    def _last_version(self) -> int:
        """Binary search for the latest version. Versions are contiguous, so no listing is needed."""

        def is_missing(version: int) -> bool:
            return not files.exists(self.spark, self._commit_file(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        if upper_bound == 1 and files.glob_paths(
            self.spark, f"{self.root}/_commits/*.json"
        ):
            raise FileNotFoundError(
                f"the first commits in {self.root} have been removed"
            )
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )

    def _record(self, updated_tables: Sequence[TableState], batch_id: int) -> None:
        tables = self._tables | {table.name: table for table in updated_tables}
        manifest = {
            "number": self.version + 1,
            "batch_id": batch_id,
            "tables": [dataclasses.asdict(table) for table in tables.values()],
        }
        files.create_text(
            self.spark, self._commit_file(self.version + 1), json.dumps(manifest)
        )
        self._adopt(manifest)

    def _adopt(self, manifest: dict) -> None:
        self.version, self.batch_id = manifest["number"], manifest["batch_id"]
        self._tables = {
            table["name"]: TableState(**table).with_writes(
                [_WriteMetadata(**w) for w in table["writes"]]
            )
            for table in manifest["tables"]
        }

    def _apply(self, name: str, change: TableChange) -> TableState:
        table = TableState(
            name, dict(change.rows.dtypes), change.by_date, change.keeps_old_rows
        )
        stored = self._tables.get(name, table)
        if (
            stored.incremental or table.incremental
        ) and stored.columns != table.columns:
            raise ValueError(
                f"{name} in {self.root} has other columns; use another folder"
            )
        base = stored if change.keeps_old_rows else table
        return self._merge_recent(self._write(base, change.rows, change.replaced_keys))

    def _write(
        self, table: TableState, df: DataFrame, keys: DataFrame | None
    ) -> TableState:
        """Write rows and delete keys to new folders and return the updated table state."""
        write_id = f"{self.version + 1:010d}-{uuid4().hex[:12]}"
        folder = self._write_folder(table, "rows", write_id, df)
        has_keys = keys is not None and bool(table.writes)
        if has_keys:
            self._write_folder(table, "keys", write_id, keys)
            table = dataclasses.replace(table, key_columns=keys.columns)
        write = _WriteMetadata(write_id, files.size(self.spark, folder), has_keys)
        return table.with_writes([*table.writes, write])

    def _write_folder(
        self, table: TableState, kind: str, write_id: str, df: DataFrame
    ) -> str:
        folder = self._new_folder(
            f"{self.root}/{table.name}/{kind}", f"write_id={write_id}"
        )
        writer = df.write
        if table.by_date in df.columns and len(df.columns) > 1:
            writer = df.hint("rebalance", table.by_date).write.partitionBy(
                table.by_date
            )
        writer.parquet(folder, mode="append")
        return folder

    def _new_folder(self, parent: str, name: str) -> str:
        return f"{parent}/{name}"

    def _merge_recent(self, table: TableState) -> TableState:
        """Compact the longest eligible sequence of most recent writes into a single write."""
        for start in range(len(table.writes)):
            older = table.writes[:start]
            recent = table.writes[start:]
            if _should_compact(recent):
                df = self._rows(table.with_writes(recent))
                keys = self._keys(table, recent)
                keys = None if keys is None else keys.drop("write_id").distinct()
                return self._write(table.with_writes(older), df, keys)
        return table

    def _rows(self, table: TableState, date_filter: Column | None = None) -> DataFrame:
        return self._live(table, date_filter).selectExpr(
            *[f"`{name}`" for name in table.columns]
        )

    def _live(self, table: TableState, date_filter: Column | None = None) -> DataFrame:
        """Return the rows that no later write has replaced, with their `write_id`."""
        df = self._scan(table, "rows", list(table.columns), table.writes)
        keys = self._keys(table, table.writes[1:])
        if date_filter is not None:
            df = df.filter(date_filter)
            if keys is not None and table.by_date in table.key_columns:
                keys = keys.filter(date_filter)
        if keys is not None:
            key_conditions = [
                df[key].eqNullSafe(keys[key]) for key in table.key_columns
            ]
            df = df.join(
                keys, [*key_conditions, df["write_id"] < keys["write_id"]], "left_anti"
            )
        return df

    def _keys(
        self, table: TableState, writes: Sequence[_WriteMetadata]
    ) -> DataFrame | None:
        upsert_writes = [write for write in writes if write.has_keys]
        return (
            self._scan(table, "keys", table.key_columns, upsert_writes)
            if upsert_writes
            else None
        )

    def _scan(
        self,
        table: TableState,
        kind: str,
        columns: Sequence[str],
        writes: Sequence[_WriteMetadata],
    ) -> DataFrame:
        base_path = f"{self.root}/{table.name}/{kind}"
        schema = ", ".join(f"`{name}` {table.columns[name]}" for name in columns)
        reader = self.spark.read.schema(f"{schema}, write_id string").option(
            "basePath", base_path
        )
        return reader.parquet(*[f"{base_path}/write_id={write.id}" for write in writes])


def _parse_version(write_id: str) -> int:
    return int(write_id.partition("-")[0])


def _should_compact(writes: Sequence[_WriteMetadata]) -> bool:
    """Return whether later writes are large enough relative to the first to justify compaction.

    This keeps write amplification logarithmic.
    """
    first, *later = writes
    if first.size_bytes >= LARGE_WRITE_BYTES:
        return (
            sum(write.size_bytes for write in later if write.has_keys)
            >= 2 * first.size_bytes
        )
    has_enough_writes = len(writes) >= MERGE_AFTER_WRITES
    return (
        has_enough_writes
        and sum(write.size_bytes for write in later) >= first.size_bytes
    )
