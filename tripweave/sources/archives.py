"""Parse the CSV members of zipped feed archives into typed tables.

A zip member is not splittable, so a single task decompresses it and emits blocks of records. The
blocks are then repartitioned to distribute the expensive parsing evenly across the cluster,
regardless of the size of any one feed.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tripweave.functions import csv_text
from tripweave.operators.joins import lookup_join
from tripweave.schemas import FEED_TABLES, MEMBER_COLUMNS, member_name
from tripweave.session import shuffle_partitions
from tripweave.sources import zip_io
from tripweave.storage import files, task_files
from tripweave.storage.scratch import materialize

BLOCK_BYTES = 1 << 20

ARCHIVE_COLUMNS = ("archive_id", "feed_id", "published_at", "received_at")

# Sort key that decides which of a feed's archives supersedes another, regardless of arrival time.
RELEASE_ORDER = ("published_at", "archive_id")

_ERROR_STATUSES = ("invalid_archive", "absent", "malformed")
_ZIP_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def slot_columns(tables: Sequence[str] = FEED_TABLES) -> list[str]:
    """Return the column names shared by all tables: slot i holds the i-th loaded column as text."""
    return [
        f"slot_{i}" for i in range(max(len(MEMBER_COLUMNS[table]) for table in tables))
    ]


def read_zip_files(spark: SparkSession, path: str) -> DataFrame:
    """List the zip files at or below `path` as rows of the archive table.

    The feed ID is the parent folder's name and the timestamps are the file's modification time, so
    a file overwritten in place is a new archive. Rows have a `path` instead of `content`, so tasks
    can open files of any size directly.
    """
    files_df = spark.createDataFrame(
        task_files.list_files(files.full_uri(spark, path), ".zip")
    )
    return _as_archives(files_df, F.timestamp_millis("modified_ms"))


def stream_zip_files(spark: SparkSession, path: str, options: dict) -> DataFrame:
    """Streaming version of `read_zip_files`. Spark's file source skips empty files."""
    reader = (
        spark.readStream.options(**options)
        .format("binaryFile")
        .schema(_ZIP_FILE_SCHEMA)
    )
    files_df = reader.load(path, pathGlobFilter="*.zip", recursiveFileLookup=True)
    return _as_archives(files_df, F.col("modificationTime"))


def _as_archives(files_df: DataFrame, modified_at: Column) -> DataFrame:
    return files_df.select(
        F.shiftrightunsigned(F.xxhash64("path", modified_at, "length"), 1).alias(
            "archive_id"
        ),
        F.element_at(F.split("path", "/"), -2).alias("feed_id"),
        modified_at.cast("timestamp_ntz").alias("published_at"),
        modified_at.cast("timestamp_ntz").alias("received_at"),
        "path",
    )


def list_members(archives: DataFrame) -> DataFrame:
    """List each archive's entries and uncompressed sizes, reading only the central directory."""
    entries = _select_content_or_path(archives, "archive_id", "feed_id").mapInArrow(
        zip_io.list_entries, from_arrow_schema(zip_io.ENTRY_SCHEMA)
    )
    is_feed_member = F.col("member").isin(*map(member_name, FEED_TABLES))
    return entries.withColumn("wanted", is_feed_member.eqNullSafe(True))


def wanted_columns() -> Column:
    """Return an array of the column names to load for the row's `table_name`."""
    cases = [
        f"WHEN '{table}' THEN array{tuple(names)}"
        for table, names in MEMBER_COLUMNS.items()
    ]
    return F.expr(f"CASE table_name {' '.join(cases)} END")


def read_headers(archives: DataFrame) -> DataFrame:
    """Read the `column_names` of each feed table member that has a readable header."""
    blocks = _read_archive_blocks(archives, FEED_TABLES, BLOCK_BYTES, header_only=True)
    return blocks.where("header IS NOT NULL").select(
        "archive_id", "table_name", _header_names().alias("column_names")
    )


def read_records(
    archives: DataFrame,
    tables: Sequence[str] = FEED_TABLES,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Read CSV records into `slot_columns` as unquoted strings, mapping fields by header name.

    Returns at least one row per archive and table; placeholder rows have a null `record_number`.
    A `problem` (invalid_archive, absent, malformed) on any row applies to the whole member.
    """
    field_indexes = {
        slot: F.expr(f"int(array_position(column_names, get(wanted, {i}))) - 1")
        for i, slot in enumerate(slot_columns(tables))
    }
    header_error = F.when(F.greatest(*field_indexes) < 0, "malformed")
    records = (
        _read_archive_blocks(archives, tables, block_bytes)
        .repartition("archive_id", "table_name", "first_record")
        .withColumns({"column_names": _header_names(), "wanted": wanted_columns()})
        .withColumns(field_indexes)
        .withColumn("problem", F.coalesce("problem", header_error))
        .select("*", F.posexplode_outer("records").alias("offset", "record"))
        .withColumn("fields", csv_text.split_record(F.col("record")))
    )
    return records.select(
        "archive_id",
        "table_name",
        "problem",
        (F.col("first_record") + F.col("offset")).alias("record_number"),
        *[
            csv_text.unquote(F.get("fields", slot)).alias(slot)
            for slot in field_indexes
        ],
    )


def is_bad_value(slot: str, tables: Sequence[str] = FEED_TABLES) -> Column:
    """Check whether a slot's value is present but invalid for its numeric or date column type."""
    conditions = [
        (F.col("table_name") == table)
        & ~csv_text.is_well_formed(F.col(slot), dtype)
        & csv_text.null_if_missing(slot).isNotNull()
        for table in tables
        for slot_name, dtype in zip(
            slot_columns(tables), MEMBER_COLUMNS[table].values()
        )
        if slot_name == slot and dtype != "string"
    ]
    return reduce(or_, conditions, F.lit(False))


@dataclass(frozen=True)
class UnpackedArchives:
    """Parsed archive records and the status of each member.

    `members` has a row per archive and table: the archive's columns, `table_name`, `status` (ok,
    absent, malformed or invalid_archive), `rows_kept` and `rows_dropped`.
    """

    members: DataFrame
    records: DataFrame

    def usable(self, table: str) -> DataFrame:
        """Return the archives whose member for `table` is present and well-formed."""
        is_usable = (F.col("table_name") == table) & (F.col("status") == "ok")
        return self.members.where(is_usable).select(*ARCHIVE_COLUMNS)

    def rows(self, table: str, archives: DataFrame | None = None) -> DataFrame:
        """Return the typed rows of `table` joined to `archives`, with the archive columns first.

        `archives` is a subset of the usable archives, joined on `archive_id`. It defaults to all
        usable archives with their `feed_id`.
        """
        if archives is None:
            archives = self.usable(table).select("archive_id", "feed_id")
        joined_df = lookup_join(self.parsed(table), archives, "archive_id")
        return joined_df.select(*archives.columns, *MEMBER_COLUMNS[table])

    def parsed(self, table: str) -> DataFrame:
        """Return the typed rows of `table` with `archive_id`, including rows of unusable members."""
        non_empty_df = self.records.where(
            (F.col("table_name") == table) & F.col("kept")
        )
        typed_columns = [
            csv_text.parse(F.col(slot), dtype).alias(name)
            for slot, (name, dtype) in zip(
                slot_columns([table]), MEMBER_COLUMNS[table].items()
            )
        ]
        return non_empty_df.select("archive_id", *typed_columns)


def unpack(
    archives: DataFrame,
    tables: Sequence[str] = FEED_TABLES,
    block_bytes: int = BLOCK_BYTES,
) -> UnpackedArchives:
    """Decompress and parse the archives once.

    Empty values and null markers become null, and all-null records are dropped. One invalid number
    makes its whole member malformed. That is known only after all of the member's blocks are
    parsed, so the records are materialized in a scratch table.
    """
    records = materialize_records(archives, tables, block_bytes)
    return UnpackedArchives(materialize(_summarize_members(archives, records)), records)


def materialize_records(
    archives: DataFrame,
    tables: Sequence[str] = FEED_TABLES,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Materialize the same `records` as `unpack` in a scratch table partitioned by `table_name`."""
    return materialize(
        _validate_records(read_records(archives, tables, block_bytes), tables),
        "table_name",
    )


def inspect_members(archives: DataFrame) -> DataFrame:
    """Return the same `members` summary as `unpack`, without materializing the records."""
    return _summarize_members(
        archives, _validate_records(read_records(archives), FEED_TABLES)
    )


def get_latest_releases(archives: DataFrame, *keys: str) -> DataFrame:
    """Return the `published_at` and `archive_id` of the latest release in each group."""
    latest_df = archives.groupBy(*keys).agg(
        F.max(F.struct(*RELEASE_ORDER)).alias("release")
    )
    return latest_df.select(*keys, "release.*")


def _validate_records(records: DataFrame, tables: Sequence[str]) -> DataFrame:
    """Set missing values to null, report errors in `problem` and flag non-empty rows as `kept`."""
    slots = slot_columns(tables)
    has_bad_value = reduce(or_, (is_bad_value(slot, tables) for slot in slots))
    validated_df = records.withColumns(
        {
            "problem": F.coalesce("problem", F.when(has_bad_value, "malformed")),
            **{slot: csv_text.null_if_missing(slot) for slot in slots},
        }
    )
    non_empty_expr = f"if(record_number IS NULL, NULL, coalesce({', '.join(slots)}) IS NOT NULL) AS kept"
    return validated_df.selectExpr(
        "archive_id", "problem", *slots, non_empty_expr, "table_name"
    )


def _summarize_members(archives: DataFrame, records: DataFrame) -> DataFrame:
    error_exprs = [
        f"if(any(problem = '{status}'), '{status}', NULL)" for status in _ERROR_STATUSES
    ]
    members = records.groupBy("archive_id", "table_name").agg(
        F.expr(f"coalesce({', '.join(error_exprs)}, 'ok') AS status"),
        F.expr("count_if(kept) AS rows_kept"),
        F.expr("count_if(NOT kept) AS rows_dropped"),
    )
    return members.join(archives.select(*ARCHIVE_COLUMNS), "archive_id")


def _header_names() -> Column:
    return F.transform(csv_text.split_record(F.col("header")), csv_text.unquote)


def _read_archive_blocks(
    archives: DataFrame,
    tables: Sequence[str],
    block_bytes: int,
    header_only: bool = False,
) -> DataFrame:
    read_partition = partial(
        zip_io.read_blocks,
        members={table: member_name(table) for table in tables},
        block_bytes=block_bytes,
        header_only=header_only,
    )
    return _select_content_or_path(archives, "archive_id").mapInArrow(
        read_partition, from_arrow_schema(zip_io.BLOCK_SCHEMA)
    )


def _select_content_or_path(archives: DataFrame, *columns: str) -> DataFrame:
    """Select `columns` plus the archive's `content` or `path`, setting the other to null."""
    if "path" not in archives.columns:
        return archives.selectExpr(*columns, "content", "string(NULL) AS path")
    # Path rows are so small that Spark would otherwise process them all in a single task.
    repartitioned_df = archives.repartition(shuffle_partitions(archives.sparkSession))
    return repartitioned_df.selectExpr(*columns, "binary(NULL) AS content", "path")
