"""Export and import feed tables as zipped CSV."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripweave.functions import csv_text
from tripweave.operators.joins import union_by_name
from tripweave.schemas import FEED_TABLES, MEMBER_COLUMNS, member_name
from tripweave.sources import zip_io
from tripweave.sources.archives import unpack, read_zip_files
from tripweave.storage import files


def export_feed(tables: Mapping[str, DataFrame], folder: str) -> int:
    """Write tables as zipped CSV to an empty or new folder and return the number of zip files.

    Each partition is written to its own zip file, without a shuffle.
    """
    spark = next(iter(tables.values())).sparkSession
    if files.glob_paths(spark, f"{folder}/*.zip"):
        raise FileExistsError(f"{folder} already holds zip files")
    lines = union_by_name(_to_csv_lines(table, df) for table, df in tables.items())
    write_partition = partial(
        zip_io.write_archive,
        folder_uri=files.make_folder(spark, folder),
        headers={
            member_name(table): ",".join(MEMBER_COLUMNS[table]) + "\n"
            for table in tables
        },
    )
    return lines.mapInArrow(write_partition, "file_name string").count()


def import_feed(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Read the four tables of a feed that is split across the zip files in `folder`."""
    unpacked = unpack(read_zip_files(spark, folder))
    corrupt_members = unpacked.members.filter(
        "status IN ('invalid_archive', 'malformed')"
    )
    if not corrupt_members.isEmpty():
        raise ValueError(
            f"{folder} holds a damaged part, so the feed would be incomplete"
        )
    return {
        table: unpacked.rows(table).select(*MEMBER_COLUMNS[table])
        for table in FEED_TABLES
    }


def _to_csv_lines(table: str, df: DataFrame) -> DataFrame:
    """Format rows as CSV lines. An empty table yields an empty string so its header is written."""
    values = [
        csv_text.format_value(F.col(name), dtype)
        for name, dtype in MEMBER_COLUMNS[table].items()
    ]
    line = F.concat(csv_text.join_record(values), F.lit("\n"))
    if df.isEmpty():
        df, line = df.sparkSession.range(1), F.lit("")
    return df.select(F.lit(member_name(table)).alias("member"), line.alias("line"))
