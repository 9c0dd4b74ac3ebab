"""Publish tables that consumers can read by catalog name or path, without this library."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tripweave.session import run_concurrently
from tripweave.storage import files

# Readers skip names that begin with an underscore.
DRAFTS = "_drafts"
REPLACED = "_replaced"


def publish_tables(
    tables: Mapping[str, DataFrame], folder: str, schema: str
) -> dict[str, DataFrame]:
    """Publish each table as `<schema>.<name>`, stored as Parquet in `<folder>/<schema>/<name>`.

    All tables are written to a staging folder first, so a failed write leaves the previous version
    intact. Each is then swapped in with two renames. The previous version is retained under
    `_replaced`. Returns the tables as read from their published locations.
    """
    spark = next(iter(tables.values())).sparkSession
    folder = files.make_folder(spark, f"{folder}/{schema}")
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS `{schema}` LOCATION {folder!r}")
    qualified_names = {name: f"`{schema}`.`{name}`" for name in tables}
    for name in filter(spark.catalog.tableExists, qualified_names.values()):
        if spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(f"{name} exists and is not a published table")
    staging = files.OwnedFolder(spark, f"{folder}/{DRAFTS}")
    try:
        writes = [
            partial(df.write.parquet, f"{staging.path}/{n}") for n, df in tables.items()
        ]
        run_concurrently(spark, *writes)
        backup_path = f"{folder}/{REPLACED}/{uuid4().hex}"
        for name, df in tables.items():
            if files.exists(spark, f"{folder}/{name}"):
                files.make_folder(spark, backup_path)
                files.rename(spark, f"{folder}/{name}", f"{backup_path}/{name}")
            files.rename(spark, f"{staging.path}/{name}", f"{folder}/{name}")
            _register_external_table(
                spark, qualified_names[name], f"{folder}/{name}", df
            )
    finally:
        staging.remove()
    return {name: spark.read.parquet(f"{folder}/{name}") for name in tables}


def _register_external_table(
    spark: SparkSession, name: str, path: str, df: DataFrame
) -> None:
    """Create or replace an external table at `path`. Dropping one does not delete its files."""
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.catalog.createTable(name, path, "parquet", df.schema.toNullable())
