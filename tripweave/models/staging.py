"""Staging models: raw rows with non-null IDs. Nothing is trimmed or deduplicated."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from tripweave.schemas import FEED_TABLES, raw_name
from tripweave.sources.dataset import Dataset, Source

# The columns of each staging model, and the ID columns that must be non-null.
STAGED_COLUMNS = {
    "routes": ("route_id", "route_short_name", "route_long_name", "route_type"),
    "stops": ("stop_id", "stop_name", "stop_lat", "stop_lon"),
    "trips": ("trip_id", "route_id", "service_id", "trip_headsign", "direction_id"),
    "stop_times": (
        "trip_id",
        "stop_id",
        "stop_sequence",
        "arrival_time",
        "departure_time",
    ),
}
REQUIRED_IDS = {
    "routes": ("route_id",),
    "stops": ("stop_id",),
    "trips": ("trip_id",),
    "stop_times": ("trip_id", "stop_id"),
}


def staged_name(table: str) -> str:
    return f"stg_{table}"


def drop_null_ids(table: str, raw_df: DataFrame) -> DataFrame:
    """Drop rows with a null in any required ID column."""
    return raw_df.filter(
        " AND ".join(f"{name} IS NOT NULL" for name in REQUIRED_IDS[table])
    )


def build_staging_model(
    table: str, raw_df: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Build the staging model for a raw table, keeping any `scope` columns such as `feed_id`."""
    return drop_null_ids(table, raw_df).select(
        *scope, *STAGED_COLUMNS[table], "loaded_at"
    )


def build_staging_models(
    raw_tables: Mapping[str, DataFrame], scope: Sequence[str] = ()
) -> dict[str, DataFrame]:
    """Build a staging model per raw table. Input and output are keyed by unprefixed table name."""
    return {
        table: build_staging_model(table, df, scope) for table, df in raw_tables.items()
    }


def read_staged(
    spark: SparkSession, source: Source, *tables: str
) -> dict[str, DataFrame]:
    """Read the given staging models (default: all four), using raw tables if not published."""
    dataset = Dataset.open(spark, source)
    resolve_name = (
        raw_name if dataset.find(staged_name("routes")) is None else staged_name
    )
    return build_staging_models(
        {table: dataset.table(resolve_name(table)) for table in tables or FEED_TABLES}
    )


def register_staging_views(staged: Mapping[str, DataFrame]) -> None:
    """Register each staging model as a temporary view named `stg_<table>`."""
    for table, df in staged.items():
        df.createOrReplaceTempView(staged_name(table))
