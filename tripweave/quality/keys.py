"""Key audits: referential integrity, duplicate keys and join fan-out in the wide fact table."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripweave.operators.joins import (
    deduplicate_with_counts,
    lookup_join,
    sum_across_tables,
    union_by_name,
)
from tripweave.schemas import FEED_COLUMNS, raw_name
from tripweave.storage.scratch import materialize_all
from tripweave.timetable.calls import count_calls_per_trip

# Maps each entity to its (parent table, referencing child table).
FOREIGN_KEYS = {
    "route": ("routes", "trips"),
    "trip": ("trips", "stop_times"),
    "stop": ("stops", "stop_times"),
}
PRIMARY_KEYS = {
    "routes": ("route_id",),
    "stops": ("stop_id",),
    "trips": ("trip_id",),
    "stop_times": ("trip_id", "stop_sequence"),
}


def find_orphan_keys(staged_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Find orphaned foreign keys (`unknown_*`) and unreferenced primary keys (`unused_*`)."""

    def select_ids(table: str, entity: str, count_col: str) -> DataFrame:
        ids = staged_tables[table].selectExpr(
            f"{entity}_id AS record_id", f"1 AS {count_col}"
        )
        return ids.filter("record_id IS NOT NULL")

    return union_by_name(
        sum_across_tables(
            ["record_id"],
            select_ids(parent, entity, "defined"),
            select_ids(child, entity, "used"),
        )
        .filter("defined = 0 OR used = 0")
        .selectExpr(
            f"if(defined = 0, 'unknown_{entity}', 'unused_{entity}') AS finding",
            "record_id",
            "defined + used AS row_count",
        )
        for entity, (parent, child) in FOREIGN_KEYS.items()
    )


def find_duplicate_keys(raw_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each duplicate primary key with its total and distinct row counts.

    Only IDs are shuffled for the whole table. Full rows are compared only for IDs with duplicates.
    """

    def find_duplicate_ids(table: str) -> DataFrame:
        if table == "stop_times":
            return (
                count_calls_per_trip(raw_tables[table])
                .filter("numbered_rows > calls")
                .select("trip_id")
            )
        return (
            deduplicate_with_counts(raw_tables[table], *PRIMARY_KEYS[table])
            .filter("copies > 1")
            .drop("copies")
        )

    def count_variants(table: str, ids: DataFrame) -> DataFrame:
        id_col, *other_key_cols = PRIMARY_KEYS[table]
        candidates = lookup_join(
            raw_tables[table].dropna(subset=PRIMARY_KEYS[table]),
            ids,
            id_col,
            "left_semi",
        )
        group_cols = F.lit(raw_name(table)).alias("table_name"), F.col(id_col).alias(
            "record_id"
        )
        return (
            deduplicate_with_counts(candidates, *FEED_COLUMNS[table])
            .groupBy(*group_cols, *other_key_cols)
            .agg(F.sum("copies").alias("row_count"), F.count("*").alias("variants"))
            .filter("row_count > 1")
        )

    duplicates = union_by_name(
        map(
            count_variants,
            PRIMARY_KEYS,
            materialize_all(*map(find_duplicate_ids, PRIMARY_KEYS)),
        )
    )
    return duplicates.select(
        "table_name", "record_id", "stop_sequence", "row_count", "variants"
    )


def audit_join_fanout(
    routes: DataFrame, stops: DataFrame, trips: DataFrame, stop_times: DataFrame
) -> DataFrame:
    """Find trips with more fact rows than stop times, and flag which duplicate keys are the cause.

    Fact row counts are derived from per-key counts, so the audit stays cheap even when the full
    join would explode.
    """

    def with_key_counts(
        df: DataFrame, dimension_df: DataFrame, join_key: str
    ) -> DataFrame:
        duplicate_counts = deduplicate_with_counts(dimension_df, join_key).filter(
            "copies > 1"
        )
        return lookup_join(df, duplicate_counts, join_key, "left").fillna({"copies": 1})

    stop_fanout = (
        with_key_counts(stop_times, stops, "stop_id")
        .groupBy("trip_id")
        .agg(
            F.count("*").alias("staged_rows"), F.sum("copies").alias("rows_with_stops")
        )
    )
    trip_fanout = (
        with_key_counts(trips, routes, "route_id")
        .groupBy("trip_id")
        .agg(F.count("*").alias("trip_rows"), F.sum("copies").alias("rows_with_routes"))
        .filter("rows_with_routes > 1")
    )
    return (
        stop_fanout.join(trip_fanout, "trip_id", "left")
        .fillna({"trip_rows": 1, "rows_with_routes": 1})
        .selectExpr(
            "trip_id",
            "staged_rows",
            "rows_with_stops * rows_with_routes AS fact_rows",
            "rows_with_stops > staged_rows AS repeated_stop",
            "trip_rows > 1 AS repeated_trip",
            "rows_with_routes > trip_rows AS repeated_route",
        )
        .filter("fact_rows > staged_rows")
    )
