"""Explicit schemas for all input tables. Schemas are never inferred from files."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# The GTFS columns that are loaded from a feed, per table, with the tables in load order.
FEED_COLUMNS = {
    "routes": {
        "route_id": "string",
        "agency_id": "string",
        "route_short_name": "string",
        "route_long_name": "string",
        "route_type": "string",
    },
    "stops": {
        "stop_id": "string",
        "stop_name": "string",
        "stop_lat": "double",
        "stop_lon": "double",
    },
    "trips": {
        "route_id": "string",
        "service_id": "string",
        "trip_id": "string",
        "trip_headsign": "string",
        "direction_id": "string",
    },
    "stop_times": {
        "trip_id": "string",
        "arrival_time": "string",
        "departure_time": "string",
        "stop_id": "string",
        "stop_sequence": "int",
    },
}
FEED_TABLES = tuple(FEED_COLUMNS)

WEEKDAYS = (
    "monday",
    "tuesday",
    "wednesday",
    "thursday",
    "friday",
    "saturday",
    "sunday",
)

# The GTFS columns of the two calendar files, which only the full-feed loader reads.
CALENDAR_COLUMNS = {
    "calendar": {
        "service_id": "string",
        **dict.fromkeys(WEEKDAYS, "string"),
        "start_date": "date",
        "end_date": "date",
    },
    "calendar_dates": {
        "service_id": "string",
        "date": "date",
        "exception_type": "string",
    },
}
MEMBER_COLUMNS = FEED_COLUMNS | CALENDAR_COLUMNS


def raw_name(table: str) -> str:
    return f"raw_{table}"


def member_name(table: str) -> str:
    """Return the file name for `table` inside a feed archive."""
    return f"{table}.txt"


def _to_ddl(columns: Mapping[str, str]) -> str:
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())


_UPDATES_DDL = (
    "update_id bigint, trip_id string, service_date date, stop_id string, stop_sequence int, "
    "vehicle_id string, schedule_relationship string, arrival_delay int, "
    "reported_at timestamp_ntz, received_at timestamp_ntz"
)

SCHEMAS = {
    **{
        raw_name(table): _to_ddl({**columns, "loaded_at": "timestamp_ntz"})
        for table, columns in FEED_COLUMNS.items()
    },
    "service_calendar": _to_ddl(CALENDAR_COLUMNS["calendar"]),
    "service_exceptions": "service_id string, service_date date, exception_type string",
    "trip_updates": _UPDATES_DDL,
    "corridor_updates": _UPDATES_DDL,
    "feed_archives": (
        "archive_id bigint, feed_id string, published_at timestamp_ntz, "
        "received_at timestamp_ntz, content binary"
    ),
}


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame with `schema` that the optimizer prunes from joins and unions."""
    null_columns = [
        F.lit(None).cast(field.dataType).alias(field.name) for field in schema
    ]
    return spark.range(1).select(*null_columns).limit(0)


def literal_table(spark: SparkSession, rows: Sequence[tuple], ddl: str) -> DataFrame:
    """Create a small DataFrame from literals in the query plan, avoiding a Python worker."""
    schema = StructType.fromDDL(ddl)
    if not rows:
        return empty_table(spark, schema)
    structs = [F.struct(*map(F.lit, row)).cast(schema) for row in rows]
    return spark.range(1, numPartitions=1).select(F.inline(F.array(*structs)))
