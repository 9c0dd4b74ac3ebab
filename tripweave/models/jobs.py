"""Jobs that build the staging views and mart tables for a single feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripweave.models import marts
from tripweave.models.staging import (
    register_staging_views,
    read_staged,
    build_staging_model,
    staged_name,
)
from tripweave.operators.joins import union_by_name
from tripweave.quality.profile import profile_columns
from tripweave.schemas import FEED_TABLES, raw_name
from tripweave.sources.dataset import Dataset, Source
from tripweave.storage.editions import publish_tables
from tripweave.storage.scratch import scratch_path
from tripweave.storage.store import TableStore, replace


def build_models(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Build the four staging views and six mart tables, and return their row counts.

    The marts replace their previous versions in a single commit, once all six are written.
    """
    staged = read_staged(spark, source)
    register_staging_views(staged)
    tables = marts.all_marts(staged)
    store = TableStore(spark, output_dir)
    store.commit({name: replace(df) for name, df in tables.items()})
    models = [(staged_name(table), "view", df) for table, df in staged.items()]
    models += [(name, "table", store.read(name)) for name in tables]
    return union_by_name(
        df.select(
            F.lit(name).alias("model"),
            F.lit(materialization).alias("materialized"),
            F.count("*").alias("row_count"),
        )
        for name, materialization, df in models
    )


def publish_marts(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    schema: str = "analytics",
) -> DataFrame:
    """Publish the six marts for downstream tools as Parquet directories and tables in `schema`.

    Paths are stable across versions. Return a profile of the published data, with row, non-null
    and distinct counts per mart and column.
    """
    tables = marts.all_marts(read_staged(spark, source))
    published = publish_tables(tables, output_dir or scratch_path(spark), schema)
    return profile_columns(published).selectExpr(
        "table_name AS mart", "column_name", "row_count", "filled", "distinct_values"
    )


def republish_marts(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    schema: str = "analytics",
) -> DataFrame:
    """Run `publish_marts` twice to check that overwriting a version works on new storage."""
    publish_dir = output_dir or scratch_path(spark)
    publish_marts(spark, source, publish_dir, schema)
    return publish_marts(spark, source, publish_dir, schema)


def stg_routes(spark: SparkSession, source: Source) -> DataFrame:
    """Register routes with a non-null ID as the `stg_routes` view."""
    return _create_staging_view(spark, source, "routes")


def stg_stops(spark: SparkSession, source: Source) -> DataFrame:
    """Register stops with a non-null ID as the `stg_stops` view."""
    return _create_staging_view(spark, source, "stops")


def stg_trips(spark: SparkSession, source: Source) -> DataFrame:
    """Register trips with a non-null ID as the `stg_trips` view."""
    return _create_staging_view(spark, source, "trips")


def stg_stop_times(spark: SparkSession, source: Source) -> DataFrame:
    """Register stop times with non-null trip and stop IDs as the `stg_stop_times` view."""
    return _create_staging_view(spark, source, "stop_times")


def fct_trip_stops(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Write the denormalized fact table, which supports timetable queries without further joins.

    It has one row per stop time, with stop, trip and route attributes (null if unmatched).
    Duplicate IDs fan out into multiple rows.
    """
    mart = marts.build_trip_stops(**read_staged(spark, source))
    return TableStore(spark, output_dir).save("fct_trip_stops", mart)


def fct_stops_per_route(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Write distinct stop and trip counts per route name, based on stop times.

    Stop times with no matching trip or route are grouped under null names. Routes without stop
    times are excluded.
    """
    mart = marts.build_stops_per_route(
        **read_staged(spark, source, "routes", "trips", "stop_times")
    )
    return TableStore(spark, output_dir).save("fct_stops_per_route", mart)


def fct_busiest_routes(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Write trip, stop and stop event counts and average stops per trip by route name and type.

    Routes with the same names and type are merged. Unlike `fct_stops_per_route`, this includes
    routes without trips and trips without stop times.
    """
    mart = marts.busiest_routes(
        **read_staged(spark, source, "routes", "trips", "stop_times")
    )
    return TableStore(spark, output_dir).save("fct_busiest_routes", mart)


def fct_stop_popularity(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Write the visit count, route count, earliest arrival and latest departure per stop.

    Unvisited stops are included with zero counts. Times are compared as strings; use
    `stop_service_span` for a chronological comparison.
    """
    mart = marts.build_stop_popularity(
        **read_staged(spark, source, "stops", "trips", "stop_times")
    )
    return TableStore(spark, output_dir).save("fct_stop_popularity", mart)


def fct_route_type_summary(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Write distinct route and route name counts per transit mode.

    There is one row per route type code, so several rows may be labelled `Unknown`.
    """
    mart = marts.build_route_type_summary(**read_staged(spark, source, "routes"))
    return TableStore(spark, output_dir).save("fct_route_type_summary", mart)


def fct_direction_analysis(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Write distinct trip and stop counts per route name, direction and headsign.

    This shows a route's branches and any imbalance between its directions. Trips with a null
    direction are excluded.
    """
    mart = marts.build_direction_analysis(
        **read_staged(spark, source, "routes", "trips", "stop_times")
    )
    return TableStore(spark, output_dir).save("fct_direction_analysis", mart)


def top_five_busiest_routes(spark: SparkSession, source: Source) -> DataFrame:
    """Rank the top five route names by trip count, breaking ties by name and type."""
    return marts.rank_top_routes(
        **read_staged(spark, source, "routes", "trips", "stop_times"), count=5
    )


def run_sql(
    spark: SparkSession, source: Source, statement: str = "SHOW VIEWS"
) -> DataFrame:
    """Run Spark SQL over the input tables, the staging views and every stored table."""
    tables = Dataset.open(spark, source).find_all()
    for table in FEED_TABLES:
        raw_df = tables.get(raw_name(table))
        if raw_df is not None:
            scope = ["feed_id"] if "feed_id" in raw_df.columns else []
            tables.setdefault(
                staged_name(table), build_staging_model(table, raw_df, scope)
            )
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(statement)


def _create_staging_view(spark: SparkSession, source: Source, table: str) -> DataFrame:
    staged = read_staged(spark, source, table)
    register_staging_views(staged)
    return staged[table]
