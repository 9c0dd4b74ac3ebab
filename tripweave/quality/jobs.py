"""Jobs that test the models and audit the raw tables and the delivered archives."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripweave.functions.geo import DEFAULT_REGION, Region
from tripweave.models.marts import count_trip_stop_values, build_mart
from tripweave.models.staging import read_staged, staged_name
from tripweave.quality import deliveries, keys, quarantine
from tripweave.quality.checks import ROW_WEIGHT, Check
from tripweave.quality.profile import profile_feed_columns
from tripweave.quality.suites import (
    CITY_BOUNDS,
    MODEL_TESTS,
    SizeBounds,
    ModelReader,
    ModelTests,
    Suite,
    build_expectation_suites,
    run_suites,
    run_tests,
    summarize_suites,
)
from tripweave.sources.archives import list_members
from tripweave.sources.dataset import Dataset, Source
from tripweave.storage.store import TableStore, upsert


def model_column_tests(
    spark: SparkSession, source: Source, tests: ModelTests = MODEL_TESTS
) -> DataFrame:
    """Run the declared not-null and uniqueness tests on the models.

    All tests run even if some fail. On failure the CLI exits with status 1; in Python, pass the
    result to `suites.require_passed`.
    """
    return run_tests(_make_model_reader(spark, source), tests)


def expectation_results(
    spark: SparkSession,
    source: Source,
    bounds: SizeBounds = CITY_BOUNDS,
    region: Region = DEFAULT_REGION,
    suites: Sequence[Suite] | None = None,
) -> DataFrame:
    """Validate the models against expectations and count the failing rows.

    `bounds` and `region` configure the default suites; pass `suites` to override them. Failed
    expectations are reported without raising an error.
    """
    return run_suites(
        _make_model_reader(spark, source),
        suites or build_expectation_suites(bounds, region),
    )


def expectation_suite_summary(
    spark: SparkSession,
    source: Source,
    bounds: SizeBounds = CITY_BOUNDS,
    region: Region = DEFAULT_REGION,
    suites: Sequence[Suite] | None = None,
) -> DataFrame:
    """Report the pass count and failed expectations for each suite.

    This summarizes `expectation_results` to one row per suite.
    """
    return summarize_suites(expectation_results(spark, source, bounds, region, suites))


def orphan_references(spark: SparkSession, source: Source) -> DataFrame:
    """Find orphaned foreign keys and unreferenced primary keys.

    Orphaned foreign keys explain the nulls in the wide fact table. Each row contains the finding,
    such as `unknown_stop` or `unused_route`, the ID and the number of staged rows with that ID.
    """
    return keys.find_orphan_keys(read_staged(spark, source))


def duplicate_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Find duplicate primary keys in the raw tables.

    Each row contains the key, its row count and its distinct row count (`variants`). One variant
    means exact duplicates that are safe to drop; more mean conflicting records.
    """
    return keys.find_duplicate_keys(Dataset.open(spark, source).feed())


def join_fanout_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Explain why the wide fact table has more rows than there are stop times.

    Returns one row per affected trip, with both counts and flags showing whether a duplicate stop,
    trip or route caused the fan-out.
    """
    return keys.audit_join_fanout(**read_staged(spark, source))


def quarantine_stop_times(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Quarantine invalid stop times and return them with the rejection reason.

    The reason is the first match among `null_key`, `unknown_trip`, `unknown_stop`, `bad_time` and
    `repeated_key`. The tables `clean_stop_times` and `quarantined_stop_times` are written only if
    their combined row count matches the input.
    """
    dataset = Dataset.open(spark, source)
    store = TableStore(spark, output_dir)
    quarantine.split_stop_times(store, dataset.stops, dataset.trips, dataset.stop_times)
    return store.read(quarantine.QUARANTINE)


def raw_column_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Compute exact column statistics for the raw tables, as a first look at a new feed.

    `top_value_rows`, the row count of the most frequent value, indicates how skewed a join on the
    column would be.
    """
    return profile_feed_columns(Dataset.open(spark, source).feed()).select(
        F.concat(F.lit("raw_"), "table_name").alias("table_name"),
        "column_name",
        "row_count",
        (F.col("row_count") - F.col("filled")).alias("null_count"),
        "distinct_values",
        "top_value_rows",
        "max_length",
    )


def archive_members(spark: SparkSession, source: Source) -> DataFrame:
    """List each archive's members, their uncompressed sizes and whether the loader reads them.

    An invalid or empty zip file produces one row with no member.
    """
    return list_members(Dataset.open(spark, source).archives)


def archive_header_drift(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each member's header with the expected columns and the feed's previous header.

    This detects missing or renamed columns, which the loader silently fills with nulls.
    Returns one row per archive and member.
    """
    return deliveries.detect_header_drift(Dataset.open(spark, source).archives)


def load_value_faults(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Write values that fail a load or are parsed as null to `rejected_values`.

    Each row identifies the archive, member, record and column, so the issue can be reported to the
    publisher.
    """
    archives = Dataset.open(spark, source).archives
    store = TableStore(spark, output_dir)
    invalid_values = deliveries.find_invalid_values(archives)
    store.commit(
        {"rejected_values": upsert(invalid_values, archives.select("archive_id"))}
    )
    return store.read("rejected_values")


def _make_model_reader(spark: SparkSession, source: Source) -> ModelReader:
    """Return a reader that uses a stored mart if available, or computes what the checks need."""
    dataset = Dataset.open(spark, source)
    staged_tables = read_staged(spark, dataset)
    views = {staged_name(table): df for table, df in staged_tables.items()}

    def read_model(name: str, checks: Sequence[Check]) -> DataFrame:
        existing_df = views[name] if name in views else dataset.find(name)
        if existing_df is not None:
            return existing_df
        if name == "fct_trip_stops":
            checked_cols = {check.column for check in checks} - {"*"}
            null_check_only_cols = checked_cols - {
                check.column for check in checks if check.kind != "not_null"
            }
            value_counts = count_trip_stop_values(
                staged_tables, checked_cols, null_check_only_cols
            )
            return value_counts.withColumnRenamed("copies", ROW_WEIGHT)
        return build_mart(name, staged_tables)

    return read_model
