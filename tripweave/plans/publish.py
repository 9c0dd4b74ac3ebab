"""Atomic release publishing: a feed's four tables always come from one validated archive."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripweave.functions.clock import load_time
from tripweave.models.staging import drop_null_ids, build_staging_models, staged_name
from tripweave.operators.joins import union_by_name
from tripweave.plans.pending import find_unprocessed_archives
from tripweave.quality.suites import STAGING_TESTS, ModelTests, run_tests
from tripweave.schemas import FEED_TABLES
from tripweave.sources.archives import (
    ARCHIVE_COLUMNS,
    RELEASE_ORDER,
    UnpackedArchives,
    get_latest_releases,
    unpack,
)
from tripweave.storage.scratch import materialize
from tripweave.storage.store import TableStore, append, upsert

VALIDATION_RESULTS = "archive_verdicts"
RELEASE_SCOPE = ("feed_id", "archive_id")


@dataclass(frozen=True)
class ReleaseSelection:
    """Validation results for new archives, the feeds to update, and their new raw tables."""

    verdicts: DataFrame
    feeds: DataFrame
    raw: dict[str, DataFrame]


def select_releases(
    store: TableStore, archives: DataFrame, tests: ModelTests
) -> ReleaseSelection:
    """Validate new archives, and select those that are now their feed's latest passing release."""
    unpacked = unpack(archives)
    results = materialize(validate_archives(unpacked, tests))
    passed = (
        store.read_or_empty(VALIDATION_RESULTS, results.schema)
        .unionByName(results)
        .filter("passed")
    )
    latest = get_latest_releases(passed, "feed_id").select(*RELEASE_SCOPE)
    selected = materialize(latest.join(results, list(RELEASE_SCOPE), "left_semi"))
    loaded_at = load_time()
    raw_tables = {
        t: unpacked.rows(t, selected).withColumn("loaded_at", loaded_at)
        for t in FEED_TABLES
    }
    return ReleaseSelection(results, selected.select("feed_id"), raw_tables)


def validate_archives(unpacked: UnpackedArchives, tests: ModelTests) -> DataFrame:
    """Return each archive with its rejection `reasons`: unusable members and failed staging tests."""
    member_error = F.when(
        F.col("status") != "ok", F.concat_ws(":", "table_name", "status")
    )
    findings = [unpacked.members.select(*ARCHIVE_COLUMNS, member_error.alias("reason"))]
    if tests:
        staged = {
            staged_name(t): drop_null_ids(t, unpacked.rows(t)) for t in FEED_TABLES
        }
        results = run_tests(lambda model, _: staged[model], tests, ["archive_id"])
        reason = F.concat_ws(":", "model", "test", "column_name").alias("reason")
        findings.append(results.filter("NOT passed").select("archive_id", reason))
    metadata_cols = [
        F.max(name).alias(name) for name in ARCHIVE_COLUMNS if name != "archive_id"
    ]
    return (
        union_by_name(findings)
        .groupBy("archive_id")
        .agg(*metadata_cols, F.sort_array(F.collect_list("reason")).alias("reasons"))
        .withColumn("passed", F.size("reasons") == 0)
    )


def publish_validated(
    store: TableStore, archives: DataFrame, tests: ModelTests = STAGING_TESTS
) -> None:
    """Upsert each feed's latest passing release into the staging tables in a single commit."""
    unprocessed = find_unprocessed_archives(archives, store, VALIDATION_RESULTS)
    if unprocessed is None:
        return
    selection = select_releases(store, unprocessed, tests)
    staged = build_staging_models(selection.raw, RELEASE_SCOPE)
    changes = {
        staged_name(table): upsert(df, selection.feeds) for table, df in staged.items()
    }
    store.commit({**changes, VALIDATION_RESULTS: append(selection.verdicts)})


def build_publication_report(store: TableStore) -> DataFrame:
    """Report each feed's published archive, passed and rejected counts, and stop time row count."""
    passed = F.col("passed")
    validation_summary = (
        store.read(VALIDATION_RESULTS)
        .groupBy("feed_id")
        .agg(
            F.max(F.when(passed, F.struct(*RELEASE_ORDER)))["archive_id"].alias(
                "archive_id"
            ),
            F.count_if(passed).alias("passed_archives"),
            F.count_if(~passed).alias("rejected_archives"),
        )
    )
    stop_times = store.read(staged_name("stop_times")).groupBy("feed_id")
    row_counts = stop_times.agg(F.count("*").alias("stop_time_rows"))
    return validation_summary.join(row_counts, "feed_id", "left").fillna(
        {"stop_time_rows": 0}
    )
