"""The scheduled pipeline from archives to marts, for any number of feeds.

Each stage derives its pending work from the stored tables and ends in a single commit, so a run
can be interrupted at any point and safely restarted.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator, Mapping, Sequence
from time import sleep

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripweave.functions.clock import load_time
from tripweave.models.marts import all_marts
from tripweave.models.staging import register_staging_views, build_staging_models
from tripweave.operators.joins import lookup_join, semi_join, union_by_name
from tripweave.plans.pending import find_listed_archives
from tripweave.plans.refresh import LOAD_LOG, get_latest_loads, refresh_raw_tables
from tripweave.schemas import FEED_TABLES, literal_table, raw_name
from tripweave.sources.archives import ARCHIVE_COLUMNS, RELEASE_ORDER, unpack
from tripweave.storage.scratch import materialize_all, materialize_with_metric
from tripweave.storage.store import TableStore, append, upsert

MODEL_INPUTS = "model_inputs"
STAGE_OUTCOMES = "stage_outcomes"
RETRY_DELAY_S = 300.0

_INPUT_KEYS = ("feed_id", "table_name", "archive_id")

logger = logging.getLogger(__name__)


def run_weekly(store: TableStore, archives: DataFrame, retry_delay_s: float) -> None:
    """Refresh the raw tables, then rebuild the marts of the feeds whose load succeeded."""
    stages = {
        "load": lambda: refresh_raw_tables(store, archives),
        "models": lambda: rebuild_models(store, archives),
    }
    run_stages(store, stages, retry_delay_s)


def run_stages(
    store: TableStore,
    stages: Mapping[str, Callable[[], str | None]],
    retry_delay_s: float,
) -> None:
    """Run the stages in order, retrying each once on failure, and record every attempt's outcome.

    A stage that could not finish all its work returns the reason and is recorded as `incomplete`.
    """
    started_at = load_time()
    outcomes = []

    def run_attempt(name: str, attempt: int) -> None:
        try:
            incomplete_reason = stages[name]() or None
        except Exception as error:
            logger.exception("stage %s failed in attempt %d", name, attempt)
            outcomes.append((name, attempt, "failed", repr(error)))
            raise
        if incomplete_reason:
            logger.warning("stage %s is incomplete: %s", name, incomplete_reason)
        else:
            logger.info("stage %s succeeded in attempt %d", name, attempt)
        outcomes.append(
            (
                name,
                attempt,
                "incomplete" if incomplete_reason else "succeeded",
                incomplete_reason,
            )
        )

    try:
        for name in stages:
            try:
                run_attempt(name, 1)
            except Exception:
                sleep(retry_delay_s)
                run_attempt(name, 2)
    finally:
        outcomes_df = literal_table(
            store.spark,
            outcomes,
            "stage string, attempt int, outcome string, error string",
        )
        store.commit(
            {
                STAGE_OUTCOMES: append(
                    outcomes_df.withColumn("run_started_at", started_at)
                )
            }
        )


def model_inputs(log: DataFrame) -> DataFrame:
    """Return the source archive of each feed and table as of the feed's last successful load."""
    all_succeeded = F.every(F.col("status").isin("loaded", "absent")).alias("sound")
    successful_archives = (
        log.groupBy(*ARCHIVE_COLUMNS).agg(all_succeeded).filter("sound")
    )
    release = F.struct(*RELEASE_ORDER)
    last_success = successful_archives.groupBy("feed_id").agg(
        F.max(release).alias("last_success")
    )
    log_as_of_success = lookup_join(log, last_success, "feed_id").filter(
        release <= F.col("last_success")
    )
    return get_latest_loads(log_as_of_success).select(*_INPUT_KEYS)


def rebuild_models(store: TableStore, archives: DataFrame) -> str | None:
    """Register the staging views and rebuild the marts of the feeds whose inputs have changed.

    If a feed's inputs are no longer available, it keeps its old marts and the reason is returned.
    """
    register_staging_views(
        build_staging_models(
            {t: store.read(raw_name(t)) for t in FEED_TABLES}, ["feed_id"]
        )
    )
    unbuildable_feed_id = F.when(~F.col("buildable"), F.col("feed_id"))
    inputs, (buildable_count, versions, first_unbuildable_feed) = (
        materialize_with_metric(
            _find_changed_inputs(store, archives),
            F.struct(
                F.count_if("buildable"),
                F.collect_set("version"),
                F.min(unbuildable_feed_id),
            ),
        )
    )
    if buildable_count or MODEL_INPUTS not in store.tables:
        inputs = inputs.filter("buildable")
        raw_tables = _read_input_rows(
            store, versions or [store.version], archives, inputs
        )
        marts = all_marts(build_staging_models(raw_tables, ["feed_id"]), ["feed_id"])
        rebuilt_tables = {**marts, MODEL_INPUTS: inputs.select(*_INPUT_KEYS)}
        feeds = inputs.select("feed_id").distinct()
        store.commit({name: upsert(df, feeds) for name, df in rebuilt_tables.items()})
    if first_unbuildable_feed is None:
        return None
    return f"feeds such as {first_unbuildable_feed} keep their old marts, as an archive is gone"


def _iter_loaded_versions(store: TableStore) -> Iterator[TableStore]:
    """Yield the current snapshot, then the one before each load since the last mart build."""
    last_build_version = store.changed_in(MODEL_INPUTS)
    while LOAD_LOG in store.tables and store.is_intact(
        LOAD_LOG, *map(raw_name, FEED_TABLES)
    ):
        yield store
        if store.changed_in(LOAD_LOG) < last_build_version:
            return
        store = TableStore(store.spark, store.root, store.changed_in(LOAD_LOG) - 1)


def _find_changed_inputs(store: TableStore, archives: DataFrame) -> DataFrame:
    """Return the `model_inputs` of the feeds whose marts are stale.

    `version` is the latest store version in which a raw table contained the input. A feed is
    `buildable` if each of its inputs has such a version or can be re-read from its archive.
    """
    required_inputs = model_inputs(store.read(LOAD_LOG))
    if MODEL_INPUTS in store.tables:
        changed_inputs = required_inputs.join(
            store.read(MODEL_INPUTS), list(_INPUT_KEYS), "left_anti"
        )
        required_inputs = semi_join(required_inputs, changed_inputs, "feed_id")
    loads = union_by_name(
        get_latest_loads(snapshot.read(LOAD_LOG)).withColumn(
            "version", F.lit(snapshot.version)
        )
        for snapshot in _iter_loaded_versions(store)
    )
    latest_versions = loads.groupBy(*_INPUT_KEYS).agg(F.max("version").alias("version"))
    retained_archives = archives.selectExpr("archive_id", "0 AS kept")
    input_sources = required_inputs.join(
        latest_versions, list(_INPUT_KEYS), "left"
    ).join(retained_archives, "archive_id", "left")
    is_available = F.coalesce("version", "kept").isNotNull()
    is_buildable = F.every(is_available).over(Window.partitionBy("feed_id"))
    return input_sources.select(
        *_INPUT_KEYS, "version", is_buildable.alias("buildable")
    )


def _read_input_rows(
    store: TableStore, versions: Sequence[int], archives: DataFrame, inputs: DataFrame
) -> dict[str, DataFrame]:
    """Read the raw rows referenced by `inputs`, keyed by table name.

    Most are in the current raw tables. Where a later archive overwrote a table and then failed,
    they are read from an earlier version or, if they were never stored, from the source archive.
    """

    def get_archive_keys(inputs_df: DataFrame, table: str) -> DataFrame:
        return inputs_df.filter(F.col("table_name") == table).select(
            "feed_id", "archive_id"
        )

    def read_snapshot_rows(snapshot: TableStore, table: str) -> DataFrame:
        archive_keys = get_archive_keys(
            inputs.filter(F.col("version") == snapshot.version), table
        )
        return lookup_join(
            snapshot.read(raw_name(table)),
            archive_keys,
            ["feed_id", "archive_id"],
            "left_semi",
        )

    snapshots = [TableStore(store.spark, store.root, version) for version in versions]
    raw_tables = {
        table: union_by_name(
            read_snapshot_rows(snapshot, table) for snapshot in snapshots
        )
        for table in FEED_TABLES
    }
    missing_inputs = inputs.filter("version IS NULL")
    archives_to_reread = find_listed_archives(archives, missing_inputs)
    if archives_to_reread is None:
        return raw_tables
    # Skip the last table: any archive that loads it has succeeded, so a failed one cannot replace it.
    tables = FEED_TABLES[:-1]
    unpacked = unpack(archives_to_reread, tables)
    restored_dfs = [
        union_by_name(
            [raw_tables[t], unpacked.rows(t, get_archive_keys(missing_inputs, t))]
        )
        for t in tables
    ]
    return raw_tables | dict(zip(tables, materialize_all(*restored_dfs)))
