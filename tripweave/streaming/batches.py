"""Exactly-once processing of micro-batches into stored tables.

Late reports must never be dropped, so no watermark could evict anything from Spark's state store.
State is kept in the output tables instead. Each batch reads only the keys and dates it affects, and
its changes are committed atomically with its batch ID, so a replayed batch is skipped.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tripweave.operators.joins import union_by_name
from tripweave.schemas import empty_table
from tripweave.storage import files
from tripweave.storage.scratch import materialize, scratch_scope
from tripweave.storage.store import TableChange, TableStore

TableChanges = Mapping[str, TableChange]


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger settings: poll every `poll_s` seconds, or if 0, process available files and stop."""

    files_per_batch: int = 1000
    poll_s: int = 0


AVAILABLE_NOW = TriggerConfig()


class CheckpointError(Exception):
    """The checkpoint does not match the stored output, so resuming would lose data."""


def run_query(
    spark: SparkSession, writer: DataStreamWriter, root: str, trigger: TriggerConfig
) -> None:
    """Start or resume the query whose output and checkpoint are in `root`, and await termination.

    Batch IDs are only meaningful within one checkpoint, so the query ID is stored with the output
    and a checkpoint with a different ID is rejected before any input is read.
    """
    checkpoint = f"{root}/_checkpoint"
    query_id_file = f"{root}/_stream_id"
    stored_query_id = (
        files.read_text(spark, query_id_file)
        if files.exists(spark, query_id_file)
        else None
    )
    if stored_query_id or files.glob_paths(spark, f"{checkpoint}/commits/[0-9]*"):
        metadata_paths = files.glob_paths(spark, f"{checkpoint}/metadata")
        if [stored_query_id] != [
            json.loads(files.read_text(spark, path))["id"] for path in metadata_paths
        ]:
            raise CheckpointError(
                f"{root} was not written under the checkpoint that is there now"
            )
    if trigger.poll_s:
        writer = writer.trigger(processingTime=f"{trigger.poll_s} seconds")
    else:
        writer = writer.trigger(availableNow=True)
    query = writer.option("checkpointLocation", checkpoint).start()
    try:
        if stored_query_id is None:
            files.create_text(spark, query_id_file, query.id)
        query.awaitTermination()
    finally:
        query.stop()


def write_stream_to_store(
    stream: DataFrame,
    output_dir: str | None,
    build_changes: Callable[[TableStore, DataFrame], TableChanges],
    trigger: TriggerConfig,
) -> TableStore:
    """Commit each micro-batch's changes to `output_dir`, which must be exclusive to this stream."""
    spark = stream.sparkSession
    store = TableStore(spark, output_dir)
    has_offsets, is_checkpoint_ahead = (
        files.exists(spark, f"{store.root}/_checkpoint/{entry}")
        for entry in (f"offsets/{store.batch_id}", f"commits/{store.batch_id + 1}")
    )
    if is_checkpoint_ahead or (store.batch_id >= 0 and not has_offsets):
        raise CheckpointError(
            f"the checkpoint in {store.root} is not at batch {store.batch_id}"
        )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if batch_id > store.batch_id:
            with scratch_scope(spark):
                store.commit(build_changes(store, batch), batch_id)

    run_query(
        spark, stream.writeStream.foreachBatch(process_batch), store.root, trigger
    )
    if not store.tables:
        store.commit(build_changes(store, empty_table(spark, stream.schema)))
    return store


def build_date_filter(batch: DataFrame, date_column: str) -> Column:
    """Build a predicate matching the batch's dates, for partition pruning."""
    # This collects only one value per calendar day, regardless of batch size.
    dates = [row[0] for row in batch.select(date_column).distinct().collect()]
    matches_date = F.col(date_column).isin([date for date in dates if date is not None])
    return matches_date | F.col(date_column).isNull() if None in dates else matches_date


def deduplicate_updates(
    store: TableStore, batch: DataFrame, date_column: str, *table_names: str
) -> DataFrame:
    """Deduplicate the batch and drop updates whose `update_id` is in any of the given tables."""
    updates = batch.distinct()
    processed = [
        store.read(name).select(date_column, "update_id")
        for name in table_names
        if name in store.tables
    ]
    if not processed:
        return updates
    processed_ids = (
        union_by_name(processed)
        .filter(build_date_filter(batch, date_column))
        .select("update_id")
    )
    return materialize(
        updates.join(processed_ids, "update_id", "left_anti").select(*batch.columns)
    )
