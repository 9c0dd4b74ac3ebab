"""Helpers for ordering feed archives by publication time and batching them by arrival time."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripweave.operators.ordered import (
    SkewAwareGroups,
    next_non_null,
    previous_non_null,
)
from tripweave.sources.archives import RELEASE_ORDER, UnpackedArchives


def with_adjacent_releases(
    releases: DataFrame, split_by: Sequence[str] = ()
) -> DataFrame:
    """Add the `previous_archive_id` and `next_archive_id` within each feed."""
    return SkewAwareGroups(releases, "feed_id").scan(
        releases,
        RELEASE_ORDER,
        split_by,
        previous_archive_id=previous_non_null(F.col("archive_id")),
        next_archive_id=next_non_null(F.col("archive_id")),
    )


def batch_by_received_time(
    unpacked: UnpackedArchives, num_batches: int
) -> Iterator[UnpackedArchives]:
    """Yield the archives in `num_batches` equal-width intervals of `received_at`."""
    if num_batches < 1:
        raise ValueError("there must be at least one batch")
    received_s = F.expr(
        "timestampdiff(SECOND, TIMESTAMP_NTZ '1970-01-01', received_at)"
    )
    min_s, max_s = (
        unpacked.members.select(F.min(received_s), F.max(received_s)).fillna(0).first()
    )
    batch_index = F.floor((received_s - min_s) * num_batches / (max_s - min_s + 1))
    for i in range(num_batches):
        yield UnpackedArchives(
            unpacked.members.filter(batch_index == i), unpacked.records
        )


def exclude_applied_archives(
    unpacked: UnpackedArchives, applied: DataFrame
) -> UnpackedArchives:
    """Return the archives whose `archive_id` is not in `applied`."""
    members = unpacked.members.join(
        applied.select("archive_id"), "archive_id", "left_anti"
    )
    return UnpackedArchives(members, unpacked.records)
