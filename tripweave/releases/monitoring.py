"""Freshness and volume checks for feed delivery problems that do not cause load failures."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripweave.operators.ordered import SkewAwareGroups, previous_non_null, running_min
from tripweave.sources.archives import ARCHIVE_COLUMNS, RELEASE_ORDER, inspect_members


def compute_freshness(
    archives: DataFrame, as_of: date | None, max_age_days: int
) -> DataFrame:
    """Compute each feed's latest release age and delivery regularity as of a given date.

    Archives received after `as_of` are excluded. It defaults to the latest delivery date across all
    feeds. `overtaken_archives` counts archives received after a newer release of the same feed.
    """
    received_date = F.to_date("received_at")
    if as_of is None:
        (as_of,) = archives.select(F.max(received_date)).first()
    as_of_date = F.lit(as_of).cast("date")
    received_archives = archives.select(*ARCHIVE_COLUMNS).filter(
        received_date <= as_of_date
    )
    releases_desc = SkewAwareGroups(received_archives, "feed_id").scan(
        received_archives,
        list(map(F.desc, RELEASE_ORDER)),
        replaced_at=previous_non_null(F.col("published_at")),
        first_receipt=running_min(F.col("received_at")),
    )
    age_days = F.datediff(as_of_date, F.max("published_at"))
    return releases_desc.groupBy("feed_id").agg(
        F.count("*").alias("archives"),
        F.count_if(F.col("first_receipt") < F.col("received_at")).alias(
            "overtaken_archives"
        ),
        F.max(F.datediff("replaced_at", "published_at")).alias("longest_gap_days"),
        F.max("published_at").alias("last_published_at"),
        age_days.alias("age_days"),
        (age_days > max_age_days).alias("overdue"),
    )


def detect_volume_anomalies(archives: DataFrame, max_change_percent: int) -> DataFrame:
    """Return archive members whose row count changed by more than `max_change_percent`.

    Fixed row count thresholds do not generalize across feeds, so the baseline is the previous
    usable release of the same feed and table.
    """
    row_counts = SkewAwareGroups(archives, "feed_id").scan(
        inspect_members(archives).filter("status = 'ok'"),
        RELEASE_ORDER,
        split_by=["table_name"],
        previous_archive_id=previous_non_null(F.col("archive_id")),
        previous_row_count=previous_non_null(F.col("rows_kept")),
    )
    previous_count = F.col("previous_row_count")
    scaled_change = 100 * (F.col("rows_kept") - previous_count)
    return row_counts.filter(
        F.abs(scaled_change) > max_change_percent * previous_count
    ).select(
        "feed_id",
        "archive_id",
        "previous_archive_id",
        "table_name",
        F.col("rows_kept").alias("row_count"),
        "previous_row_count",
        F.try_divide(scaled_change, previous_count).alias("change_percent"),
    )
