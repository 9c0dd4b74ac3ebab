"""Load a single feed, including its calendars, from one or more zip files."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from tripweave.functions.clock import load_time
from tripweave.schemas import FEED_TABLES, literal_table, member_name, raw_name
from tripweave.sources.archives import UnpackedArchives, unpack
from tripweave.storage.store import TableStore, replace

MEMBER_REPORT = "member_report"

STORED_NAMES = {
    **{table: raw_name(table) for table in FEED_TABLES},
    "calendar": "service_calendar",
    "calendar_dates": "service_exceptions",
}

# In order of precedence, for members whose status differs between zip files.
_STATUSES = ("invalid_archive", "malformed", "ok", "absent")

logger = logging.getLogger(__name__)


def load_whole_feed(store: TableStore, archives: DataFrame) -> None:
    """Overwrite the four raw tables and the two calendar tables in one commit.

    An absent member or a malformed calendar leaves its table unchanged, or empty if it is new.
    `member_report` records each member's status. Any other corruption raises an error and nothing
    is committed.
    """
    if archives.select("feed_id").distinct().count() > 1:
        raise ValueError("the zip files belong to several feeds")
    unpacked = unpack(archives, list(STORED_NAMES))
    member_statuses = set(
        map(tuple, unpacked.members.select("table_name", "status").distinct().collect())
    )
    changes, report_rows = {}, []
    for table, stored_name in STORED_NAMES.items():
        status = next(
            (status for status in _STATUSES if (table, status) in member_statuses),
            "absent",
        )
        if table in FEED_TABLES and status not in ("ok", "absent"):
            raise ValueError(
                f"{member_name(table)} is damaged, so the feed would be incomplete"
            )
        report_rows.append((member_name(table), status))
        if status == "ok":
            changes[stored_name] = replace(_rows(unpacked, table))
            continue
        logger.warning(
            "%s is %s, so %s stays as it was", member_name(table), status, stored_name
        )
        if stored_name not in store.tables:
            changes[stored_name] = replace(_rows(unpacked, table).limit(0))
    report_df = literal_table(store.spark, report_rows, "member string, status string")
    store.commit({**changes, MEMBER_REPORT: replace(report_df)})


def _rows(unpacked: UnpackedArchives, table: str) -> DataFrame:
    df = (
        unpacked.parsed(table)
        .drop("archive_id")
        .withColumnRenamed("date", "service_date")
    )
    return df.withColumn("loaded_at", load_time()) if table in FEED_TABLES else df
