"""Audit files in delivered archives for issues that fail a load or pass through it silently."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripweave.functions.csv_text import is_null_marker
from tripweave.operators.joins import lookup_join
from tripweave.operators.ordered import SkewAwareGroups, previous_non_null
from tripweave.sources.archives import (
    ARCHIVE_COLUMNS,
    RELEASE_ORDER,
    is_bad_value,
    read_headers,
    read_records,
    slot_columns,
    wanted_columns,
)
from tripweave.storage.scratch import materialize


def detect_header_drift(archives: DataFrame) -> DataFrame:
    """Report each member's missing and extra columns, and flag changes from its previous header."""
    headers = read_headers(archives).join(
        archives.select(*ARCHIVE_COLUMNS), "archive_id"
    )
    headers_with_previous = SkewAwareGroups(archives, "feed_id").scan(
        headers,
        RELEASE_ORDER,
        split_by=["table_name"],
        before=previous_non_null(F.col("column_names")),
    )
    return headers_with_previous.select(
        "archive_id",
        "feed_id",
        _member_name_column(),
        F.sort_array(F.array_except(wanted_columns(), "column_names")).alias(
            "missing_columns"
        ),
        F.sort_array(F.array_except("column_names", wanted_columns())).alias(
            "extra_columns"
        ),
        (F.col("column_names") != F.col("before")).alias("header_changed"),
    )


def find_invalid_values(archives: DataFrame) -> DataFrame:
    """Return every null marker and invalid number, with its record number and column name.

    Members that cannot be fully read are excluded because their records are unreliable.
    """
    cell_structs = [
        F.struct(
            F.lit(i),
            F.when(is_null_marker(raw_value), "null_word").when(
                is_bad_value(raw_value), "bad_number"
            ),
            raw_value,
        ).cast("struct<place: int, fault: string, raw_value: string>")
        for i, raw_value in enumerate(slot_columns())
    ]
    member_keys = ["archive_id", "table_name"]
    cells = read_records(archives).select(
        *member_keys, "problem", "record_number", F.inline(F.array(*cell_structs))
    )
    flagged_cells = materialize(cells.filter("coalesce(problem, fault) IS NOT NULL"))
    unreadable_members = (
        flagged_cells.filter("problem IS NOT NULL").select(*member_keys).distinct()
    )
    column_name = F.get(wanted_columns(), "place").alias("column_name")
    return lookup_join(
        flagged_cells, unreadable_members, member_keys, "left_anti"
    ).select(
        "archive_id",
        _member_name_column(),
        "record_number",
        column_name,
        "fault",
        "raw_value",
    )


def _member_name_column() -> Column:
    return F.concat("table_name", F.lit(".txt")).alias("member")
