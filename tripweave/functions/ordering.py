"""Aggregates for deterministically selecting one of several conflicting rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def min_struct_nulls_last(*columns: str) -> Column:
    """Return the group's minimum struct of `columns`, ordered lexicographically with nulls last.

    Unlike window ranking, this is partially aggregated before the shuffle, so duplicates of a row
    shuffle only one row per task.
    """
    sort_fields = []
    for name in columns:
        sort_fields += [F.col(name).isNull().alias(f"{name}_is_null"), F.col(name)]
    return F.min(F.struct(*sort_fields))


def fields(struct: str, *names: str) -> list[Column]:
    """Return the named fields of a struct column as separate columns."""
    return [F.col(f"{struct}.{name}") for name in names]
