"""Declarative data quality checks, evaluated as distributed aggregations."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripweave.operators.joins import sum_across_tables

# Optional column for pre-aggregated input: the number of identical rows each row represents.
ROW_WEIGHT = "_row_weight"


@dataclass(frozen=True)
class Check:
    """A validation rule for a table. Nulls violate only `not_null`, and bounds are inclusive."""

    kind: str
    column: str
    arguments: tuple = ()


def not_null(column: str) -> Check:
    """Require non-null values. Blank strings are not treated as null."""
    return Check("not_null", column)


def unique(column: str) -> Check:
    """Require non-null values to be unique."""
    return Check("unique", column)


def between(column: str, min_value: float, max_value: float) -> Check:
    """Require values to be between `min_value` and `max_value`, inclusive."""
    return Check("between", column, (min_value, max_value))


def in_set(column: str, *allowed_values: object) -> Check:
    """Require each value to exactly match one of `allowed_values`."""
    return Check("in_set", column, allowed_values)


def row_count(min_rows: int, max_rows: int) -> Check:
    """Require a row count between `min_rows` and `max_rows`, counting duplicates."""
    return Check("row_count", "*", (min_rows, max_rows))


def evaluate(
    df: DataFrame, checks: Sequence[Check], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return one result row per check, or per check and group if `group_cols` is given.

    The columns are `check`, `column_name`, `model_rows`, `unexpected_rows` (null for a row count),
    `repeated_values` (null except for uniqueness) and `success`. All row-level checks share one
    scan; each uniqueness check adds a grouped count on its column.
    """
    if ROW_WEIGHT not in df.columns:
        df = df.withColumn(ROW_WEIGHT, F.lit(1))
    weight = F.col(ROW_WEIGHT)
    violation_cols = [
        F.when(_violation_condition(check), weight).alias(f"rows_{i}")
        for i, check in enumerate(checks)
        if check.kind not in ("unique", "row_count")
    ]
    duplicate_counts = [
        _count_duplicates(df, check.column, group_cols, i)
        for i, check in enumerate(checks)
        if check.kind == "unique"
    ]
    flagged_df = df.select(*group_cols, weight.alias("model_rows"), *violation_cols)
    results = F.array(
        *[_build_result_struct(check, i) for i, check in enumerate(checks)]
    )
    return sum_across_tables(group_cols, flagged_df, *duplicate_counts).select(
        *group_cols, F.inline(results)
    )


def _violation_condition(check: Check) -> Column:
    value = F.col(check.column)
    match check.kind:
        case "not_null":
            return value.isNull()
        case "between":
            return ~value.between(*check.arguments)
        case "in_set":
            return ~value.isin(*check.arguments)
    raise ValueError(f"unknown kind of check: {check.kind}")


def _count_duplicates(
    df: DataFrame, column: str, group_cols: Sequence[str], index: int
) -> DataFrame:
    non_null_df = df.filter(F.col(column).isNotNull())
    value_counts = non_null_df.groupBy(*group_cols, column).agg(
        F.sum(ROW_WEIGHT).alias("copies")
    )
    return value_counts.filter("copies > 1").selectExpr(
        *group_cols, f"copies AS rows_{index}", f"1 AS values_{index}"
    )


def _build_result_struct(check: Check, index: int) -> Column:
    unexpected_sql = f"rows_{index}"
    success_sql = f"rows_{index} = 0"
    if check.kind == "row_count":
        min_rows, max_rows = check.arguments
        unexpected_sql = "bigint(NULL)"
        success_sql = f"model_rows BETWEEN {min_rows:d} AND {max_rows:d}"
    duplicates_sql = f"values_{index}" if check.kind == "unique" else "bigint(NULL)"
    return F.expr(
        f"struct({check.kind!r} AS `check`, {check.column!r} AS column_name, model_rows, "
        f"{unexpected_sql} AS unexpected_rows, {duplicates_sql} AS repeated_values, {success_sql} AS success)"
    )
