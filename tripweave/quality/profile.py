"""Column profiling with exact statistics."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripweave.operators.joins import deduplicate_with_counts, union_by_name
from tripweave.schemas import FEED_COLUMNS, literal_table


def profile_feed_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Run `profile_columns` on the columns that are loaded into the feed tables."""
    return profile_columns(
        {name: df.select(*FEED_COLUMNS[name]) for name, df in tables.items()}
    )


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row of statistics per column, scanning each table once.

    Counts are partially aggregated before the shuffle, so a frequent value adds only one row per
    task. Lengths are null for numeric columns.
    """
    spark = next(iter(tables.values())).sparkSession
    columns = [
        (t, name, dtype) for t, df in tables.items() for name, dtype in df.dtypes
    ]
    column_metadata = literal_table(
        spark,
        [(index, *column) for index, column in enumerate(columns)],
        "place int, table_name string, column_name string, kind string",
    )
    column_tables = [table for table, _, _ in columns]
    cells = union_by_name(
        _unpivot_columns(df, column_tables.index(table)) for table, df in tables.items()
    )
    column_stats = (
        deduplicate_with_counts(cells, "place", "value")
        .groupBy("place")
        .agg(
            F.expr("sum(copies) AS row_count"),
            F.expr("sum(if(value IS NULL, 0, copies)) AS filled"),
            F.expr("count(value) AS distinct_values"),
            F.expr("max(if(value IS NULL, 0, copies)) AS top_value_rows"),
            F.expr("max(length(value)) AS max_length"),
            F.expr("sum(octet_length(value) * copies) AS text_bytes"),
        )
    )
    count_cols = ("row_count", "filled", "distinct_values", "top_value_rows")
    return column_metadata.join(column_stats, "place", "left").selectExpr(
        "table_name",
        "column_name",
        *[f"coalesce({name}, 0) AS {name}" for name in count_cols],
        "if(kind = 'string', max_length, NULL) AS max_length",
        "if(kind = 'string', coalesce(text_bytes, 0), NULL) AS text_bytes",
    )


def _unpivot_columns(df: DataFrame, start_index: int) -> DataFrame:
    """Unpivot to a string `value` and `place`, the column's index among all profiled columns."""
    # Adding zero normalizes -0.0 to 0.0, so equal numbers cast to the same string.
    stack_args = [
        (
            f"{index}, string({name} + 0D)"
            if dtype == "double"
            else f"{index}, string({name})"
        )
        for index, (name, dtype) in enumerate(df.dtypes, start_index)
    ]
    return df.selectExpr(
        f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (place, value)"
    )
