"""Skew-aware window functions that split oversized groups across tasks.

A window sorts each group in a single task, so `SkewAwareGroups` estimates group sizes first.
Non-skewed groups use a regular window. Skewed groups are range-partitioned by their sort order;
each range is scanned independently, then combined with one summary row from each of the group's
other ranges.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tripweave.functions.ordering import fields, min_struct_nulls_last
from tripweave.operators.joins import lookup_join
from tripweave.operators.skew import find_skewed_keys
from tripweave.session import shuffle_partitions
from tripweave.storage.scratch import materialize


@dataclass(frozen=True)
class Scan:
    """A window computation over a sorted group whose results can be merged across ranges.

    `over_rows` is the window function applied to a whole group or a single range.
    `summarize_range` aggregates a range to one value, `over_other_ranges` aggregates the summaries
    of preceding or following ranges, and `combine` merges that with a row's range-local result.
    """

    value: Column
    over_rows: Callable[[str, WindowSpec], Column]
    summarize_range: Callable[[str], Column]
    over_other_ranges: Callable[[str, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def _nearest(value: Column, offset_function: str, aggregate_by: Callable) -> Scan:
    def get_nearest_non_null(name: str, window: WindowSpec) -> Column:
        return F.expr(f"{offset_function}({name}) IGNORE NULLS").over(window)

    def get_boundary_value(name: str) -> Column:
        return aggregate_by(name, F.when(F.col(name).isNotNull(), F.col("_row")))

    return Scan(
        value,
        get_nearest_non_null,
        get_boundary_value,
        get_nearest_non_null,
        F.coalesce,
    )


def _running_aggregate(value: Column, aggregate: Callable, combine: Callable) -> Scan:
    def aggregate_up_to(frame_end: int) -> Callable[[str, WindowSpec], Column]:
        return lambda name, window: aggregate(name).over(
            window.rowsBetween(Window.unboundedPreceding, frame_end)
        )

    return Scan(
        value,
        aggregate_up_to(Window.currentRow),
        aggregate,
        aggregate_up_to(-1),
        combine,
    )


def previous_non_null(value: Column) -> Scan:
    """Build a scan for the nearest preceding non-null value."""
    return _nearest(value, "lag", F.max_by)


def next_non_null(value: Column) -> Scan:
    """Build a scan for the nearest following non-null value."""
    return _nearest(value, "lead", F.min_by)


def running_sum(value: Column) -> Scan:
    """Build a scan for the cumulative sum, including the current row."""
    return _running_aggregate(
        value, F.sum, lambda local, offset: F.coalesce(local + offset, local, offset)
    )


def running_min(value: Column) -> Scan:
    """Build a scan for the cumulative minimum, including the current row."""
    return _running_aggregate(value, F.min, F.least)


def running_max(value: Column) -> Scan:
    """Build a scan for the cumulative maximum, including the current row."""
    return _running_aggregate(value, F.max, F.greatest)


def row_number() -> Scan:
    """Build a scan for the 1-based row number within each group."""
    return running_sum(F.lit(1))


class SkewAwareGroups:
    """A grouping of `rows` by `keys` that tracks which groups are too large for one task.

    Construction counts a sample of the keys. The instance can then scan any table with a similar or
    smaller row count per key, so prefer building it from a stored input over a costly derived one.
    """

    def __init__(self, rows: DataFrame, *keys: str):
        self.keys = keys
        self.oversized = find_skewed_keys(rows, keys)

    def join(self, rows: DataFrame, lookup: DataFrame, how: str = "inner") -> DataFrame:
        """Join on the group keys. If no group is skewed, scans reuse the join's shuffle."""
        if self.oversized is None:
            return rows.join(lookup, list(self.keys), how)
        return lookup_join(rows, lookup, self.keys, how)

    def least_rows(
        self, rows: DataFrame, position_col: str, value_cols: Sequence[str]
    ) -> DataFrame:
        """Deduplicate to one row per group and non-null `position_col`.

        Keeps the minimum row by `value_cols`, with nulls last. If no group is skewed, the output
        stays sorted, so scans ordered by `position_col` need no extra shuffle.
        """
        keys = [*self.keys, position_col]
        if self.oversized is not None:
            min_rows = rows.groupBy(*keys).agg(
                min_struct_nulls_last(*value_cols).alias("least")
            )
            return min_rows.select(*keys, *fields("least", *value_cols))
        window = Window.partitionBy(*self.keys).orderBy(
            position_col, *map(F.asc_nulls_last, value_cols)
        )
        ordered = rows.withColumn("_before", F.lag(position_col).over(window))
        return ordered.filter(f"NOT _before <=> {position_col}").select(
            *keys, *value_cols
        )

    def scan(
        self,
        rows: DataFrame,
        order_by: Sequence[str | Column],
        split_by: Sequence[str] = (),
        **scans: Scan,
    ) -> DataFrame:
        """Add one column per scan. `split_by` lists additional window partition columns."""
        if self.oversized is not None:
            rows = materialize(rows)
        return self.scan_in_turn(rows, order_by, split_by, scans)

    def scan_in_turn(
        self,
        rows: DataFrame,
        order_by: Sequence[str | Column],
        split_by: Sequence[str],
        *passes: dict[str, Scan],
    ) -> DataFrame:
        """Apply scans in sequential passes, each of which may use columns from earlier passes.

        Non-skewed groups are shuffled and sorted once for all passes. If any group is skewed,
        `rows` is read twice, so it should come from a stored table.
        """
        keys = [*self.keys, *split_by]

        def apply_passes(df: DataFrame, scan_fn: Callable[..., DataFrame]) -> DataFrame:
            for scans in passes:
                with_values = df.withColumns(
                    {name: scan.value for name, scan in scans.items()}
                )
                df = scan_fn(with_values, keys, order_by, scans)
            return df

        if self.oversized is None:
            return apply_passes(rows, _scan_whole_groups)
        non_skewed = lookup_join(
            rows, self.oversized, self.keys, "left_anti", match_nulls=True
        )
        skewed = lookup_join(
            rows, self.oversized, self.keys, "left_semi", match_nulls=True
        )
        return apply_passes(non_skewed, _scan_whole_groups).unionByName(
            apply_passes(skewed, _scan_in_ranges)
        )


def _scan_whole_groups(
    rows: DataFrame,
    keys: list[str],
    order_by: Sequence[str | Column],
    scans: dict[str, Scan],
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order_by)
    return rows.withColumns(
        {name: scan.over_rows(name, window) for name, scan in scans.items()}
    )


def _scan_in_ranges(
    rows: DataFrame,
    keys: list[str],
    order_by: Sequence[str | Column],
    scans: dict[str, Scan],
) -> DataFrame:
    # The input partition ID is the final sort key, so even identical rows spread across ranges.
    # Range boundaries are sampled; materialize so that both consumers below see the same ranges.
    partitioned = materialize(
        rows.withColumn("_input", F.spark_partition_id())
        .repartitionByRange(
            shuffle_partitions(rows.sparkSession), *keys, *order_by, "_input"
        )
        .sortWithinPartitions(*keys, *order_by)
        .withColumns(
            {"_range": F.spark_partition_id(), "_row": F.monotonically_increasing_id()}
        )
    )
    range_keys = [*keys, "_range"]
    summaries = partitioned.groupBy(*range_keys).agg(
        *[scan.summarize_range(name).alias(name) for name, scan in scans.items()]
    )
    range_window = Window.partitionBy(*keys).orderBy("_range")
    carry_values = summaries.select(
        *range_keys,
        *[
            scan.over_other_ranges(name, range_window).alias(f"_{name}")
            for name, scan in scans.items()
        ],
    )
    local_results = _scan_whole_groups(partitioned, range_keys, ["_row"], scans)
    combined_cols = {
        name: scan.combine(F.col(name), F.col(f"_{name}"))
        for name, scan in scans.items()
    }
    joined = lookup_join(local_results, carry_values, range_keys, match_nulls=True)
    return joined.withColumns(combined_cols).select(*rows.columns)
