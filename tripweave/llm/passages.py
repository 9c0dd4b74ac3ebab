"""Extend repeats truncated at segment boundaries into maximal repeats over the full texts.

A group is keyed by `first_doc_id`, `first_start` and `length`, and has one row per occurrence
(`doc_id`, `start`). No step collects a group's rows: they are aggregated to a fingerprint, or to
the minimum and maximum of their context bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripweave.functions.fingerprint import fingerprint
from tripweave.llm.arrays import BATCH_BYTES, Batches, split_batches, map_batches
from tripweave.llm.spans import with_spans
from tripweave.operators.joins import lookup_join, union_by_name
from tripweave.storage.scratch import materialize, materialize_with_metric

_GROUP_KEYS = ("first_doc_id", "first_start", "length")

# Bytes of context read on each side in the first pass, and the multiplier for each later pass.
_INITIAL_EXTENSION_BYTES = 32
_EXTENSION_GROWTH_FACTOR = 16


def extend_to_maximal_passages(groups: DataFrame, texts: DataFrame) -> DataFrame:
    """Extend each group in both directions while all its occurrences match, then deduplicate.

    The number of passes is logarithmic in the longest extension. Each pass reads context only for
    the groups that the previous pass left unfinished.
    """
    pending = materialize(_merge_adjacent_groups(groups))
    context_bytes = _INITIAL_EXTENSION_BYTES
    completed = []
    while True:
        extended, has_pending = materialize_with_metric(
            _extend_groups(pending, texts, context_bytes), F.bool_or("open")
        )
        completed.append(extended.filter("NOT open"))
        if not has_pending:
            return union_by_name(completed).drop("open").distinct()
        pending = extended.filter("open").drop("open")
        context_bytes = context_bytes * _EXTENSION_GROWTH_FACTOR


def _merge_adjacent_groups(groups: DataFrame) -> DataFrame:
    """Merge adjacent or overlapping groups with the same relative offsets, without reading text."""
    shifted = groups.withColumn("shift", F.col("start") - F.col("first_start"))
    fingerprints = shifted.groupBy(*_GROUP_KEYS).agg(fingerprint("doc_id", "shift"))
    window = Window.partitionBy("first_doc_id", "fingerprint").orderBy(
        "first_start", "length"
    )
    end = F.col("first_start") + F.col("length")
    prev_max_end = F.max(end).over(window.rowsBetween(Window.unboundedPreceding, -1))
    merged_intervals = (
        fingerprints.withColumn("is_apart", F.col("first_start") > prev_max_end)
        .withColumn("chain", F.count_if("is_apart").over(window))
        .groupBy("first_doc_id", "fingerprint", "chain")
        .agg(
            F.min(F.struct("first_start", "length")).alias("head"),
            F.max(end).alias("stop"),
        )
        .select("first_doc_id", "head.*", "stop")
    )
    return lookup_join(groups, merged_intervals, _GROUP_KEYS).selectExpr(
        "first_doc_id", "first_start", "stop - first_start AS length", "doc_id", "start"
    )


def _extend_groups(
    groups: DataFrame, texts: DataFrame, context_bytes: int
) -> DataFrame:
    """Extend groups by up to `context_bytes` per side; `open` flags those that may extend further.

    The longest common prefix of a set of strings is that of its lexicographic minimum and maximum.
    """

    @F.arrow_udf("int")
    def common_prefix_length(min_values: pa.Array, max_values: pa.Array) -> pa.Array:
        pairs = zip(min_values.to_pylist(), max_values.to_pylist())
        return pa.array([len(commonprefix(pair)) for pair in pairs], pa.int32())

    match_lengths = [
        common_prefix_length(F.min(side), F.max(side)).alias(side)
        for side in ("behind", "ahead")
    ]
    extensions = materialize(
        _extract_context(groups, texts, context_bytes)
        .groupBy(*_GROUP_KEYS)
        .agg(*match_lengths)
    )
    extended = lookup_join(groups, extensions, _GROUP_KEYS).selectExpr(
        "first_doc_id",
        "first_start - behind AS first_start",
        "length + behind + ahead AS length",
        "doc_id",
        "start - behind AS start",
        f"greatest(behind, ahead) = {context_bytes} AS open",
    )
    return extended.distinct()


def _extract_context(
    groups: DataFrame, texts: DataFrame, context_bytes: int
) -> DataFrame:
    """Return each occurrence's group key and the context `behind` (reversed) and `ahead` of it."""
    spans_per_batch = BATCH_BYTES // (2 * context_bytes) + 1

    def read_context(batches: Batches) -> Iterator[tuple]:
        for batch in split_batches(batches):
            contents = batch["text"].to_pylist()
            all_spans = batch["spans"].flatten()
            all_rows = np.repeat(np.arange(len(batch)), batch["spans"].value_lengths())
            for offset in range(0, len(all_spans), spans_per_batch):
                chunk = slice(offset, offset + spans_per_batch)
                spans, behind, ahead = all_spans[chunk], [], []
                starts, lengths = (
                    spans.field(name).to_pylist() for name in ("start", "length")
                )
                for row, start, length in zip(
                    all_rows[chunk].tolist(), starts, lengths
                ):
                    behind.append(
                        contents[row][max(start - context_bytes, 0) : start][::-1]
                    )
                    ahead.append(
                        contents[row][start + length : start + length + context_bytes]
                    )
                yield *map(spans.field, _GROUP_KEYS), behind, ahead

    schema = (
        "first_doc_id long, first_start int, length int, behind binary, ahead binary"
    )
    return map_batches(with_spans(texts, groups, "inner"), read_context, schema)
