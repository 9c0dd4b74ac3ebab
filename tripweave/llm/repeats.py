"""Exact substring deduplication: find and remove byte-identical repeated passages.

A corpus is too large for a single suffix array, but suffixes with a long common prefix start with
the same window and therefore share a minimizer (see `minimizers`). The array is partitioned by
minimizer, and each partition is built and scanned independently (see `suffix_array`).

1. Split all texts into segments in one pass. Segments with a unique minimizer contain no repeats.
2. Read the remaining segments and deduplicate them into variants, keyed by first occurrence.
3. Find the maximal repeats among each minimizer's variants, and all variants that contain them.

A repeat is therefore maximal only within its segments, and a longer passage appears as a chain of
overlapping repeats. This is sufficient for removal; reporting merges the chain (see `passages`).
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripweave.llm import minimizers
from tripweave.llm.arrays import (
    Batches,
    TextBuffer,
    split_batches,
    sizes_to_bounds,
    map_batches,
    segment_ids,
    concat_ranges,
    run_bounds,
)
from tripweave.llm.documents import doc_id, deduplicate_by_key, text_bytes
from tripweave.llm.passages import extend_to_maximal_passages
from tripweave.llm.spans import merge_spans, read_spans, with_spans, remove_spans
from tripweave.llm.suffix_array import build_enhanced_suffix_array, find_maximal_repeats
from tripweave.operators.joins import lookup_join
from tripweave.storage.scratch import materialize, materialize_step_result

MAX_VARIANTS = 2048

_VARIANTS_PER_ARRAY = 1024

# A repeat's first occurrence and length, a variant containing it, and its offset in that variant.
_MEMBER_SCHEMA = (
    "first_doc_id long, first_start int, length int, doc_id long, start int, offset int"
)


def remove_repeats(
    docs: DataFrame, min_length: int = 100, max_variants: int = MAX_VARIANTS
) -> DataFrame:
    """Remove every byte covered by a `min_length`-byte window that also occurs earlier.

    Occurrences are ordered by document id, then by start offset, and may overlap. Returns one row
    per document with `n_bytes`, `n_removed`, the merged `removed` ranges (`start` and `end`) and
    the `kept` bytes. `kept` is binary because a removal may split a multi-byte character.

    Null text is treated as empty. Null and duplicate ids are handled by `deduplicate_by_key`.
    """
    texts = deduplicate_by_key(docs.select(doc_id(), "text")).select(
        "doc_id", text_bytes()
    )

    def remove_duplicate_spans(batches: Batches) -> Iterator[tuple]:
        for batch in split_batches(batches):
            contents = batch["text"].to_pylist()
            removed_ranges = list(merge_spans(batch["spans"]))
            deduplicated = list(map(remove_spans, contents, removed_ranges))
            n_bytes = np.array(list(map(len, contents)))
            yield batch["doc_id"], n_bytes, n_bytes - list(
                map(len, deduplicated)
            ), removed_ranges, deduplicated

    duplicate_spans = materialize_step_result(
        _find_later_occurrences, texts, min_length, max_variants
    )
    removed_field = "removed array<struct<start: int, end: int>>"
    schema = f"doc_id long, n_bytes long, n_removed long, {removed_field}, kept binary"
    return map_batches(
        with_spans(texts, duplicate_spans, "left"), remove_duplicate_spans, schema
    )


def find_repeat_groups(
    docs: DataFrame, min_length: int = 100, max_variants: int = MAX_VARIANTS
) -> DataFrame:
    """Find all occurrences of maximal repeats of at least `min_length` bytes, with no upper limit.

    A group is keyed by `first_doc_id`, `first_start` and `length`, and has one row per occurrence
    (`doc_id`, `start`). Maximal means that extending it by a byte on either side would drop an
    occurrence. For any repeated `min_length`-byte window, the longest enclosing passage with the
    same occurrence count is a group. A repeat is omitted only if each of its segments also occurs
    elsewhere, so a run of a single character yields one group rather than one per length.

    A minimizer at the boundary of a very common passage has one variant per adjacent text. To limit
    skew, minimizers with more than `max_variants` variants are not collected into one partition.
    Their variants are exploded into individual windows, which are then treated as the segments.

    Null or empty text has no repeats. Null and duplicate ids are handled by `deduplicate_by_key`.
    """
    texts = deduplicate_by_key(docs.select(doc_id(), "text")).select(
        "doc_id", text_bytes()
    )
    groups = materialize_step_result(
        _find_groups_in_segments, texts, min_length, max_variants
    )
    return materialize_step_result(extend_to_maximal_passages, groups, texts)


def _find_groups_in_segments(
    texts: DataFrame, min_length: int, max_variants: int
) -> DataFrame:
    segments = materialize_step_result(_find_shared_segments, texts, min_length)
    variants = materialize_step_result(_aggregate_variants, segments, texts)
    variant_keys = variants.select("hash", "content", "doc_id", "start")
    copies = read_spans(texts, segments).selectExpr(
        "hash", "content", "(doc_id, start) AS copy"
    )
    members = materialize_step_result(
        _find_group_members, variants, min_length, max_variants
    )
    occurrences = lookup_join(
        lookup_join(copies, variant_keys, ["hash", "content"]),
        members,
        ["doc_id", "start"],
    )
    return occurrences.selectExpr(
        "first_doc_id",
        "first_start",
        "length",
        "copy.doc_id",
        "copy.start + offset AS start",
    ).distinct()


def _find_later_occurrences(
    texts: DataFrame, min_length: int, max_variants: int
) -> DataFrame:
    """Return spans covering every occurrence of each repeat except the first.

    Repeats nest, so they are not joined back to every copy of a variant: each later copy is itself
    a repeat, and already covers all repeats it contains.
    """
    segments = materialize_step_result(_find_shared_segments, texts, min_length)
    variants = materialize_step_result(_aggregate_variants, segments, texts)
    members = _find_group_members(variants, min_length, max_variants)
    occurrences = members.withColumn("start", F.col("start") + F.col("offset"))
    later_occurrences = occurrences.filter(
        "doc_id <> first_doc_id OR start <> first_start"
    )
    duplicate_segments = segments.join(variants, ["doc_id", "start"], "left_anti")
    return later_occurrences.select("doc_id", "start", "length").union(
        duplicate_segments.drop("hash")
    )


def _find_shared_segments(texts: DataFrame, min_length: int) -> DataFrame:
    if min_length < 1:
        raise ValueError("min_length must be positive")

    def extract_segments(batches: Batches) -> Iterator[tuple]:
        for batch in split_batches(batches):
            row_indices, *columns = minimizers.split_segments(
                TextBuffer.of(batch["text"]), min_length
            )
            yield batch["doc_id"].take(row_indices), *columns

    schema = "doc_id long, start int, length int, hash long"
    segments = materialize(map_batches(texts, extract_segments, schema))
    shared_hashes = materialize(
        segments.groupBy("hash").count().filter("count > 1").select("hash")
    )
    return lookup_join(segments, shared_hashes, "hash", "left_semi")


def _aggregate_variants(segments: DataFrame, texts: DataFrame) -> DataFrame:
    """Group segments by `hash` and `content`, returning the `count` and first occurrence of each."""
    grouped = read_spans(texts, segments).groupBy("hash", "content")
    variants = grouped.agg(
        F.expr("count(*) AS count"), F.expr("min((doc_id, start)) AS first")
    )
    return variants.select("hash", "content", "count", "first.*")


def _find_group_members(
    variants: DataFrame, min_length: int, max_variants: int
) -> DataFrame:
    variant_counts = variants.groupBy("hash").count()
    hot_keys = materialize(
        variant_counts.filter(F.col("count") > max_variants).select("hash")
    )

    def scan_partition(batches: Batches) -> Iterator[tuple]:
        for batch in _rebatch_by_minimizer(batches):
            yield _scan_variants(batch, min_length)

    non_skewed = lookup_join(variants, hot_keys, "hash", "left_anti")
    members = map_batches(
        non_skewed.repartition("hash").sortWithinPartitions("hash"),
        scan_partition,
        _MEMBER_SCHEMA,
    )
    return members.union(
        _find_duplicate_windows(
            lookup_join(variants, hot_keys, "hash", "left_semi"), min_length
        )
    )


def _rebatch_by_minimizer(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Split variants sorted by minimizer into small batches, keeping each minimizer in one batch."""
    remainder = None
    for batch in batches:
        batch = batch if remainder is None else pa.concat_batches([remainder, batch])
        group_starts = run_bounds(batch["hash"].to_numpy())[:-1]
        split_points = group_starts[
            run_bounds(group_starts // _VARIANTS_PER_ARRAY)[:-1]
        ]
        yield from (
            batch.slice(start, end - start) for start, end in pairwise(split_points)
        )
        remainder = batch.slice(split_points[-1])
    if remainder is not None:
        yield remainder


def _scan_variants(variants: pa.RecordBatch, min_length: int) -> tuple:
    texts = TextBuffer.of(variants["content"])
    group_sizes = np.diff(run_bounds(variants["hash"].to_numpy()))
    # If a minimizer has a single variant, only that variant's first suffix can be left-maximal.
    suffix_counts = np.where(
        np.repeat(group_sizes, group_sizes) > 1,
        np.diff(texts.bounds) - min_length + 1,
        1,
    )
    # Add a duplicated variant's first suffix twice so the whole variant is detected as a repeat.
    duplicated = np.flatnonzero(variants["count"].to_numpy() > 1)
    string_ids = np.concatenate(
        [segment_ids(sizes_to_bounds(suffix_counts)), duplicated]
    )
    offsets = np.concatenate(
        [concat_ranges(0, suffix_counts), np.zeros_like(duplicated)]
    )
    suffix_array = build_enhanced_suffix_array(texts, string_ids, offsets)
    repeat_ids, lengths, string_ids, offsets = find_maximal_repeats(
        suffix_array, min_length
    )
    doc_ids, starts = (
        variants[name].to_numpy()[string_ids] for name in ("doc_id", "start")
    )
    positions = starts + offsets
    first_indices = np.lexsort((positions, doc_ids, repeat_ids))[
        run_bounds(repeat_ids)[:-1]
    ][repeat_ids]
    return (
        doc_ids[first_indices],
        positions[first_indices],
        lengths,
        doc_ids,
        starts,
        offsets,
    )


def _find_duplicate_windows(variants: DataFrame, min_length: int) -> DataFrame:
    offsets = F.explode(F.sequence(F.lit(0), F.length("content") - min_length)).alias(
        "offset"
    )
    digest = F.unhex(
        F.md5(F.substring("content", F.col("offset") + 1, min_length))
    ).alias("digest")
    windows = variants.select("*", offsets).select(
        digest, "doc_id", "start", "offset", "count"
    )
    groups = windows.groupBy("digest").agg(
        F.expr("min((doc_id AS first_doc_id, start + offset AS first_start)) AS first"),
        F.expr("sum(count) AS total"),
    )
    return lookup_join(windows, groups.filter("total > 1"), "digest").select(
        "first.*", F.lit(min_length).alias("length"), "doc_id", "start", "offset"
    )
