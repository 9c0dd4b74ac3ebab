"""Corpus-wide deduplication of line blocks, such as footers and licences.

Documents are split with content-defined chunking. A rolling hash is computed over the line hashes,
and a chunk ends at each local minimum. A block shared by two documents therefore gets the same
chunk boundaries in both, regardless of what precedes it; only chunks that cross the edges of the
block differ. Chunks with equal hashes are then compared byte by byte, and each match is extended
line by line to the edges of the block.

Blank lines are excluded from the rolling hash and do not count towards a chunk's line limits. They
attach to the preceding line, or to the following line at the start of a text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import takewhile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripweave.llm.arrays import (
    Batches,
    split_batches,
    sizes_to_bounds,
    combine_hashes,
    hash_strings,
    map_batches,
    segment_ids,
    concat_ranges,
)
from tripweave.llm.documents import doc_id, deduplicate_by_key, text_bytes
from tripweave.llm.spans import read_spans, with_spans, remove_spans
from tripweave.operators.joins import lookup_join
from tripweave.storage.scratch import materialize, materialize_step_result

_ROLLING_BASE = np.uint64(0x100000001B3)
_REMOVAL_STATS_COLUMNS = ("n_removed_chunks", "n_removed_lines", "n_removed_bytes")
_REMAINDER_TYPE = pa.struct({"text": pa.binary(), "n_removed_lines": pa.int64()})


@dataclass(frozen=True)
class ChunkingConfig:
    """Settings for grouping non-blank lines into chunks.

    The rolling hash covers `window` lines. A chunk ends where the hash is lower than on the
    `radius` lines on either side, so chunks have more than `radius` lines, and about twice as many
    on average. A run with no local minimum, such as one repeated line, is split every `max_lines`
    lines. Chunks shorter than `min_bytes` are skipped, as they are too likely to match by chance.
    """

    window: int = 2
    radius: int = 1
    max_lines: int = 8
    min_bytes: int = 20

    def __post_init__(self) -> None:
        if self.window < 1 or not 1 <= self.radius < self.max_lines:
            raise ValueError(
                "window and radius must be positive, and radius below max_lines"
            )


def remove_repeated_chunks(
    docs: DataFrame,
    chunking: ChunkingConfig = ChunkingConfig(),
    keep_first: bool = True,
) -> DataFrame:
    """Remove duplicate chunks from `text` and add removal statistics.

    A chunk is removed if it has at least two non-blank lines and is byte-identical to another
    chunk in any document, including its own. With `keep_first`, the first occurrence in the
    document with the lowest id is kept. Removal extends over adjacent lines while they match those
    around the first occurrence, stopping at the next removed chunk. A duplicate block that
    contains no complete chunk is kept.

    The columns `n_removed_chunks`, `n_removed_lines` and `n_removed_bytes` are added, or replaced
    if they exist. The remaining lines are joined with newlines, so a text without duplicates is
    unchanged and a fully duplicated text becomes empty. Null text stays null. Null and duplicate
    ids are handled by `deduplicate_by_key`.
    """
    docs = deduplicate_by_key(docs)
    texts = docs.select(doc_id(), text_bytes())
    candidates = materialize_step_result(
        _find_candidate_chunks, texts, chunking, keep_first
    )
    passthrough_columns = F.struct(
        *[docs[f"`{name}`"] for name in docs.columns if name != "text"]
    )
    # Comparison, extension and removal all join the texts on doc_id, so they reuse this shuffle.
    partitioned_df = docs.select(
        doc_id(), F.col("text").cast("binary"), passthrough_columns.alias("others")
    )
    partitioned_df = partitioned_df.repartition("doc_id")
    duplicate_spans = _with_excerpts(
        _verify_duplicate_chunks(candidates, partitioned_df, keep_first),
        _get_reference_texts(candidates, partitioned_df),
    )

    @F.arrow_udf("struct<text: binary, n_removed_lines: long>")
    def remove_chunks(texts: pa.Array, spans: pa.Array) -> pa.Array:
        chunks = (row.as_py() for row in spans)
        return pa.array(
            map(_remove_chunk_lines, texts.to_pylist(), chunks), _REMAINDER_TYPE
        )

    original_text = F.col("text")
    # Mark the UDF nondeterministic so a downstream filter on the text does not evaluate it twice.
    remove_chunks_udf = remove_chunks.asNondeterministic()
    removal_result = remove_chunks_udf(
        F.when(F.col("spans").isNotNull(), original_text), "spans"
    )
    result_df = with_spans(partitioned_df, duplicate_spans, "left").withColumn(
        "shortened", removal_result
    )
    result_df = result_df.withColumn(
        "left", F.coalesce("shortened.text", original_text)
    )
    columns = {
        name: F.col("others")[name]
        for name in docs.columns
        if name.lower() not in _REMOVAL_STATS_COLUMNS
    }
    columns["text"] = F.col("left").cast("string")
    removal_stats = (
        F.array_size("spans"),
        F.col("shortened.n_removed_lines"),
        F.octet_length("text") - F.octet_length("left"),
    )
    columns |= {
        name: F.coalesce(n, F.lit(0)).cast("long")
        for name, n in zip(_REMOVAL_STATS_COLUMNS, removal_stats)
    }
    return result_df.select(*[column.alias(name) for name, column in columns.items()])


def _find_candidate_chunks(
    texts: DataFrame, chunking: ChunkingConfig, keep_first: bool
) -> DataFrame:
    """Find chunks that share a hash, and pair each with a reference chunk in the `twin_*` columns.

    The reference is the first occurrence. If `keep_first` is false, the first occurrence uses the
    last as its own reference.
    """
    chunks = materialize(content_defined_chunks(texts, chunking))
    duplicate_hashes = chunks.groupBy("hash").count().filter("count > 1").select("hash")
    candidates = materialize(lookup_join(chunks, duplicate_hashes, "hash", "left_semi"))
    location, reference = F.struct("doc_id", "start", "text_end"), F.col("first")
    first_last_df = candidates.groupBy("hash").agg(
        F.min(location).alias("first"), F.max(location).alias("last")
    )
    if not keep_first:
        reference = F.when(location == reference, F.col("last")).otherwise(reference)
    aliases = {"doc_id": "twin_id", "start": "twin_start", "text_end": "twin_text_end"}
    reference_columns = [
        reference[field].alias(name) for field, name in aliases.items()
    ]
    return lookup_join(candidates, first_last_df, "hash").select(
        *candidates.columns, *reference_columns
    )


def _get_reference_texts(candidates: DataFrame, texts: DataFrame) -> DataFrame:
    """Return the texts that contain a reference chunk, padded with a newline at both ends."""
    full_text_spans = candidates.selectExpr(
        "twin_id AS doc_id", "0 AS start", "twin_text_end - 1 AS length", "0L AS hash"
    )
    padded_text = F.concat(F.lit(b"\n"), "content", F.lit(b"\n")).alias("twin_text")
    return read_spans(texts, full_text_spans.distinct()).select(
        F.col("doc_id").alias("twin_id"), padded_text
    )


def _verify_duplicate_chunks(
    candidates: DataFrame, texts: DataFrame, keep_first: bool
) -> DataFrame:
    """Compare the candidates byte by byte and return the chunks to remove.

    Map-side aggregation reduces identical chunks to one row per task before the shuffle, so even
    very common chunks do not cause skew.
    """
    spans = candidates.selectExpr("doc_id", "start", "length - 1 AS length", "hash")
    contents = read_spans(texts, spans)
    first_occurrences = contents.groupBy("hash", "content").agg(
        F.min(F.struct("doc_id", "start")).alias("first"), F.count("*").alias("copies")
    )
    retained_df = (
        first_occurrences if keep_first else first_occurrences.filter("copies = 1")
    )
    return candidates.drop("hash").join(
        retained_df.select("first.*"), ["doc_id", "start"], "left_anti"
    )


def _with_excerpts(chunks: DataFrame, reference_texts: DataFrame) -> DataFrame:
    """Return each chunk's span, the gaps `before` and `after` it, and a reference `excerpt`.

    A gap is the number of adjacent bytes not covered by any chunk. The excerpt is the matching
    range around the reference chunk, starting from the preceding newline, with the reference chunk
    at `offset`. It is null if there is no gap to extend into, so a text's excerpts total at most
    about twice its size.
    """
    doc_window = Window.partitionBy("doc_id").orderBy("start")
    start = F.col("start")
    end = F.col("start") + F.col("length")
    gaps = {
        "before": start - F.lag(end, default=0).over(doc_window),
        "after": F.coalesce(F.lead(start).over(doc_window), "text_end") - end,
    }
    offset = F.least("before", "twin_start") + 1
    excerpt_start = F.col("twin_start") + 2 - offset
    excerpt_length = offset + F.col("length") + F.col("after")
    excerpt = F.when(
        F.expr("before + after > 0"),
        F.substring("twin_text", excerpt_start, excerpt_length),
    )
    return lookup_join(
        chunks.withColumns(gaps), reference_texts, "twin_id", "left"
    ).select(
        "doc_id",
        "start",
        "length",
        *gaps,
        offset.alias("offset"),
        excerpt.alias("excerpt"),
    )


def content_defined_chunks(texts: DataFrame, chunking: ChunkingConfig) -> DataFrame:
    """Return the span, `n_lines` and `hash` of each chunk that is large enough to deduplicate.

    Each span includes a trailing newline, even at the end of a text that has none. The same
    applies to `text_end`, the length of the text containing the chunk.
    """

    def split_into_chunks(batches: Batches) -> Iterator[tuple]:
        for batch in split_batches(batches):
            line_lists = pc.split_pattern(batch["text"], b"\n")
            lines = line_lists.flatten()
            bounds = sizes_to_bounds(line_lists.value_lengths().to_numpy())
            line_hashes = hash_strings(lines)
            is_nonblank = pc.match_substring_regex(lines, r"[^\x20\x09-\x0D]")
            is_nonblank = is_nonblank.to_numpy(zero_copy_only=False)
            chunk_offsets = _chunk_bounds_with_blanks(
                line_hashes, is_nonblank, bounds, chunking
            )
            chunk_starts = chunk_offsets[:-1]
            n_lines = np.diff(chunk_offsets)
            positional_hashes = combine_hashes(
                line_hashes, concat_ranges(0, n_lines).astype(np.uint64)
            )
            n_nonblank = np.add.reduceat(is_nonblank.astype(int), chunk_starts)
            line_starts = sizes_to_bounds(pc.binary_length(lines).to_numpy() + 1)
            text_indices = segment_ids(bounds)[chunk_starts]
            lengths = np.diff(line_starts[chunk_offsets])
            columns = (
                batch["doc_id"].to_numpy()[text_indices],
                line_starts[chunk_starts] - line_starts[bounds[text_indices]],
                lengths,
                n_lines,
                np.add.reduceat(positional_hashes, chunk_starts).view(np.int64),
                np.diff(line_starts[bounds])[text_indices],
            )
            is_eligible = (n_nonblank > 1) & (lengths > chunking.min_bytes)
            yield tuple(column[is_eligible] for column in columns)

    schema = "doc_id long, start int, length int, n_lines int, hash long, text_end int"
    return map_batches(texts, split_into_chunks, schema)


def _chunk_bounds_with_blanks(
    line_hashes: np.ndarray,
    is_nonblank: np.ndarray,
    bounds: np.ndarray,
    chunking: ChunkingConfig,
) -> np.ndarray:
    """Compute `chunk_bounds` on the non-blank lines and map them back to original line indices."""
    nonblank_bounds = sizes_to_bounds(is_nonblank)[bounds]
    chunk_offsets = chunk_bounds(line_hashes[is_nonblank], nonblank_bounds, chunking)
    interior_offsets = np.setdiff1d(chunk_offsets, nonblank_bounds)
    return np.union1d(bounds, np.flatnonzero(is_nonblank)[interior_offsets])


def chunk_bounds(
    line_hashes: np.ndarray, bounds: np.ndarray, chunking: ChunkingConfig
) -> np.ndarray:
    """Return chunk boundaries as line indices, for texts delimited by `bounds`."""
    line_counts = np.diff(bounds)
    before = concat_ranges(0, line_counts)
    after = np.repeat(line_counts, line_counts) - before - 1
    rolling_hash = np.zeros_like(line_hashes)
    for lag in reversed(range(chunking.window)):
        rolling_hash = rolling_hash * _ROLLING_BASE + np.roll(line_hashes, lag) * (
            before >= lag
        )
    is_chunk_end = (before >= chunking.radius) & (after > chunking.radius)
    for shift in range(1, chunking.radius + 1):
        is_chunk_end &= (rolling_hash < np.roll(rolling_hash, shift)) & (
            rolling_hash < np.roll(rolling_hash, -shift)
        )
    chunk_offsets = np.concatenate(
        [[0], np.flatnonzero(is_chunk_end | (after == 0)) + 1]
    )
    n_subchunks = np.maximum(
        -(-(np.diff(chunk_offsets) - chunking.radius) // chunking.max_lines), 1
    )
    chunk_starts = (
        np.repeat(chunk_offsets[:-1], n_subchunks)
        + concat_ranges(0, n_subchunks) * chunking.max_lines
    )
    return np.append(chunk_starts, len(line_hashes))


def _remove_chunk_lines(
    text: bytes | None, chunks: list[dict] | None
) -> tuple[bytes | None, int]:
    """Extend and remove the chunks, returning the remaining text and the removed line count."""
    if not chunks:
        return text, 0
    text += b"\n"
    spans, prev_end = [], 0
    for start, end in sorted(_extend_chunk(text, **chunk) for chunk in chunks):
        spans.append((max(start, prev_end), end))
        prev_end = end
    remaining_text = remove_spans(text, spans)
    return remaining_text[:-1], text.count(b"\n") - remaining_text.count(b"\n")


def _extend_chunk(
    text: bytes,
    start: int,
    length: int,
    before: int,
    after: int,
    offset: int,
    excerpt: bytes | None,
) -> tuple[int, int]:
    """Return a chunk's start and end, extended over adjacent lines that match the reference."""
    end = start + length
    if excerpt is None or excerpt[offset : offset + length] != text[start:end]:
        return start, end
    # The excerpt may start or end mid-line, so drop the partial lines.
    reference_above = excerpt[:offset].split(b"\n")[1:-1]
    reference_below = excerpt[offset + length :].split(b"\n")[:-1]
    lines_above = text[start - before : start].split(b"\n")[:-1]
    matched_above = _common_prefix_lines(
        reversed(lines_above), reversed(reference_above)
    )
    matched_below = _common_prefix_lines(
        text[end : end + after].split(b"\n")[:-1], reference_below
    )
    # Preserve blank lines that follow a retained line.
    while 0 < len(matched_above) < len(lines_above) and not matched_above[-1].strip():
        matched_above.pop()
    return start - sum(len(line) + 1 for line in matched_above), end + sum(
        len(line) + 1 for line in matched_below
    )


def _common_prefix_lines(
    lines: Iterable[bytes], other_lines: Iterable[bytes]
) -> list[bytes]:
    return [
        line
        for line, _ in takewhile(
            lambda pair: pair[0] == pair[1], zip(lines, other_lines)
        )
    ]
