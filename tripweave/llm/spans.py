"""Read and remove document byte spans, each defined by a `doc_id`, `start` and `length`."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripweave.llm.arrays import Batches, split_batches, map_batches

_SPANS_PER_BATCH = 32_768


def with_spans(texts: DataFrame, spans: DataFrame, how: str) -> DataFrame:
    """Join each text to an array of its `spans`. The array size is bounded by the text length."""
    span_struct = F.struct(*[name for name in spans.columns if name != "doc_id"])
    spans_by_doc = (
        spans.repartition("doc_id")
        .groupBy("doc_id")
        .agg(F.collect_list(span_struct).alias("spans"))
    )
    return texts.join(spans_by_doc, "doc_id", how)


def read_spans(texts: DataFrame, spans: DataFrame) -> DataFrame:
    """Return the `doc_id`, `start`, `hash` and `content` of each span.

    `spans` must include a `hash` column of type long.
    """

    def extract_contents(batches: Batches) -> Iterator[tuple]:
        for batch in split_batches(batches):
            contents = batch["text"].to_pylist()
            row_indices = np.repeat(
                np.arange(len(batch)), batch["spans"].value_lengths()
            )
            flat_spans = batch["spans"].flatten()
            for offset in range(0, len(flat_spans), _SPANS_PER_BATCH):
                chunk = slice(offset, offset + _SPANS_PER_BATCH)
                chunk_rows = row_indices[chunk]
                chunk_spans = flat_spans[chunk]
                starts = chunk_spans.field("start").to_numpy()
                lengths = chunk_spans.field("length").to_numpy()
                ranges = zip(
                    chunk_rows.tolist(), starts.tolist(), (starts + lengths).tolist()
                )
                span_contents = [contents[row][start:end] for row, start, end in ranges]
                yield batch["doc_id"].take(chunk_rows), starts, chunk_spans.field(
                    "hash"
                ), span_contents

    joined = with_spans(texts, spans, "inner")
    return map_batches(
        joined, extract_contents, "doc_id long, start int, hash long, content binary"
    )


def merge_spans(spans: pa.ListArray) -> Iterator[list[tuple[int, int]]]:
    """Merge each row's overlapping or adjacent spans into sorted (start, end) byte ranges."""
    flat_spans = spans.flatten()
    all_starts = flat_spans.field("start").to_numpy()
    lengths = flat_spans.field("length").to_numpy()
    span_counts = spans.value_lengths().fill_null(0).to_numpy()
    for row_start, row_end in pairwise([0, *np.cumsum(span_counts).tolist()]):
        if row_start == row_end:
            yield []
            continue
        order = row_start + np.argsort(all_starts[row_start:row_end])
        starts = all_starts[order]
        max_ends = np.maximum.accumulate(starts + lengths[order])
        gaps = np.flatnonzero(starts[1:] > max_ends[:-1]).tolist()
        start_indices = [0, *(gap + 1 for gap in gaps)]
        end_indices = [*gaps, -1]
        yield list(zip(starts[start_indices].tolist(), max_ends[end_indices].tolist()))


def remove_spans(text: bytes, runs: list[tuple[int, int]]) -> bytes:
    """Return `text` without the byte ranges in `runs`, which must be sorted and disjoint."""
    gaps = pairwise([(0, 0), *runs, (len(text), len(text))])
    return b"".join(
        text[prev_end:next_start] for (_, prev_end), (next_start, _) in gaps
    )
