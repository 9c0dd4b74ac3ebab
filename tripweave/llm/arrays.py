"""Vectorized NumPy and Arrow helpers for processing batches of text within a task."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BATCH_BYTES = 2 << 20

_ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

Batches = Iterable[pa.RecordBatch]


def limit_arrow_batches(spark: SparkSession) -> None:
    """Cap Arrow batches at a few megabytes, unless the session already sets a limit.

    By default a batch of documents is 64 MB and uses several times that in off-heap memory.
    """
    if spark.conf.get(_ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(_ARROW_BATCH_SETTING, 2 * BATCH_BYTES)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterable[Sequence]], schema: str
) -> DataFrame:
    """Run `mapInArrow` with a `func` that yields each batch as plain columns in `schema` order."""
    limit_arrow_batches(df.sparkSession)
    fields = to_arrow_schema(StructType.fromDDL(schema))

    def apply_with_schema(batches: Batches) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            arrays = [
                pa.array(c, field.type)
                for c, field in zip(columns, fields, strict=True)
            ]
            yield from pa.table(arrays, schema=fields).to_batches()
            pa.default_memory_pool().release_unused()
        # Workers are reused and would otherwise retain their peak memory indefinitely.
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()

    return df.mapInArrow(apply_with_schema, schema)


def split_batches(
    batches: Batches, batch_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of about `batch_bytes` of text, exceeding it by at most one row."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy().astype(np.int64) + 1
        for start, end in pairwise(
            run_bounds(sizes_to_bounds(sizes)[:-1] // batch_bytes)
        ):
            yield batch.slice(start, end - start)


def sizes_to_bounds(sizes: Sequence[int]) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the boundary offsets of runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def segment_ids(bounds: np.ndarray) -> np.ndarray:
    """Return the segment index of each position covered by `bounds`."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and sizes."""
    bounds = sizes_to_bounds(sizes)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], sizes)


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum the integer values in each segment delimited by `bounds`."""
    return np.diff(sizes_to_bounds(values)[bounds])


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each byte string."""
    values = strings.to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


def combine_hashes(state: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Combine the running sequence hashes in `state` with the next `values`, element-wise."""
    mixed = (state + values) * _ODD_MULTIPLIER
    mixed ^= mixed >> np.uint64(29)
    return mixed


class TextBuffer:
    """Byte strings in one contiguous buffer: string i is `data[bounds[i]:bounds[i + 1]]`."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray):
        self.data = data
        self.bounds = bounds

    @classmethod
    def of(cls, column: pa.Array) -> TextBuffer:
        """Create a view of a binary column, which must not contain nulls."""
        column = column.cast(pa.large_binary())
        _, offsets, data = column.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
        return cls(
            np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
            bounds - bounds[0],
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def to_arrow(self) -> pa.Array:
        buffers = [None, pa.py_buffer(self.bounds), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def lower_ascii(self) -> TextBuffer:
        """Return a copy with ASCII letters lowercased."""
        is_upper = (self.data >= ord("A")) & (self.data <= ord("Z"))
        return TextBuffer(
            self.data + is_upper.view(np.uint8) * np.uint8(32), self.bounds
        )

    def cut(self, positions: np.ndarray) -> tuple[TextBuffer, np.ndarray]:
        """Split at `positions`; return the non-empty segments and each text's offsets into them."""
        is_boundary = np.zeros(len(self.data) + 1, bool)
        is_boundary[positions] = is_boundary[self.bounds] = True
        segment_bounds = np.flatnonzero(is_boundary)
        return TextBuffer(self.data, segment_bounds), np.searchsorted(
            segment_bounds, self.bounds
        )

    def word_hashes(self) -> tuple[np.ndarray, np.ndarray]:
        """Split on ASCII whitespace; return the word hashes and each text's offsets into them."""
        in_word = (self.data != 32) & ((self.data < 9) | (self.data > 13))
        runs, _ = self.cut(run_bounds(in_word))
        is_word = in_word[runs.bounds[:-1]]
        words = TextBuffer(
            self.data[in_word], sizes_to_bounds(np.diff(runs.bounds)[is_word])
        )
        encoded = words.to_arrow().dictionary_encode()
        word_offsets = np.searchsorted(runs.bounds[:-1][is_word], self.bounds)
        return (
            hash_strings(encoded.dictionary)[encoded.indices.to_numpy()],
            word_offsets,
        )
