"""Pack documents into training sequences, splitting only those that exceed the sequence length."""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripweave.llm.arrays import (
    Batches,
    TextBuffer,
    split_batches,
    sizes_to_bounds,
    map_batches,
    segment_ids,
    concat_ranges,
)
from tripweave.llm.bins import pack
from tripweave.llm.documents import doc_id, text_bytes
from tripweave.llm.vocabulary import Vocabulary
from tripweave.session import shuffle_partitions
from tripweave.storage.scratch import materialize_with_metric

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"
_PLACEMENT_SCHEMA = "row long, sequence_id long, offset long"


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    capacity: int = 2048,
    eos_id: int = 0,
    shard_pieces: int = 8192,
    with_ids: bool = False,
) -> DataFrame:
    """Pack each document's tokens, followed by `eos_id`, into sequences of `capacity` tokens.

    Returns one row per document piece: `doc_id`, `piece` (zero-based), `start`, `length`,
    `ids_crc32` (of the token ids as little-endian 32-bit integers), `sequence_id` and `offset`,
    plus the token `ids` if `with_ids` is set. Only documents longer than a sequence are split.

    Full-length pieces skip bin packing. The rest are hash-partitioned into shards of about
    `shard_pieces` with the same length distribution, and each shard is packed using best fit and
    swaps (see `bins`). Sharding costs about one extra sequence per shard. No text is shuffled.

    A null or empty text produces only the EOS token. Every row is packed, so duplicate rows are
    packed once per occurrence and null ids stay null.
    """
    if capacity < 1 or shard_pieces < 1:
        raise ValueError("capacity and shard_pieces must be positive")
    is_short = F.col("length") < capacity
    # Materialize the row ids so that retried tasks see the same shards.
    numbered = _pieces(docs, vocabulary, capacity, eos_id, with_ids).withColumn(
        "row", F.monotonically_increasing_id()
    )
    pieces, n_short = materialize_with_metric(numbered, F.count_if(is_short))
    n_shards = max(1, -(-n_short // shard_pieces))

    def pack_shard(shard: pa.Table) -> pa.Table:
        return _assign_to_sequences(
            shard.drop_columns("shard").sort_by("row"), capacity
        )

    short_pieces = (
        pieces.filter(is_short)
        .drop("ids")
        .withColumn("shard", F.pmod(F.xxhash64("row"), F.lit(n_shards)))
        .repartition(shuffle_partitions(docs.sparkSession), "shard")
        .groupBy("shard")
        .applyInArrow(pack_shard, f"{_PIECE_SCHEMA}, {_PLACEMENT_SCHEMA}")
    )
    if with_ids:
        short_pieces = short_pieces.join(
            pieces.filter(is_short).select("row", "ids"), "row"
        )
    full_pieces = pieces.filter(~is_short).withColumns(
        {"sequence_id": F.col("row"), "offset": F.lit(0)}
    )
    return short_pieces.unionByName(full_pieces).drop("row")


def build_token_sequences(pieces: DataFrame) -> DataFrame:
    """Build `sequence_id`, `ids` and piece `offsets` from `pack_documents(with_ids=True)`."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids"))).alias("parts")
    sequences = pieces.groupBy("sequence_id").agg(parts)
    return sequences.selectExpr(
        "sequence_id", "flatten(parts.ids) AS ids", "parts.offset offsets"
    )


def _pieces(
    docs: DataFrame, vocabulary: Vocabulary, capacity: int, eos_id: int, with_ids: bool
) -> DataFrame:
    def tokenize_and_split(batches: Batches) -> Iterator[list]:
        encoder = vocabulary.encoder()
        for batch in split_batches(batches):
            token_ids, bounds = encoder.ids(TextBuffer.of(batch["text"]))
            token_ids = np.insert(token_ids, bounds[1:], eos_id).astype(
                "<u4", copy=False
            )
            doc_lengths = np.diff(bounds) + 1
            piece_counts = -(-doc_lengths // capacity)
            rows = segment_ids(sizes_to_bounds(piece_counts))
            piece_indices = concat_ranges(0, piece_counts)
            starts = piece_indices * capacity
            lengths = np.minimum(doc_lengths[rows] - starts, capacity)
            pieces = [
                token_ids[start:end]
                for start, end in pairwise(sizes_to_bounds(lengths).tolist())
            ]
            checksums = list(map(zlib.crc32, pieces))
            columns = [
                batch["doc_id"].take(rows),
                piece_indices,
                starts,
                lengths,
                checksums,
            ]
            yield (
                [*columns, [p.view(np.int32) for p in pieces]] if with_ids else columns
            )

    schema = f"{_PIECE_SCHEMA}, ids array<int>" if with_ids else _PIECE_SCHEMA
    return map_batches(docs.select(doc_id(), text_bytes()), tokenize_and_split, schema)


def _assign_to_sequences(pieces: pa.Table, capacity: int) -> pa.Table:
    """Add `sequence_id` and `offset` columns. A sequence's id is the row id of its first piece."""
    bins = pack(pieces["length"].to_numpy(), capacity)
    order = np.argsort(bins, kind="stable")
    pieces, bins = pieces.take(order), bins[order]
    first_in_bin = np.searchsorted(bins, bins)
    starts = sizes_to_bounds(pieces["length"].to_numpy())
    pieces = pieces.append_column("sequence_id", pieces["row"].take(first_in_bin))
    return pieces.append_column("offset", pa.array(starts[:-1] - starts[first_in_bin]))
