"""Mix sources to target weights, in shards that are each a representative sample of the mix.

Each source is a stream of documents, reshuffled every epoch and split into blocks with equal word
counts. Its target determines an exact quota of blocks. A binary tree over the output shards splits
the quotas: at each node, a multivariate hypergeometric draw decides how many blocks of each source
go to the left child. This has the same distribution as a global shuffle of the blocks, but each
shard derives its own disjoint block ranges from the seed alone and shuffles only its own rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripweave.llm.arrays import Batches, map_batches, concat_ranges
from tripweave.llm.documents import doc_id, deduplicate_by_key
from tripweave.llm.targets import Weights, compute_source_weights, with_targets
from tripweave.operators.joins import lookup_join
from tripweave.storage.scratch import materialize, materialize_with_metric

# NumPy's sampler requires fewer than a billion items, so larger mixes use longer blocks.
_MAX_BLOCKS = 500_000_000

# A source's permutation is sorted in slices of about this many documents.
_SLICE_ROWS = 256
_MAX_SLICES = 1 << 20

_GOLDEN_SECTION = (math.sqrt(5) - 1) / 2


@dataclass(frozen=True)
class SourceMix:
    """A sampled data mix and the statistics used to build it.

    `sizes` has `doc_id`, `source` and `size` in words. `sources` has `source`, `source_size` and
    `target`. `draws` has a row for each time a document is sampled: `shard`, zero-based `position`
    in the shard, `doc_id`, `size`, and `epoch`, the zero-based pass over its source.
    """

    sizes: DataFrame
    sources: DataFrame
    draws: DataFrame

    def usage(self) -> DataFrame:
        """Return each document's `size`, `source_size`, `target` and words sampled (`taken`)."""
        sampled_words = self.draws.groupBy("doc_id").agg(F.sum("size").alias("taken"))
        doc_stats = lookup_join(self.sizes, self.sources, "source", match_nulls=True)
        return doc_stats.join(sampled_words, "doc_id", "left").selectExpr(
            "doc_id",
            "size",
            "source_size",
            "target",
            "coalesce(taken, 0) AS taken",
            "source",
        )

    def documents(self, docs: DataFrame) -> DataFrame:
        """Return one row of `docs` per draw, partitioned by shard and sorted by position."""
        rows = deduplicate_by_key(docs).select(doc_id(), F.struct("*").alias("row"))
        sampled = rows.join(self.draws, "doc_id").repartition("shard")
        return sampled.sortWithinPartitions("shard", "position").select("row.*")


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    volume: float = 1.0,
    max_epochs: float = 2.0,
    block_words: int = 2048,
    shard_blocks: int = 64,
    tree_width: int = 65_536,
    seed: int = 0,
) -> SourceMix:
    """Sample `docs` by `source` into a mix with `volume` times the input word count.

    No source is used more than `max_epochs` times; see `targets` for this cap and for `weights`.
    Documents are never split, so a source misses its target by at most half a document. The mix
    depends only on the rows and the `seed`, not on row order or partitioning.

    The tree splits up to `tree_width` quotas, one per lane. If there are more sources, several
    share a lane and their blocks are interleaved. This changes which shard a document is assigned
    to, but not how often it is sampled.

    Null is treated as a regular source. A document without words, or with a null text, has size 0
    and is never sampled. Null and duplicate ids are handled by `deduplicate_by_key`.
    """
    if min(block_words, shard_blocks, tree_width) < 1:
        raise ValueError("block_words, shard_blocks and tree_width must be positive")
    word_count = F.coalesce(
        F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)
    ).cast("long")
    unique_docs = deduplicate_by_key(
        docs.select(doc_id(), "text", F.col("source").cast("string"))
    )
    sizes = unique_docs.select("doc_id", "source", word_count.alias("size"))
    sizes, total_words = materialize_with_metric(sizes, F.sum("size"))
    block_words = max(block_words, math.ceil(volume * (total_words or 0) / _MAX_BLOCKS))
    lane_window = Window.partitionBy("lane").orderBy("place")
    sources = materialize(
        with_targets(
            materialize(compute_source_weights(sizes, weights)), volume, max_epochs
        )
        .withColumn("quota", F.ceil(F.col("target") / block_words))
        .withColumn("lane", F.col("place") % tree_width)
        .withColumn("first_block", F.sum("quota").over(lane_window) - F.col("quota"))
    )
    shuffle_window = Window.partitionBy("shard").orderBy(
        F.xxhash64(F.lit(seed), "shard", "doc_id", "epoch"), "doc_id", "epoch"
    )
    draws = (
        _permuted_blocks(sizes, sources, block_words, seed)
        .join(_assign_blocks_to_shards(sources, shard_blocks, seed), ["lane", "block"])
        .withColumn("position", F.row_number().over(shuffle_window) - 1)
        .select("shard", "position", "doc_id", "size", "epoch")
    )
    return SourceMix(sizes, sources.select("source", "source_size", "target"), draws)


def allocate_shard_blocks(
    quotas: np.ndarray, shards: range, shard_blocks: int, seed: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each shard in the contiguous range `shards`, with its blocks' sources and indices.

    Only the ancestors of these shards are sampled, once each, over the sources with blocks in that
    subtree. A node's draw depends only on the seed, so tasks agree however shards are partitioned.
    """

    def split_quotas(
        low: int, high: int, sources: np.ndarray, starts: np.ndarray, counts: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        if max(low, shards.start) >= min(high, shards.stop):
            return
        sources, starts, counts = (
            values[counts > 0] for values in (sources, starts, counts)
        )
        if high - low == 1:
            yield low, np.repeat(sources, counts), concat_ranges(starts, counts)
            return
        middle = (low + high) // 2
        rng = np.random.default_rng([seed, low, high])
        left_counts = rng.multivariate_hypergeometric(
            counts, (middle - low) * shard_blocks
        )
        yield from split_quotas(low, middle, sources, starts, left_counts)
        yield from split_quotas(
            middle, high, sources, starts + left_counts, counts - left_counts
        )

    n_shards = -(-int(quotas.sum()) // shard_blocks)
    return split_quotas(
        0, n_shards, np.arange(len(quotas)), np.zeros_like(quotas), quotas
    )


def _assign_blocks_to_shards(
    sources: DataFrame, shard_blocks: int, seed: int
) -> DataFrame:
    """Return the `shard` assigned to each (`lane`, `block`) pair."""
    # This collects one row per lane, so its size is bounded by the tree width.
    totals = sources.groupBy("lane").agg(F.sum("quota").alias("quota")).toArrow()
    quotas = totals.sort_by("lane")["quota"].to_numpy()
    strides = _coprime_strides(quotas)

    def assign_blocks(batches: Batches) -> Iterator[tuple]:
        for batch in batches:
            shard_range = range(batch["id"][0].as_py(), batch["id"][-1].as_py() + 1)
            for shard, lanes, indices in allocate_shard_blocks(
                quotas, shard_range, shard_blocks, seed
            ):
                yield np.full(len(lanes), shard), lanes, indices * strides[
                    lanes
                ] % quotas[lanes]

    shards = sources.sparkSession.range(-(-int(quotas.sum()) // shard_blocks))
    # Force a sort-merge join: Spark would estimate one row per shard and broadcast the blocks.
    return map_batches(shards, assign_blocks, "shard long, lane long, block long").hint(
        "merge"
    )


def _coprime_strides(quotas: np.ndarray) -> np.ndarray:
    """Return a stride per quota that visits every block once, with consecutive visits far apart."""
    strides = np.maximum((quotas * _GOLDEN_SECTION).astype(np.int64), 1)
    while (shares_factor := np.gcd(strides, quotas) > 1).any():
        strides += shares_factor
    return strides


def _permuted_blocks(
    sizes: DataFrame, sources: DataFrame, block_words: int, seed: int
) -> DataFrame:
    """Sample documents up to each source's target and return the `block` each sample starts in.

    A document's word offset is the total of earlier slices plus the running sum within its slice,
    so no task has to sort an entire source.
    """
    doc_epochs = (
        lookup_join(
            sizes.filter("size > 0"),
            sources.filter("target > 0"),
            "source",
            match_nulls=True,
        )
        .withColumn(
            "epoch", F.expr("explode(sequence(0, int(ceil(target / source_size)) - 1))")
        )
        .withColumn("key", F.xxhash64(F.lit(seed), "epoch", "doc_id"))
        .withColumn(
            "slices", F.expr(f"least(n_docs div {_SLICE_ROWS} + 1, {_MAX_SLICES})")
        )
        .withColumn("slice", F.expr("epoch * slices + pmod(key, slices)"))
    )
    source_window = Window.partitionBy("place").orderBy("slice")
    slice_window = Window.partitionBy("place", "slice").orderBy("key", "doc_id")
    slice_offsets = (
        doc_epochs.groupBy("place", "slice")
        .agg(F.sum("size").alias("words"))
        .withColumn("earlier", F.sum("words").over(source_window) - F.col("words"))
    )
    return (
        doc_epochs.join(slice_offsets, ["place", "slice"])
        .withColumn(
            "start", F.col("earlier") + F.sum("size").over(slice_window) - F.col("size")
        )
        .filter("start + size / 2 <= target")
        .withColumn("block", F.expr(f"first_block + start div {block_words}"))
        .select("lane", "block", "doc_id", "size", "epoch")
    )
