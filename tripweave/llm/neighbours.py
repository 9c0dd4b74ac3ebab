"""Approximate nearest neighbour search by inner product, using a sharded inverted multi-index.

The cells (see `multi_index`) are range-partitioned into shards of equal size, so a large cell spans
several shards. Each query selects its cells once and is routed only to the shards that contain
them. Within a shard, blocks of queries rerank the candidates using the original vectors. The
per-shard top-k results are then merged.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripweave.llm.arrays import (
    Batches,
    sizes_to_bounds,
    map_batches,
    segment_ids,
    concat_ranges,
    run_bounds,
)
from tripweave.llm.documents import deduplicate_by_key
from tripweave.llm.multi_index import Codebooks, InvertedLists
from tripweave.operators.joins import lookup_join
from tripweave.session import shuffle_partitions
from tripweave.storage.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metric,
)

_QUERIES_PER_PASS = 256
_MIN_SHARD_ROWS = 512
_HIT_SCHEMA = "query_id long, vec_id long, cell long, score double"

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class IndexConfig:
    """Settings for building a vector index.

    The codebooks are trained on at most `sample_rows` vectors, with enough centroids for about
    `cell_rows` entries per cell, up to `max_centroids`. Every vector is indexed. A task holds a
    shard of up to about `shard_rows` entries and a block of up to about `block_rows` queries.
    Smaller shards are used if the index would not otherwise fill the shuffle partitions.
    """

    sample_rows: int = 16_384
    cell_rows: int = 16
    max_centroids: int = 1024
    shard_rows: int = 8192
    block_rows: int = 8192
    seed: int = 0


class VectorIndex:
    """A search index over the `vec_id` and `embedding` columns of `vectors`.

    Vectors that are null, empty or all zeros, or have a null or non-finite component, are excluded
    from both the index and the queries. Shorter vectors are zero-padded. Null and duplicate ids are
    handled by `deduplicate_by_key`.
    """

    def __init__(self, vectors: DataFrame, config: IndexConfig = IndexConfig()):
        shape = F.struct(F.count("*"), F.coalesce(F.max(F.size("embedding")), F.lit(1)))
        vectors, (self.size, dim) = materialize_with_metric(
            _filter_valid_vectors(vectors), shape
        )
        sample = vectors.orderBy(F.xxhash64(F.lit(config.seed), "vec_id")).limit(
            config.sample_rows
        )
        points = (
            _to_matrix(sample.toArrow()["embedding"], dim)
            if self.size
            else np.ones((1, 1))
        )
        n_centroids = min(
            math.isqrt(self.size // config.cell_rows) + 1, config.max_centroids
        )
        codebooks = Codebooks(points, n_centroids, config.seed)

        @F.arrow_udf("long")
        def assign_cell(embeddings: pa.Array) -> pa.Array:
            return pa.array(codebooks.cells(_to_matrix(embeddings, dim)))

        entries = materialize(vectors.withColumn("cell", assign_cell("embedding")))
        # This collects one row per cell, so its size is bounded by the codebooks.
        counts = entries.groupBy("cell").count().toArrow()
        cell_sizes = np.zeros(codebooks.size**2, np.int64)
        cell_sizes[counts["cell"].to_numpy()] = counts["count"].to_numpy()
        partition_rows = self.size // shuffle_partitions(entries.sparkSession) + 1
        shard_rows = self._shard_rows = min(
            config.shard_rows, max(partition_rows, _MIN_SHARD_ROWS)
        )

        @F.arrow_udf("long")
        def assign_shard(cells: pa.Array, salts: pa.Array) -> pa.Array:
            cells = cells.to_numpy()
            positions = (
                sizes_to_bounds(cell_sizes)[cells]
                + salts.to_numpy() % cell_sizes[cells]
            )
            return pa.array(positions // shard_rows)

        self.entries = entries.withColumn(
            "shard", assign_shard("cell", F.xxhash64("vec_id"))
        )
        self._layout = config
        self._width = dim
        self._codebooks = codebooks
        self._sizes = cell_sizes

    def search(self, queries: DataFrame, k: int, depth: int) -> DataFrame:
        """Return `query_id`, one-based `rank`, `vec_id` and `score` for each query's top `k` hits.

        Each query probes its nearest cells until they cover `depth` entries, so a depth of `size`
        gives an exact search. The entry with the query's own id is excluded. Scores are
        double-precision inner products, and ties are broken by the smaller id.
        """
        return self._nearest(_filter_valid_vectors(queries), k, max(depth, k + 1)).drop(
            "cell"
        )

    def depth_for_recall(
        self, queries: DataFrame, k: int, recall: float, sample_size: int = 256
    ) -> int:
        """Return the minimum depth at which a sample of queries reaches the target recall@k.

        The ground truth comes from a brute-force search for up to `sample_size` distinct vectors.
        """
        unique_queries = (
            _filter_valid_vectors(queries)
            .groupBy("embedding")
            .agg(F.min("vec_id").alias("vec_id"))
        )
        sample = materialize(
            unique_queries.orderBy(F.xxhash64("vec_id")).limit(sample_size)
        )
        ground_truth = self._nearest(sample, k, self.size).toArrow()
        if not len(ground_truth):
            return self.size
        query_ids = ground_truth["query_id"].to_numpy()
        cells = ground_truth["cell"].to_numpy()
        sample_table, scan_counts = sample.toArrow(), []
        for query_id, query in zip(
            sample_table["vec_id"].to_numpy(),
            _to_matrix(sample_table["embedding"], self._width),
        ):
            scan_counts += self._codebooks.entries_before(
                query, self._sizes, cells[query_ids == query_id]
            )
        depth = int(np.quantile(scan_counts, recall, method="higher")) + 1
        logger.info("a recall of %.2f takes %d of %d entries", recall, depth, self.size)
        return depth

    def _nearest(self, queries: DataFrame, k: int, depth: int) -> DataFrame:
        queries, n_queries = materialize_with_count(queries)
        n_partitions = shuffle_partitions(queries.sparkSession)
        repartitioned = queries.repartition(min(n_partitions, n_queries // 64 + 1))
        probes = materialize(self._visits(repartitioned, depth))
        block_count = F.ceil(F.count("*") / self._layout.block_rows).alias("blocks")
        blocks_per_shard = materialize(probes.groupBy("shard").agg(block_count))
        probes = lookup_join(probes, blocks_per_shard, "shard").withColumn(
            "block", F.pmod(F.xxhash64("vec_id"), "blocks")
        )
        entries = lookup_join(self.entries, blocks_per_shard, "shard").withColumn(
            "block", F.expr("explode(sequence(0L, blocks - 1))")
        )
        keys, dim = ("shard", "block"), self._width
        query_side, index_side = (
            side.drop("blocks").repartition(n_partitions, *keys)
            for side in (probes, entries)
        )

        def rerank(query_block: pa.Table, shard: pa.Table) -> pa.Table:
            return _top_k_in_shard(query_block, shard, dim, k)

        hits = (
            query_side.groupBy(*keys)
            .cogroup(index_side.groupBy(*keys))
            .applyInArrow(rerank, _HIT_SCHEMA)
        )
        rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        ranked = hits.withColumn("rank", F.row_number().over(rank_window))
        return ranked.filter(f"rank <= {k:d}").select(
            "query_id", "rank", "vec_id", "score", "cell"
        )

    def _visits(self, queries: DataFrame, depth: int) -> DataFrame:
        """Return one row per query and `shard`, with the `cells` to probe in that shard."""
        codebooks = self._codebooks
        cell_sizes = self._sizes
        dim = self._width
        shard_rows = self._shard_rows

        def route_queries(batches: Batches) -> Iterator[tuple]:
            size_list = cell_sizes.tolist()
            cell_bounds = sizes_to_bounds(cell_sizes)
            first_shards = cell_bounds[:-1] // shard_rows
            n_shards = (cell_bounds[1:] - 1) // shard_rows - first_shards + 1
            for batch in batches:
                for row, query in enumerate(_to_matrix(batch["embedding"], dim)):
                    cells = np.sort(
                        np.array(codebooks.probe(query, size_list, depth), np.int32)
                    )
                    shards = concat_ranges(first_shards[cells], n_shards[cells])
                    offsets = run_bounds(shards)
                    cell_lists = pa.ListArray.from_arrays(
                        offsets, np.repeat(cells, n_shards[cells])
                    )
                    copies = batch.take(np.full(len(cell_lists), row))
                    yield copies["vec_id"], copies["embedding"], shards[
                        offsets[:-1]
                    ], cell_lists

        schema = "vec_id long, embedding array<double>, shard long, cells array<int>"
        return map_batches(queries, route_queries, schema)


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    recall: float = 0.96,
    config: IndexConfig = IndexConfig(),
) -> DataFrame:
    """Index `vectors` and search at the depth needed for the target `recall`. See `VectorIndex`.

    The depth depends on the data: a few cells for clustered vectors, and a large fraction of the
    cells for unstructured ones.
    """
    index = VectorIndex(vectors, config)
    return index.search(queries, k, index.depth_for_recall(queries, k, recall))


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed = vectors.select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")
    )
    is_finite = F.forall("embedding", lambda component: F.abs(component) < math.inf)
    is_nonzero = F.exists("embedding", lambda component: component != 0)
    return deduplicate_by_key(typed, "vec_id", "embedding").filter(
        is_finite & is_nonzero
    )


def _to_matrix(embeddings: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """Zero-pad or truncate vectors to `dim` columns. Extra components would only multiply zeros."""
    embeddings = pa.chunked_array(embeddings).combine_chunks()
    sizes = embeddings.value_lengths().to_numpy()
    matrix = np.zeros((len(sizes), max(dim, sizes.max(initial=0))))
    matrix[segment_ids(sizes_to_bounds(sizes)), concat_ranges(0, sizes)] = (
        embeddings.flatten().to_numpy()
    )
    return matrix[:, :dim]


def _top_k_in_shard(
    query_block: pa.Table, shard: pa.Table, dim: int, k: int
) -> pa.Table:
    empty = np.empty(0, np.int64)
    hits = [(empty, empty, empty, np.empty(0))]
    if len(shard):
        vectors = _to_matrix(shard["embedding"], dim)
        shard_index = InvertedLists(
            shard["vec_id"].to_numpy(), shard["cell"].to_numpy(), vectors
        )
        for batch in query_block.combine_chunks().to_batches(_QUERIES_PER_PASS):
            ids = batch["vec_id"].to_numpy()
            queries = _to_matrix(batch["embedding"], dim)
            probes = [cells.values.to_numpy() for cells in batch["cells"]]
            for query_id, (rows, scores) in zip(
                ids, shard_index.search(ids, queries, probes, k)
            ):
                query_ids = np.full(len(rows), query_id)
                hits.append(
                    (query_ids, shard_index.ids[rows], shard_index.cells[rows], scores)
                )
    return pa.table(
        [*map(np.concatenate, zip(*hits))], ["query_id", "vec_id", "cell", "score"]
    )
