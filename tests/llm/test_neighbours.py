from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tripweave.llm import jobs
from tripweave.llm.multi_index import Codebooks, InvertedLists
from tripweave.llm.neighbours import IndexConfig, VectorIndex, nearest_neighbours

SCHEMA = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())})


def table(spark, rows):
    arrow_table = pa.Table.from_pylist(
        [dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA
    )
    extra_columns = dict.fromkeys(
        ("cell", "shard", "score", "rank", "query_id"), F.lit("extra")
    )
    return spark.createDataFrame(arrow_table).withColumns(extra_columns)


def brute_force_neighbours(vectors: dict, query_id: int, k: int) -> list[int]:
    scores = {
        n: np.dot(v, vectors[query_id]) for n, v in vectors.items() if n != query_id
    }
    return sorted(scores, key=lambda n: (-scores[n], n))[:k]


def collect_neighbours(result_df, vectors: dict) -> dict[int, list[int]]:
    neighbours = defaultdict(list)
    for row in sorted(result_df.collect()):
        assert row.score == pytest.approx(
            np.dot(vectors[row.query_id], vectors[row.vec_id]), 1e-12
        )
        neighbours[row.query_id].append(row.vec_id)
        assert row.rank == len(neighbours[row.query_id])
    return neighbours


def recall(neighbours: dict, vectors: dict, k: int) -> float:
    assert all(len(ids) == k for ids in neighbours.values())
    return np.mean(
        [
            len({*ids} & {*brute_force_neighbours(vectors, n, k)}) / k
            for n, ids in neighbours.items()
        ]
    )


def test_traverse_yields_all_cells_ordered_by_summed_distance():
    rng = np.random.default_rng(0)
    points = rng.standard_normal((6, 5))
    query = rng.standard_normal(5)
    codebooks = Codebooks(points, 6, seed=0)
    centroids = np.array(
        [[*first[:3], *second[3:]] for first in points for second in points]
    )
    sorted_centroids = centroids[np.argsort(-(centroids @ query))]
    assert list(codebooks.traverse(query)) == codebooks.cells(sorted_centroids).tolist()


def test_search_handles_cells_missing_at_shard_boundaries():
    inverted_lists = InvertedLists(
        np.array([10, 11]), np.array([3, 4]), np.array([[1.0], [2.0]])
    )
    [(indices, scores)] = inverted_lists.search(
        np.array([0]), np.array([[1.0]]), [np.array([2, 4, 5])], 5
    )
    assert (inverted_lists.ids[indices].tolist(), scores.tolist()) == ([11], [2.0])


def test_recall_on_sample_embeddings(spark, data_dir):
    rows = pq.read_table(data_dir / "sf0.1" / "embeddings.parquet").to_pylist()
    vectors = {row["vec_id"]: np.array(row["embedding"]) for row in rows}
    neighbours = collect_neighbours(
        jobs.similar_vectors(spark, str(data_dir / "sf0.1")), vectors
    )
    assert sorted(neighbours) == sorted(n for n in vectors if n % 20 == 0)
    assert recall(neighbours, vectors, 20) >= 0.95


def test_low_search_depth_generalizes_to_held_out_queries_on_clustered_vectors(spark):
    rng = np.random.default_rng(1)
    points = rng.standard_normal((40, 16))[rng.integers(40, size=4000)]
    vectors = dict(enumerate(points + 0.2 * rng.standard_normal(points.shape)))
    vectors_df = table(spark, vectors.items())
    index = VectorIndex(
        vectors_df, IndexConfig(cell_rows=4, shard_rows=500, block_rows=16)
    )
    depth = index.depth_for_recall(vectors_df.filter("vec_id % 40 = 1"), 10, 0.96)
    assert depth < index.size / 8
    neighbours = collect_neighbours(
        index.search(vectors_df.filter("vec_id % 40 = 0"), 10, depth), vectors
    )
    assert len(neighbours) == 100
    assert recall(neighbours, vectors, 10) >= 0.9


def test_skewed_cell_is_split_across_shards_and_ties_break_by_lowest_id(cramped_spark):
    points = np.random.default_rng(2).standard_normal((900, 7))
    points[::3] = 2 * points[0]
    vectors = dict(enumerate(points))
    vectors_df = table(cramped_spark, vectors.items())
    index = VectorIndex(vectors_df, IndexConfig(shard_rows=64, block_rows=10))
    assert index.entries.groupBy("shard").count().agg(F.max("count")).first()[0] < 110
    neighbours = collect_neighbours(
        index.search(vectors_df.filter("vec_id % 20 = 0"), 20, index.size), vectors
    )
    assert neighbours == {
        n: brute_force_neighbours(vectors, n, 20) for n in range(0, 900, 20)
    }


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    rows = [
        (0, [1.0, 2.0]),
        (0, [1.0, 2.0]),
        (1, [-3.0, 0.5]),
        (2, [4.0]),
        (None, [1.0, 1.0]),
    ]
    vectors_df = table(spark, [*rows, *enumerate(invalid_vectors, start=10)])
    vectors = {0: [1, 2], 1: [-3, 0.5], 2: [4, 0]}
    neighbours = collect_neighbours(
        nearest_neighbours(vectors_df, vectors_df, 20), vectors
    )
    assert neighbours == {0: [2, 1], 1: [0, 2], 2: [0, 1]}


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_returns_no_rows_without_candidates(spark, rows):
    assert (
        nearest_neighbours(table(spark, rows), table(spark, [(0, [1.0])]), 20).count()
        == 0
    )
