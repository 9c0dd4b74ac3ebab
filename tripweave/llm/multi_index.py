"""Task-local data structures for the inverted multi-index (Babenko and Lempitsky, 2012).

Each half of a vector is quantised with its own codebook. A pair of centroids defines a cell, so two
codebooks of K centroids give K * K cells. The distance from a query to a cell is the sum of the
distances from each half to its centroid. For inner product search, the distance is the negative
inner product.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush
from itertools import pairwise

import numpy as np

from tripweave.llm.arrays import run_bounds

_KMEANS_PASSES = 12


class Codebooks:
    """Centroids for each half of a vector, trained with k-means on the rows of `sample`."""

    def __init__(self, sample: np.ndarray, size: int, seed: int):
        rng = np.random.default_rng(seed)
        self.size = min(size, len(sample))
        self._centroids = [
            _kmeans(half, self.size, rng) for half in _split_halves(sample)
        ]

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        """Return the cell id of each vector."""
        first_codes, second_codes = map(
            _nearest, _split_halves(vectors), self._centroids
        )
        return first_codes * self.size + second_codes

    def traverse(self, query: np.ndarray) -> Iterator[int]:
        """Yield all cells, nearest first. The frontier is a heap, so stopping early is cheap."""
        distances = self._distances(query)
        rows, columns = (np.argsort(half, kind="stable").tolist() for half in distances)
        row_dists, column_dists = (np.sort(half).tolist() for half in distances)
        frontier = [(row_dists[0] + column_dists[0], 0, 0)]
        while frontier:
            _, row, column = heappop(frontier)
            yield rows[row] * self.size + columns[column]
            if column + 1 < self.size:
                heappush(
                    frontier,
                    (row_dists[row] + column_dists[column + 1], row, column + 1),
                )
            if column == 0 and row + 1 < self.size:
                heappush(frontier, (row_dists[row + 1] + column_dists[0], row + 1, 0))

    def probe(self, query: np.ndarray, cell_sizes: list[int], depth: int) -> list[int]:
        """Return the nearest non-empty cells, stopping once they hold at least `depth` entries."""
        cells = []
        for cell in self.traverse(query):
            if cell_sizes[cell]:
                cells.append(cell)
                depth -= cell_sizes[cell]
                if depth <= 0:
                    break
        return cells

    def entries_before(
        self, query: np.ndarray, cell_sizes: np.ndarray, cells: np.ndarray
    ) -> list:
        """Return an upper bound on the entries scanned before reaching each of `cells`."""
        cell_dists = np.add.outer(*self._distances(query)).ravel()
        return [
            cell_sizes[cell_dists <= cell_dists[cell]].sum() - cell_sizes[cell]
            for cell in cells
        ]

    def _distances(self, query: np.ndarray) -> list[np.ndarray]:
        return [
            -(centroids @ half)
            for half, centroids in zip(_split_halves(query), self._centroids)
        ]


class InvertedLists:
    """Entries sorted by cell, with their original vectors for reranking."""

    def __init__(self, ids: np.ndarray, cells: np.ndarray, vectors: np.ndarray):
        order = np.argsort(cells, kind="stable")
        self.ids = ids[order]
        self.cells = cells[order]
        self._vectors = vectors[order]
        self._bounds = run_bounds(self.cells)
        self._longest = np.linalg.norm(vectors, axis=1).max()

    def search(
        self, ids: np.ndarray, queries: np.ndarray, probes: list[np.ndarray], k: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each query's top `k` indices and scores in its probed cells, excluding itself."""
        unique_cells = self.cells[self._bounds[:-1]]
        query_masks = np.stack(
            [np.isin(unique_cells, cells) for cells in probes], axis=1
        )
        scores = np.full((len(queries), len(self.ids)), -np.inf)
        for query_mask, (start, end) in zip(query_masks, pairwise(self._bounds)):
            scores[query_mask, start:end] = (
                queries[query_mask] @ self._vectors[start:end].T
            )
        for query_id, query, row in zip(ids, queries, scores):
            candidates = np.flatnonzero((row > -np.inf) & (self.ids != query_id))
            if len(candidates) > k:
                tolerance = 1e-12 * self._longest * np.linalg.norm(query)
                candidates = candidates[
                    row[candidates] >= np.partition(row[candidates], -k)[-k] - tolerance
                ]
            # Rescore: matrix multiplication may round equal vectors differently, hiding ties.
            exact_scores = (self._vectors[candidates] * query).sum(axis=1)
            top_k = np.lexsort((self.ids[candidates], -exact_scores))[:k]
            yield candidates[top_k], exact_scores[top_k]


def _split_halves(vectors: np.ndarray) -> list[np.ndarray]:
    return np.array_split(vectors, 2, axis=-1)


def _nearest(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (np.square(centroids).sum(axis=1) / 2 - points @ centroids.T).argmin(axis=1)


def _kmeans(points: np.ndarray, size: int, rng: np.random.Generator) -> np.ndarray:
    centroids = points[rng.choice(len(points), size, replace=False)]
    for _ in range(_KMEANS_PASSES):
        labels = _nearest(points, centroids)
        cluster_sums = np.zeros_like(centroids)
        np.add.at(cluster_sums, labels, points)
        counts = np.bincount(labels, minlength=size)[:, None]
        centroids = np.where(
            counts > 0, cluster_sums / np.maximum(counts, 1), centroids
        )
    return centroids
