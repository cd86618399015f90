"""Inverted multi-index (Babenko and Lempitsky, 2012) over L2-normalized vectors.

Each unit vector is split into two subvectors, each with its own codebook. A pair of codes, one from
each codebook, identifies a cell of the product grid. A vector's squared distance to a cell is the
sum of the squared distances of its subvectors.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from perilbook.llm.kdtree import KdTree
from perilbook.llm.vectors import squared_norms

_KMEANS_ITERATIONS = 12
_ROW_BATCH_SIZE = 1024
_TRIAL_PAIRS = 2048


@dataclass(frozen=True)
class MultiIndex:
    """Two codebooks of equal size. Codes i and j map to cell id ``i * size + j``."""

    codebooks: tuple[np.ndarray, np.ndarray]

    @classmethod
    def fit(
        cls, sample: np.ndarray, codebook_size: int, rng: np.random.Generator
    ) -> "MultiIndex":
        """Train each codebook with k-means on the corresponding subvectors of the sample."""
        return cls(
            tuple(
                _fit_kmeans(subvectors, codebook_size, rng)
                for subvectors in _split_subvectors(sample)
            )
        )

    @property
    def cells(self) -> int:
        """The number of cells in the grid."""
        return len(self.codebooks[0]) ** 2

    def nearest_cells(self, vectors: np.ndarray) -> Iterator[np.ndarray]:
        """Yield every vector's nearest cell, then its second nearest, and so on for all cells.

        Uses the multi-sequence algorithm. With both codebooks sorted by distance, the visited cells
        form a prefix of each grid row. The first unvisited cells of the rows form the frontier, and
        the nearest of them is visited next.
        """
        rows = np.arange(len(vectors))
        distances = [
            _codebook_distances(*pair)
            for pair in zip(_split_subvectors(vectors), self.codebooks)
        ]
        first_codes, second_codes = (
            np.argsort(dists, axis=1, kind="stable") for dists in distances
        )
        first_dists, second_dists = (np.sort(dists, axis=1) for dists in distances)
        second_dists = np.pad(second_dists, ((0, 0), (0, 1)), constant_values=np.inf)
        codebook_size = first_dists.shape[1]
        cursors = np.zeros(first_dists.shape, np.int64)
        frontier = first_dists + second_dists[:, :1]
        for num_visited in range(codebook_size * codebook_size):
            i = frontier[:, : num_visited + 1].argmin(axis=1)
            j = cursors[rows, i]
            yield first_codes[rows, i] * codebook_size + second_codes[rows, j]
            cursors[rows, i] = j + 1
            frontier[rows, i] = first_dists[rows, i] + second_dists[rows, j + 1]

    def probes_for_recall(
        self, sample: np.ndarray, cosine: float, recall: float, rng: np.random.Generator
    ) -> int:
        """Estimate how many cells to probe to reach ``recall`` for pairs at exactly ``cosine``.

        Each trial rotates a sample vector towards another until its cosine similarity to the
        original equals the threshold. This is the worst case; more similar pairs have higher recall.
        """
        queries, directions = (
            l2_normalize(rng.choice(sample, _TRIAL_PAIRS)) for _ in range(2)
        )
        directions += 1e-6 * rng.standard_normal(directions.shape)
        orthogonal = l2_normalize(
            directions - queries * (directions * queries).sum(axis=1, keepdims=True)
        )
        neighbour_cells = next(
            self.nearest_cells(cosine * queries + np.sqrt(1 - cosine**2) * orthogonal)
        )
        num_probes = num_hits = 0
        for num_probes, cells in enumerate(self.nearest_cells(queries), 1):
            num_hits += np.count_nonzero(cells == neighbour_cells)
            if num_hits >= recall * _TRIAL_PAIRS:
                break
        return num_probes


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale rows to unit length, even if their squares would overflow. Zero rows stay zero."""
    max_abs = np.abs(vectors).max(axis=1, keepdims=True, initial=0)
    scaled = vectors / np.where(max_abs > 0, max_abs, 1)
    return scaled / np.sqrt(np.maximum(squared_norms(scaled), 1))[:, None]


def _split_subvectors(vectors: np.ndarray) -> list[np.ndarray]:
    return np.array_split(l2_normalize(vectors), 2, axis=1)


def _codebook_distances(subvectors: np.ndarray, codebook: np.ndarray) -> np.ndarray:
    """Return squared distances minus each subvector's squared norm, which preserves the ranking."""
    return squared_norms(codebook) - 2 * subvectors @ codebook.T


def _fit_kmeans(
    points: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    centroids = rng.choice(points, num_clusters, replace=len(points) < num_clusters)
    batches = np.array_split(points, 1 + len(points) // _ROW_BATCH_SIZE)
    for _ in range(_KMEANS_ITERATIONS):
        codes = np.concatenate(
            [_codebook_distances(batch, centroids).argmin(axis=1) for batch in batches]
        )
        sums = np.zeros_like(centroids)
        counts = np.bincount(codes, minlength=num_clusters)[:, None]
        np.add.at(sums, codes, points)
        centroids = np.where(counts > 0, sums / np.maximum(counts, 1), centroids)
    # Give similar centroids adjacent codes, so a traversal touches only a few ranges of cell ids.
    return (
        centroids[np.concatenate(KdTree.build(centroids, 2)[1])]
        if centroids.size
        else centroids
    )
