"""Detect large cliques of near-duplicate embeddings, which need no pairwise comparison.

Angles obey the triangle inequality, so all vectors within half the threshold angle of a centroid
match one another. Pairs in such a clique are counted instead of being verified individually.
"""

from dataclasses import dataclass

import numpy as np

from perilbook.llm.multi_index import l2_normalize

NO_CLIQUE = -1

_TRIALS, _TRIALS_AT_ONCE = 1024, 32
_MIN_SAMPLED_ROWS = 16
_ROUNDING_MARGIN = 1e-9


@dataclass(frozen=True)
class Cliques:
    """Unit-length clique centroids and the minimum cosine similarity required for membership."""

    centres: np.ndarray
    member_cosine: float

    @classmethod
    def find(
        cls, sample: np.ndarray, min_cosine: float, min_fraction: float
    ) -> "Cliques":
        """Find cliques containing at least ``min_fraction`` of a randomly ordered sample.

        The first rows act as seeds, and the mean of each seed's neighbors is a candidate centroid.
        A group with no seed is still verified by the index, so missing it affects only performance.
        """
        member_cosine = np.sqrt(max(1 + min_cosine, 0) / 2) + _ROUNDING_MARGIN
        min_size = max(min_fraction * len(sample), _MIN_SAMPLED_ROWS)
        unassigned, centroids = l2_normalize(sample), []
        for seeds in np.array_split(unassigned[:_TRIALS], _TRIALS // _TRIALS_AT_ONCE):
            for seed in seeds[
                (seeds @ unassigned.T >= min_cosine).sum(axis=1) >= min_size
            ]:
                (centroid,) = l2_normalize(
                    (seed[None] @ unassigned.T >= min_cosine) @ unassigned
                )
                is_member = unassigned @ centroid >= member_cosine
                if is_member.sum() >= min_size:
                    centroids.append(centroid)
                    unassigned = unassigned[~is_member]
        return cls(np.reshape(centroids, (-1, sample.shape[1])), member_cosine)

    def of(self, vectors: np.ndarray) -> np.ndarray:
        """Return the index of the first clique containing each vector, or ``NO_CLIQUE``."""
        labels = np.full(len(vectors), NO_CLIQUE, np.int32)
        unit_vectors = l2_normalize(vectors)
        for label, centroid in enumerate(self.centres):
            labels[
                (labels == NO_CLIQUE) & (unit_vectors @ centroid >= self.member_cosine)
            ] = label
        return labels

    def thinned(self, sample: np.ndarray) -> np.ndarray:
        """Replace each clique in the sample with its centroid so it cannot dominate a codebook."""
        return np.vstack([sample[self.of(sample) == NO_CLIQUE], self.centres])
