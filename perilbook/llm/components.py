"""Connected components. Each task reduces its edges to star graphs, which Spark then merges."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from perilbook.operators.graph import connected_components
from perilbook.sources.workspace import materialize_with_count

LINKS_PER_TASK = 1 << 20


def find_component_roots(count: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """For each node from 0 to ``count`` - 1, return the smallest node id in its component."""
    roots = np.arange(count)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        is_unmerged = roots[src] != roots[dst]
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
    return roots


class StarForest:
    """Accumulate edges between integer nodes, compacted to one edge from each node to its root."""

    def __init__(self):
        self._links = [np.empty((2, 0), np.int64)]
        self._pending = 0

    def add(self, src: np.ndarray, dst: np.ndarray) -> None:
        self._links.append(np.stack([src, dst]))
        self._pending += len(src)
        if self._pending > LINKS_PER_TASK:
            self._links, self._pending = [self.links()], 0

    def links(self) -> np.ndarray:
        """Return a 2 x N array of non-root nodes and their roots (each component's smallest id)."""
        nodes, node_indices = np.unique(
            np.concatenate(self._links, axis=1), return_inverse=True
        )
        roots = nodes[find_component_roots(len(nodes), *node_indices.reshape(2, -1))]
        return np.stack([nodes, roots])[:, nodes != roots]

    def batch(self) -> pa.RecordBatch:
        """Return the edges as a record batch with columns ``a`` and ``b``."""
        return pa.record_batch(dict(zip("ab", self.links())))


def linked_groups(links: DataFrame) -> DataFrame:
    """Label each ``node`` in the edge list ``(a, b)`` with its connected ``component``.

    Partitions of about ``LINKS_PER_TASK`` edges are first reduced to star graphs, which
    deduplicates edges and shortens the paths that the distributed iterations must contract.
    """

    def reduce_to_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forest = StarForest()
        for batch in batches:
            forest.add(batch["a"].to_numpy(), batch["b"].to_numpy())
        yield forest.batch()

    links, edge_count = materialize_with_count(links.select("a", "b"))
    partitioned_df = links.repartition(1 + edge_count // LINKS_PER_TASK)
    return connected_components(
        partitioned_df.mapInArrow(reduce_to_stars, "a long, b long")
    )
