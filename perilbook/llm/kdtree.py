"""A balanced kd-tree for low-dimensional points, stored in flat arrays."""

from dataclasses import dataclass

import numpy as np

from perilbook.llm.vectors import squared_norms


@dataclass(frozen=True)
class KdTree:
    """A kd-tree in binary heap layout: the root is node 1 and node n has children 2n and 2n + 1.

    Node n splits on axis ``axes[n]`` at the value ``cuts[n]``.
    """

    depth: int
    axes: np.ndarray
    cuts: np.ndarray

    @classmethod
    def build(
        cls, points: np.ndarray, leaf_size: float
    ) -> tuple["KdTree", list[np.ndarray]]:
        """Split at the median of the highest-variance axis until leaves fit within ``leaf_size``.

        Returns the tree and the indices of the points in each leaf.
        """
        axes = [0]
        split_values = [0.0]
        leaves = [np.arange(len(points))]
        while len(points) > len(leaves) * max(leaf_size, 2):
            parents, leaves = leaves, []
            for indices in parents:
                axis = points[indices].var(axis=0).argmax()
                mid = len(indices) // 2
                indices = indices[np.argsort(points[indices, axis], kind="stable")]
                axes.append(axis)
                split_values.append(points[indices[mid - 1 : mid + 1], axis].mean())
                leaves += [indices[:mid], indices[mid:]]
        return (
            cls(len(leaves).bit_length() - 1, np.array(axes), np.array(split_values)),
            leaves,
        )

    def leaf_of(self, points: np.ndarray) -> np.ndarray:
        """Return the index of the leaf that contains each point."""
        nodes = np.ones(len(points), np.int64)
        rows = np.arange(len(points))
        for _ in range(self.depth):
            nodes = 2 * nodes + (points[rows, self.axes[nodes]] >= self.cuts[nodes])
        return nodes - (1 << self.depth)

    def leaves_within(
        self, points: np.ndarray, squared_radii: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return paired point and leaf indices for all leaves within each point's search radius."""
        rows = np.arange(len(points))
        nodes = np.ones(len(points), np.int64)
        offsets = np.zeros_like(points)
        for _ in range(self.depth):
            split_offset = points[rows, self.axes[nodes]] - self.cuts[nodes]
            far_offsets = offsets.copy()
            far_offsets[np.arange(len(rows)), self.axes[nodes]] = split_offset
            crosses_split = squared_norms(far_offsets) <= squared_radii[rows]
            near_child = 2 * nodes + (split_offset >= 0)
            rows = np.append(rows, rows[crosses_split])
            nodes = np.append(near_child, near_child[crosses_split] ^ 1)
            offsets = np.concatenate([offsets, far_offsets[crosses_split]])
        return rows, nodes - (1 << self.depth)


def squared_box_distances(
    points: np.ndarray, lower_bounds: np.ndarray, upper_bounds: np.ndarray
) -> np.ndarray:
    """Return the squared distance from each point (rows) to each bounding box (columns)."""
    distances = np.zeros((len(points), len(lower_bounds)))
    for coords, lower, upper in zip(
        points.T[:, :, None], lower_bounds.T, upper_bounds.T
    ):
        distances += (coords - np.clip(coords, lower, upper)) ** 2
    return distances
