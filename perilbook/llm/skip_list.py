"""An indexable skip list (Pugh, 1990) over text units, with vectorized lookup by rank."""

from dataclasses import dataclass

import numpy as np

# Each node is promoted to the next level with probability 1 / _SPACING.
_SPACING = 16


@dataclass(frozen=True)
class SkipListLevel:
    """One level, where the link from node i spans ``units[i]`` units and ``points[i]`` code points.

    Above the base level, ``below[i]`` is the index of the same node in the next level down.
    """

    units: np.ndarray
    points: np.ndarray
    below: np.ndarray | None = None


@dataclass(frozen=True)
class SkipList:
    """A skip list whose ``lanes`` run from the top level to the base, which has a node per unit."""

    lanes: tuple[SkipListLevel, ...]

    @classmethod
    def build(cls, widths: np.ndarray, rng: np.random.Generator) -> "SkipList":
        """Build a skip list from unit ``widths`` in code points. ``rng`` only affects speed."""
        # Append a sentinel unit that no rank can pass, which terminates every level.
        levels = [
            SkipListLevel(np.ones(len(widths) + 1, np.int32), np.append(widths, 0))
        ]
        while len((level := levels[-1]).units) > _SPACING:
            promoted = (
                rng.integers(_SPACING, size=len(level.units), dtype=np.uint8) == 0
            )
            promoted[0] = True
            below = np.flatnonzero(promoted)
            units, points = (
                np.add.reduceat(width, below) for width in (level.units, level.points)
            )
            levels.append(SkipListLevel(units, points, below))
        return cls(tuple(reversed(levels)))

    def points_before(self, ranks: np.ndarray) -> np.ndarray:
        """Return the number of code points in the first ``rank`` units, for each of ``ranks``.

        Each search advances along a level until the next link would overshoot, then descends.
        """
        nodes, units, points = np.zeros((3, len(ranks)), np.int64)
        for level in self.lanes:
            active = np.arange(len(ranks))
            while len(
                active := active[
                    units[active] + level.units[nodes[active]] <= ranks[active]
                ]
            ):
                units[active] += level.units[nodes[active]]
                points[active] += level.points[nodes[active]]
                nodes[active] += 1
            if level.below is not None:
                nodes = level.below[nodes]
        return points
