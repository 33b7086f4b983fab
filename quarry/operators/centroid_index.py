"""A k-d tree over centroids, held in arrays that a column expression searches.

Each leaf covers a rectangle and lists every centroid that can be nearest to
some point of it, so a point walks down to its leaf and compares that leaf's few
centroids only.  The result is that of comparing all centroids.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

CENTROIDS_PER_LEAF = 4
_COMPARED_DIRECTLY = 16
_PROBES = [np.array([x, y]) for x in (0.5, 0.0, 1.0) for y in (0.5, 0.0, 1.0)]  # places in a rectangle


@dataclass(frozen=True)
class CentroidIndex:
    """``cuts`` are the inner nodes, level by level; they cut x and y in turn.

    Node ``i`` leads to ``2 i + 1`` (below its cut) and ``2 i + 2``.  ``leaves``
    are positions of centroids; the tree holds for points in ``area`` (lowest x
    and y, highest x and y).
    """

    cuts: list[float]
    leaves: list[list[int]]
    area: tuple[float, float, float, float]

    @property
    def levels(self) -> int:
        return int(math.log2(len(self.cuts) + 1))


class _Level:
    """Rectangles from ``low`` to ``high``, and pairs of one and a centroid that may be nearest in it.

    The pairs are in order of ``node``, the rectangle's number; ``some`` are positions in ``xy``.
    """

    def __init__(self, xy: np.ndarray, low: np.ndarray, high: np.ndarray, node: np.ndarray, some: np.ndarray):
        self.xy, self.low, self.high, self.node, self.some = xy, low, high, node, some

    def halves(self, axis: int) -> tuple[np.ndarray, _Level]:
        """Cut every rectangle where half of the centroids inside lie on either side."""
        here = self.xy[self.some]
        inside = ((here >= self.low[self.node]) & (here <= self.high[self.node])).all(1)
        node, values = self.node[inside], here[inside, axis]
        values = values[np.lexsort((values, node))]
        first = np.searchsorted(node, np.arange(len(self.low) + 1))
        cuts = (self.low[:, axis] + self.high[:, axis]) / 2
        filled = first[1:] > first[:-1]
        cuts[filled] = values[((first[1:] + first[:-1]) // 2)[filled]]
        low, high = np.repeat(self.low, 2, 0), np.repeat(self.high, 2, 0)
        high[::2, axis], low[1::2, axis] = cuts, cuts
        node = np.concatenate([2 * self.node, 2 * self.node + 1])
        order = np.argsort(node, kind="stable")
        return cuts, _Level(self.xy, low, high, node[order], np.tile(self.some, 2)[order])

    def without_beaten(self) -> _Level:
        """Drop the centroids that some other one beats at every point of the rectangle.

        The others tried are those nearest to points spread over the rectangle.
        """
        low, high = np.maximum(self.low, self.xy.min(0)), np.minimum(self.high, self.xy.max(0))
        level = self
        for share in _PROBES:
            level = level._without_beaten_by(level._nearest_to(low + share * (high - low)))
        return level

    def _nearest_to(self, points: np.ndarray) -> np.ndarray:
        """For one point per rectangle, the nearest of its centroids."""
        distance = ((self.xy[self.some] - points[self.node]) ** 2).sum(1)
        first = np.searchsorted(self.node, np.arange(len(self.low)))
        least = np.flatnonzero(distance == np.minimum.reduceat(distance, first)[self.node])
        return self.some[least[np.searchsorted(self.node[least], np.arange(len(self.low)))]]

    def _without_beaten_by(self, others: np.ndarray) -> _Level:
        here, low, high = self.xy[self.some], self.low[self.node], self.high[self.node]
        other = self.xy[others][self.node]
        # |p - centroid|^2 - |p - other|^2 is linear in p: its least value lies in a corner.
        slope = 2 * (other - here)
        lead = (np.where(slope > 0, slope * low, slope * high) + here ** 2 - other ** 2).sum(1)
        # Distances that rounding could make equal count as a tie, which a lower id may win.
        kept = lead <= 1e-14 * (np.maximum(np.abs(low - here), np.abs(high - here)) ** 2 + 2 * here ** 2).sum(1)
        return _Level(self.xy, self.low, self.high, self.node[kept], self.some[kept])


def build_index(xy: np.ndarray) -> CentroidIndex | None:
    """The index of ``xy`` (one centroid per row), or None if comparing all of them is as good."""
    if len(xy) <= _COMPARED_DIRECTLY or not np.isfinite(xy).all():
        return None
    low, high = xy.min(0), xy.max(0)
    around = 1000 * (high - low).max()
    if not 0 < around < 1e100:
        return None
    low, high, cuts = low - around, high + around, []
    level = _Level(xy, low[None], high[None], np.zeros(len(xy), int), np.arange(len(xy)))
    for depth in range(2 * math.ceil(math.log2(len(xy) / CENTROIDS_PER_LEAF) / 2)):
        cut, level = level.halves(depth % 2)
        cuts.append(cut)
        if depth % 2:  # cut both ways since the last time
            level = level.without_beaten()
    leaves = np.split(level.some, np.searchsorted(level.node, np.arange(1, len(level.low))))
    return CentroidIndex(np.concatenate(cuts).tolist(), [some.tolist() for some in leaves], (*low.tolist(), *high.tolist()))
