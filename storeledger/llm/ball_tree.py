"""A ball tree over sparse rows, for exact search by inner product."""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

LEAF_ROWS = 128
# More than what rounding can add to a sum or a distance, as a part of the numbers that go into it.
SLACK = 1e-9


@dataclass
class SparseRows:
    """Rows of (column, value) pairs, one after another; ``starts`` has each row's first pair. None is empty."""

    ids: np.ndarray
    starts: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def __len__(self) -> int:
        return len(self.ids)

    def take(self, rows: np.ndarray) -> "SparseRows":
        sizes = np.diff(np.append(self.starts, len(self.columns)))[rows]
        starts = np.cumsum(sizes) - sizes
        pairs = np.arange(sizes.sum()) + np.repeat(self.starts[rows] - starts, sizes)
        return SparseRows(self.ids[rows], starts, self.columns[pairs], self.values[pairs])

    def dot(self, dense: np.ndarray) -> np.ndarray:
        """Inner product of each row with ``dense``, exact where both hold whole numbers."""
        return np.add.reduceat(dense[self.columns] * self.values, self.starts)


class BallTree:
    """Halves of halves of the rows, each with a centre and a radius that holds all its rows.

    ``scale`` multiplies the columns for the centres and radii, so that a query is
    the sum of its columns there.
    """

    def __init__(self, rows: SparseRows, scale: np.ndarray):
        self.centres: list[np.ndarray] = []
        self.radii: list[float] = []
        self.children: list[tuple[int, int] | None] = []
        self.leaves: dict[int, SparseRows] = {}
        self._add(rows, scale)
        self.centres, self.radii = np.array(self.centres), np.array(self.radii)

    def _add(self, rows: SparseRows, scale: np.ndarray) -> int:
        node = len(self.centres)
        scaled = SparseRows(rows.ids, rows.starts, rows.columns, scale[rows.columns] * rows.values)
        centre = np.bincount(scaled.columns, scaled.values, len(scale)) / len(rows)
        # Rounded first, so that the radius belongs to the centre that is kept.
        centre = centre.astype(np.float32)
        lengths = np.add.reduceat(np.square(scaled.values), scaled.starts)

        def distances(point: np.ndarray) -> np.ndarray:
            own = np.square(point).sum()
            apart = lengths - 2 * scaled.dot(point) + own
            return np.sqrt(np.maximum(apart, 0) + SLACK * (lengths + own))

        away = distances(centre.astype(np.float64))
        self.centres.append(centre)
        self.radii.append(float(away.max()))
        self.children.append(None)
        if len(rows) <= LEAF_ROWS:
            self.leaves[node] = rows
            return node

        def dense(row: int) -> np.ndarray:
            one = scaled.take(np.array([row]))
            return np.bincount(one.columns, one.values, len(scale))

        # Halves lie towards one of two rows that are far apart.
        one = dense(int(away.argmax()))
        other = dense(int(distances(one).argmax()))
        order = np.argsort(scaled.dot(one - other), kind="stable")
        half = len(rows) // 2
        self.children[node] = self._add(rows.take(order[:half]), scale), self._add(rows.take(order[half:]), scale)
        return node

    def best_first(self, columns: np.ndarray) -> Iterator[tuple[float, SparseRows]]:
        """Leaves with an upper bound of their rows' products with the sum of ``columns``, highest first."""
        within = self.centres[:, columns].sum(axis=1, dtype=np.float64)
        bounds = (within + np.sqrt(len(columns)) * self.radii) * (1 + SLACK)
        waiting = [(-bounds[0], 0)]
        while waiting:
            bound, node = heapq.heappop(waiting)
            if self.children[node] is None:
                yield -bound, self.leaves[node]
            else:
                for child in self.children[node]:
                    # A subtree is no better than what holds it.
                    heapq.heappush(waiting, (max(bound, -bounds[child]), child))
