"""Partition feature space into similarly sized cells and find the cells that may contain a point's neighbours."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np

from rarefit.models.points import Points

_NULL_BIT = np.uint64(1 << 63)
_MAX_NODES_PER_TREE = (1 << 14) + 1


class Extents(NamedTuple):
    """The bounding box of a set of rows: a range per numeric feature and a bitmask of levels per categorical feature."""

    low: np.ndarray
    high: np.ndarray
    levels: np.ndarray

    @classmethod
    def around(cls, extents: Sequence[Extents]) -> Extents:
        lows, highs, levels = zip(*extents)
        return cls(
            np.min(lows, axis=0), np.max(highs, axis=0), np.bitwise_or.reduce(levels)
        )


class CellTree(NamedTuple):
    """A binary space-partitioning tree whose leaves are the cells.

    A point is routed to node ``first_child + 1`` if its value on ``axis`` lies in (``above``, ``up_to``], otherwise to
    ``first_child``. This represents both numeric thresholds and categorical equality splits. Leaves have axis -1.
    """

    axis: np.ndarray
    above: np.ndarray
    up_to: np.ndarray
    first_child: np.ndarray

    @classmethod
    def learn(cls, sample: Points, leaf_size: float, min_leaf_size: int) -> CellTree:
        """Build a tree by splitting the sample until each leaf has at most ``leaf_size`` rows or cannot be split."""
        values = _split_axes(sample)
        node_rows = [np.arange(sample.size)]
        nodes = []
        for rows in node_rows:
            needs_split = len(rows) > leaf_size
            split = (
                _choose_split(values[rows], sample.numbers.shape[1], min_leaf_size)
                if needs_split
                else None
            )
            axis, lower, upper = split or (-1, 0.0, 0.0)
            nodes.append((axis, lower, upper, len(node_rows)))
            if split:
                in_interval = (values[rows, axis] > lower) & (
                    values[rows, axis] <= upper
                )
                node_rows += [rows[~in_interval], rows[in_interval]]
        return cls(*map(np.array, zip(*nodes)))

    def home_cells(self, points: Points) -> np.ndarray:
        values = _split_axes(points)
        node_ids = np.zeros(points.size, np.int64)
        while len(active_rows := np.flatnonzero(self.axis[node_ids] >= 0)):
            parents = node_ids[active_rows]
            value = values[active_rows, self.axis[parents]]
            node_ids[active_rows] = self.first_child[parents] + (
                (value > self.above[parents]) & (value <= self.up_to[parents])
            )
        return node_ids

    def extents(self, cell_extents: Mapping[int, Extents]) -> Extents:
        """Merge the cell extents bottom-up and return the stacked extents of all nodes."""
        node_extents = dict(cell_extents)
        for node in np.flatnonzero(self.axis >= 0)[::-1]:
            node_extents[node] = Extents.around(
                [
                    node_extents[self.first_child[node]],
                    node_extents[self.first_child[node] + 1],
                ]
            )
        return Extents(
            *map(np.stack, zip(*(node_extents[node] for node in range(len(self.axis)))))
        )

    def cells_within(
        self, points: Points, squared_radii: np.ndarray, extents: Extents
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the (point, cell) pairs where the cell may contain a row within the point's squared radius."""
        level_bits = _level_bits(points.codes)
        candidates = []
        point_ids = np.arange(points.size)
        node_ids = np.zeros(points.size, np.int64)
        # Merging all columns into one mask gives the same bound, unless there is a null or a bit collision between columns.
        point_masks = np.bitwise_or.reduce(level_bits, axis=1)
        node_masks = np.bitwise_or.reduce(extents.levels, axis=1)
        used_bits = np.bitwise_or.reduce(level_bits) | extents.levels[0]
        ambiguous_bits = (
            np.bitwise_or.reduce(
                used_bits[1:] & np.bitwise_or.accumulate(used_bits)[:-1]
            )
            | _NULL_BIT
        )
        lows, highs, values = (
            np.ascontiguousarray(matrix.T)
            for matrix in (extents.low, extents.high, points.numbers)
        )
        while len(point_ids):
            point_bits = point_masks.take(point_ids)
            node_bits = node_masks.take(node_ids)
            squared_dists = np.zeros(len(point_ids))
            for low, high, column in zip(lows, highs, values.take(point_ids, axis=1)):
                squared_dists += (
                    np.maximum(
                        np.maximum(
                            low.take(node_ids) - column, column - high.take(node_ids)
                        ),
                        0,
                    )
                    ** 2
                )
            # Under one-hot encoding, two distinct levels differ in two indicators; a level and a null differ in one.
            one_hot_dists = 2 * np.bitwise_count(point_bits & ~node_bits).astype(
                np.int64
            )
            ambiguous_pairs = np.flatnonzero(
                (point_bits & ambiguous_bits | node_bits & _NULL_BIT) != 0
            )
            point_bits = level_bits[point_ids[ambiguous_pairs]]
            node_bits = extents.levels[node_ids[ambiguous_pairs]]
            one_hot_dists[ambiguous_pairs] = (
                (point_bits & node_bits == 0)
                * (2 - ((point_bits | node_bits) >= _NULL_BIT))
            ).sum(axis=1)
            in_range = squared_dists + one_hot_dists <= squared_radii[point_ids]
            is_leaf = self.axis[node_ids] < 0
            candidates.append(
                (point_ids[in_range & is_leaf], node_ids[in_range & is_leaf])
            )
            point_ids = point_ids[in_range & ~is_leaf]
            node_ids = self.first_child[node_ids[in_range & ~is_leaf]]
            point_ids = np.concatenate([point_ids, point_ids])
            node_ids = np.concatenate([node_ids, node_ids + 1])
        return tuple(np.concatenate(chunks) for chunks in zip(*candidates))


def child_cells(parent_ids: np.ndarray, leaf_ids: np.ndarray) -> np.ndarray:
    """Return cell ids, unique within their level, for the given leaves of their parents' trees."""
    return parent_ids * _MAX_NODES_PER_TREE + leaf_ids


def _split_axes(points: Points) -> np.ndarray:
    """Stack the numeric features, category codes and a has-null flag, since rows with nulls would loosen every cell's bounds."""
    return np.column_stack(
        [points.numbers, points.codes, (points.codes < 0).any(axis=1)]
    )


def _level_bits(codes: np.ndarray) -> np.ndarray:
    """Map each level to one bit. Collisions can only underestimate the distance to a cell."""
    return np.where(
        codes < 0, _NULL_BIT, np.uint64(1) << (codes % 63).astype(np.uint64)
    )


def _choose_split(
    values: np.ndarray, num_numeric: int, min_leaf_size: int
) -> tuple[int, float, float] | None:
    """Return the split that maximises the distance between rows on opposite sides, or None if no split is valid."""
    candidates = []
    for axis, column in enumerate(values.T):
        if axis < num_numeric:
            median = np.median(column)
            threshold = (
                median
                if (column > median).sum() >= (column < median).sum()
                else np.nextafter(median, -np.inf)
            )
            lower = -np.inf
            upper = threshold
            separation = np.minimum((column - median) ** 2, 2).mean() / 2
        else:
            levels, counts = np.unique(column, return_counts=True)
            upper = levels[np.argmin(np.abs(2 * counts - len(column)))]
            lower = upper - 0.5
            separation = 2.0 if axis < values.shape[1] - 1 else np.inf
        num_inside = ((column > lower) & (column <= upper)).sum()
        if min(num_inside, len(column) - num_inside) >= min_leaf_size:
            candidates.append(
                (
                    separation * num_inside * (len(column) - num_inside),
                    axis,
                    lower,
                    upper,
                )
            )
        elif (
            min_leaf_size
            <= (column <= np.median(column)).sum()
            <= len(column) - min_leaf_size
        ):
            # Fall back to a range of codes so that rows differing only in rare levels can still be split.
            candidates.append((0.0, axis, -np.inf, np.median(column)))
    return max(candidates)[1:] if candidates else None
