"""Cover trees over many sets of points at once, for assigning points to their nearest centre.

Each node covers the points within its radius; its children have half the reach, and
lie apart by more than that.  Points are kept in tree order, so a node is a range of
them, and running sums give the sum of any subtree from two entries.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Nodes with so few points are not divided: comparing the points costs no more.
LEAF = 8


@dataclass
class Level:
    """Nodes of one depth: range of points, covering centre, radius, set, and place of the parent."""

    start: np.ndarray
    end: np.ndarray
    centre: np.ndarray
    radius: np.ndarray
    group: np.ndarray
    parent: np.ndarray


@dataclass
class Forest:
    """One tree for each set.  ``order`` lists the points as given in tree order."""

    order: np.ndarray
    points: np.ndarray
    levels: list[Level]


def _squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return ((a - b) ** 2).sum(1)


def _divide(points: np.ndarray, node: np.ndarray, first: np.ndarray, reach: float) -> tuple[np.ndarray, np.ndarray]:
    """(child, centre) of each point: children of a node in order, each within ``reach`` of its centre.

    A node's own centre ``first`` leads its first child.
    """
    child, centre = np.zeros(len(points), np.int64), np.zeros(len(points), np.int64)
    left, heads, turn = np.arange(len(points)), first, 0
    while len(left):
        at = heads[node[left]]
        near = _squares(points[left], points[at]) <= reach * reach
        child[left[near]], centre[left[near]] = turn, at[near]
        left, turn = left[~near], turn + 1
        # The next uncovered point of each node becomes a centre.
        heads = np.zeros_like(first)
        heads[node[left][::-1]] = left[::-1]
    return child, centre


def grow(points: np.ndarray, group: np.ndarray) -> Forest:
    """Cover trees of the points (whole numbers) of each group."""
    order = np.argsort(group, kind="stable")
    node = np.unique(group[order], return_inverse=True)[1]
    levels: list[Level] = []
    centre = np.searchsorted(node, np.arange(node.max(initial=-1) + 1))[node]
    live, parent = np.arange(len(order)), np.zeros(len(order), np.int64)
    # ``live``: places, in tree order, of the points whose node may still be divided.
    while len(live):
        own = points[order[live]]
        start = np.flatnonzero(np.r_[True, node[1:] != node[:-1]])
        size = np.diff(np.r_[start, len(live)])
        heads = own[centre[start]]
        radius = np.sqrt(np.maximum.reduceat(_squares(own, np.repeat(heads, size, 0)), start))
        levels.append(Level(live[start], live[start] + size, heads, radius, group[order[live[start]]], parent[start]))
        open_ = np.repeat((size > LEAF) & (radius > 0), size)
        if not open_.any():
            break
        # Renumber the nodes that go on, and divide each by half of the largest radius.
        place = np.cumsum(open_) - 1
        reach = radius[(size > LEAF) & (radius > 0)].max() / 2
        above, live, own = np.repeat(np.arange(len(start)), size)[open_], live[open_], own[open_]
        _, at, node = np.unique(above, return_index=True, return_inverse=True)
        child, centre = _divide(own, node, place[centre[open_]][at], reach)
        sort = np.lexsort((child, node))
        moved = np.empty_like(sort)
        moved[sort] = np.arange(len(sort))
        order[live] = order[live][sort]
        centre, parent = moved[centre[sort]], above[sort]
        pairs = np.stack([node[sort], child[sort]], 1)
        node = np.cumsum(np.r_[True, (pairs[1:] != pairs[:-1]).any(1)]) - 1
    return Forest(order, points[order], levels)


def _nearest(points: np.ndarray, group: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(index of the nearest centre, its squared distance, that of the second); ties go to the lower index."""
    best, least, second = (np.empty(len(points), np.int64) for _ in range(3))
    for i in range(0, len(points), 4096):
        part, sets = points[i:i + 4096], centres[group[i:i + 4096]]
        squares = sum((part[:, j, None] - sets[:, :, j]) ** 2 for j in range(points.shape[1]))
        best[i:i + 4096] = at = squares.argmin(1)
        rows = np.arange(len(part))
        least[i:i + 4096] = squares[rows, at]
        squares[rows, at] = np.iinfo(np.int64).max
        second[i:i + 4096] = squares.min(1)
    return best, least, second


def assign(forest: Forest, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(nearest centre of each point in tree order, sums, counts of points for each group and centre).

    ``centres[g]`` holds the centres of group g.  By the triangle inequality, all points of
    a node have the same nearest centre if the node's own is nearer to it than to any
    other by more than twice the radius.  Other nodes are left to their children, and
    points of undivided nodes are compared one by one.
    """
    labels = np.full(len(forest.points), -1)
    running = np.zeros((len(forest.points) + 1, forest.points.shape[1]), np.int64)
    np.cumsum(forest.points, 0, out=running[1:])
    sums = np.zeros(centres.shape, np.int64)
    counts = np.zeros(centres.shape[:2], np.int64)

    def settle(start, end, group, best):
        np.add.at(sums, (group, best), running[end] - running[start])
        np.add.at(counts, (group, best), end - start)
        places = np.repeat(start - np.r_[0, np.cumsum(end - start)[:-1]], end - start) + np.arange((end - start).sum())
        labels[places] = np.repeat(best, end - start)

    unsure = None
    for depth, level in enumerate(forest.levels):
        here = np.arange(len(level.start)) if unsure is None else np.flatnonzero(unsure[level.parent])
        best, least, second = _nearest(level.centre[here], level.group[here], centres)
        # A little room for the rounding of roots.
        sure = (level.radius[here] == 0) | (np.sqrt(second) - np.sqrt(least) > 2 * level.radius[here] * (1 + 1e-9) + 1e-6)
        done = here[sure]
        settle(level.start[done], level.end[done], level.group[done], best[sure])
        unsure = np.zeros(len(level.start), bool)
        unsure[here[~sure]] = True
        divided = np.zeros(len(level.start), bool)
        if depth + 1 < len(forest.levels):
            divided[forest.levels[depth + 1].parent] = True
        leaves = np.flatnonzero(unsure & ~divided)
        sizes = level.end[leaves] - level.start[leaves]
        places = np.repeat(level.start[leaves] - np.r_[0, np.cumsum(sizes)[:-1]], sizes) + np.arange(sizes.sum())
        group = np.repeat(level.group[leaves], sizes)
        settle(places, places + 1, group, _nearest(forest.points[places], group, centres)[0])
    return labels, sums, counts
