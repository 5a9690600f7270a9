"""Metric trees built middle-out from anchors, and the search for the nearest codebook entry of all their points.

Anchors are added one by one: the farthest point of the widest ball becomes the next, and takes over what is
nearer to it. The triangle inequality tells which points can't be. The balls around the anchors are split
further the same way and joined in pairs, smallest first, up to one root. Every ball knows the number and the
sum of its points. A search hands each ball the entries that may be nearest to some point of its parent. Those
that are farther than another one from all of the ball are struck off, and a ball with one entry left is counted
for it as a whole.
"""

from __future__ import annotations

from math import isqrt
from typing import NamedTuple

import numpy as np

#: Balls of at most this many points aren't split.
LEAF = 64
#: Distances are floating-point numbers; bounds allow for this relative error.
ROUNDING = 1e-9


class Tree(NamedTuple):
    """Points, sorted so that each ball holds a run of them, and the balls, parents first; row 0 is the root."""

    points: np.ndarray
    order: np.ndarray  # where each point stood in the input
    first: np.ndarray
    count: np.ndarray
    children: np.ndarray  # two balls, or -1 twice
    center: np.ndarray
    radius: np.ndarray
    total: np.ndarray


def nearest_anchors(points: np.ndarray, count: int) -> np.ndarray:
    """For each point the number of its anchor, of which there are ``count`` at most; equal points share one."""
    anchors = points[:1]
    owner = np.zeros(len(points), np.int64)
    away = np.sqrt(((points - anchors[0]) ** 2).sum(1))
    while len(anchors) < count:
        farthest = away.argmax()
        if away[farthest] == 0:
            break
        anchor = points[farthest]
        between = np.sqrt(((anchors - anchor) ** 2).sum(1))
        near = np.flatnonzero(away > between[owner] / 2)  # the others are nearer to their own anchor
        new = np.sqrt(((points[near] - anchor) ** 2).sum(1))
        closer = new < away[near]
        owner[near[closer]], away[near[closer]] = len(anchors), new[closer]
        anchors = np.vstack([anchors, anchor])
    return owner


def _join_balls(balls: list, center: np.ndarray, radius: np.ndarray, size: np.ndarray):
    """One tree of pairs over ``balls``; the two whose common ball is smallest are joined first."""
    apart = np.sqrt(((center[:, None] - center) ** 2).sum(2))
    common = np.maximum((apart + radius[:, None] + radius) / 2, np.maximum(radius[:, None], radius))
    np.fill_diagonal(common, np.inf)
    for _ in range(len(balls) - 1):
        a, b = divmod(int(common.argmin()), len(balls))
        radius[a] = common[a, b]
        balls[a] = (balls[a], balls[b])
        center[a] = (center[a] * size[a] + center[b] * size[b]) / (size[a] + size[b])
        size[a] += size[b]
        gone = np.isinf(common[a])
        row = np.maximum((np.sqrt(((center - center[a]) ** 2).sum(1)) + radius + radius[a]) / 2, np.maximum(radius, radius[a]))
        row[gone] = np.inf
        common[a], common[:, a], common[b], common[:, b] = row, row, np.inf, np.inf
    return balls[a]


def _grow(points: np.ndarray, members: np.ndarray):
    """A leaf's members, or a pair of such trees."""
    if len(members) <= LEAF:
        return members
    here = points[members]
    owner = nearest_anchors(here, isqrt(len(members)))
    groups = [np.flatnonzero(owner == a) for a in range(owner.max() + 1)]
    groups = [g for g in groups if len(g)]
    if len(groups) == 1:  # copies of one point
        return members
    center = np.array([here[g].mean(0) for g in groups])
    radius = np.array([np.sqrt(((here[g] - c) ** 2).sum(1).max()) for g, c in zip(groups, center)])
    return _join_balls([_grow(points, members[g]) for g in groups], center, radius, np.array([len(g) for g in groups], float))


def build_tree(points: np.ndarray) -> Tree:
    """The tree of an array of whole numbers, one point per row and at least one."""
    floats = points.astype(np.float64)
    order, first, count, children, stack = [], [], [], [], [(_grow(floats, np.arange(len(points))), -1, 0)]
    placed = 0
    while stack:
        ball, parent, side = stack.pop()
        if parent >= 0:
            children[parent][side] = len(first)
        at = len(first)
        first.append(placed)
        children.append([-1, -1])
        if isinstance(ball, tuple):
            stack += [(ball[1], at, 1), (ball[0], at, 0)]
            count.append(0)
        else:
            order.append(ball)
            placed += len(ball)
            count.append(len(ball))
    for at in range(len(first) - 1, -1, -1):
        if children[at][0] >= 0:
            count[at] = count[children[at][0]] + count[children[at][1]]
    order = np.concatenate(order)
    points, floats = points[order], floats[order]
    total = np.array([points[f: f + n].sum(0) for f, n in zip(first, count)], np.int64)
    center = total / np.array(count)[:, None]
    radius = np.array([np.sqrt(((floats[f: f + n] - c) ** 2).sum(1).max()) for f, n, c in zip(first, count, center)])
    small = np.int16 if abs(points).max(initial=0) < 1 << 15 else np.int64
    return Tree(points.astype(small), order.astype(np.int32), np.array(first), np.array(count), np.array(children), center, radius, total)


def _runs(first: np.ndarray, count: np.ndarray) -> np.ndarray:
    """The numbers of all runs ``first`` to ``first + count - 1``, one after the other."""
    return np.arange(count.sum()) + np.repeat(first - (np.cumsum(count) - count), count)


def nearest_entries(tree: Tree, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(total, count, owner)``: the sum and number of the points nearest to each entry, and the entry of each
    point, in the tree's order. Ties go to the entry with the lower index."""
    size = len(entries)
    floats = entries.astype(np.float64)
    apart = np.sqrt(((floats[:, None] - floats) ** 2).sum(2))
    total, count = np.zeros(entries.shape, np.int64), np.zeros(size, np.int64)
    owner = np.empty(len(tree.points), np.int32)
    balls, left = np.array([0]), np.ones((1, size), bool)
    while len(balls):
        square = np.where(left, ((tree.center[balls][:, None] - floats) ** 2).sum(2), np.inf)
        best = square.argmin(1)
        least = square[np.arange(len(balls)), best][:, None]
        left &= square - least <= 2 * tree.radius[balls][:, None] * apart[best] + ROUNDING * (1 + square.clip(max=1e300))
        left[np.arange(len(balls)), best] = True
        owned = left.sum(1) == 1
        np.add.at(total, best[owned], tree.total[balls[owned]])
        np.add.at(count, best[owned], tree.count[balls[owned]])
        owner[_runs(tree.first[balls[owned]], tree.count[balls[owned]])] = np.repeat(best[owned], tree.count[balls[owned]])
        leaf = ~owned & (tree.children[balls, 0] < 0)
        if leaf.any():
            places = _runs(tree.first[balls[leaf]], tree.count[balls[leaf]])
            points = tree.points[places].astype(np.int64)
            chosen = squared_distances(points, entries, np.repeat(left[leaf], tree.count[balls[leaf]], 0)).argmin(1)
            owner[places] = chosen
            np.add.at(total, chosen, points)
            count += np.bincount(chosen, minlength=size)
        split = ~owned & ~leaf
        balls, left = tree.children[balls[split]].ravel(), np.repeat(left[split], 2, 0)
    return total, count, owner


def squared_distances(points: np.ndarray, entries: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Exact squared distances of whole numbers; the largest number where they aren't ``wanted``."""
    out = np.zeros(wanted.shape, np.int64)
    for at in range(points.shape[1]):
        out += (points[:, at, None] - entries[:, at]) ** 2
    return np.where(wanted, out, np.iinfo(np.int64).max)
