"""A grid of terms and documents as a compressed quadtree with maxima.

Each cell of the quadtree that holds points has the greatest value among them and a
four-bit mask of its non-empty quarters.  A cell with a single point isn't divided
further; it keeps the point's row and column.  Cells stand in breadth-first order, so
the first quarter of a cell is found by counting mask bits before it.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BITS = np.array([k.bit_count() for k in range(16)])
# Document ranges that a search divides in one step.
STEP = 256


def _spread(values: np.ndarray) -> np.ndarray:
    """Put a zero bit between all bits of numbers below 2**31."""
    v = values.astype(np.uint64)
    for shift, mask in ((16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F), (2, 0x3333333333333333), (1, 0x5555555555555555)):
        v = (v | v << np.uint64(shift)) & np.uint64(mask)
    return v


@dataclass
class Treap:
    """``mask`` is 0 for cells with one point; ``row`` and ``column`` list the points
    of those cells in the order of the cells."""

    height: int
    mask: np.ndarray
    top: np.ndarray
    row: np.ndarray
    column: np.ndarray

    def __post_init__(self) -> None:
        quarters = BITS[self.mask]
        self.first = 1 + np.cumsum(quarters) - quarters
        self.point = np.cumsum(self.mask == 0) - 1


def build(row: np.ndarray, column: np.ndarray, value: np.ndarray) -> Treap:
    """The tree over points with different places; there must be one at least."""
    height = max(int(max(row.max(), column.max())).bit_length(), 1)
    code = _spread(row) << np.uint64(1) | _spread(column)
    order = np.argsort(code)
    code, value, row, column = code[order], value[order], row[order], column[order]
    masks, tops, rows, columns = [], [value.max(keepdims=True)], [], []
    if len(code) == 1:
        return Treap(height, np.zeros(1, np.uint8), tops[0].astype(np.int32), row.astype(np.int32), column.astype(np.int32))
    # ``cell`` numbers the cells of this level that hold two or more points;
    # ``divided`` tells which cells of the level these are.
    cell, divided = np.zeros(len(code), np.int64), np.ones(1, bool)
    for level in range(1, height + 1):
        quarter = (code >> np.uint64(2 * (height - level))).astype(np.int64)
        starts = np.flatnonzero(np.append(True, quarter[1:] != quarter[:-1]))
        mask = np.zeros(len(divided), np.int64)
        mask[divided] = np.bincount(cell[starts], 1 << (quarter[starts] & 3))
        masks.append(mask)
        sizes = np.diff(np.append(starts, len(code)))
        tops.append(np.maximum.reduceat(value, starts))
        divided = sizes > 1
        single = starts[~divided]
        rows.append(row[single])
        columns.append(column[single])
        keep = np.repeat(divided, sizes)
        code, value, row, column = code[keep], value[keep], row[keep], column[keep]
        cell = np.repeat(np.arange(int(divided.sum())), sizes[divided])
        if not len(code):
            break
    masks.append(np.zeros(len(divided), np.int64))
    return Treap(height, np.concatenate(masks).astype(np.uint8), np.concatenate(tops).astype(np.int32),
                 np.concatenate(rows).astype(np.int32), np.concatenate(columns).astype(np.int32))


def best_columns(tree: Treap, rows: np.ndarray, weights: np.ndarray, count: int, least: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """The columns with the greatest sums of weight * value over the given rows.

    All rows' paths go down together.  A range of columns is bounded by the weighted
    maxima of the rows' cells in it, and the ranges with the greatest bounds are
    divided first.  Returned are columns and their exact sums: at least the ``count``
    greatest that are ``least`` or more, and all that equal the last of them.
    """
    level, start = np.zeros(1, np.int64), np.zeros(1, np.int64)
    cells = np.zeros((1, len(rows)), np.int64)
    bound = np.array([int((weights * int(tree.top[0])).sum())])
    found, sums = np.zeros(0, np.int64), np.zeros(0, np.int64)
    while True:
        open_ = bound >= least
        level, start, cells, bound = level[open_], start[open_], cells[open_], bound[open_]
        if not len(bound):
            return found, sums
        chosen = np.argpartition(-bound, STEP)[:STEP] if len(bound) > STEP else np.arange(len(bound))
        rest = np.ones(len(bound), bool)
        rest[chosen] = False
        parent, shift = cells[chosen], tree.height - level[chosen] - 1
        here, inside = np.maximum(parent, 0), parent >= 0
        mask = tree.mask[here]
        halves = []
        for half in (0, 1):
            quarter = (rows[None, :] >> shift[:, None] & 1) * 2 + half
            child = np.where(mask >> quarter & 1, tree.first[here] + BITS[mask & (1 << quarter) - 1], -1)
            # A cell with one point stays the same cell.
            child = np.where(inside, np.where(mask > 0, child, here), -1)
            begin = start[chosen] * 2 + half
            at = np.maximum(child, 0)
            point = np.maximum(tree.point[at], 0)
            wrong = (tree.mask[at] == 0) & ((tree.row[point] != rows) | (tree.column[point] >> shift[:, None] != begin[:, None]))
            child = np.where(wrong, -1, child)
            halves.append((level[chosen] + 1, begin, child, (np.where(child >= 0, tree.top[np.maximum(child, 0)], 0) * weights).sum(axis=1)))
        new_level, begin, child, limit = (np.concatenate(part) for part in zip(*halves))
        done = (new_level == tree.height) & (limit >= least)
        if done.any():
            found, sums = np.concatenate((found, begin[done])), np.concatenate((sums, limit[done]))
            if len(sums) >= count:
                least = max(least, int(np.partition(sums, len(sums) - count)[len(sums) - count]))
                found, sums = found[sums >= least], sums[sums >= least]
        go = new_level < tree.height
        level, start = np.concatenate((level[rest], new_level[go])), np.concatenate((start[rest], begin[go]))
        cells, bound = np.concatenate((cells[rest], child[go])), np.concatenate((bound[rest], limit[go]))
