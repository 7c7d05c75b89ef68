"""Suffix arrays by induced sorting, and longest common prefixes."""

from __future__ import annotations

import numpy as np

from crease.llm import flat

# One random number for each letter: bytes, and one letter below them all.
LETTER_VALUES = np.concatenate((np.array([0x5851F42D4C957F2D], np.uint64), flat.BYTE_VALUES))


def _placed(out: np.ndarray, found: np.ndarray, letters: np.ndarray, edge: np.ndarray, step: int) -> None:
    """Put positions into the buckets of their letters, in order, from ``edge`` on."""
    if not len(found):
        return
    order = np.argsort(letters, kind="stable")
    letters = letters[order]
    first = np.flatnonzero(np.append(True, letters[1:] != letters[:-1]))
    counts = np.diff(np.append(first, len(letters)))
    within = np.arange(len(letters)) - np.repeat(first, counts)
    out[edge[letters] + step * within] = found[order]
    edge[letters[first]] += step * counts


def _induced(text: np.ndarray, smaller: np.ndarray, seeds: np.ndarray, begin: np.ndarray) -> np.ndarray:
    """Order all suffixes from the order of the leftmost-smaller ones (``seeds``).

    The array is filled bucket by bucket: from the left with suffixes larger than
    their successor, then from the right with the smaller ones.  All members of a
    bucket hand on their predecessors at once.
    """
    n, buckets = len(text), len(begin) - 1
    out = np.full(n, -1, np.int64)
    tail = begin[1:] - 1
    _placed(out, seeds[::-1], text[seeds[::-1]], tail.copy(), -1)
    head = begin[:-1].copy()
    # The last suffix is larger than the empty one behind it.
    _placed(out, np.array([n - 1]), text[-1:], head, 1)
    seed_from = tail + 1 - np.bincount(text[seeds], minlength=buckets)
    for c in range(buckets):
        at = begin[c]
        while at < head[c]:
            members = out[at:head[c]]
            at = head[c]
            before = members[members > 0] - 1
            before = before[~smaller[before]]
            _placed(out, before, text[before], head, 1)
        before = out[seed_from[c]:begin[c + 1]] - 1
        before = before[before >= 0]
        before = before[~smaller[before]]
        _placed(out, before, text[before], head, 1)
    edge = tail.copy()
    for c in range(buckets - 1, -1, -1):
        at = tail[c]
        while at > edge[c]:
            members = out[edge[c] + 1:at + 1][::-1]
            at = edge[c]
            before = members[members > 0] - 1
            before = before[smaller[before]]
            _placed(out, before, text[before], edge, -1)
        members = out[begin[c]:head[c]][::-1]
        before = members[members > 0] - 1
        before = before[smaller[before]]
        _placed(out, before, text[before], edge, -1)
    return out


def _name_order(names: np.ndarray) -> np.ndarray:
    """Suffix array of a string of names.  Each level names pairs of the last
    level's names, and takes only suffixes that still tie."""
    n = len(names)
    order = np.argsort(names, kind="stable")
    fresh = np.append(True, names[order[1:]] != names[order[:-1]])
    rank = np.empty(n, np.int64)
    rank[order] = np.flatnonzero(fresh)[np.cumsum(fresh) - 1]
    tied, reach = np.flatnonzero(~fresh | ~np.append(fresh[1:], True)), 1
    while len(tied):
        at = order[tied]
        pair = rank[at] * (n + 1) + np.where(at + reach < n, rank[np.minimum(at + reach, n - 1)] + 1, 0)
        new = np.argsort(pair, kind="stable")
        at, pair = at[new], pair[new]
        order[tied] = at
        fresh = np.append(True, pair[1:] != pair[:-1])
        rank[at] = tied[np.flatnonzero(fresh)[np.cumsum(fresh) - 1]]
        tied = tied[~fresh | ~np.append(fresh[1:], True)]
        reach *= 2
    return order


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Starts of all suffixes of a string of small numbers, in sorted order."""
    text = text.astype(np.int64)
    n = len(text)
    if n < 2:
        return np.arange(n)
    # A suffix is smaller than the next if its first different letter is smaller.
    change = np.flatnonzero(text[1:] != text[:-1])
    smaller = np.zeros(n, bool)
    if len(change):
        upto = change[np.minimum(np.searchsorted(change, np.arange(n)), len(change) - 1)]
        smaller = (text[upto] < text[np.minimum(upto + 1, n - 1)]) & (np.arange(n) <= change[-1])
    leftmost = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    begin = np.concatenate(([0], np.cumsum(np.bincount(text))))
    if len(leftmost) > 1:
        # Sorting from unsorted seeds orders the substrings between them.
        is_leftmost = np.zeros(n, bool)
        is_leftmost[leftmost] = True
        rough = _induced(text, smaller, leftmost[np.argsort(text[leftmost], kind="stable")], begin)
        rough = rough[is_leftmost[rough]]
        ends = np.append(leftmost[1:], n)
        content = flat.span_hashes(text, leftmost, ends) + flat.scramble(
            np.append(text[leftmost[1:]], len(begin)).astype(np.uint64))
        number = np.empty(n, np.int64)
        number[leftmost] = np.arange(len(leftmost))
        sorted_content = content[number[rough]]
        names = np.empty(len(leftmost), np.int64)
        names[number[rough]] = np.cumsum(np.append(False, sorted_content[1:] != sorted_content[:-1]))
        leftmost = leftmost[_name_order(names)]
    return _induced(text, smaller, leftmost, begin)


class Prefixes:
    """Hashes of all spans of a string, from running sums."""

    def __init__(self, text: np.ndarray):
        n = len(text)
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum(LETTER_VALUES[text] * flat.powers(n), out=self.sums[1:])
        self.scale = flat.inverse_powers(n + 1)

    def hashes(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        return (self.sums[starts + lengths] - self.sums[starts]) * self.scale[starts]


def neighbour_prefixes(text: np.ndarray, order: np.ndarray) -> np.ndarray:
    """For each position, the length it has in common with the suffix before it in
    sorted order.

    Where both suffixes have the same letter in front, the length is one less than
    at the position before.  Only the others are measured, by halving.
    """
    n = len(text)
    before = np.full(n, -1, np.int64)
    before[order[1:]] = order[:-1]
    here = np.arange(n)
    inherits = (before > 0) & (here > 0)
    inherits &= text[np.maximum(here - 1, 0)] == text[np.maximum(before - 1, 0)]
    measured = np.flatnonzero(~inherits)
    other = before[measured]
    spans = Prefixes(text)
    low, high = np.zeros(len(measured), np.int64), np.where(other >= 0, n - np.maximum(measured, other), 0)
    while (low < high).any():
        middle = (low + high + 1) // 2
        middle = np.where(low < high, middle, low)
        same = spans.hashes(measured, middle) == spans.hashes(np.maximum(other, 0), middle)
        low, high = np.where(same, middle, low), np.where(same, high, np.maximum(middle - 1, low))
    owner = np.searchsorted(measured, here, "right") - 1
    return low[owner] - (here - measured[owner])
