"""Repeated word sequences inside texts, from a suffix array of words."""

from __future__ import annotations

import numpy as np

from crease.llm import flat


def longest_repeats(words: np.ndarray, texts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """For each word, the length in words of the longest sequence that starts
    there and also starts elsewhere in the same text (overlaps count).

    ``words`` are word hashes laid end to end, ``texts`` the text of each word
    and ``ends`` the end (in words) of each text.  Suffixes are sorted by their
    first 1, 2, 4, ... words; only those still tied take part in the next step.
    The longest common prefix with a neighbour in that order is then read off
    the ranks of every step, from the longest to the shortest.
    """
    n = len(words)
    longest = np.zeros(n, np.int64)
    if n < 2:
        return longest
    key = flat.scramble(words + texts.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))
    order = np.argsort(key, kind="stable")
    fresh = np.append(True, key[order[1:]] != key[order[:-1]])
    rank = np.empty(n, np.int64)
    rank[order] = np.flatnonzero(fresh)[np.cumsum(fresh) - 1]
    steps, reach = [rank.copy()], 1
    tied = np.flatnonzero(~fresh | ~np.append(fresh[1:], True))
    while len(tied):
        at = order[tied]
        inside = at + reach < ends[texts[at]]
        second = np.where(inside, steps[-1][np.minimum(at + reach, n - 1)] + 1, 0)
        first = rank[at]
        new = np.argsort(first * (n + 1) + second, kind="stable")
        at, first, second = at[new], first[new], second[new]
        order[tied] = at
        fresh = np.append(True, (first[1:] != first[:-1]) | (second[1:] != second[:-1]))
        rank[at] = tied[np.flatnonzero(fresh)[np.cumsum(fresh) - 1]]
        tied = tied[~fresh | ~np.append(fresh[1:], True)]
        reach *= 2
        steps.append(rank.copy())
    a, b = order[:-1], order[1:]
    pairs = np.flatnonzero(steps[0][a] == steps[0][b])
    a, b = a[pairs], b[pairs]
    common = np.zeros(len(a), np.int64)
    for k in range(len(steps) - 1, -1, -1):
        left, right = a + common, b + common
        same = (np.maximum(left, right) < n) & (steps[k][np.minimum(left, n - 1)] == steps[k][np.minimum(right, n - 1)])
        common[same] += 1 << k
    np.maximum.at(longest, a, common)
    np.maximum.at(longest, b, common)
    return longest


def covered(longest: np.ndarray, least: int) -> np.ndarray:
    """Which words lie in a repeated sequence of at least ``least`` words."""
    starts = np.flatnonzero(longest >= least)
    change = np.zeros(len(longest) + 1, np.int64)
    change[starts] += 1
    np.subtract.at(change, starts + longest[starts], 1)
    return np.cumsum(change[:-1]) > 0
