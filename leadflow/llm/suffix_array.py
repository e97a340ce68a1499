"""Suffix arrays by grouping, in linear time.

Suffixes are grouped by their Lyndon prefix, the longest word at their start
that is smaller than all its own suffixes. The first pass takes the groups from
the largest to the smallest. Each suffix of a group points to the nearest one
before it that belongs to a smaller group; the word there grows by the group's
word, once for every pointer that it gets, and moves to a larger group next to
its old one. The second pass fills in the order within the groups: a suffix
that has its place gives the next free one in their groups to the suffix before
it and to all that pointers lead to from there. Nothing is renamed and no
smaller problem is solved in between.
"""

from __future__ import annotations

from array import array
from collections import defaultdict

import numpy as np


def packed(values: np.ndarray) -> array:
    """Integers in a fifth of a list's memory, as quick to read and write."""
    return array("q", np.ascontiguousarray(values, dtype=np.int64).tobytes())


def suffix_array(text: np.ndarray) -> array:
    """Starts of the suffixes of ``text`` in ascending order. ``text`` holds
    integers, and its last is smaller than all others."""
    n = len(text)
    order = np.argsort(text, kind="stable")
    new = np.r_[True, text[order][1:] != text[order][:-1]] if n else np.empty(0, bool)
    starts = np.flatnonzero(new)
    of = np.empty(n, dtype=np.int64)
    of[order] = np.repeat(starts, np.diff(np.r_[starts, n]))
    place = np.empty(n, dtype=np.int64)
    place[order] = np.arange(n)
    size = np.zeros(n, dtype=np.int64)
    size[starts] = np.diff(np.r_[starts, n])
    order, of, place, size = map(packed, (order, of, place, size))

    before = array("q", [-1]) * n  # the nearest suffix to the left in a smaller group
    end = n
    while end > 0:
        start = of[order[end - 1]]
        if end - start == 1:  # most groups: one suffix, at most one pointer
            i = order[start]
            j = i - 1
            while j >= 0 and of[j] >= start:
                j = before[j]
            before[i] = j
            end = start
            if j >= 0 and size[of[j]] > 1:
                group, at = of[j], place[j]
                size[group] -= 1
                last = group + size[group]
                other = order[last]
                order[last], order[at], place[j], place[other] = j, other, last, at
                of[j], size[last] = last, 1
            continue
        pointed: dict[int, int] = {}
        for i in sorted(order[start:end]) if end - start > 1 else order[start:end]:
            j = i - 1
            while j >= 0 and of[j] >= start:
                j = before[j]
            before[i] = j
            if j >= 0:
                pointed[j] = pointed.get(j, 0) + 1
        if pointed:
            by_count = defaultdict(list)
            for j, count in pointed.items():
                by_count[count].append(j)
            for count in sorted(by_count, reverse=True):
                moved: dict[int, int] = {}
                for j in by_count[count]:
                    group = of[j]
                    taken = moved.get(group, 0) + 1
                    moved[group] = taken
                    last, at = group + size[group] - taken, place[j]
                    other = order[last]
                    order[last], order[at], place[j], place[other] = j, other, last, at
                for group, taken in moved.items():
                    if taken < size[group]:
                        size[group] -= taken
                        fresh = group + size[group]
                        size[fresh] = taken
                        for at in range(fresh, fresh + taken):
                            of[order[at]] = fresh
        end = start

    found, free, placed = array("q", [-1]) * n, packed(np.arange(n)), bytearray(n)
    if n:
        found[0], placed[n - 1] = n - 1, 1
    for i in range(n):
        j = found[i] - 1
        while j >= 0 and not placed[j]:
            group = of[j]
            found[free[group]] = j
            free[group] += 1
            placed[j] = 1
            j = before[j]
    return found


def longest_matches(text: np.ndarray, order: array, weight: np.ndarray) -> np.ndarray:
    """For each suffix, how much of it also starts at another place, summing
    the weights of the matched symbols. Neighbours in the suffix array match
    longest (Kasai's method)."""
    n, rank = len(text), np.empty(len(text), np.int64)
    rank[np.frombuffer(order, np.int64)] = np.arange(n)
    text, rank, total = packed(text), packed(rank), packed(np.r_[0, np.cumsum(weight)])
    best, same = array("q", [0]) * n, 0
    for i in range(n):
        if rank[i] == 0:
            same = 0
            continue
        j = order[rank[i] - 1]
        while i + same < n and j + same < n and text[i + same] == text[j + same]:
            same += 1
        if same:
            matched = total[i + same] - total[i]
            if matched > best[i]:
                best[i] = matched
            if matched > best[j]:
                best[j] = matched
            same -= 1
    return np.frombuffer(best, np.int64)
