"""Suffix arrays in linear time by grouping.

Suffixes are grouped by their Lyndon prefix, the longest prefix that is smaller than all its own
suffixes.  Groups start out as first symbols and are processed in descending order: each member
hands its prefix on to the nearest suffix before it that lies in a smaller group, which moves
that suffix up within its group.  In a second pass the sorted suffixes, smallest first, put
those that end their prefix right before them in order.  Nothing is renamed or sorted
recursively.
"""

from __future__ import annotations

import numpy as np


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Places of the suffixes of ``symbols`` in ascending order; a suffix that is a prefix of
    another comes first.  Symbols are integers of any size."""
    size = len(symbols)
    if size < 2:
        return np.arange(size)
    order_at_start = np.argsort(symbols, kind="stable")
    ranked = symbols[order_at_start]
    new = np.concatenate([[True], ranked[1:] != ranked[:-1]])
    group_of = np.empty(size, np.int64)
    group_of[order_at_start] = np.maximum.accumulate(np.where(new, np.arange(size), 0))
    order, group = order_at_start.tolist(), group_of.tolist()
    smaller = _split_groups(order, np.argsort(order_at_start).tolist(), group)
    return np.array(_order_groups(group, smaller))


def _split_groups(order: list[int], place: list[int], group: list[int]) -> list[int]:
    """Split groups until their members have equal Lyndon prefixes.

    ``order`` lists the suffixes group by group, ``place`` is its inverse, and ``group`` names a
    suffix's group by the group's first place.  Returns for each suffix the nearest one before
    it in a smaller group, or -1."""
    size = len(order)
    smaller, stop = [-1] * size, [0] * size
    for at in range(size):
        stop[group[order[at]]] = at + 1
    end = size
    while end:
        start = group[order[end - 1]]
        copies: dict[int, int] = {}
        for i in sorted(order[start:end]) if end - start > 1 else order[start:end]:
            before = i - 1
            while before >= 0 and group[before] >= start:
                before = smaller[before]
            smaller[i] = before
            if before >= 0:
                copies[before] = copies.get(before, 0) + 1
        end = start
        # Suffixes that go on with more copies of the prefix are greater: they move up first.
        for count in sorted(set(copies.values()), reverse=True):
            touched: dict[int, int] = {}
            moved = [i for i, n in copies.items() if n == count]
            for i in moved:
                g = group[i]
                if g not in touched:
                    touched[g] = stop[g]
                free = stop[g] = stop[g] - 1
                other, here = order[free], place[i]
                order[here], place[other] = other, here
                order[free], place[i] = i, free
            for i in moved:
                group[i] = stop[group[i]]
            for g, last in touched.items():
                stop[stop[g]] = last
    return smaller


def _order_groups(group: list[int], smaller: list[int]) -> list[int]:
    """Order the members of each group by what follows their common prefix."""
    size = len(group)
    free, placed, result = list(range(size)), [False] * size, [0] * size
    following = size
    for at in range(-1, size - 1):
        if at >= 0:
            following = result[at]
        i = following - 1
        while i >= 0 and not placed[i]:
            g = group[i]
            result[free[g]] = i
            free[g] += 1
            placed[i] = True
            i = smaller[i]
    return result
