"""Suffix arrays in linear time by grouping suffixes, without recursion."""

from __future__ import annotations

from collections.abc import Sequence


def suffix_array(text: Sequence[int]) -> list[int]:
    """Start positions of all suffixes of ``text`` in ascending order.

    The last symbol must be the smallest and occur once. Suffixes begin in groups by their first
    symbol, each group a stretch of the result. From the highest group down, every member points
    to the nearest suffix before it in a lower group; those it points to are followed by the
    group's prefix, so they move up, behind the rest of their own group, the ones with more
    members behind them further. Then all suffixes of a group share their longest Lyndon prefix.
    A last pass in ascending order hands every group its members in their final order.
    """
    n = len(text)
    order = sorted(range(n), key=text.__getitem__)
    place, group, size = [0] * n, [0] * n, [0] * n
    first = 0
    for k, i in enumerate(order):
        if text[i] != text[order[first]]:
            first = k
        place[i], group[i] = k, first
        size[first] += 1
    lower = [-1] * n
    top = n
    while top > 0:
        start = group[order[top - 1]]
        times: dict[int, int] = {}
        for i in sorted(order[start:top]):
            p = i - 1
            while p >= 0 and group[p] >= start:
                p = lower[p]  # set already: p's group is higher, or p comes first in this one
            lower[i] = p
            if p >= 0:
                times[p] = times.get(p, 0) + 1
        top = start
        levels: dict[int, dict[int, list[int]]] = {}
        for p, often in times.items():
            levels.setdefault(often, {}).setdefault(group[p], []).append(p)
        for often in sorted(levels, reverse=True):
            for old, moved in levels[often].items():
                end = old + size[old]
                size[old] -= len(moved)
                new = old + size[old]
                for p in moved:
                    end -= 1
                    other, at = order[end], place[p]
                    order[at], place[other] = other, at
                    order[end], place[p] = p, end
                    group[p] = new
                size[new] = len(moved)
    done = [False] * n
    free = list(range(n))  # next free place of the group that starts here
    order[0], done[n - 1] = n - 1, True
    for k in range(n):
        i = order[k] - 1
        while i >= 0 and not done[i]:
            start = group[i]
            order[free[start]], done[i] = i, True
            free[start] += 1
            i = lower[i]
    return order
