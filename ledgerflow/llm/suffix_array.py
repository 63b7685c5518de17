"""Suffix arrays by grouping, in linear time."""

from __future__ import annotations

from collections import defaultdict


def suffix_array(symbols: list[int]) -> list[int]:
    """Start positions of all suffixes in sorted order. The last symbol must be
    smaller than all others.

    Suffixes are first grouped by their Lyndon prefix, the longest one smaller
    than everything that follows it in the text. Groups are refined in
    descending order: each member points to the nearest suffix before it in a
    smaller group, whose prefix then grows by the group's own. Once all groups
    are final, the order within each follows from the order of the suffixes
    behind the prefixes, and is written out in one pass without renaming."""
    n = len(symbols)
    order = sorted(range(n), key=symbols.__getitem__)
    place, group = [0] * n, [0] * n
    for at, suffix in enumerate(order):
        place[suffix] = at
        group[suffix] = group[order[at - 1]] if at and symbols[order[at - 1]] == symbols[suffix] else at
    size = [0] * n
    for first in group:
        size[first] += 1
    smaller = [-1] * n

    end = n
    while end:
        first = group[order[end - 1]]
        counts: dict[int, int] = {}
        for suffix in sorted(order[first:end]):
            before = suffix - 1
            while before >= 0 and group[before] >= first:
                before = smaller[before]
            smaller[suffix] = before
            if before >= 0:
                counts[before] = counts.get(before, 0) + 1
        if len(counts) > 1:
            grown = defaultdict(list)
            for suffix, times in counts.items():
                grown[-times, group[suffix]].append(suffix)
            parts = [(old, members) for (_, old), members in sorted(grown.items())]
        else:
            parts = [(group[suffix], [suffix]) for suffix in counts]
        for old, members in parts:
            if len(members) == size[old]:
                continue
            size[old] -= len(members)
            new = old + size[old]
            size[new] = len(members)
            for at, suffix in enumerate(members, new):
                other, hole = order[at], place[suffix]
                order[at], order[hole] = suffix, other
                place[suffix], place[other] = at, hole
                group[suffix] = new
        end = first

    result, done = [n - 1] + [0] * (n - 1), [False] * n
    free = list(range(n))
    done[n - 1] = True
    for at in range(n):
        suffix = result[at] - 1
        while suffix >= 0 and not done[suffix]:
            result[free[group[suffix]]] = suffix
            free[group[suffix]] += 1
            done[suffix] = True
            suffix = smaller[suffix]
    return result
