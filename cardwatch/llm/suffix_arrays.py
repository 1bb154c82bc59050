"""Suffix arrays of many short texts at once, built by grouping suffixes on their Lyndon prefixes.

Suffixes start out grouped by their first symbol.  Groups are taken from the
largest to the smallest.  Each member points to the previous suffix that is
still in a smaller group; the suffixes pointed at move up into new groups, the
further the more members point to them.  Afterwards every group holds the
suffixes with one Lyndon prefix, and its inner order follows from suffixes
whose order is already known.  No text is ever renamed or sorted again.

Every step handles one group of each text, so numpy works on many at a time.
"""

from __future__ import annotations

import numpy as np


def suffix_arrays(symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sort the suffixes of each text; the texts follow one another in ``symbols``.

    Each text must end with a symbol that is smaller than all its others.
    Returns places in ``symbols``; those of one text stay together, in the order of the texts.
    """
    text = np.repeat(np.arange(len(lengths)), lengths)
    order = np.lexsort((symbols, text))
    group, following = _lyndon_groups(symbols, text, order, np.cumsum(lengths) - lengths, np.cumsum(lengths))
    return _order_within(group, following)


def _lyndon_groups(symbols, text, order, bases, ends):
    """The group of each suffix, as the first place of its members in the suffix array, and the next smaller suffix."""
    n = len(symbols)
    place = np.empty(n, np.int64)
    place[order] = np.arange(n)
    new = np.r_[True, (np.diff(symbols[order]) != 0) | (np.diff(text[order]) != 0)]
    first = np.flatnonzero(new)
    size = np.zeros(n + 1, np.int64)
    size[first] = np.diff(np.r_[first, n])
    group = np.empty(n, np.int64)
    group[order] = np.repeat(first, size[first])
    # Unfinished suffixes as a linked list; place n stands for "none".
    left, right = np.arange(-1, n), np.arange(1, n + 2)
    left[bases] = n
    right[n] = n
    following = np.full(n, n)
    member, moved = np.zeros(n + 1, bool), np.zeros(n + 1, bool)
    stops = ends.copy()
    while True:
        going = stops > bases + 1
        if not going.any():
            break
        stop = stops[going]
        start = group[order[stop - 1]]
        stops[going] = start
        count = stop - start
        taken = order[np.repeat(start - np.cumsum(count) + count, count) + np.arange(count.sum())]
        following[taken] = right[taken]
        member[taken] = True
        # Previous suffix in a smaller group; chains inside the group are skipped in doubling steps.
        while True:
            before = left[taken]
            inside = member[before]
            if not inside.any():
                break
            left[taken[inside]] = left[before[inside]]
        last = ~member[right[taken]]
        after, ahead = right[taken[last]], before[last]
        left[after], right[ahead] = ahead, after
        left[n] = right[n] = n
        member[taken] = False
        _move_up(before[before < n], order, place, group, size, moved)
    return group, following


def _move_up(pointed, order, place, group, size, moved):
    """Put the suffixes pointed at behind the rest of their group, apart by how many members point to them."""
    if not len(pointed):
        return
    pointed = np.sort(pointed)
    edge = np.flatnonzero(np.r_[True, pointed[1:] != pointed[:-1]])
    times, pointed = np.diff(np.r_[edge, len(pointed)]), pointed[edge]
    old = group[pointed]
    by = np.lexsort((times, old))
    pointed, times, old = pointed[by], times[by], old[by]
    own = np.r_[True, old[1:] != old[:-1]]
    edge = np.flatnonzero(own)
    count = np.diff(np.r_[edge, len(old)])
    tail = old[edge] + size[old[edge]] - count
    target = np.repeat(tail - edge, count) + np.arange(len(old))
    # Swap with the suffixes that stood there; both lists are in order of their groups.
    moved[pointed] = True
    standing = order[target]
    standing = standing[~moved[standing]]
    moved[pointed] = False
    was = place[pointed]
    free = np.sort(was[was < np.repeat(tail, count)])
    order[target], place[pointed] = pointed, target
    order[free], place[standing] = standing, free
    size[old[edge]] -= count
    edge = np.flatnonzero(own | np.r_[True, times[1:] != times[:-1]])
    count = np.diff(np.r_[edge, len(old)])
    size[target[edge]] = count
    group[pointed] = np.repeat(target[edge], count)


def _order_within(group, following):
    """Emit each group: by how often the Lyndon prefix repeats, then by the place of the first suffix after the repeats."""
    n = len(group)
    times, beyond = np.ones(n, np.int64), following.copy()
    label = np.append(group, -1)
    chained = np.flatnonzero(label[beyond] == group)
    while len(chained):
        to = beyond[chained]
        times[chained] += times[to]
        beyond[chained] = beyond[to]
        chained = chained[label[beyond[chained]] == group[chained]]
    known = np.full(n + 1, -1)
    known[n] = 0
    waiting = np.argsort(group, kind="stable")
    while len(waiting):
        own = group[waiting]
        edge = np.flatnonzero(np.r_[True, own[1:] != own[:-1]])
        count = np.diff(np.r_[edge, len(own)])
        ready = np.repeat((np.minimum.reduceat(known[beyond[waiting]], edge) >= 0) | (count == 1), count)
        now = waiting[ready]
        now = now[np.lexsort((known[beyond[now]], times[now], group[now]))]
        own = group[now]
        edge = np.flatnonzero(np.r_[True, own[1:] != own[:-1]])
        known[now] = own + np.arange(len(now)) - np.repeat(edge, np.diff(np.r_[edge, len(now)]))
        waiting = waiting[~ready]
    result = np.empty(n, np.int64)
    result[known[:n]] = np.arange(n)
    return result
