"""Suffix arrays by induced sorting, in whole-array steps."""

from __future__ import annotations

import numpy as np


def _induce(codes: np.ndarray, smaller: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """The order of all suffixes, from sorted leftmost-smaller ones.

    ``smaller`` marks suffixes that are smaller than the next one.  Each letter's suffixes are filled
    in at once: larger ones from the front by what already stands before them, smaller ones from the
    back.  Letters repeat in runs, which take one step for each place in the run.
    """
    n = len(codes)
    counts = np.bincount(codes)
    head = np.append(0, np.cumsum(counts))
    letters = np.flatnonzero(counts)
    order = np.full(n, -1)
    large = np.bincount(codes[~smaller], minlength=len(counts))
    front, limit = head[:-1].copy(), head[:-1] + large

    def deal(found: np.ndarray, own: int, ends: np.ndarray, step: int) -> np.ndarray:
        """Put suffixes at the open end of their letter's part; those of the letter itself are returned."""
        kinds = codes[found]
        by = np.argsort(kinds, kind="stable")
        found, kinds = found[by], kinds[by]
        first = np.flatnonzero(np.append(True, kinds[1:] != kinds[:-1]))
        size = np.diff(np.append(first, len(kinds)))
        rank = np.arange(len(kinds)) - np.repeat(first, size)
        order[ends[kinds] + step * rank] = found
        ends[kinds[first]] += step * size
        return found[kinds == own]

    ordered = codes[seeds]
    edges = np.searchsorted(ordered, np.arange(len(counts) + 1))
    if n and not smaller[n - 1]:
        deal(np.array([n - 1]), -1, front, 1)
    for c in letters:
        part = order[head[c] : front[c]]
        while len(part):
            before = part[part > 0] - 1
            before = before[~smaller[before]]
            part = deal(before, c, front, 1) if len(before) else before
        part = seeds[edges[c] : edges[c + 1]]
        before = part[part > 0] - 1
        if len(before):
            deal(before, -1, front, 1)
    back = head[1:] - 1
    for c in letters[::-1]:
        part = order[back[c] + 1 : head[c + 1]][::-1]
        while len(part):
            before = part[part > 0] - 1
            before = before[smaller[before]]
            part = deal(before, c, back, -1) if len(before) else before
        part = order[head[c] : limit[c]][::-1]
        before = part[part > 0] - 1
        before = before[smaller[before]]
        if len(before):
            deal(before, -1, back, -1)
    return order


#: Beyond so many letters, a step for each costs more than sorting pairs of ranks.
_MOST_LETTERS = 1024


def _by_ranks(names: np.ndarray) -> np.ndarray:
    """The same order, from ranks of runs that double in length until all differ."""
    rank, length = names, 1
    while True:
        following = np.zeros(len(rank), np.int64)
        following[:-length] = rank[length:] + 1
        pairs = rank << 32 | following
        order = np.argsort(pairs)
        new = np.diff(pairs[order]) != 0
        if new.all():
            return order
        rank = np.zeros(len(rank), np.int64)
        rank[order[1:]] = np.cumsum(new)
        length *= 2


def _sorted_suffixes(codes: np.ndarray) -> np.ndarray:
    """Suffixes of ``codes`` in order; the end of the array comes before every letter."""
    n = len(codes)
    if n < 2:
        return np.arange(n)
    differs = np.append(codes[1:] != codes[:-1], True)
    nearest = np.flatnonzero(differs)[np.searchsorted(np.flatnonzero(differs), np.arange(n))]
    smaller = np.append(codes[1:], -1)[nearest] > codes[nearest]
    seeds = np.flatnonzero(smaller & ~np.append(True, smaller[:-1]))
    if len(seeds) < 2:
        return _induce(codes, smaller, seeds)
    order = _induce(codes, smaller, seeds[np.argsort(codes[seeds], kind="stable")])
    is_seed = np.zeros(n, bool)
    is_seed[seeds] = True
    order = order[is_seed[order]]
    length = np.append(np.diff(seeds) + 1, n - seeds[-1])
    of = np.zeros(n, np.int64)
    of[seeds] = length
    a, b = order[:-1], order[1:]
    same = of[a] == of[b]
    same &= (a != seeds[-1]) & (b != seeds[-1])
    open_, k = np.flatnonzero(same), 0
    while len(open_):
        equal = codes[a[open_] + k] == codes[b[open_] + k]
        same[open_[~equal]] = False
        k += 1
        open_ = open_[equal & (of[a[open_]] > k)]
    names = np.zeros(n, np.int64)
    names[order] = np.append(0, np.cumsum(~same))
    reduced = names[seeds]
    ranked = (_sorted_suffixes if reduced.max() < _MOST_LETTERS else _by_ranks)(reduced)
    return _induce(codes, smaller, seeds[ranked])


def suffix_array(data: np.ndarray) -> np.ndarray:
    """Places in ``data`` in the order of the bytes that follow."""
    return _sorted_suffixes(data.astype(np.int64))


def common_prefixes(data: np.ndarray, order: np.ndarray, most: int) -> np.ndarray:
    """How many bytes each suffix in ``order`` shares with the one before it, up to ``most``; the first has 0.

    Worked out by place in the text and not in sorted order, so that neighbours read the same memory.
    Every suffix in ``order`` has ``most`` bytes at least.
    """
    before = np.full(len(data), -1)
    before[order[1:]] = order[:-1]
    shared = np.zeros(len(data), np.int64)
    open_ = np.flatnonzero(before >= 0)
    for k in range(most):
        open_ = open_[data[open_ + k] == data[before[open_] + k]]
        shared[open_] = k + 1
    return shared[order]
