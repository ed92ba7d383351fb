"""Suffix arrays of integer sequences, in numpy."""

from __future__ import annotations

import numpy as np

from wavelens.llm.blocks import eight_bytes


def suffix_array(codes: np.ndarray, depth: int, known: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """Order of all suffixes by their first ``depth`` symbols, by Larsson-Sadakane refinement.

    A code holds the first ``known`` symbols of its suffix.  Returns the starts
    in order and, by start, the last place of the suffixes with the same first
    ``depth`` symbols, plus one.  Each step sorts only suffixes that are still
    tied, by the group of the suffix ``known`` further on, and so doubles what the
    order knows.  Past the end come zeros.
    """
    size = len(codes)
    if not size:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    order = np.argsort(codes)
    group = np.zeros(size + depth + 1, np.int64)
    tied = _regroup(order, codes[order], np.arange(size), group)
    while known < depth and len(tied):
        # The last step may overlap what is known, so that the order ends at exactly ``depth``.
        step = min(known, depth - known)
        starts = order[tied]
        keys = group[starts] * (size + 1) + group[starts + step]
        rank = np.argsort(keys)
        order[tied] = starts[rank]
        tied = _regroup(order[tied], keys[rank], tied, group)
        known += step
    return order, group[:size]


def _regroup(starts: np.ndarray, keys: np.ndarray, places: np.ndarray, group: np.ndarray) -> np.ndarray:
    """Give suffixes of equal key the last of their places plus one as group; returns places still tied."""
    ends = np.flatnonzero(np.concatenate([keys[1:] != keys[:-1], [True]]))
    sizes = np.diff(ends, prepend=-1)
    group[starts] = np.repeat(places[ends] + 1, sizes)
    return places[np.repeat(sizes > 1, sizes)]


def common_prefixes(data: np.ndarray, order: np.ndarray, group: np.ndarray, limit: int) -> np.ndarray:
    """Bytes that each suffix shares with the one before it in the order, up to ``limit``, by start.

    Kasai's walk in text order, where each start keeps all but one byte of what
    the start before it shared; many stretches of the text walk side by side.
    ``order`` and ``group`` are those of ``suffix_array`` to the depth ``limit``.
    Suffixes of one group share that much without a look; the start after them
    begins anew, since the order inside a group says nothing about it.
    """
    size = len(data)
    stretch = max(1, min(1024, size // 64))
    before = np.full(size, -1, np.int64)
    before[order[1:]] = order[:-1]
    eight = eight_bytes(np.concatenate([data, np.zeros(limit + 8, np.uint8)]))
    shared, now = np.zeros(size, np.int32), np.zeros(-(-size // stretch), np.int64)
    for step in range(stretch):
        at = np.arange(step, size, stretch)
        now = now[: len(at)]
        now = np.where(now < limit, np.maximum(now - 1, 0), 0)
        other = before[at]
        now[other < 0] = 0
        tied = (other >= 0) & (group[at] == group[other])
        now[tied] = limit
        walking = np.flatnonzero((other >= 0) & ~tied)
        while len(walking):
            differs = eight[at[walking] + now[walking]] ^ eight[other[walking] + now[walking]]
            # The lowest bit set lies in the first byte that differs.
            lowest = differs & (~differs + np.uint64(1))
            equal = np.where(differs == 0, 8, (np.frexp(lowest.astype(np.float64))[1] - 1) >> 3)
            now[walking] += equal
            walking = walking[(equal == 8) & (now[walking] < limit)]
        now = np.minimum(now, limit)
        shared[at] = now
    return shared


def find_ranges(codes: np.ndarray, order: np.ndarray, patterns: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Binary search of many patterns at once: the range of places whose suffixes start with each.

    ``patterns`` has a row each, of which the first ``lengths`` codes count.
    """
    width = patterns.shape[1]
    padded = np.concatenate([codes, np.zeros(width, codes.dtype)])
    counts = np.arange(width) < lengths[:, None]
    bounds = []
    for past in (False, True):
        low, high = np.zeros(len(patterns), np.int64), np.full(len(patterns), len(order), np.int64)
        while len(open_ := np.flatnonzero(low < high)):
            middle = (low[open_] + high[open_]) // 2
            differs = (padded[order[middle][:, None] + np.arange(width)] - patterns[open_]) * counts[open_]
            at = (differs != 0).argmax(1)
            sign = differs[np.arange(len(open_)), at]
            below = sign <= 0 if past else sign < 0
            low[open_[below]] = middle[below] + 1
            high[open_[~below]] = middle[~below]
        bounds.append(low)
    return bounds[0], bounds[1]


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Count up from each start: all ranges end to end."""
    total = int(counts.sum())
    return np.arange(total) + np.repeat(starts - np.concatenate([[0], np.cumsum(counts)[:-1]]), counts) if total else np.zeros(0, np.int64)
