"""Prefix hashes of byte strings, and a suffix sort that compares by them.

The hash of any stretch follows from two prefix hashes. Two suffixes' common extension is found by
binary search on the hashes of ever shorter stretches, so a comparison takes a logarithmic number of
steps, and the suffixes are merge-sorted with such comparisons.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import count

import numpy as np


@lru_cache(maxsize=4)
def powers(size: int, seed: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Powers of an odd base modulo 2^64, powers of its inverse, and a number for each byte."""
    random = np.random.default_rng(seed)
    base = int(random.integers(1 << 60, 1 << 63)) * 2 + 1
    ladders = []
    for factor in (base % (1 << 64), pow(base, -1, 1 << 64)):
        ladder = np.full(size, factor, np.uint64)
        ladder[0] = 1
        ladders.append(np.multiply.accumulate(ladder))
    return *ladders, random.integers(0, 1 << 64, 256, dtype=np.uint64, endpoint=False)


class PrefixHashes:
    def __init__(self, data: np.ndarray, seed: int = 1):
        ladder, self.inverse, numbers = powers(1 << max(16, len(data).bit_length()), seed)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(numbers[data] * ladder[:len(data)], out=self.sums[1:])

    def stretch(self, start: np.ndarray, size: np.ndarray | int) -> np.ndarray:
        """Hashes of the stretches of ``size`` bytes from ``start`` on."""
        return (self.sums[start + size] - self.sums[start]) * self.inverse[start]

    def every(self, size: int) -> np.ndarray:
        """Hashes of all stretches of ``size`` bytes."""
        return (self.sums[size:] - self.sums[:-size]) * self.inverse[:len(self.sums) - size]

    def common(self, a: np.ndarray, b: np.ndarray, length: int) -> np.ndarray:
        """How far the suffixes at ``a`` and ``b`` agree, up to ``length``."""
        size = np.zeros(len(a), np.int64)
        step = 1 << length.bit_length() - 1
        while step:
            open_ = np.flatnonzero(size + step <= length)
            left, right = a[open_] + size[open_], b[open_] + size[open_]
            size[open_[self.stretch(left, step) == self.stretch(right, step)]] += step
            step >>= 1
        return size


def merge_sorted(hashes: PrefixHashes, data: np.ndarray, starts: np.ndarray, groups: np.ndarray, length: int) -> np.ndarray:
    """The order that sorts the suffixes at ``starts`` by their first ``length`` bytes within each group
    of the ascending ``groups``. Equal ones stay in order. All groups are merged side by side."""
    first = np.flatnonzero(np.r_[True, groups[1:] != groups[:-1]])
    sizes = np.diff(np.r_[first, len(groups)])
    base, total = np.repeat(first, sizes), np.repeat(sizes, sizes)
    order = np.arange(len(starts))
    run = 1
    while run < sizes.max(initial=0):
        live = np.flatnonzero(total > run)
        at = live - base[live]
        pair = at // (2 * run) * (2 * run)
        is_right = at - pair >= run
        low = np.where(is_right, pair, np.minimum(pair + run, total[live])) + base[live]
        high = np.where(is_right, pair + run, np.minimum(pair + 2 * run, total[live])) + base[live]
        sibling = low.copy()
        mine = starts[order[live]]
        while len(open_ := np.flatnonzero(low < high)):
            middle = (low[open_] + high[open_]) // 2
            other, own = starts[order[middle]], mine[open_]
            size = hashes.common(other, own, length)
            differ = size < length
            end = np.where(differ, size, 0)
            before = np.where(differ, data[other + end] < data[own + end], is_right[open_])
            low[open_[before]] = middle[before] + 1
            high[open_[~before]] = middle[~before]
        place = base[live] + at - np.where(is_right, run, 0) + low - sibling
        merged = order.copy()
        merged[place] = order[live]
        order, run = merged, 2 * run
    return order


def repeats(data: np.ndarray, starts: np.ndarray, groups: np.ndarray, length: int) -> np.ndarray:
    """Which suffixes agree in ``length`` bytes with an earlier one of their group. Equal hashes are
    verified on the bytes; after a collision all is sorted anew with other hashes."""
    windows = np.lib.stride_tricks.sliding_window_view(data, length) if len(data) >= length else data[:0, None]
    for seed in count(1):
        hashes = PrefixHashes(data, seed)
        order = merge_sorted(hashes, data, starts, groups, length)
        above, below = order[:-1], order[1:]
        equal = hashes.stretch(starts[above], length) == hashes.stretch(starts[below], length)
        same = np.flatnonzero(equal & (groups[above] == groups[below]))
        above, below = above[same], below[same]
        if all((windows[starts[above[i:i + 65_536]]] == windows[starts[below[i:i + 65_536]]]).all() for i in range(0, len(same), 65_536)):
            found = np.zeros(len(starts), bool)
            found[below] = True
            return found
