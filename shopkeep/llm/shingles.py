"""Distinct word shingles of whole texts as 64-bit hashes, and their SetSketch registers.

Words are runs of bytes other than ASCII white space, with A-Z lowered. A text with fewer words
than a shingle has its whole word sequence as its only shingle; a text without words has none.
"""

from __future__ import annotations

import numpy as np

STEP = np.uint64(0x9E3779B97F4A7C15)
# The inverse of STEP modulo 2^64, found by Newton's iteration.
UNSTEP = np.uint64(pow(int(STEP), -1, 1 << 64))
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint64)
LOWER[65:91] += np.uint64(32)

REGISTERS = 96
BASE = 1.001
RATE = 20.0
TOP = 65_534
ROUND_SHINGLES = 2_048
MASKS, FACTORS = np.random.default_rng(7).integers(0, 1 << 64, (2, REGISTERS, 1), dtype=np.uint64, endpoint=False)
FACTORS |= np.uint64(1)


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def powers(of: np.uint64, count: int) -> np.ndarray:
    steps = np.full(count + 1, of, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


class Shingler:
    """Shingle sets of texts given as UTF-8 bytes. Keeps the tables of powers between texts."""

    def __init__(self, words: int):
        self.words = words
        self.up = powers(STEP, 1 << 16)
        self.down = powers(UNSTEP, 1 << 16)

    def __call__(self, text: bytes) -> np.ndarray:
        """The sorted distinct shingle hashes of one whole text."""
        data = np.frombuffer(text, np.uint8)
        if len(data) >= len(self.up):
            self.up, self.down = powers(STEP, 2 * len(data)), powers(UNSTEP, 2 * len(data))
        inside = np.concatenate([[False], ~SPACE[data], [False]])
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        starts, ends = edges[::2], edges[1::2]
        if not len(starts):
            return np.zeros(0, np.uint64)
        # A word's hash is a polynomial in its bytes, read from running sums over the text.
        sums = np.concatenate([[np.uint64(0)], np.cumsum((LOWER[data] + np.uint64(1)) * self.up[:len(data)])])
        words = mixed((sums[ends] - sums[starts]) * self.down[starts] + (ends - starts).astype(np.uint64))
        width = min(self.words, len(words))
        found = np.full(len(words) - width + 1, np.uint64(width))
        for i in range(width):
            found = mixed(found * STEP + words[i:len(words) - width + 1 + i])
        return np.unique(found)


def sketch(shingles: np.ndarray) -> np.ndarray:
    """SetSketch registers of a non-empty shingle set: for every register, the smallest of the
    shingles' exponentially distributed values on a logarithmic scale, truncated to 16 bits.
    The registers of a union are the larger ones of its parts."""
    least = np.full(REGISTERS, np.iinfo(np.uint64).max)
    for at in range(0, len(shingles), ROUND_SHINGLES):
        values = (shingles[None, at:at + ROUND_SHINGLES] ^ MASKS) * FACTORS
        least = np.minimum(least, values.min(axis=1))
    smallest = -np.log1p(-(least.astype(np.float64) + 0.5) / 2.0 ** 64 * (1 - 1e-16)) / RATE
    return np.clip(np.floor(1 - np.log(smallest) / np.log(BASE)), 0, TOP + 1).astype("<u2")


def joint_similarity(a: np.ndarray, b: np.ndarray, sizes_a: np.ndarray, sizes_b: np.ndarray) -> np.ndarray:
    """Maximum-likelihood Jaccard similarity of pairs of sets from their registers (one pair a
    row) and known sizes: the counts of larger, smaller and equal registers follow from it."""
    above, below = (a > b).sum(axis=1)[:, None], (a < b).sum(axis=1)[:, None]
    equal = a.shape[1] - above - below
    share = (sizes_a / (sizes_a + sizes_b))[:, None]
    limit = np.minimum(share, 1 - share) / np.maximum(share, 1 - share)
    guess = np.linspace(0, 1, 101)[None, :] * limit

    def chance(x: np.ndarray) -> np.ndarray:
        return -np.log1p(-np.maximum(x, 1e-12) * (BASE - 1) / BASE) / np.log(BASE)

    up, down = chance(share - (1 - share) * guess), chance((1 - share) - share * guess)
    fit = above * np.log(up) + below * np.log(down) + equal * np.log(np.maximum(1 - up - down, 1e-12))
    return guess[np.arange(len(guess)), fit.argmax(axis=1)]
