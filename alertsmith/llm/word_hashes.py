"""Hashes of the words of a text and of runs of words, computed over whole arrays at once.

A run's hash is a polynomial over its members modulo 2**64, taken from running
sums: the factor is odd and so has an inverse, which moves every run to the same
starting power.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

_SPACES = np.zeros(256, bool)
_SPACES[[0x20, *range(0x09, 0x0E)]] = True
_BYTES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.int64).astype(np.uint64)
BYTE_FACTOR = 0x9E3779B97F4A7C15
FIRST_FACTOR = 0xC2B2AE3D27D4EB4F
SECOND_FACTOR = 0x165667B19E3779F9


@lru_cache(maxsize=16)
def _powers(factor: int, size: int) -> np.ndarray:
    out = np.full(size, factor, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


@lru_cache(maxsize=16)
def _inverse(factor: int) -> int:
    return pow(factor, -1, 1 << 64)


def _both_powers(factor: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    size = 1 << max(16, int(n).bit_length())
    return _powers(factor, size)[:n], _powers(_inverse(factor), size)[:n]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the information of each number over all its bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


def _spans(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, factor: int) -> np.ndarray:
    up, down = _both_powers(factor, len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[:-1], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * down[starts])


def word_bounds(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end bytes of the words, which are divided by the space and the controls 0x09 to 0x0D."""
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = ~_SPACES[data]
    edges = np.diff(inside)
    return np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)


def word_hashes(text: str | None) -> np.ndarray:
    """One 64-bit hash per word of the text."""
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)
    starts, ends = word_bounds(data)
    return _spans(_BYTES[data], starts, ends, BYTE_FACTOR)


def run_hashes(words: np.ndarray, length: int, factor: int = FIRST_FACTOR) -> np.ndarray:
    """The hash of every run of ``length`` consecutive words, by its first word."""
    starts = np.arange(max(0, len(words) - length + 1))
    return _spans(words, starts, starts + length, factor)


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` consecutive values."""
    least, reach = values, 1
    while reach < width:
        step = min(reach, width - reach)
        least = np.minimum(least[:-step], least[step:]) if len(least) > step else least[:0]
        reach += step
    return least
