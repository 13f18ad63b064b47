"""Hashes of many spans of a text at once, in NumPy."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

BASE = 0x9E3779B97F4A7C15
BLOCK = 1 << 16


@lru_cache(maxsize=1)
def _block_powers() -> tuple[np.ndarray, np.ndarray]:
    return _powers(BLOCK)


def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base modulo 2**64, and of its inverse."""
    factors = np.array([[BASE], [pow(BASE, -1, 1 << 64)]], np.uint64).repeat(size, axis=1)
    factors[:, 0] = 1
    return tuple(np.cumprod(factors, axis=1))


def _sums(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    powers, inverse = _block_powers() if values.size <= BLOCK else _powers(values.size)
    sums = np.zeros(values.size + 1, np.uint64)
    # One is added so that zeros count too.
    np.cumsum((values + np.uint64(1)) * powers[:values.size], out=sums[1:])
    return (sums[ends] - sums[starts]) * inverse[starts]


def hash_spans(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each span of unsigned values, the same wherever the span lies.

    Spans are not empty, and both their starts and their ends ascend. They are
    hashed in blocks of values, so memory beyond the result stays small
    however long the text is.
    """
    mixed = np.empty(starts.size, np.uint64)
    low = 0
    while low < starts.size:
        begin = int(starts[low])
        high = max(low + 1, int(np.searchsorted(ends, begin + BLOCK, side="right")))
        mixed[low:high] = _sums(values[begin:int(ends[high - 1])], starts[low:high] - begin, ends[low:high] - begin)
        low = high
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed = (mixed ^ (mixed >> np.uint64(shift))) * np.uint64(factor)
    return mixed ^ (mixed >> np.uint64(31))
