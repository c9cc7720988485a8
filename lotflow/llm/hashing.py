"""Hash the words of a text, many at a time, with NumPy. Runs inside Spark tasks."""

from __future__ import annotations

import sys

import numpy as np
from pyspark import cloudpickle

_BLOCK = 1 << 18
_random = np.random.default_rng(20240229)
_CODE = _random.integers(1, 1 << 63, 256, dtype=np.uint64)
_CODE[ord("A"):ord("Z") + 1] = _CODE[ord("a"):ord("z") + 1]
_BLANK = np.zeros(256, dtype=bool)
_BLANK[[9, 10, 11, 12, 13, 32]] = True
_CODE[_BLANK] = 0
_BASE = 0x9E3779B97F4A7C15 | 3
_MIX = np.uint64(0xBF58476D1CE4E5B9)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.ones(n, dtype=np.uint64)
    out[1:] = np.uint64(base & (2**64 - 1))
    return np.multiply.accumulate(out)


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(31))) * _MIX
    return h ^ (h >> np.uint64(29))


_POWER = _powers(_BASE, _BLOCK)
_INVERSE = _powers(pow(_BASE, -1, 2**64), _BLOCK)


def _hash_block(data: np.ndarray) -> np.ndarray:
    """A word's hash sums its bytes' codes times powers of a base, counted from where it starts."""
    word = ~_BLANK[data]
    first = word.copy()
    first[1:] &= ~word[:-1]
    starts = np.flatnonzero(first)
    if not len(starts):
        return np.empty(0, dtype=np.uint64)
    power, inverse = _POWER, _INVERSE
    if len(data) > _BLOCK:
        power, inverse = _powers(_BASE, len(data)), _powers(pow(_BASE, -1, 2**64), len(data))
    return _mixed(np.add.reduceat(_CODE[data] * power[:len(data)], starts) * inverse[starts])


def word_hashes(text: bytes) -> np.ndarray:
    """One 64-bit hash per word of UTF-8 `text`, in order; A-Z count as a-z.

    Long texts are cut at blanks into blocks, so memory grows by one hash per word only.
    """
    data = np.frombuffer(text, dtype=np.uint8)
    parts, at = [], 0
    while at < len(data):
        end = at + _BLOCK
        if end < len(data):
            blanks = np.flatnonzero(_BLANK[data[at:end]])
            while not len(blanks) and end < len(data):
                at_end, end = end, end + _BLOCK
                blanks = np.flatnonzero(_BLANK[data[at_end:end]]) + (at_end - at)
            if len(blanks):
                end = at + int(blanks[-1]) + 1
        parts.append(_hash_block(data[at:end]))
        at = end
    return np.concatenate(parts) if parts else np.empty(0, dtype=np.uint64)


def join_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """A hash for each pair, which depends on the order within the pair."""
    return _mixed(left * np.uint64(0xD6E8FEB86659FD93) + right)


# Runs inside Python workers, which may not have this package: pickle it by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
