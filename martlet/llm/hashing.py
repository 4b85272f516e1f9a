"""64-bit hashes of words, word shingles and byte windows, computed with numpy over whole texts.

A stretch of bytes is hashed as a polynomial modulo 2**64 over a random value for each byte, so the
hash of any stretch comes from two running sums. The values are fixed: every task and every run
gives equal bytes equal hashes.
"""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)
_LOWER_VALUES = _BYTE_VALUES.copy()
_LOWER_VALUES[ord("A") : ord("Z") + 1] = _BYTE_VALUES[ord("a") : ord("z") + 1]
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_powers = {_BASE: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}


def _powers_of(base: int, count: int) -> np.ndarray:
    known = _powers[base]
    if len(known) < count:
        known = np.full(max(count, 1 << 16), base, np.uint64)
        known[0] = 1
        known = np.multiply.accumulate(known)
        if count <= 1 << 22:
            _powers[base] = known
    return known[:count]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the difference of two values over all 64 bits; different values stay different."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    values *= np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def _running_sums(data: np.ndarray, values: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * _powers_of(_BASE, len(data)), out=sums[1:])
    return sums


def window_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` bytes that start at each position of ``data`` (uint8)."""
    if len(data) < length:
        return np.empty(0, np.uint64)
    sums = _running_sums(data, _BYTE_VALUES)
    return mix((sums[length:] - sums[:-length]) * _powers_of(_INVERSE, len(data) - length + 1))


def word_hashes(text: str) -> np.ndarray:
    """Hash of each word (a run of characters other than space and \\t to \\r), A-Z lower-cased."""
    data = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = ~_IS_SPACE[data]
    edges = np.diff(inside)
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    if not len(starts):
        return np.empty(0, np.uint64)
    sums = _running_sums(data, _LOWER_VALUES)
    return mix((sums[ends] - sums[starts]) * _powers_of(_INVERSE, len(data))[starts])


def shingle_set(text: str, words: int) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``words`` words; a shorter text is one single run."""
    hashes = word_hashes(text)
    if not len(hashes):
        return hashes
    size = min(words, len(hashes))
    runs = np.full(len(hashes) - size + 1, size, np.uint64)
    for k in range(size):
        runs = mix(runs) + hashes[k : len(hashes) - size + 1 + k]
    return np.unique(mix(runs))


def common_count(left: np.ndarray, right: np.ndarray) -> int:
    """How many values two sorted arrays of distinct values share."""
    both = np.concatenate([left, right])
    both.sort(kind="stable")
    return int(np.count_nonzero(both[1:] == both[:-1]))
