"""Hashes of words and word shingles, computed on a whole text's bytes at once."""

from __future__ import annotations

import numpy as np

SHINGLE = 5
_rng = np.random.default_rng(20)
_BYTE = _rng.integers(1, 1 << 63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_STEP = _rng.integers(1, 1 << 63, SHINGLE, dtype=np.uint64) | np.uint64(1)
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_powers: list[np.ndarray] = []


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, grown as texts need them."""
    if not _powers or len(_powers[0]) <= n:
        size = max(1 << 17, 2 * n)
        factors = np.full((2, size), [[_BASE], [pow(_BASE, -1, 1 << 64)]], np.uint64)
        factors[:, 0] = 1
        _powers[:] = np.cumprod(factors, axis=1, dtype=np.uint64)
    return _powers[0], _powers[1]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))


def word_hashes(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first byte and end byte of each word between ASCII white space."""
    raw = np.frombuffer(text, np.uint8)
    gap = np.concatenate([[True], _SPACE[raw], [True]])
    starts = np.flatnonzero(gap[:-1] & ~gap[1:])
    ends = np.flatnonzero(~gap[:-1] & gap[1:])
    power, inverse = _power_tables(len(raw))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTE[raw] * power[:len(raw)], dtype=np.uint64)])
    return mix((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64)), starts, ends


def shingles(words: np.ndarray) -> np.ndarray:
    """Hash of each run of five words; empty for shorter texts."""
    n = len(words) - SHINGLE + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for k in range(SHINGLE):
        total += words[k:k + n] * _STEP[k]
    return mix(total)


def labelled(values: np.ndarray) -> np.ndarray:
    """Values with their occurrence number mixed in, so that repeats differ."""
    order = np.argsort(values, kind="stable")
    ordered = values[order]
    first = np.concatenate([[True], ordered[1:] != ordered[:-1]])[:len(values)]
    if first.all():
        return values
    place = np.arange(len(values))
    repeat = place - np.maximum.accumulate(np.where(first, place, 0))
    out = np.empty_like(values)
    out[order] = np.where(repeat > 0, mix(ordered + repeat.astype(np.uint64)), ordered)
    return out
