"""NumPy fingerprints of strings and of every fixed-length window in them.

A window's fingerprint is a polynomial in an odd multiplier modulo 2**64, taken
from one running sum, so all windows of a text cost a few vector operations
whatever their length. Different windows share a fingerprint with a chance of
about 2**-64.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np

MULTIPLIER = 0x9E3779B97F4A7C15
INVERSE = pow(MULTIPLIER, -1, 2**64)
PIECE = 1 << 20
SPACES = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])


@functools.lru_cache(maxsize=1)
def _byte_values() -> np.ndarray:
    return np.random.default_rng(20_240_117).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


@functools.lru_cache(maxsize=8)
def _powers_to(size: int, base: int) -> np.ndarray:
    out = np.full(size, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def _powers(n: int, inverse: bool = False) -> np.ndarray:
    size = 1 << max(14, int(n).bit_length())
    return _powers_to(size, INVERSE if inverse else MULTIPLIER)[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole word."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


def running(symbols: np.ndarray) -> np.ndarray:
    """Running sums from which the fingerprint of any stretch can be taken."""
    out = np.zeros(len(symbols) + 1, dtype=np.uint64)
    np.cumsum(symbols * _powers(len(symbols)), out=out[1:])
    return out


def stretches(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Fingerprints of ``[start, end)`` for every pair."""
    return mix((sums[ends] - sums[starts]) * _powers(len(sums), True)[starts])


def windows(sums: np.ndarray, length: int) -> np.ndarray:
    """Fingerprints of all windows of ``length`` symbols, by start."""
    n = len(sums) - length
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    return mix((sums[length:] - sums[:n]) * _powers(n, True))


def byte_symbols(data: np.ndarray) -> np.ndarray:
    return _byte_values()[data]


def word_bounds(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the words of UTF-8 bytes, cut at ASCII white space."""
    inside = np.zeros(len(data) + 2, dtype=np.int8)
    inside[1:-1] = ~SPACES[data]
    edges = np.diff(inside)
    return np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)


def word_symbols(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One odd fingerprint per word, working through long texts in pieces."""
    out = np.empty(len(starts), dtype=np.uint64)
    at = 0
    while at < len(starts):
        low = starts[at]
        upto = max(at + 1, int(np.searchsorted(ends, low + PIECE, side="right")))
        sums = running(byte_symbols(data[low : ends[upto - 1]]))
        out[at:upto] = stretches(sums, starts[at:upto] - low, ends[at:upto] - low)
        at = upto
    return out | np.uint64(1)


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest value of every ``width`` neighbours, by doubling the reach."""
    out, reach = values, 1
    while reach < width:
        step = min(reach, width - reach)
        out = np.minimum(out[:-step], out[step:])
        reach += step
    return out


def pieces(n: int, overlap: int) -> Iterator[tuple[int, int]]:
    """Cut ``n`` symbols into pieces sharing ``overlap`` symbols with the next,
    so that every window of ``overlap + 1`` lies in exactly one piece."""
    low = 0
    while True:
        yield low, min(n, low + PIECE + overlap)
        low += PIECE
        if low + overlap >= n:
            return
