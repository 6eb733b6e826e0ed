"""Hashes of all byte strings of a length, computed with numpy."""

from __future__ import annotations

import numpy as np

_ODD = 0x9E3779B97F4A7C15
_draw = np.random.default_rng(20240229)
#: A random value for each byte.
BYTE = _draw.integers(0, 2**63, 256, dtype=np.int64).astype(np.uint64) * np.uint64(2) + np.uint64(1)


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64."""
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


_UP, _DOWN = np.empty(0, np.uint64), np.empty(0, np.uint64)


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """Sums of values[i] * base**i before each position."""
    global _UP, _DOWN
    if len(_UP) <= len(values):
        size = max(1 << 20, 2 * len(values))
        _UP, _DOWN = powers(_ODD, size), powers(pow(_ODD, -1, 2**64), size)
    out = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _UP[: len(values)], out=out[1:])
    return out


def spans(sums: np.ndarray, start: np.ndarray | slice, end: np.ndarray | slice) -> np.ndarray:
    """A hash of each span: equal for equal contents, wherever they are."""
    return mixed((sums[end] - sums[start]) * _DOWN[start])


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads the bits of 64-bit values."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))
