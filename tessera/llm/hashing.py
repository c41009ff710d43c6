"""Hashes of all runs of bytes in a text, from one pass of NumPy over it.

With ``s[i]`` the sum of ``value(byte) * BASE**position`` before ``i``, the bytes
from ``a`` to ``b`` hash to ``(s[b] - s[a]) / BASE**a``, wherever they stand.
All arithmetic is modulo 2**64, where odd numbers have inverses.
"""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_VALUES = np.random.Generator(np.random.PCG64(1)).integers(1, 2**64 - 1, 256, dtype=np.uint64)
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power(kind: str, n: int) -> np.ndarray:
    """Powers of the base, or of its inverse, for positions below ``n``."""
    if len(_powers[kind]) < n:
        factors = np.full(2 * n, _BASE if kind == "up" else pow(_BASE, -1, 2**64), np.uint64)
        factors[0] = 1
        _powers[kind] = np.cumprod(factors)
    return _powers[kind][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all others."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def sums(data: np.ndarray) -> np.ndarray:
    """The sums described above, one more than there are bytes."""
    out = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_VALUES[data] * _power("up", len(data)), out=out[1:])
    return out


def run_hashes(total: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the bytes from each start to its end; ``total`` is from ``sums``."""
    return mix((total[ends] - total[starts]) * _power("down", len(total))[starts])


def sliding_hashes(total: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` bytes."""
    n = len(total) - size
    return mix((total[size:] - total[:n]) * _power("down", n)) if n > 0 else np.zeros(0, np.uint64)
