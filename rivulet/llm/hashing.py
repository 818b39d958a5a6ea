"""Hashes of parts of a text that cost the same at any length.

A text's prefix sums of ``value[byte] * BASE ** position`` (modulo 2 ** 64) give the hash of
any span from two look-ups, independent of where the span lies.
"""

from __future__ import annotations

import numpy as np

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
VALUES = np.random.default_rng(11).integers(1, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)

_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """``BASE`` and its inverse to the powers 0 to ``size - 1``."""
    if len(_powers[0]) < size:
        for place, base in enumerate((BASE, INVERSE)):
            factors = np.full(1 << (size - 1).bit_length(), base, np.uint64)
            factors[0] = 1
            _powers[place] = np.cumprod(factors, dtype=np.uint64)
    return _powers[0][:size], _powers[1][:size]


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """Sums before each position, and after the last one."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(len(values))[0], out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the spans from ``starts`` to ``ends`` (exclusive)."""
    return (sums[ends] - sums[starts]) * powers(len(sums))[1][starts]


def mixed(x: np.ndarray) -> np.ndarray:
    """``x`` with every bit depending on all bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))
