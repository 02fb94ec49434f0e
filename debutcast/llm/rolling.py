"""Sliding-window hashes and minima, computed in O(log width) passes over an array."""

from __future__ import annotations

import numpy as np

# Fibonacci hashing constant: the odd integer closest to 2^64 divided by the golden ratio.
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def window_hashes(symbols: np.ndarray, width: int) -> np.ndarray:
    """Return a 64-bit hash of each sliding window of ``width`` symbols, based only on the window's contents."""
    hashes = mix_bits(symbols.astype(np.uint64))
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        combined = hashes[:-step] * _MULTIPLIER
        combined += hashes[step:]
        hashes = mix_bits(combined)
        current_width = current_width + step
    return hashes


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``width`` values."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Mix the bits of uint64 values in place. The mapping is bijective, so it introduces no collisions."""
    values ^= values >> np.uint64(29)
    values *= _MULTIPLIER
    return values
