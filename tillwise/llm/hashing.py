"""64-bit hashes of integers and sliding windows, deterministic across machines."""

import numpy as np


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash integers with the SplitMix64 mixing function (Steele et al., 2014)."""
    state = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    state = (state ^ state >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    state = (state ^ state >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return state ^ state >> np.uint64(31)


_BYTE_CODES = splitmix64(np.arange(256))
_MULTIPLIERS = splitmix64(np.arange(256, 320)) | np.uint64(3)


def _doubling_steps(width: int) -> list[int]:
    """Return the increments that grow a window from 1 to ``width``, at most doubling each time."""
    return [
        min(1 << level, width - (1 << level))
        for level in range((width - 1).bit_length())
    ]


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Compute a rolling hash over windows of ``width`` values. Inputs must already be hashed."""
    for multiplier, step in zip(_MULTIPLIERS, _doubling_steps(width)):
        combined = hashes[:-step] * multiplier
        combined += hashes[step:]
        hashes = combined
    return hashes


def byte_window_hashes(data: np.ndarray, width: int) -> np.ndarray:
    return window_hashes(_BYTE_CODES.take(data), width)


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``width`` values."""
    for step in _doubling_steps(width):
        values = np.minimum(values[:-step], values[step:])
    return values
