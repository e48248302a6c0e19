"""Vectorized 64-bit hashing of array slices. Hashes are deterministic across processes."""

import numpy as np

# The increment and the two multipliers of SplitMix64.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MULTIPLIERS[1]
    values ^= values >> 31
    return values


class RollingHasher:
    """Polynomial rolling hash based on prefix sums. Power tables are cached between calls."""

    def __init__(self) -> None:
        self._powers = self._inverses = np.empty(0, np.uint64)

    def __call__(
        self, symbols: np.ndarray, starts: np.ndarray | slice, ends: np.ndarray | slice
    ) -> np.ndarray:
        """Return a position-independent hash of each `symbols[start:end]`."""
        size = len(symbols) + 1
        if len(self._powers) < size:
            capacity = size + size // 4
            self._powers = np.cumprod(np.full(capacity, GOLDEN_GAMMA))
            self._inverses = np.cumprod(
                np.full(capacity, pow(int(GOLDEN_GAMMA), -1, 1 << 64), np.uint64)
            )
        prefix_sums = np.zeros(size, np.uint64)
        np.multiply(symbols, self._powers[1:size], out=prefix_sums[1:])
        np.cumsum(prefix_sums, out=prefix_sums)
        return mix(
            (prefix_sums[ends] - prefix_sums[starts]) * self._inverses[:size][starts]
        )
