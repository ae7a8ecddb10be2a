"""Vectorized hashing of 64-bit integers."""

import numpy as np

_FEISTEL_ROUNDS = 4


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply one step of SplitMix64, a bijective 64-bit mixing function with full avalanche."""
    values = values.astype(np.uint64, copy=False) + np.uint64(0x9E3779B97F4A7C15)
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def permute(index: np.ndarray, size: np.ndarray, *keys: np.ndarray | int) -> np.ndarray:
    """Map each index through a pseudorandom permutation of ``range(size)`` seeded by ``keys``.

    Uses a Feistel network over the next power of four, with cycle walking for out-of-range
    results. No lookup table is built, so sizes can be in the billions.
    """
    combined_key = np.zeros(len(index), np.uint64)
    for key in keys:
        combined_key = splitmix64(combined_key ^ np.asarray(key).astype(np.uint64))
    half_bits = ((np.frexp(size)[1] + 1) // 2).astype(np.uint64)
    permuted = index.astype(np.uint64)
    pending = np.arange(len(index))
    while len(pending):
        bits = half_bits[pending]
        mask = (np.uint64(1) << bits) - np.uint64(1)
        left = permuted[pending] >> bits
        right = permuted[pending] & mask
        round_key = combined_key[pending]
        for _ in range(_FEISTEL_ROUNDS):
            round_key = splitmix64(round_key)
            left, right = right, left ^ (splitmix64(right ^ round_key) & mask)
        permuted[pending] = (left << bits) | right
        pending = pending[permuted[pending] >= size[pending]]
    return permuted.astype(np.int64)
