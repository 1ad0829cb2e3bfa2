"""Pseudorandom permutations that can be computed independently for each position."""

from __future__ import annotations

import numpy as np

# Each pass halves the remaining correlation with the input order, leaving less than 1 in 10**7.
SWAP_PASSES = 24

# The XXH64 primes, and the seed used by Spark's ``xxhash64``.
_P1 = 0x9E3779B185EBCA87
_P2 = 0xC2B2AE3D27D4EB4F
_P3 = 0x165667B19E3779F9
_P4, _P5 = 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5
_SEED = 42


def _rotate_left(bits, shift):
    return bits << shift | bits >> 64 - shift


def _avalanche(bits):
    bits = (bits ^ bits >> 33) * _P2
    bits = (bits ^ bits >> 29) * _P3
    return bits ^ bits >> 32


def _hash_ints(values):
    return _avalanche(_rotate_left((_SEED + _P5 + 4) ^ values * _P1, 23) * _P2 + _P3)


def _hash_longs(values, seeds):
    lane = _rotate_left(values * _P2, 31) * _P1
    return _avalanche(_rotate_left((seeds + (_P5 + 8)) ^ lane, 27) * _P1 + _P4)


def swap_or_not(
    positions: np.ndarray, sizes: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Permute positions with the swap-or-not shuffle (Hoang, Morris and Rogaway, 2012).

    Each pass pairs up positions using ``xxhash64(pass, key)``. The sign bit of
    ``xxhash64(pass, key, max(position, partner))``, which is the same for both positions in a
    pair, decides whether they swap.
    """
    permuted = positions.astype(np.uint64)
    sizes = sizes.astype(np.uint64)
    keys, key_idx = np.unique(keys.astype(np.uint64), return_inverse=True)
    pass_hashes = _hash_ints(np.arange(SWAP_PASSES, dtype=np.uint64))
    for key_hashes in _hash_longs(keys, pass_hashes[:, None]):
        seeds = key_hashes[key_idx]
        partner = ((seeds >> 2) + sizes - permuted) % sizes
        permuted ^= (permuted ^ partner) * (
            _hash_longs(np.maximum(permuted, partner), seeds) >> 63
        )
    return permuted.view(np.int64)
