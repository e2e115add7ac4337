"""Vectorized 64-bit hashing of byte strings and word sequences, deterministic across machines."""

import numpy as np

from wardline.llm.arrays import lengths_to_offsets, concat_ranges

# SplitMix64 constants (all odd): the increment and the two multipliers.
_GOLDEN = 0x9E3779B97F4A7C15
_FIRST = 0xBF58476D1CE4E5B9
_SECOND = 0x94D049BB133111EB
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 mixer so that every output bit depends on all input bits."""
    mixed = values.astype(np.uint64) + _GOLDEN
    mixed ^= mixed >> 30
    mixed *= _FIRST
    mixed ^= mixed >> 27
    mixed *= _SECOND
    mixed ^= mixed >> 31
    return mixed


def sum_lists(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each list of hashes delimited by `offsets`, modulo 2**64."""
    return np.diff(_prefix_sums(values)[offsets])


def hash_bytes(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash each byte range, reading eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    n_blocks = (lengths + 7) // 8
    offsets = 8 * concat_ranges(0, n_blocks)
    remaining = np.repeat(lengths, n_blocks) - offsets
    blocks = (
        uint64_view[np.repeat(starts, n_blocks) + offsets]
        & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
    )
    return sum_lists(
        mix_bits(blocks ^ mix_bits(remaining)), lengths_to_offsets(n_blocks)
    )


def hash_sequences(
    hashes: np.ndarray, starts: np.ndarray, lengths: np.ndarray | int, seed: int = 0
) -> np.ndarray:
    """Compute a position-independent polynomial hash of each range of hashes, in O(1) per range."""
    base = int(mix_bits(np.array([seed]))[0]) & ~7 | 5
    powers, inverse_powers = (
        np.cumprod(np.full(len(hashes), factor, np.uint64))
        for factor in (base, pow(base, -1, 1 << 64))
    )
    sums = _prefix_sums(hashes * powers)
    return mix_bits((sums[starts + lengths] - sums[starts]) * inverse_powers[starts])


def _prefix_sums(values: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values, out=sums[1:])
    return sums
