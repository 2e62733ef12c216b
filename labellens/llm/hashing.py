"""Vectorised 64-bit hashing of words and word sequences."""

from __future__ import annotations

import numpy as np
import xxhash

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15).view(np.int64)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

_LOW_BYTE_MASKS = np.array(
    [2 ** (8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64
).view(np.int64)
_LONG_SLICE_BYTES = 64


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser, so each output bit depends on every input bit."""
    bits = values.view(np.uint64)
    bits = bits ^ (bits >> 30)
    bits *= _MIX_MULTIPLIERS[0]
    bits ^= bits >> 27
    bits *= _MIX_MULTIPLIERS[1]
    bits ^= bits >> 31
    return bits.view(np.int64)


def combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return an order-sensitive hash of each ``(left, right)`` pair."""
    return mix64(left * _GOLDEN_GAMMA + right)


def hash_slices(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each slice ``data[start:end]`` of a byte array."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    int64_view = np.ndarray(len(data) + 1, "<i8", padded, strides=(1,))
    lengths = ends - starts
    hashes = combine_hashes(
        lengths, int64_view[starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip")
    )
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _LONG_SLICE_BYTES, 8):
        remaining_bytes = lengths[pending] - offset
        chunks = int64_view[starts[pending] + offset] & _LOW_BYTE_MASKS.take(
            remaining_bytes, mode="clip"
        )
        hashes[pending] = combine_hashes(hashes[pending], chunks)
        pending = pending[remaining_bytes > 8]
    hashes.view(np.uint64)[pending] = [
        xxhash.xxh3_64_intdigest(data[starts[index] : ends[index]]) for index in pending
    ]
    return hashes


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` elements by repeatedly doubling shorter windows."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        hashes = combine_hashes(hashes[:-step], hashes[step:])
        current_width += step
    return hashes
