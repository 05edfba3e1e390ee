"""Vectorized word boundary detection and hashing for batches of texts."""

import numpy as np

from tillmark.llm.batches import concatenated_ranges

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([256**num_bytes - 1 for num_bytes in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _FIRST_MULTIPLIER
    values = (values ^ (values >> 27)) * _SECOND_MULTIPLIER
    return values ^ (values >> 31)


def salt_hashes(hashes: np.ndarray, salts: np.ndarray) -> np.ndarray:
    """Salt the hashes so that, barring collisions, results match only if hash and salt both do."""
    return mix64(hashes + salts.astype(np.uint64) * GOLDEN_RATIO)


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each run of true values."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]


def hash_spans(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each non-empty ``data[start:end]``, read in eight-byte blocks."""
    uint64_windows = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=1)
    block_counts = (ends - starts + 7) // 8
    block_offsets = np.repeat(starts, block_counts) + 8 * concatenated_ranges(
        0, block_counts
    )
    remaining_bytes = np.repeat(ends, block_counts) - block_offsets
    blocks = (
        uint64_windows[block_offsets] & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
    )
    prefix_sums = np.cumsum(salt_hashes(blocks, remaining_bytes))[
        np.cumsum(block_counts) - 1
    ]
    return np.diff(prefix_sums, prepend=np.uint64(0))
