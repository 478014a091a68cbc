"""NumPy helpers for ranges, runs and bit manipulation."""

from itertools import combinations

import numpy as np
import pyarrow as pa

# Fibonacci hashing multiplier (2**64 / golden ratio). It is odd and propagates low bits into high bits.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + size)`` for each start and size."""
    shifts = (starts + sizes - sizes.cumsum()).repeat(sizes)
    return shifts + np.arange(len(shifts))


def find_run_boundaries(differs_from_next: np.ndarray) -> np.ndarray:
    """Return each run's start index, then the sequence length, given a mask of where adjacent elements differ."""
    is_boundary = np.ones(len(differs_from_next) + 2, bool)
    is_boundary[1:-1] = differs_from_next
    return is_boundary.nonzero()[0]


def find_true_runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive stop indices of each maximal run of true values."""
    boundaries = np.flatnonzero(np.diff(flags, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit-mixing function to unsigned 64-bit values."""
    values = values * HASH_MULTIPLIER
    values ^= values >> 32
    return values


def unpack_bits(values: np.ndarray) -> np.ndarray:
    """Unpack each 64-bit value into a row of 64 zeros and ones."""
    return np.unpackbits(values.view(np.uint8), bitorder="little").reshape(-1, 64)


def pack_bits(bits: np.ndarray) -> np.ndarray:
    """Pack rows of bits into 64-bit values. Inverse of :func:`unpack_bits`."""
    return np.packbits(bits.reshape(-1), bitorder="little").view(np.uint64)


def hamming_masks(distance: int, num_bits: int) -> np.ndarray:
    """Return every mask of width ``num_bits`` with at most ``distance`` bits set."""
    bit_sets = (
        positions
        for count in range(distance + 1)
        for positions in combinations(range(num_bits), count)
    )
    return np.array(
        [sum(1 << position for position in positions) for positions in bit_sets],
        np.uint64,
    )


def flatten_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``texts`` and their boundary offsets. The input must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return a view of a byte array in which element ``i`` is the 64-bit value starting at byte ``i``."""
    return np.ndarray(max(len(data) - 7, 0), "<u8", data, strides=(1,))
