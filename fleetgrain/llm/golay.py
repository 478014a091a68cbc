"""Fuzzy keys for 64-bit fingerprints, based on the binary Golay code.

The code is perfect: every 23-bit word is within Hamming distance 3 of exactly one of its 4,096 codewords, so
nearby words decode to the same 12-bit index unless a decoding boundary separates them. Two words within distance
2 always share a neighbour, so each word is bucketed under the indices of all its neighbours. That is just its own
index, or five more if it lies on the boundary of its Hamming sphere (Berkovich and El-Qawasmeh, 2000).
"""

from functools import cache

import numpy as np

from fleetgrain.llm.arrays import hamming_masks

MAX_DISTANCE = 4

_LENGTH, _CHECK_BITS, _INDEX_BITS = 23, 11, 12
# The code's generator polynomial, x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR_POLYNOMIAL = 0b110001110101
_NUM_SEGMENTS = 3


def nearby_indices(words: np.ndarray) -> np.ndarray:
    """Return six codeword indices per 23-bit word: its own, then five from its neighbours or its own repeated."""
    return (
        words[:, None] ^ _build_correction_table()[_syndromes(words)]
    ) >> _CHECK_BITS


def fuzzy_keys(
    fingerprints: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return keys (at most 33 each) and their fingerprints. Fingerprints within ``max_distance`` bits share a key.

    A fingerprint has three segments, and by the pigeonhole principle one of them can be held out so that the
    other two contain at most two bit errors in total. A common neighbour then differs from either fingerprint in
    only one segment, so a key concatenates a nearby index of one segment with the decoded index of the other. With
    at most two errors, some segment has none, so the held-out segment is included verbatim for a more selective key.
    """
    segments = [
        (fingerprints >> (_LENGTH * i)) & (2**_LENGTH - 1) for i in range(_NUM_SEGMENTS)
    ]
    indices = [nearby_indices(segment) for segment in segments]
    keys, is_distinct = [], []
    for held_out in range(_NUM_SEGMENTS):
        first = indices[held_out - 1] << _INDEX_BITS
        second = indices[held_out - 2]
        decoded = np.hstack([first | second[:, :1], first[:, :1] | second[:, 1:]])
        exact = segments[held_out] if max_distance <= 2 else np.zeros_like(fingerprints)
        keys.append(
            (((held_out << _LENGTH) | exact[:, None]) << 2 * _INDEX_BITS) | decoded
        )
        is_distinct.append(
            (decoded != decoded[:, :1]) | (np.arange(decoded.shape[1]) == 0)
        )
    is_distinct = np.hstack(is_distinct)
    return np.hstack(keys)[is_distinct], fingerprints.repeat(is_distinct.sum(axis=1))


def _syndromes(words: np.ndarray) -> np.ndarray:
    """Compute each word's syndrome: its remainder modulo the generator polynomial."""
    for bit in reversed(range(_CHECK_BITS, _LENGTH)):
        words = words ^ ((words >> bit) & 1) * (
            _GENERATOR_POLYNOMIAL << (bit - _CHECK_BITS)
        )
    return words


@cache
def _build_correction_table() -> np.ndarray:
    """Map each syndrome to the XOR masks that turn a word into the codewords within four bits, nearest first."""
    masks = hamming_masks(4, _LENGTH)
    masks_by_syndrome = [[] for _ in range(2**_CHECK_BITS)]
    for syndrome, mask in zip(_syndromes(masks).tolist(), masks.tolist()):
        masks_by_syndrome[syndrome].append(mask)
    return np.array(
        [group if len(group) == 6 else group * 6 for group in masks_by_syndrome],
        np.uint64,
    )
