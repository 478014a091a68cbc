"""Compute anchors (minimizers): the minimum hash over the shorter, fixed-length substrings of each text window.

An anchor depends only on its window's content, so identical windows have the same anchor at any position.
Adjacent windows usually share an anchor, so a text has far fewer anchor runs than windows
(Schleimer, Wilkerson and Aiken, "Winnowing", 2003).
"""

from typing import NamedTuple

import numpy as np

from fleetgrain.llm.arrays import sliding_uint64_view, concat_ranges, mix64

MIN_ANCHOR_BYTES = 8
# Number of windows hashed per chunk, chosen to keep the working set in the CPU cache.
_CHUNK_SIZE = 2**15


class Runs(NamedTuple):
    """Runs of consecutive windows sharing a ``key``. Each covers window offsets ``[start, stop)`` in text ``row``."""

    row: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    key: np.ndarray

    def at_most(self, max_windows: int) -> "Runs":
        """Split the runs so that none has more than ``max_windows`` windows."""
        num_parts = -((self.start - self.stop) // max_windows)
        row, start, stop, key = (values.repeat(num_parts) for values in self)
        start = start + max_windows * concat_ranges(np.zeros_like(num_parts), num_parts)
        return Runs(row, start, np.minimum(start + max_windows, stop), key)


def find_anchor_runs(
    data: np.ndarray, offsets: np.ndarray, window: int, anchor: int
) -> tuple[Runs, np.ndarray]:
    """Return the maximal anchor runs in the texts delimited by ``offsets``, and whether each may contain duplicates.

    Two windows in the same run can be identical only if the anchor recurs within the run, as in periodic text.
    """
    num_windows = max(len(data) - window + 1, 0)
    stops = np.maximum(offsets[1:] - window + 1, offsets[:-1])
    is_run_start, anchor_recurs = np.zeros((2, len(data) + 1), bool)
    is_run_start[offsets], is_run_start[stops] = True, True
    keys = [np.empty(0, np.uint64)]
    for chunk_start in range(0, num_windows, _CHUNK_SIZE):
        low = max(chunk_start - 1, 0)
        high = min(chunk_start + _CHUNK_SIZE, num_windows)
        hashes = _substring_hashes(data[low : high + window - 1], anchor)
        min_hashes = _sliding_minimum(hashes, window - anchor + 1)
        is_run_start[low + 1 : high] |= min_hashes[1:] != min_hashes[:-1]
        anchor_recurs[low + 1 : high] = hashes[window - anchor + 1 :] == min_hashes[:-1]
        keys.append(min_hashes[chunk_start - low :][is_run_start[chunk_start:high]])

    starts = np.flatnonzero(is_run_start[:num_windows])
    rows = offsets.searchsorted(starts, "right") - 1
    in_bounds = starts < stops[rows]
    row_offsets = offsets[rows]
    runs = (
        rows,
        starts - row_offsets,
        np.append(starts, num_windows)[1:] - row_offsets,
        np.concatenate(keys).view(np.int64),
    )
    return (
        Runs(*(values[in_bounds] for values in runs)),
        np.logical_or.reduceat(anchor_recurs, starts)[in_bounds],
    )


def flag_duplicate_candidates(
    data: np.ndarray, starts: np.ndarray, window: int
) -> np.ndarray:
    """Return a mask over ``data`` marking the ``starts`` whose full-window hash matches that of another start.

    Unflagged windows are guaranteed to be unique among ``starts``.
    """
    # Pack each start position into the low bits of its hash, because sort is much faster than argsort.
    position_mask = np.uint64((1 << len(data).bit_length()) - 1)
    keys = np.sort(
        _substring_hashes(data, window)[starts] & ~position_mask
        | starts.astype(np.uint64)
    )
    matches_next = (keys[1:] ^ keys[:-1]) <= position_mask
    positions = (keys & position_mask).astype(np.intp)
    is_candidate = np.zeros(len(data), bool)
    (
        is_candidate[positions[:-1][matches_next]],
        is_candidate[positions[1:][matches_next]],
    ) = (True, True)
    return is_candidate


def _substring_hashes(data: np.ndarray, length: int) -> np.ndarray:
    hashes = mix64(sliding_uint64_view(data))
    current_length = MIN_ANCHOR_BYTES
    while current_length < length:
        step = min(current_length, length - current_length)
        hashes = mix64(hashes[:-step] * 3 + hashes[step:])
        current_length = current_length + step
    return hashes


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values
