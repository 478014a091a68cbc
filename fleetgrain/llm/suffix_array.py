"""Suffix array construction by greedy grouping (GSACA), without recursion or renaming.

Implements Baier, "Linear-time Suffix Sorting: A New Approach for Suffix Array Construction"
(2016). The first phase groups suffixes by their Lyndon prefix, which extends to the next smaller
suffix. The second scans the suffixes in ascending order to induce the order within each group.

Both phases are sequential within a text, so NumPy vectorization is applied across many short texts:
each loop iteration advances every unfinished text by one step.
"""

from typing import NamedTuple

import numpy as np

from fleetgrain.llm.arrays import concat_ranges, find_run_boundaries


def suffix_arrays(data: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the concatenated suffix arrays of consecutive byte strings of the given ``sizes``, as offsets in ``data``."""
    # Insert a sentinel (symbol 0) before the first text and after every text.
    sentinels = np.concatenate([[0], (sizes + 1).cumsum()])
    symbols = np.insert(
        data.astype(np.int16) + 1, sentinels - np.arange(len(sentinels)), 0
    )
    text_ids = np.arange(len(sentinels)).repeat(np.diff(sentinels, prepend=-1))
    starts = sentinels[:-1][sizes > 0] + 1
    ends = sentinels[1:][sizes > 0]

    groups = _SuffixGroups(text_ids * 257 + symbols)
    nearest_smaller = _group_by_lyndon_prefix(groups, symbols > 0, starts, ends)
    order = _induce_suffix_order(groups.of, nearest_smaller, symbols > 0, starts, ends)
    order = order[symbols[order] > 0]
    return order - text_ids[order]


class _NearestSmallerSuffixes(NamedTuple):
    """Start positions of the previous and next smaller suffix for each suffix."""

    previous: np.ndarray
    next: np.ndarray


class _SuffixGroups:
    """An ordered partition of the suffixes. A group's id is the first rank it occupies in the suffix array."""

    def __init__(self, keys: np.ndarray) -> None:
        n_suffixes = len(keys)
        self.of, self._end, self.ending_at, self._list_start, self._list_size = (
            np.zeros((5, n_suffixes), np.intp)
        )
        # Member lists are append-only. A suffix moves at most once per child, which bounds their total size.
        self._lists = np.empty(2 * n_suffixes, np.intp)
        self._listed = 0
        order = keys.argsort(kind="stable")
        bounds = find_run_boundaries(np.diff(keys[order]) != 0)
        self._open(bounds[:-1], np.diff(bounds), order)

    def members(self, group_ids: np.ndarray) -> np.ndarray:
        """Return the suffixes in the given groups, ordered by position within each group."""
        sizes = self._list_size[group_ids]
        candidates = self._lists[concat_ranges(self._list_start[group_ids], sizes)]
        return candidates[self.of[candidates] == group_ids.repeat(sizes)]

    def promote(self, suffixes: np.ndarray, levels: np.ndarray) -> None:
        """Move suffixes to new groups at the highest ranks of their old groups, one per level in ascending order."""
        keys = (self.of[suffixes] << 32) | levels
        order = keys.argsort(kind="stable")
        keys = keys[order]
        bounds = find_run_boundaries(keys[1:] != keys[:-1])
        run_starts = bounds[:-1]
        old_ids = keys[run_starts] >> 32
        sibling_bounds = find_run_boundaries(old_ids[1:] != old_ids[:-1])
        sibling_starts = sibling_bounds[:-1]
        new_ids = self._end[old_ids] - (
            bounds[sibling_bounds[1:]].repeat(sibling_bounds[1:] - sibling_starts)
            - run_starts
        )

        sibling_starts = sibling_starts[
            new_ids[sibling_starts] > old_ids[sibling_starts]
        ]
        remaining_ids = old_ids[sibling_starts]
        remaining_ends = new_ids[sibling_starts]
        self._end[remaining_ids], self.ending_at[remaining_ends] = (
            remaining_ends,
            remaining_ids,
        )
        self._open(new_ids, bounds[1:] - run_starts, suffixes[order])

    def _open(
        self, group_ids: np.ndarray, sizes: np.ndarray, members: np.ndarray
    ) -> None:
        ends = group_ids + sizes
        self.of[members] = group_ids.repeat(sizes)
        self._end[group_ids] = ends
        # The final group ends one past the last rank. Wrap it to index 0, which is free because no group ends there.
        self.ending_at.put(ends, group_ids, mode="wrap")
        self._list_start[group_ids], self._list_size[group_ids] = (
            self._listed + sizes.cumsum() - sizes,
            sizes,
        )
        self._lists[self._listed : self._listed + len(members)] = members
        self._listed += len(members)


def _group_by_lyndon_prefix(
    groups: _SuffixGroups, is_byte: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> _NearestSmallerSuffixes:
    """Refine the groups in descending order and return each suffix's nearest smaller suffixes.

    By the time a group is processed, its members share their full Lyndon prefix. That prefix extends the known
    prefix of each member's parent suffix, so the parent is promoted above the rest of its own group.
    """
    # Doubly linked list of unprocessed suffixes. A suffix keeps its pointers after it is unlinked.
    prev_suffix = np.arange(len(is_byte)) - 1
    next_suffix = np.arange(len(is_byte)) + 1
    current_groups = groups.ending_at.take(ends + 1, mode="wrap")
    min_ranks = starts
    while len(current_groups):
        members = groups.members(current_groups)
        predecessors = prev_suffix[members]
        bounds = find_run_boundaries(predecessors[1:] != members[:-1])
        run_starts, run_stops = bounds[:-1], bounds[1:]
        parents = predecessors[run_starts]
        child_counts = run_stops - run_starts
        successors = next_suffix[members[run_stops - 1]]
        prev_suffix[members] = parents.repeat(child_counts)
        next_suffix[parents], prev_suffix[successors] = successors, parents
        if (is_valid_parent := is_byte[parents]).any():
            groups.promote(parents[is_valid_parent], child_counts[is_valid_parent])

        current_groups = groups.ending_at[current_groups]
        if not (is_active := current_groups > min_ranks).all():
            current_groups = current_groups[is_active]
            min_ranks = min_ranks[is_active]
    return _NearestSmallerSuffixes(prev_suffix, next_suffix)


def _induce_suffix_order(
    suffix_to_group: np.ndarray,
    nearest_smaller: _NearestSmallerSuffixes,
    is_byte: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
) -> np.ndarray:
    """Sort within each group. Suffixes with equal Lyndon prefixes are ordered by the suffix after that prefix.

    For each suffix in ascending order, those whose prefix ends just before it take the next free rank in
    their group. They are found by following the previous-smaller chain from its left neighbour.
    """
    # Position 0 (the first sentinel) marks the end of a chain. Writing it to rank 0 is harmless.
    positions = np.arange(len(suffix_to_group))
    parent = nearest_smaller.previous
    chain_start = np.where(
        np.roll(is_byte & (nearest_smaller.next == positions + 1), 1), positions - 1, 0
    )
    chain_next = np.where(
        is_byte
        & is_byte[parent]
        & (nearest_smaller.next[parent] == nearest_smaller.next),
        parent,
        0,
    )
    # Each text needs one step per suffix and one per empty chain. Order texts by descending step count.
    empty_chains = (chain_start == 0).cumsum()
    step_counts = ends - starts + empty_chains[ends] - empty_chains[starts - 1]
    longest_first = np.argsort(-step_counts)

    order = np.zeros(len(suffix_to_group) + 1, np.intp)
    next_free = positions
    steps_done = 0
    order[starts] = ends
    rank = starts[longest_first]
    suffix = chain_start[ends[longest_first]]
    for target_steps, n_finished in zip(*np.unique(step_counts, return_counts=True)):
        for _ in range(target_steps - steps_done):
            group = suffix_to_group[suffix]
            slot = next_free[group]
            order[slot], next_free[group], next_free[0] = suffix, slot + 1, 0
            suffix = chain_next[suffix]
            is_chain_end = suffix == 0
            rank += is_chain_end
            suffix += chain_start[order[rank]] * is_chain_end
        rank = rank[:-n_finished]
        suffix = suffix[:-n_finished]
        steps_done = target_steps
    return order[:-1]
