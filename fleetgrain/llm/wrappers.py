"""Wrapper induction: infer a union-free regular expression that describes all pages of a site.

Based on Crescenzi, Mecca and Merialdo (2001). A wrapper starts from one page and is generalised at each mismatch
when aligned with another: differing text becomes a data field, a repeated sequence becomes a repeated group, and
nodes present on only one side become optional. Tags are well nested, so alignment proceeds level by level
without backtracking.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from itertools import count, groupby
from zlib import crc32

from fleetgrain.llm.html_blocks import TEXT, Block
from fleetgrain.llm.memo import remembered_if_short

# Limit wrapper size for any site. Blocks omitted from the wrapper are still extracted, using only their own features.
MAX_CHILDREN = 64
MAX_NODES = 2048
_LONGEST_GROUP = 6

Span = tuple[int, int]


@dataclass(slots=True)
class Wrapper:
    """The pattern for one block, with its observed statistics.

    ``groups`` are the ranges of ``children`` that repeat together. Text nodes sum ``chars`` and ``link_chars`` over
    ``uses`` occurrences on ``pages`` pages. ``constant`` is the text's checksum, or None once two pages differ.
    """

    key: str
    chars: int = 0
    link_chars: int = 0
    constant: int | None = None
    pages: int = 1
    uses: int = 1
    optional: bool = False
    repeated: bool = False
    groups: Sequence[Span] = ()
    children: list[Wrapper] = field(default_factory=list)

    @classmethod
    def of(cls, block: Block) -> Wrapper:
        """Build a wrapper from one page or block, collapsing tandem repeats."""
        if block.tag == TEXT:
            return cls(
                TEXT, len(block.text), block.link_chars, crc32(block.text.encode())
            )
        wrapper = cls(block.key)
        indices, groups = _collapse_tandem_repeats(
            tuple(child.key for child in block.children)
        )
        for index, child in zip(indices, block.children):
            if index == len(wrapper.children):
                wrapper.children.append(cls.of(child))
            else:
                wrapper.children[index].generalise(cls.of(child), same_pages=True)
        for index, next_index in zip(indices, indices[1:]):
            wrapper.children[index].repeated |= index == next_index
        wrapper._settle(groups)
        return wrapper

    def generalise(self, other: Wrapper, same_pages: bool = False) -> Wrapper:
        """Merge ``other`` into this wrapper so it accepts both patterns. ``other`` must not be reused afterwards."""
        self.pages = (
            max(self.pages, other.pages) if same_pages else self.pages + other.pages
        )
        self.uses += other.uses
        self.optional |= other.optional
        self.repeated |= other.repeated
        if self.key == TEXT:
            self.chars += other.chars
            self.link_chars += other.link_chars
            if same_pages and None not in (self.constant, other.constant):
                self.constant = crc32(other.constant.to_bytes(4), self.constant)
            elif self.constant != other.constant:
                self.constant = None
            return self

        merged = []
        self_to_merged = []
        other_to_merged = []
        for self_index, other_index in _align_sequences(self.keys, other.keys):
            self_to_merged += [len(merged)] * (self_index is not None)
            other_to_merged += [len(merged)] * (other_index is not None)
            merged.append(
                other.children[other_index]
                if self_index is None
                else self.children[self_index]
            )
            if self_index is None or other_index is None:
                merged[-1].optional = True
            else:
                merged[-1].generalise(other.children[other_index], same_pages)
        sides = ((self_to_merged, self.groups), (other_to_merged, other.groups))
        self.children = merged
        self._settle(
            [
                (indices[start], indices[stop - 1] + 1)
                for indices, groups in sides
                for start, stop in groups
            ]
        )
        return self

    @property
    def keys(self) -> tuple[str, ...]:
        """The keys of the children."""
        return tuple([child.key for child in self.children])

    def match(self, blocks: Sequence[Block]) -> list[Wrapper | None]:
        """Return the matching child wrapper for each block, or None for an unmatched block."""
        keys = tuple(block.key for block in blocks)
        if len(by_key := dict(zip(self.keys, self.children))) == len(self.children):
            return [by_key.get(key) for key in keys]
        indices, _ = _collapse_tandem_repeats(keys)
        alignment = dict(
            _align_sequences(tuple(dict(zip(indices, keys)).values()), self.keys)
        )
        return [
            None if alignment[index] is None else self.children[alignment[index]]
            for index in indices
        ]

    def expression(self) -> str:
        """Format the wrapper as a pattern, such as ``<ul>(<li>#text</li>)+</ul>``."""
        parts = [child.expression() for child in self.children]
        for start, stop in self.groups:
            parts[start] = f"({parts[start]}"
            parts[stop - 1] = f"{parts[stop - 1]})+"
        body = (
            TEXT if self.key == TEXT else f"<{self.key}>{''.join(parts)}</{self.key}>"
        )
        return (
            f"({body}){'?+*'[self.optional + 2 * self.repeated - 1]}"
            if self.optional or self.repeated
            else body
        )

    def nodes(self) -> Iterator[Wrapper]:
        """Yield this node and all its descendants."""
        stack = [self]
        while stack:
            yield (node := stack.pop())
            stack += node.children

    def trimmed(self) -> Wrapper:
        """Prune this wrapper in place to the ``MAX_NODES`` nodes that occur on the most pages, and return it."""
        if sum(1 for _ in self.nodes()) > MAX_NODES:
            tiebreaker = count()
            frontier = [(0, -1, self)]
            retained_ids = set()
            while len(retained_ids) < MAX_NODES:
                *_, node = heapq.heappop(frontier)
                retained_ids.add(id(node))
                for child in node.children:
                    heapq.heappush(frontier, (-child.pages, next(tiebreaker), child))
            for node in self.nodes():
                if len(
                    children := [
                        child for child in node.children if id(child) in retained_ids
                    ]
                ) < len(node.children):
                    node.children, node.groups = children, ()
        return self

    def to_lists(self) -> list:
        """Serialize the wrapper to JSON-compatible nested lists."""
        values = [
            self.key,
            self.chars,
            self.link_chars,
            self.constant,
            self.pages,
            self.uses,
        ]
        return [
            *values,
            self.optional,
            self.repeated,
            self.groups,
            [child.to_lists() for child in self.children],
        ]

    @classmethod
    def from_lists(cls, serialized: list) -> Wrapper:
        """Deserialize a wrapper from the output of :meth:`to_lists`."""
        *values, groups, children = serialized
        return cls(
            *values,
            [tuple(group) for group in groups],
            [cls.from_lists(child) for child in children],
        )

    def _settle(self, groups: Iterable[Span]) -> None:
        """Set the repeated groups. Overlapping groups are merged, with all members optional so both patterns match."""
        self.groups = []
        for start, stop in sorted(set(groups)):
            if self.groups and start < self.groups[-1][1]:
                prev_start, prev_stop = self.groups.pop()
                start, stop = prev_start, max(stop, prev_stop)
                for child in self.children[start:stop]:
                    child.optional = True
            self.groups.append((start, stop))
        if len(self.children) > MAX_CHILDREN:
            self._give_up_order()

    def _give_up_order(self) -> None:
        """Merge the children by key into one repeated group that accepts them in any order."""
        by_key: dict[str, Wrapper] = {}
        for child in self.children:
            child.optional = True
            if by_key.setdefault(child.key, child) is not child:
                by_key[child.key].generalise(child, same_pages=True)
        self.children = sorted(by_key.values(), key=lambda child: -child.pages)[
            :MAX_CHILDREN
        ]
        self.groups = [(0, len(self.children))]


@remembered_if_short
def _collapse_tandem_repeats(keys: tuple[str, ...]) -> tuple[list[int], set[Span]]:
    """Collapse consecutive repeated subsequences; return each key's new index and the spans of the repeated groups."""
    runs = [(key, len(list(run))) for key, run in groupby(keys)]
    sequence, collapsed, indices, groups = [key for key, _ in runs], [], [], set()
    while (position := len(indices)) < len(sequence):
        for size in range(2, min(_LONGEST_GROUP, len(collapsed)) + 1):
            if sequence[position : position + size] == collapsed[-size:]:
                groups.add((len(collapsed) - size, len(collapsed)))
                indices += range(len(collapsed) - size, len(collapsed))
                break
        else:
            indices.append(len(collapsed))
            collapsed.append(sequence[position])
    return [
        index for index, (_, size) in zip(indices, runs) for _ in range(size)
    ], groups


@remembered_if_short
def _align_sequences(
    first: tuple[str, ...], second: tuple[str, ...]
) -> list[tuple[int | None, int | None]]:
    """Align two sequences by their longest common subsequence (LCS). Return index pairs, with None for gaps."""
    lcs_lengths = [[0] * (len(second) + 1) for _ in range(len(first) + 1)]
    for i in reversed(range(len(first))):
        row, next_row = lcs_lengths[i], lcs_lengths[i + 1]
        for j in reversed(range(len(second))):
            row[j] = (
                next_row[j + 1] + 1
                if first[i] == second[j]
                else max(next_row[j], row[j + 1])
            )
    pairs, i, j = [], 0, 0
    while i < len(first) or j < len(second):
        is_match = i < len(first) and j < len(second) and first[i] == second[j]
        from_first = (
            is_match
            or j == len(second)
            or i < len(first)
            and lcs_lengths[i + 1][j] >= lcs_lengths[i][j + 1]
        )
        from_second = is_match or not from_first
        pairs.append((i if from_first else None, j if from_second else None))
        i, j = i + from_first, j + from_second
    return pairs
