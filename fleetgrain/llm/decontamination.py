"""Detect benchmark items in documents to prevent test data from leaking into the training set.

A SimHash is computed for every sliding window of each item's length over a document's words. Multi-index hashing
(Norouzi, Punjani and Fleet, 2012) then finds all item fingerprints within a Hamming radius of it: if two 64-bit
values differ in at most ``r`` bits, one of their four 16-bit blocks differs in at most ``r // 4``. Each candidate
is then verified against the actual words.

An edited or truncated copy can meet the similarity threshold yet fall outside the radius. It must still contain
at least one of the item's highest-weight shingles, so the windows around each occurrence of those are also
verified, which rules out false negatives.

The benchmark is the query set. It is broadcast in blocks of bounded size, so the search shuffles no text. The
cost is the number of words in the corpus times the number of distinct item lengths.
"""

import math
import sys
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache, partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count_distinct,
    isnotnull,
    isnull,
    lit,
    log1p,
    octet_length,
    pmod,
    sort_array,
    struct,
    to_json,
    xxhash64,
)

from fleetgrain.llm.arrays import (
    hamming_masks,
    concat_ranges,
    find_run_boundaries,
    mix64,
)
from fleetgrain.llm.frames import (
    DOCUMENT_KEY,
    DOCUMENT_KEY_SCHEMA,
    document_key,
    join_document_results,
    empty_if_null,
    store,
    materialize_with_cleanup,
    with_document_results,
)
from fleetgrain.llm.tasks import map_batches

# Approximate per-task memory budget for one benchmark block and its index.
BLOCK_BYTES = 128 * 2**20
_BLOCKS, _BLOCK_BITS = 4, 16
_CHUNK_SIZE = 2**14
# Number of decimal places that similarity scores are rounded to.
_COUNTER_BITS = 9
# Kana and Han ideographs. These scripts don't use spaces, so each character counts as a word.
_CJK_RANGES = ((0x3040, 0x30FF), (0x3400, 0x9FFF), (0x20000, 0x323AF))
_GAP, _LETTER, _WHOLE_WORD = range(3)


@dataclass(frozen=True)
class MatchConfig:
    """Settings that determine when a window matches a benchmark item.

    A window matches if it contains at least ``min_similarity`` of the item's total shingle weight, using shingles
    of ``shingle_words`` words. Each shingle has the IDF weight ``ln(1 + items / items containing it)``, which
    downweights common phrases. A text shorter than the item is treated as one window. Matches whose word-bigram
    fingerprint is within ``radius`` bits of the item's are found by fingerprint and the rest by shingle lookup,
    so the radius doesn't affect the result.
    """

    shingle_words: int = 5
    min_similarity: float = 0.8
    radius: int = 11

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 2
            or not 0 < self.min_similarity <= 1
            or not 0 <= self.radius < 20
        ):
            raise ValueError(
                f"needs two words a shingle, a similarity in (0, 1] and a radius below 20, not {self}"
            )


def flag_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add a ``contaminated`` flag by matching each ``text`` against a benchmark of ``item_id`` and ``text``.

    Also adds ``matches``, an array of ``(similarity, item_id)`` sorted by similarity and then id, both descending.
    Words are runs of letters and digits; case, punctuation and whitespace are ignored.
    ``block_bytes`` doesn't affect the result.

    Null and empty texts are never flagged, and texts are searched in full regardless of length. Items with null
    text or fewer words than a shingle never match. Duplicate items count once, and a null ``item_id`` is reported
    as null. Duplicate rows and rows with null ids are kept. Other columns are preserved unless an output column
    has the same name. An empty benchmark flags nothing, and empty input returns an empty DataFrame.
    """
    flagged = with_document_results(
        docs, _find_matches(docs, benchmark, config, block_bytes)
    )
    return flagged.withColumns(
        {"contaminated": isnotnull("matches"), "matches": coalesce("matches", array())}
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop the rows that :func:`flag_contaminated` would flag, leaving the columns unchanged."""
    joined, result_col = join_document_results(
        docs, _find_matches(docs, benchmark, config, BLOCK_BYTES)
    )
    return joined.filter(isnull(result_col)).drop(result_col)


def _find_matches(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig, block_bytes: int
) -> DataFrame:
    """Return the ``matches`` for each contaminated document."""
    texts = docs.select(*document_key(), empty_if_null("text").alias("text"))

    def search_block(items: DataFrame) -> DataFrame:
        index = docs.sparkSession.sparkContext.broadcast(
            _BenchmarkIndex(items.toArrow().to_pylist(), config)
        )
        schema = f"{DOCUMENT_KEY_SCHEMA}, item_id bigint, similarity double"
        hits = store(
            map_batches(texts, partial(_search_batch, benchmark=index), schema)
        )
        index.unpersist()
        return hits

    def aggregate_matches() -> DataFrame:
        items = store(_build_weighted_items(benchmark, config.shingle_words))
        item_bytes = 4 * octet_length(to_json("shingles")) + HammingIndex.item_bytes(
            config.radius
        )
        sizes = (
            items.groupBy("n_words")
            .agg(F.sum(item_bytes) + HammingIndex.TABLE_BYTES)
            .collect()
        )
        hits = reduce(
            DataFrame.union,
            [
                search_block(items.filter(block))
                for block in _iter_block_filters(dict(sizes), block_bytes)
            ],
        )
        best_matches = hits.groupBy(*DOCUMENT_KEY, "item_id").agg(
            F.max("similarity").alias("similarity")
        )
        matches = sort_array(collect_list(struct("similarity", "item_id")), asc=False)
        return best_matches.groupBy(*DOCUMENT_KEY).agg(matches.alias("matches"))

    return materialize_with_cleanup(docs.sparkSession, aggregate_matches)


def _iter_block_filters(
    bytes_by_length: dict[int, int], block_bytes: int
) -> Iterator[Column]:
    """Yield filters that partition the items into blocks.

    Items of the same length stay in one block if they fit, so their window fingerprints are computed only once.
    """
    lengths, total_bytes = [], 0
    for length, size in sorted(bytes_by_length.items()):
        if (num_buckets := math.ceil(size / block_bytes)) > 1:
            bucket = pmod(xxhash64("item_id", "fingerprint"), lit(num_buckets))
            yield from (
                (col("n_words") == length) & (bucket == bucket_id)
                for bucket_id in range(num_buckets)
            )
            continue
        if total_bytes + size > block_bytes:
            yield col("n_words").isin(lengths)
            lengths, total_bytes = [], 0
        lengths = [*lengths, length]
        total_bytes = total_bytes + size
    yield col("n_words").isin(lengths)


def _build_weighted_items(benchmark: DataFrame, shingle_words: int) -> DataFrame:
    """Compute each item's ``n_words``, ``fingerprint`` and ``shingles``, with shingle counts and IDF weights."""

    def extract_shingles(batch: pa.RecordBatch) -> list:
        rows = []
        for item_id, text_hash, text in zip(*batch.to_pydict().values()):
            words = TokenizedTexts([text])
            if len(words) >= shingle_words:
                (fingerprint,) = window_fingerprints(
                    words.pair_hashes(), [len(words) - 1], 1
                )
                item = (item_id, text_hash, len(words), fingerprint.view(np.int64)[0])
                rows += [
                    (*item, *entry)
                    for entry in Counter(
                        words.shingles(0, len(words), shingle_words)
                    ).items()
                ]
        return list(zip(*rows)) or [[]] * 6

    item_cols = ["item_id", "text_hash", "n_words", "fingerprint"]
    texts = benchmark.select(
        col("item_id").cast("bigint"), xxhash64("text"), empty_if_null("text")
    ).distinct()
    schema = "item_id bigint, text_hash bigint, n_words int, fingerprint bigint, shingle string, uses int"
    shingles = store(
        map_batches(
            texts.toDF("item_id", "text_hash", "text"), extract_shingles, schema
        )
    )
    num_texts = shingles.select("text_hash").distinct().count()
    weights = shingles.groupBy("shingle").agg(
        log1p(num_texts / count_distinct("text_hash")).alias("weight")
    )
    weighted_shingles = sort_array(collect_list(struct("shingle", "uses", "weight")))
    return (
        shingles.join(weights, "shingle")
        .groupBy(*item_cols)
        .agg(weighted_shingles.alias("shingles"))
    )


class TokenizedTexts:
    """The case-folded words of multiple texts, concatenated into one sequence."""

    def __init__(self, texts: Sequence[str]) -> None:
        casefolded = [text.casefold() for text in texts]
        self._text = f" {' '.join(casefolded)} "
        self._codes = np.frombuffer(self._text.encode("utf-32-le"), "<u4")
        char_classes = _build_char_class_table().take(self._codes)
        is_boundary = (char_classes[1:] & char_classes[:-1]) != _LETTER
        self._starts = np.flatnonzero(is_boundary & (char_classes[1:] != _GAP)) + 1
        self._stops = np.flatnonzero(is_boundary & (char_classes[:-1] != _GAP)) + 1
        # Cumulative word count at the end of each text.
        self.text_stops = self._starts.searchsorted(
            np.cumsum([len(text) + 1 for text in casefolded])
        )

    def __len__(self) -> int:
        return len(self._starts)

    def pair_hashes(self, start: int = 0, stop: int | None = None) -> np.ndarray:
        """Hash each bigram in the word range ``[start, stop)``."""
        starts = self._starts[start:stop]
        sizes = self._stops[start:stop] - starts
        positions = concat_ranges(starts, sizes)
        char_keys = (
            self._codes[positions] | ((positions - starts.repeat(sizes)) << 21)
        ).view(np.uint64)
        hashes = np.add.reduceat(mix64(mix64(char_keys)), sizes.cumsum() - sizes)
        return mix64(mix64(hashes[:-1]) + hashes[1:])

    def shingles(self, start: int, stop: int, length: int) -> list[str]:
        """Return the shingles in the word range ``[start, stop)``, in order."""
        words = [
            self._text[a:b]
            for a, b in zip(
                self._starts[start:stop].tolist(), self._stops[start:stop].tolist()
            )
        ]
        return list(map(" ".join, zip(*(words[shift:] for shift in range(length)))))


@cache
def _build_char_class_table() -> np.ndarray:
    char_classes = np.strings.isalnum(
        np.arange(sys.maxunicode + 1, dtype="<u4").view("<U1")
    ).astype(np.uint8)
    for first, last in _CJK_RANGES:
        char_classes[first : last + 1] *= _WHOLE_WORD
    return char_classes


def window_fingerprints(
    hashes: np.ndarray, sizes: Sequence[int], max_windows: int
) -> Iterator[np.ndarray]:
    """Yield the SimHashes of the first ``max_windows`` sliding windows for each size. ``sizes`` must be ascending.

    Each window's 64 counters are bit-sliced: bit plane ``k`` is one array holding bit ``k`` of every counter.
    Extending all windows and taking the majority vote then each need only a few bitwise operations.
    """
    planes, prev_size = [], 0
    for size in sizes:
        num_windows = max(min(max_windows, len(hashes) - size + 1), 0)
        extension_counts = _window_counts(
            hashes[prev_size : size + num_windows - 1], size - prev_size
        )
        planes, prev_size = (
            _added([plane[:num_windows] for plane in planes], extension_counts, size),
            size,
        )
        # Compare counts with the majority threshold bit by bit, starting at the threshold's lowest set bit.
        threshold = size // 2 + 1
        lowest_set_bit = (threshold & -threshold).bit_length() - 1
        majority = planes[lowest_set_bit].copy()
        for bit in range(lowest_set_bit + 1, len(planes)):
            (np.bitwise_and if threshold >> bit & 1 else np.bitwise_or)(
                majority, planes[bit], majority
            )
        yield majority


def _window_counts(hashes: np.ndarray, size: int) -> list[np.ndarray]:
    """Compute bit-sliced counts for all windows of the given size by recursive doubling."""
    count = max(len(hashes) - size + 1, 0)
    if size == 1:
        return [hashes.copy()]
    if size % 2:
        return _added(_window_counts(hashes[:-1], size - 1), [hashes[size - 1 :]], size)
    halves = _window_counts(hashes, size // 2)
    return _added(
        [plane[:count].copy() for plane in halves],
        [plane[size // 2 :] for plane in halves],
        size,
    )


def _added(
    planes: list[np.ndarray], addend: list[np.ndarray], max_sum: int
) -> list[np.ndarray]:
    """Add two sets of bit-sliced counters, overwriting ``planes``. No sum may exceed ``max_sum``."""
    planes = planes + [
        np.zeros_like(addend[0]) for _ in range(len(planes), max_sum.bit_length())
    ]
    carry = planes[0] & addend[0]
    planes[0] ^= addend[0]
    for bit, plane in enumerate(planes[1:], 1):
        carry_out = plane & carry
        plane ^= carry
        if bit < len(addend):
            carry_out |= plane & addend[bit]
            plane ^= addend[bit]
        carry = carry_out
    return planes


class HammingIndex:
    """Finds all fingerprints within a Hamming radius of a query. Each block is indexed under all nearby values."""

    TABLE_BYTES = 3 * 2**_BLOCK_BITS

    @staticmethod
    def item_bytes(radius: int) -> int:
        """Return the maximum bytes used per fingerprint, excluding the fixed ``TABLE_BYTES`` overhead per index."""
        return 24 * _BLOCKS * len(hamming_masks(radius // _BLOCKS, _BLOCK_BITS))

    def __init__(self, fingerprints: np.ndarray, radius: int) -> None:
        self._fingerprints = fingerprints
        self._radius = radius
        masks = hamming_masks(radius // _BLOCKS, _BLOCK_BITS).astype(np.uint16)
        values = fingerprints.view(np.uint16).reshape(-1, _BLOCKS, 1) ^ masks
        # For each value, a bitmask of the blocks indexed under it and the index of its posting list.
        self._filed = np.zeros(2**_BLOCK_BITS, np.uint8)
        self._entry = np.zeros(2**_BLOCK_BITS, np.uint16)
        for block in range(_BLOCKS):
            self._filed[values[:, block]] |= 1 << block
        self._own_bits = (1 << np.arange(_BLOCKS, dtype=np.uint8)).view(np.uint32)[0]
        order = values.argsort(axis=None)
        distinct, self._firsts, self._sizes = np.unique(
            values.ravel()[order], return_index=True, return_counts=True
        )
        self._entry[distinct], self._owners = np.arange(len(distinct)), order // (
            _BLOCKS * len(masks)
        )

    def search(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the query and fingerprint indices of all pairs within the radius. Pairs may be duplicated."""
        values = queries.view(np.uint16)
        block_flags = self._filed.take(values, mode="wrap").view(np.uint32)
        block_flags &= self._own_bits
        hits = block_flags.view(np.uint8).astype(bool).nonzero()[0]
        entries = self._entry.take(values[hits]).astype(np.intp)
        sizes = self._sizes[entries]
        query_idxs = (hits // _BLOCKS).repeat(sizes)
        item_idxs = self._owners[concat_ranges(self._firsts[entries], sizes)]
        within_radius = (
            np.bitwise_count(queries[query_idxs] ^ self._fingerprints[item_idxs])
            <= self._radius
        )
        return query_idxs[within_radius], item_idxs[within_radius]


class _ShingleIndex:
    """Finds candidate spans around the items' key shingles. Every match lies within one of these spans."""

    _FILTER_BITS = 20

    def __init__(self, items: list[dict], config: MatchConfig) -> None:
        self._items = items
        self._length = config.shingle_words
        self._item_words = np.array([item["n_words"] for item in items], np.int64)
        bigrams = (
            TokenizedTexts(
                _select_key_shingles(item, config.min_similarity)
            ).pair_hashes()
            for item in items
        )
        keys = [
            self._shingle_hashes(item_bigrams)[:: self._length]
            for item_bigrams in bigrams
        ]
        hashes = np.concatenate([np.empty(0, np.uint64), *keys])
        order = hashes.argsort()
        self._hashes = hashes[order]
        self._owners = np.arange(len(items)).repeat(
            [len(item_keys) for item_keys in keys]
        )[order]
        # Prefilter on the leading hash bits so that nearly all shingles in a text skip the binary search.
        self._filed = np.zeros(2**self._FILTER_BITS, bool)
        self._filed[hashes >> (64 - self._FILTER_BITS)] = True

    def stretches(
        self, bigrams: np.ndarray, offset: int, text_stops: np.ndarray
    ) -> Iterator[tuple[int, int, dict]]:
        """Yield ``(start, stop, item)`` spans for the chunk whose hashed ``bigrams`` begin at word ``offset``."""
        hashes = self._shingle_hashes(bigrams)[:_CHUNK_SIZE]
        hits = np.flatnonzero(
            self._filed.take((hashes >> (64 - self._FILTER_BITS)).view(np.int64))
        )
        lows, highs = (
            self._hashes.searchsorted(hashes[hits], side) for side in ("left", "right")
        )
        positions, item_idxs = (
            offset + hits.repeat(highs - lows),
            self._owners[concat_ranges(lows, highs - lows)],
        )
        if not len(positions):
            return
        order = item_idxs.argsort(kind="stable")
        positions, item_idxs = positions[order], item_idxs[order]
        rows = text_stops.searchsorted(positions, "right")
        item_lengths = self._item_words[item_idxs]
        starts = np.maximum(
            positions + self._length - item_lengths, np.append(0, text_stops)[rows]
        )
        stops = np.minimum(positions + item_lengths, text_stops[rows])
        # Merge each item's overlapping spans to avoid scoring a window twice.
        bounds = find_run_boundaries(
            (item_idxs[1:] != item_idxs[:-1]) | (starts[1:] >= stops[:-1])
        )
        items = [self._items[item_idx] for item_idx in item_idxs[bounds[:-1]].tolist()]
        yield from zip(
            starts[bounds[:-1]].tolist(), stops[bounds[1:] - 1].tolist(), items
        )

    def _shingle_hashes(self, bigrams: np.ndarray) -> np.ndarray:
        hashes = bigrams
        for shift in range(1, self._length - 1):
            hashes = mix64(hashes[:-1]) + bigrams[shift:]
        return hashes


def _select_key_shingles(item: dict, min_similarity: float) -> list[str]:
    """Select an item's highest-weight shingles until the remaining ones alone cannot reach ``min_similarity``."""
    remaining_weight = total_weight = _weight(item)
    keys = []
    for entry in sorted(
        item["shingles"],
        key=lambda entry: (entry["weight"], len(entry["shingle"])),
        reverse=True,
    ):
        if remaining_weight / total_weight < min_similarity - 10**-_COUNTER_BITS:
            break
        keys.append(entry["shingle"])
        remaining_weight -= entry["weight"] * entry["uses"]
    return keys


class _BenchmarkIndex:
    """A block of weighted items, with one fingerprint index per item length and a key shingle index."""

    def __init__(self, items: list[dict], config: MatchConfig) -> None:
        self.matching = config
        self._items = defaultdict(list)
        self._indexes = {}
        for item in items:
            self._items[item["n_words"]].append(item)
        for length, group in self._items.items():
            fingerprints = np.array(
                [item["fingerprint"] for item in group], np.int64
            ).view(np.uint64)
            self._indexes[length] = HammingIndex(fingerprints, config.radius)
        self._shingles = _ShingleIndex(items, config)

    def candidates(self, words: TokenizedTexts) -> Iterator[tuple[int, int, dict]]:
        """Yield ``(start, stop, item)`` for windows within the Hamming radius and for spans around key shingles."""
        lengths = sorted(self._items)
        for offset in range(0, len(words), _CHUNK_SIZE):
            bigrams = words.pair_hashes(
                offset, offset + _CHUNK_SIZE + max(lengths, default=0)
            )
            for length, windows in zip(
                lengths,
                window_fingerprints(bigrams, [n - 1 for n in lengths], _CHUNK_SIZE),
            ):
                starts, item_idxs = self._indexes[length].search(windows)
                for start, item_idx in set(zip(starts.tolist(), item_idxs.tolist())):
                    yield offset + start, offset + start + length, self._items[length][
                        item_idx
                    ]
            yield from self._shingles.stretches(bigrams, offset, words.text_stops)


def _weight(item: dict) -> float:
    return sum(entry["weight"] * entry["uses"] for entry in item["shingles"])


def _max_window_similarity(item: dict, shingles: list[str]) -> float:
    """Return the largest fraction of an item's weight found in any item-length sliding window over ``shingles``."""
    weights = {entry["shingle"]: entry["weight"] for entry in item["shingles"]}
    missing = {entry["shingle"]: entry["uses"] for entry in item["shingles"]}
    window_size = sum(missing.values())
    overlap = 0.0
    max_overlap = 0.0
    for outgoing, incoming in zip([None] * window_size + shingles, shingles):
        if outgoing in missing:
            missing[outgoing] += 1
            overlap -= weights[outgoing] * (missing[outgoing] > 0)
        if incoming in missing:
            overlap += weights[incoming] * (missing[incoming] > 0)
            missing[incoming] -= 1
            max_overlap = max(max_overlap, overlap)
    return round(max_overlap / _weight(item), _COUNTER_BITS)


def _search_batch(batch: pa.RecordBatch, benchmark: Broadcast) -> list:
    words = TokenizedTexts(batch["text"].to_pylist())
    config, scores = benchmark.value.matching, {}
    for start, stop, item in benchmark.value.candidates(words):
        row = int(words.text_stops.searchsorted(start, "right"))
        best_similarity = scores.get((row, item["item_id"]), 0.0)
        if stop <= words.text_stops[row] and best_similarity < 1:
            similarity = _max_window_similarity(
                item, words.shingles(start, stop, config.shingle_words)
            )
            if similarity >= max(config.min_similarity, best_similarity):
                scores[row, item["item_id"]] = similarity
    rows = np.array([row for row, _ in scores], np.int64)
    return [
        *(batch[name].take(rows) for name in DOCUMENT_KEY),
        [item_id for _, item_id in scores],
        list(scores.values()),
    ]
