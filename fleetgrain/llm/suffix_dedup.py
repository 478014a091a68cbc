"""Exact substring deduplication using suffix arrays.

A corpus-wide suffix array would not fit in one task. It is sufficient to partition the sliding windows so that
identical ones land in the same small block. Blocking has three steps.

1. Assign each window an anchor; identical windows get the same one. A window with a unique anchor cannot be a
   duplicate, so most of the corpus is never shuffled.
2. Partition the remaining windows by their anchor's ``home``, one of the locations where it occurs. Adjacent anchors
   in a copied passage share this key, so the copy is shuffled in long chunks and co-located with the original.
3. Deduplicate identical chunks before the shuffle. Split oversized blocks using longer anchors, up to the full
   window if necessary, so that block size does not grow with the corpus.

Larger corpora have more distinct windows that share an anchor, so windows with a unique full hash skip the sort.
For the rest, each block's suffix array groups identical windows and identifies their first occurrence. All other
sorted windows are duplicates. Hashes only partition and select candidates; matches are verified byte for byte.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    expr,
    length,
    sort_array,
    struct,
    transform,
)

from fleetgrain.llm.anchors import (
    MIN_ANCHOR_BYTES,
    Runs,
    find_anchor_runs,
    flag_duplicate_candidates,
)
from fleetgrain.llm.arrays import (
    sliding_uint64_view,
    flatten_to_bytes,
    concat_ranges,
    find_run_boundaries,
    find_true_runs,
)
from fleetgrain.llm.frames import (
    DOCUMENT_KEY,
    DOCUMENT_KEY_SCHEMA,
    document_key,
    join_document_results,
    empty_if_null,
    store,
    materialize_with_cleanup,
    join_aggregates,
)
from fleetgrain.llm.suffix_array import suffix_arrays
from fleetgrain.llm.tasks import map_batches, map_stream, with_computed_columns

MIN_BYTES = 100
BLOCK_BYTES = 2**14
# Anchor length for each blocking pass, as a fraction of the window size.
_ANCHOR_SHARES = (0.32, 0.64, 0.88, 1.0)
# Size of the document segment identified by a ``home`` partition key.
_HOME_BYTES = 512
# Blocks are buffered until they reach this size, then sorted as one batch.
_SORT_BYTES = 2**19

_PIECE_SCHEMA = f"block bigint, {DOCUMENT_KEY_SCHEMA}, start int, piece binary"
_RANGE_SCHEMA = f"{DOCUMENT_KEY_SCHEMA}, start int, stop int"
_RESULT_SCHEMA = (
    "text string, kept_bytes binary, removed_spans array<struct<start: int, stop: int>>"
)


def remove_repeated_bytes(
    docs_df: DataFrame, min_bytes: int = MIN_BYTES, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Remove from ``text`` every substring of ``min_bytes`` UTF-8 bytes that has an earlier occurrence.

    Occurrences are ordered by ``doc_id``, then by start offset. They may overlap, never span documents, and are
    matched against the original input. ``block_bytes`` doesn't affect the result.

    Return every row with ``kept_bytes``, ``removed_spans`` (maximal byte ranges, ``stop`` exclusive) and the
    remaining ``text``. Partially removed multi-byte characters are dropped from ``text``.

    Null, empty and short texts are unchanged, and long texts are not truncated. Duplicate rows count as one document
    and are not deduplicated against each other. Different texts with the same id are ordered by hash, and null ids
    sort last. Other columns pass through unless an output column has the same name. Empty input gives empty output.
    """
    if min_bytes < MIN_ANCHOR_BYTES:
        raise ValueError(f"min_bytes must be at least {MIN_ANCHOR_BYTES}")
    texts_df = docs_df.select(
        *document_key(), empty_if_null("text").cast("binary").alias("text")
    )
    windows_df = materialize_with_cleanup(
        docs_df.sparkSession,
        lambda: _classify_windows(texts_df, min_bytes, block_bytes),
    )
    joined_df, result_col = join_document_results(docs_df, windows_df)
    inputs = {name: col(result_col)[name] for name in ("shared", "earliest")}
    inputs["text"] = col("text").cast("string").cast("binary")
    return with_computed_columns(
        joined_df,
        inputs,
        partial(_deduplicate_batch, window=min_bytes),
        _RESULT_SCHEMA,
        drop=[result_col],
    )


def _classify_windows(texts_df: DataFrame, window: int, block_bytes: int) -> DataFrame:
    """Return each document's candidate window ranges (``shared``) and the first occurrences among them (``earliest``)."""
    first_anchor, *longer_anchors = (
        max(round(fraction * window), MIN_ANCHOR_BYTES) for fraction in _ANCHOR_SHARES
    )
    shared_df = store(_find_shared_runs(texts_df, window, first_anchor))
    chunks_df = map_batches(
        texts_df.join(shared_df, list(DOCUMENT_KEY)),
        partial(_split_by_partition_key, window=window),
        _PIECE_SCHEMA,
    )

    block_dfs = []
    for anchor in longer_anchors:
        blocks_df = _with_block_sizes(chunks_df)
        block_dfs.append(blocks_df.filter(col("block_bytes") <= block_bytes))
        oversized_df = blocks_df.filter(col("block_bytes") > block_bytes)
        if oversized_df.isEmpty():
            break
        chunks_df = map_batches(
            oversized_df,
            partial(_split_by_anchor, window=window, anchor=anchor),
            _PIECE_SCHEMA,
        )
    else:
        block_dfs.append(_with_block_sizes(chunks_df))

    # Sorting costs far more per byte than reading, so set the partition count to prevent size-based coalescing.
    num_partitions = int(texts_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sort_cols = ["block_bytes", "block", *DOCUMENT_KEY, "start"]
    blocks_df = (
        reduce(DataFrame.unionByName, block_dfs)
        .repartition(num_partitions, "block")
        .sortWithinPartitions(*sort_cols)
    )
    earliest_df = map_stream(
        blocks_df.select(*sort_cols[1:], "piece"),
        partial(_find_earliest_windows, window=window),
        _RANGE_SCHEMA,
    )
    earliest_df = earliest_df.groupBy(*DOCUMENT_KEY).agg(
        collect_list(struct("start", "stop")).alias("earliest")
    )
    shared_df = shared_df.withColumn(
        "shared", transform("shared", lambda run: run.dropFields("home"))
    )
    return shared_df.join(earliest_df, list(DOCUMENT_KEY), "left")


def _find_shared_runs(texts_df: DataFrame, window: int, anchor: int) -> DataFrame:
    """Return each document's window runs whose anchor repeats in the corpus, with their ``home`` partition key."""

    def extract_runs(batch: pa.RecordBatch) -> list:
        runs, recurs = find_anchor_runs(
            *flatten_to_bytes(batch["text"]), window, anchor
        )
        return [
            *(batch[name].take(runs.row) for name in DOCUMENT_KEY),
            runs.start,
            runs.stop,
            runs.key,
            recurs,
        ]

    runs_df = map_batches(
        texts_df, extract_runs, f"{_RANGE_SCHEMA}, anchor bigint, recurs boolean"
    )
    segment_id = expr(f"shiftleft(text_hash, 24) | (start div {_HOME_BYTES})")
    partition_keys_df = (
        runs_df.groupBy("anchor")
        .agg(
            F.min(segment_id).alias("home"),
            F.sum(1 + col("recurs").cast("int")).alias("uses"),
        )
        .filter(col("uses") > 1)
    )
    runs_by_document = join_aggregates(
        runs_df.drop("recurs"), partition_keys_df, "anchor"
    ).groupBy(*DOCUMENT_KEY)
    return runs_by_document.agg(
        sort_array(collect_set(struct("start", "stop", "home"))).alias("shared")
    )


def _split_by_partition_key(batch: pa.RecordBatch, window: int) -> list:
    """Extract byte chunks for the shared runs, merging adjacent runs with the same partition key."""
    row_indices = batch["shared"].value_parent_indices().to_numpy()
    starts, stops, keys = (
        values.to_numpy() for values in batch["shared"].flatten().flatten()
    )
    bounds = find_run_boundaries(
        (row_indices[1:] != row_indices[:-1])
        | (starts[1:] != stops[:-1])
        | (keys[1:] != keys[:-1])
    )
    first, last = bounds[:-1], bounds[1:] - 1
    runs = Runs(row_indices[first], starts[first], stops[last], keys[first]).at_most(
        2 * _HOME_BYTES
    )
    return _build_piece_columns(batch, batch["text"], runs, runs.start, window)


def _split_by_anchor(batch: pa.RecordBatch, window: int, anchor: int) -> list:
    """Split chunks into one chunk per run of a longer anchor, using that anchor as the block key."""
    runs = find_anchor_runs(*flatten_to_bytes(batch["piece"]), window, anchor)[
        0
    ].at_most(window - anchor + 1)
    return _build_piece_columns(
        batch,
        batch["piece"],
        runs,
        batch["start"].to_numpy()[runs.row] + runs.start,
        window,
    )


def _build_piece_columns(
    batch: pa.RecordBatch, texts: pa.Array, runs: Runs, starts: np.ndarray, window: int
) -> list:
    texts, spans = texts.to_pylist(), zip(
        runs.row.tolist(), runs.start.tolist(), runs.stop.tolist()
    )
    chunks = [
        texts[row_index][start : stop + window - 1] for row_index, start, stop in spans
    ]
    return [
        runs.key,
        *(batch[name].take(runs.row) for name in DOCUMENT_KEY),
        starts,
        chunks,
    ]


def _with_block_sizes(chunks_df: DataFrame) -> DataFrame:
    """Deduplicate chunks per block, keeping the earliest, and materialize them with the resulting block size."""

    def deduplicate_and_add_sizes() -> DataFrame:
        earliest_df = chunks_df.groupBy("block", "piece").agg(
            F.min(struct(*DOCUMENT_KEY, "start")).alias("place")
        )
        distinct_df = store(earliest_df.select("block", "place.*", "piece"))
        sizes_df = distinct_df.groupBy("block").agg(
            F.sum(length("piece")).alias("block_bytes")
        )
        return join_aggregates(distinct_df, sizes_df, "block")

    return materialize_with_cleanup(chunks_df.sparkSession, deduplicate_and_add_sizes)


def _find_earliest_windows(chunks: Iterator[tuple], window: int) -> Iterator[tuple]:
    """Yield the ranges of first-occurrence windows. Chunks must be grouped by block, in corpus order within each."""
    buffer, block_sizes, buffered_bytes = [], [], 0
    for _, block in groupby(chunks, itemgetter(0)):
        block = list(block)
        buffer += block
        block_sizes.append(sum(len(row[-1]) for row in block))
        buffered_bytes += block_sizes[-1]
        if buffered_bytes >= _SORT_BYTES:
            yield from _find_earliest_in_blocks(buffer, block_sizes, window)
            buffer, block_sizes, buffered_bytes = [], [], 0
    if buffer:
        yield from _find_earliest_in_blocks(buffer, block_sizes, window)


def _find_earliest_in_blocks(
    chunks: list[tuple], block_sizes: list[int], window: int
) -> Iterator[tuple]:
    data = np.frombuffer(b"".join(row[-1] for row in chunks), np.uint8)
    sizes = np.array([len(row[-1]) for row in chunks])
    offsets = sizes.cumsum() - sizes
    window_starts = concat_ranges(offsets, sizes - window + 1)
    is_candidate = flag_duplicate_candidates(data, window_starts, window)
    is_earliest = np.zeros(len(data), bool)
    is_earliest[window_starts] = ~is_candidate[window_starts]
    if is_candidate.any():
        is_earliest[
            _find_first_occurrences(data, is_candidate, block_sizes, window)
        ] = True

    starts, stops = find_true_runs(is_earliest)
    chunk_indices = offsets.searchsorted(starts, "right") - 1
    for chunk_index, offset, size in zip(
        chunk_indices.tolist(),
        (starts - offsets[chunk_indices]).tolist(),
        (stops - starts).tolist(),
    ):
        _, *doc_key, start, _ = chunks[chunk_index]
        yield *doc_key, start + offset, start + offset + size


def _find_first_occurrences(
    data: np.ndarray, is_start: np.ndarray, block_sizes: list[int], window: int
) -> np.ndarray:
    """Return the first offset of each distinct window flagged in ``is_start``, sorting only the bytes they cover."""
    (starts, stops), is_covered = find_true_runs(is_start), np.zeros(len(data), bool)
    is_covered[concat_ranges(starts, stops - starts + window - 1)] = True
    covered = np.flatnonzero(is_covered)
    suffixes = covered[
        suffix_arrays(
            data[covered],
            np.diff(covered.searchsorted(np.cumsum(block_sizes)), prepend=0),
        )
    ]
    suffixes = suffixes[is_start[suffixes]]
    words = sliding_uint64_view(data).copy()
    differs = np.zeros(len(suffixes) - 1, bool)
    for offset in (*range(0, window - 8, 8), window - 8):
        suffix_words = words[offset:][suffixes]
        differs |= suffix_words[1:] != suffix_words[:-1]
    return np.minimum.reduceat(suffixes, find_run_boundaries(differs)[:-1])


def _deduplicate_batch(batch: pa.RecordBatch, window: int) -> list:
    results = []
    for text, shared, earliest in zip(
        batch["text"].to_pylist(),
        _to_span_lists(batch["shared"]),
        _to_span_lists(batch["earliest"]),
    ):
        removed_spans = (
            _find_spans_to_remove(len(text), shared, earliest, window) if shared else []
        )
        bounds = [0, *(bound for span in removed_spans for bound in span), None]
        kept_parts = [
            (text or b"")[start:stop] for start, stop in zip(bounds[::2], bounds[1::2])
        ]
        decoded_text = (
            None
            if text is None
            else "".join(part.decode(errors="ignore") for part in kept_parts)
        )
        results.append((decoded_text, b"".join(kept_parts), removed_spans))
    return list(zip(*results))


def _to_span_lists(list_array: pa.ListArray) -> list[list[tuple[int, int]]]:
    spans = list(
        zip(*(values.to_numpy().tolist() for values in list_array.flatten().flatten()))
    )
    stops = list_array.value_lengths().fill_null(0).to_numpy().cumsum().tolist()
    return [spans[start:stop] for start, stop in zip([0, *stops], stops)]


def _find_spans_to_remove(
    num_bytes: int, shared: list[tuple], earliest: list[tuple], window: int
) -> list[tuple[int, int]]:
    is_duplicate, is_removed = np.zeros((2, num_bytes), bool)
    for start, stop in shared:
        is_duplicate[start:stop] = True
    for start, stop in earliest:
        is_duplicate[start:stop] = False
    for start, stop in zip(*find_true_runs(is_duplicate)):
        is_removed[start : stop + window - 1] = True
    return list(zip(*(bounds.tolist() for bounds in find_true_runs(is_removed))))
