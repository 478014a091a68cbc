"""Passage deduplication by hashing sliding windows of consecutive sentences.

A passage is any run of three sentences, regardless of word count, or a run of one or two sentences with at
least fifty words.

Only the shortest passage starting at each sentence and the shortest ending at it need to be hashed:
together these cover every sentence of any longer passage.

With long sentences, a duplicate can start and end mid-sentence and contain no complete passage, or only a short
one. So for each fifty-word window with no passage of at least twenty words, a forty-word excerpt is also hashed.
The choice of excerpt depends only on the window's content, so every copy selects the same one and no fifty-word
duplicate is left intact.
"""

import re
from dataclasses import dataclass, replace
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, collect_set, count, struct
from xxhash import xxh3_64_digest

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
from fleetgrain.llm.tasks import map_batches, with_computed_columns

# A sentence ends at a newline, a CJK terminator, or one of ".!?" followed by optional punctuation and whitespace.
_SENTENCE_PATTERN = re.compile(
    r"(?=\S)(?:[^.!?。！？\n]++|[.!?][^\w\s]*+(?!\s))*+(?:[.!?。！？][^\w\s]*+)?\s*+"
)
_WORD_WITH_SPACE_PATTERN = re.compile(r"\S+\s*")
_RESULT_SCHEMA = (
    "text string, n_sentences int, removed_sentences array<int>, n_removed_words int"
)


@dataclass(frozen=True)
class PassageConfig:
    """Passage size thresholds: a run needs at least ``sentences`` sentences or ``words_alone`` words.

    A passage shorter than ``words`` words is still deduplicated, but a window containing it also needs an excerpt.
    """

    sentences: int = 3
    words: int = 20
    words_alone: int = 50

    def __post_init__(self) -> None:
        if min(self.sentences, self.words, self.words_alone) < 1:
            raise ValueError(f"all sizes must be positive, unlike in {self}")

    @property
    def excerpt_words(self) -> int:
        """Excerpt length in words. Less than ``words_alone`` so that overlapping windows can share an excerpt."""
        return self.words_alone - self.words_alone // 5

    @property
    def least_cut_words(self) -> int:
        """Minimum word count for partial sentence removal. Fewer words may adjoin a duplicate by chance."""
        return self.excerpt_words // 8

    def shortest_runs(self, word_counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return [start, stop) bounds of the shortest passages with enough words starting or ending at each sentence."""
        n = len(word_counts)
        (starts, stops), (reverse_starts, reverse_stops) = self._from_each(
            word_counts
        ), self._from_each(word_counts[::-1])
        encoded_spans = np.concatenate(
            [
                starts * (n + 1) + stops,
                (n - reverse_stops) * (n + 1) + n - reverse_starts,
            ]
        )
        return np.divmod(_deduplicate_sorted(np.sort(encoded_spans)), n + 1)

    def excerpt_starts(
        self, word_hashes: np.ndarray, window_starts: np.ndarray
    ) -> np.ndarray:
        """Return distinct excerpt starts: for each ``words_alone`` window, the minimum-hash word where an excerpt fits."""
        starts = window_starts
        for offset in range(1, self.words_alone - self.excerpt_words + 1):
            starts = np.where(
                word_hashes[window_starts + offset] < word_hashes[starts],
                window_starts + offset,
                starts,
            )
        return _deduplicate_sorted(starts)

    def _from_each(self, word_counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        starts = np.arange(len(word_counts))
        end_offsets = word_counts.cumsum()
        start_offsets = end_offsets - word_counts
        last = np.maximum(
            end_offsets.searchsorted(start_offsets + self.words),
            starts + self.sentences - 1,
        )
        last = np.minimum(
            last, end_offsets.searchsorted(start_offsets + self.words_alone)
        )
        return starts[last < len(word_counts)], last[last < len(word_counts)] + 1


def split_sentences(text: str) -> list[str]:
    """Split text into sentences, keeping their trailing whitespace. Only leading whitespace is dropped."""
    return _SENTENCE_PATTERN.findall(text)


def remove_repeated_sentences(
    docs: DataFrame, passage: PassageConfig = PassageConfig()
) -> DataFrame:
    """Remove sentences in duplicate passages from ``text``, keeping the first occurrence and ignoring whitespace.

    Duplicate excerpts are removed at word level, leaving the rest of their sentences. Occurrences are ordered by
    ``doc_id``, then by position in the document. Spans are computed on the original input and compared by 64-bit
    hash. Every row is returned with the remaining ``text``, the original ``n_sentences``, ``removed_sentences``
    (zero-based indices of fully removed sentences) and ``n_removed_words``.

    Null and empty texts have no sentences and are unchanged. Long texts are not truncated.
    Duplicate rows count as one document and are not deduplicated against each other. Different texts with the same
    id are ordered by hash, and null ids sort last. Other columns pass through unless an output column has the
    same name. Empty input produces empty output.
    """
    texts = docs.select(*document_key(), empty_if_null("text").alias("text"))
    schema = f"span bigint, {DOCUMENT_KEY_SCHEMA}, start int, stop int"
    position = struct(*DOCUMENT_KEY, "start")

    def find_duplicate_spans() -> DataFrame:
        spans = store(map_batches(texts, partial(_hash_spans, passage=passage), schema))
        first_occurrences = (
            spans.groupBy("span")
            .agg(F.min(position).alias("first"), count("*").alias("uses"))
            .filter("uses > 1")
        )
        duplicates = join_aggregates(spans, first_occurrences, "span").filter(
            position != col("first")
        )
        return duplicates.groupBy(*DOCUMENT_KEY).agg(
            collect_set(array("start", "stop")).alias("repeats")
        )

    joined, result_col = join_document_results(
        docs, materialize_with_cleanup(docs.sparkSession, find_duplicate_spans)
    )
    inputs = {"text": col("text").cast("string"), "repeats": col(result_col)["repeats"]}
    return with_computed_columns(
        joined,
        inputs,
        partial(_deduplicate_batch, passage=passage),
        _RESULT_SCHEMA,
        drop=[result_col],
    )


def _deduplicate_sorted(sorted_values: np.ndarray) -> np.ndarray:
    return sorted_values[np.diff(sorted_values, prepend=-1) != 0]


def _hash_spans(batch: pa.RecordBatch, passage: PassageConfig) -> list:
    """Return hashes and word ranges for each text's passages and excerpts. Separate seeds prevent cross-type matches."""
    doc_sentences = [split_sentences(text) for text in batch["text"].to_pylist()]
    hashed_sentences = [
        b"".join(map(xxh3_64_digest, map(str.encode, sentence.split())))
        for sentence in chain.from_iterable(doc_sentences)
    ]
    digests = b"".join(hashed_sentences)
    word_counts = np.fromiter(map(len, hashed_sentences), np.int64) // 8
    word_to_row = (
        np.arange(len(doc_sentences))
        .repeat([len(sentences) for sentences in doc_sentences])
        .repeat(word_counts)
    )
    excerpts = _find_excerpts(
        np.frombuffer(digests, "<u8"),
        _find_passages(word_counts, word_to_row, passage),
        word_to_row,
        passage,
    )
    spans_by_type = (
        _find_passages(word_counts, word_to_row, replace(passage, words=1)),
        excerpts,
    )
    hashes = [
        xxh3_64_digest(digests[start:stop], seed)
        for seed, bounds in enumerate(spans_by_type)
        for start, stop in zip(*(8 * bounds).tolist())
    ]
    spans = np.hstack(spans_by_type)
    row_indices = word_to_row[spans[0]]
    doc_keys = [batch[name].take(row_indices) for name in DOCUMENT_KEY]
    return [
        np.frombuffer(b"".join(hashes), "<i8"),
        *doc_keys,
        *(spans - word_to_row.searchsorted(row_indices)),
    ]


def _find_passages(
    word_counts: np.ndarray, word_to_row: np.ndarray, passage: PassageConfig
) -> np.ndarray:
    """Return the word ranges of the shortest passages in a batch, excluding any that cross a document boundary."""
    spans = np.append(0, word_counts.cumsum())[
        np.stack(passage.shortest_runs(word_counts))
    ]
    return spans[:, word_to_row[spans[0]] == word_to_row[spans[1] - 1]]


def _find_excerpts(
    word_hashes: np.ndarray,
    passages: np.ndarray,
    word_to_row: np.ndarray,
    passage: PassageConfig,
) -> np.ndarray:
    """Return the excerpt word ranges for all windows that contain none of the ``passages``."""
    window_end_rows = word_to_row[passage.words_alone - 1 :]
    window_starts = np.flatnonzero(
        word_to_row[: len(window_end_rows)] == window_end_rows
    )
    # A passage must lie strictly inside the window, since another copy may have no sentence boundary at its edges.
    next_stop = np.append(passages[1], len(word_hashes))[
        passages[0].searchsorted(window_starts, "right")
    ]
    starts = passage.excerpt_starts(
        word_hashes, window_starts[next_stop >= window_starts + passage.words_alone]
    )
    return np.stack([starts, starts + passage.excerpt_words])


def _deduplicate_batch(batch: pa.RecordBatch, passage: PassageConfig) -> list:
    repeats = [
        spans.values.flatten().to_numpy() if spans.is_valid else None
        for spans in batch["repeats"]
    ]
    return list(
        zip(*map(partial(_cut, passage=passage), batch["text"].to_pylist(), repeats))
    )


def _cut(text: str | None, repeats: np.ndarray | None, passage: PassageConfig) -> tuple:
    """Remove duplicate spans and return one result row. ``repeats`` alternates start and stop word offsets."""
    sentences = split_sentences(text or "")
    if repeats is None:
        return text, len(sentences), [], 0
    word_counts = np.fromiter(map(len, map(str.split, sentences)), np.int64)
    sentence_starts = word_counts.cumsum() - word_counts
    start_counts, stop_counts = (
        np.bincount(repeats[offset::2], minlength=word_counts.sum() + 1)
        for offset in (0, 1)
    )
    is_duplicate = (start_counts - stop_counts).cumsum() > 0
    removed_counts = np.add.reduceat(is_duplicate, sentence_starts)
    removed_counts *= removed_counts >= np.minimum(word_counts, passage.least_cut_words)

    segments = []
    for sentence, start, n_words, n_removed in zip(
        sentences,
        sentence_starts.tolist(),
        word_counts.tolist(),
        removed_counts.tolist(),
    ):
        if 0 < n_removed < n_words:
            segments += zip(
                _WORD_WITH_SPACE_PATTERN.findall(sentence),
                is_duplicate[start : start + n_words].tolist(),
            )
        else:
            segments.append((sentence, n_removed > 0))
    return (
        _join_kept_pieces(segments),
        len(sentences),
        np.flatnonzero(removed_counts == word_counts).tolist(),
        int(removed_counts.sum()),
    )


def _join_kept_pieces(segments: list[tuple[str, bool]]) -> str:
    """Concatenate the retained sentences and words, preserving the line break when the end of a line is removed."""
    retained = []
    for segment, is_removed in segments:
        if not is_removed:
            retained.append(segment)
        elif retained and "\n" in segment and "\n" not in retained[-1]:
            retained[-1] = retained[-1].rstrip() + segment[segment.index("\n") :]
    return "".join(retained).rstrip()
