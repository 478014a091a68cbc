"""Tests for suffix arrays against naive sorting, and byte-level deduplication against a brute-force reference."""

import hashlib
import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from fleetgrain.llm import queries, suffix_dedup
from fleetgrain.llm.anchors import find_anchor_runs
from fleetgrain.llm.arrays import flatten_to_bytes
from fleetgrain.llm.suffix_array import suffix_arrays
from fleetgrain.llm.suffix_dedup import remove_repeated_bytes
from tests.llm.made_up import (
    assert_conflicting_columns_preserved,
    documents,
    in_any_order,
    generate_text,
    with_conflicting_columns,
)

SHORT_BYTE_STRINGS = st.lists(st.sampled_from(b"\x00ab\xff"), max_size=40).map(bytes)


def brute_force_dedup(rows, window):
    """Return each document's remaining bytes and removed spans."""
    seen, results = set(), {}
    for doc_id, text in sorted(rows):
        data, removed_positions = (text or "").encode(), set()
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen:
                removed_positions.update(range(start, start + window))
            seen.add(data[start : start + window])
        starts, inclusive_ends = (
            sorted(
                pos for pos in removed_positions if pos + step not in removed_positions
            )
            for step in (-1, 1)
        )
        kept_bytes = bytes(
            byte for pos, byte in enumerate(data) if pos not in removed_positions
        )
        results[doc_id] = kept_bytes, [
            (start, end + 1) for start, end in zip(starts, inclusive_ends)
        ]
    return results


def collect_results(df):
    return {
        row.doc_id: (row.kept_bytes, list(map(tuple, row.removed_spans)))
        for row in df.collect()
    }


@settings(deadline=None)
@given(
    st.lists(
        st.one_of(
            SHORT_BYTE_STRINGS,
            st.binary(max_size=40),
            SHORT_BYTE_STRINGS.map(lambda data: data[:5] * 7),
        ),
        min_size=1,
    )
)
def test_suffix_arrays_match_naive_sort(texts):
    expected, offset = [], 0
    for text in texts:
        expected += [
            offset + start
            for start in sorted(range(len(text)), key=lambda start: text[start:])
        ]
        offset += len(text)
    actual = suffix_arrays(
        np.frombuffer(b"".join(texts), np.uint8),
        np.array([len(text) for text in texts]),
    )
    assert actual.tolist() == expected


def test_runs_cover_every_window_and_equal_windows_share_an_anchor():
    texts = [
        "",
        generate_text(1, 9000),
        "short",
        "x" + generate_text(1, 9000)[5:],
        "ab" * 300,
        "y" * 100,
        "",
    ]
    runs, _ = find_anchor_runs(*flatten_to_bytes(pa.array(texts)), 100, 32)
    anchors = {}
    encoded = [text.encode() for text in texts]
    for row, start, stop, key in zip(*runs):
        assert all(
            anchors.setdefault(encoded[row][pos : pos + 100], key) == key
            for pos in range(start, stop)
        )
    assert (runs.stop - runs.start).sum() == sum(
        max(len(data) - 99, 0) for data in encoded
    )
    assert len(runs.row) < sum(map(len, encoded)) / 25


@pytest.mark.parametrize(
    ("window", "block_bytes"), [(100, suffix_dedup.BLOCK_BYTES), (100, 150), (13, 60)]
)
def test_dedup_matches_brute_force_across_block_sizes(spark, window, block_bytes):
    rng = random.Random(2)
    shared_text = generate_text(0, 300)
    digits = "".join(f"{number:03d}" for number in range(200))
    excerpts = [
        shared_text[rng.randrange(900) :][: rng.randrange(400)] for _ in range(60)
    ]
    texts = [
        generate_text(seed, 30) + excerpt + generate_text(-seed, 9)
        for seed, excerpt in enumerate(excerpts)
    ]
    texts += [
        shared_text,
        shared_text,
        None,
        "",
        "é" * 400,
        "xyz" * 34 + "x",
        "".join(rng.choices("ab", k=3000)),
    ]
    texts += [
        digits,
        f"<{digits[:100]}>",
        f"<{digits[200:299]}>",
        digits[400:460],
        digits[460:520],
    ]
    rows = list(enumerate(texts, -5))
    assert collect_results(
        remove_repeated_bytes(documents(spark, rows), window, block_bytes)
    ) == brute_force_dedup(rows, window)


def test_block_size_stays_bounded_when_all_documents_share_a_passage(
    spark, monkeypatch
):
    rows = [
        (
            doc_id,
            generate_text(doc_id, 12)
            + generate_text("hot", 40)
            + generate_text(-doc_id, 12),
        )
        for doc_id in range(1, 400)
    ]
    block_sizes = []
    original_map_stream = suffix_dedup.map_stream

    def map_stream_spy(chunks_df, *args):
        block_sizes.extend(
            row[1]
            for row in chunks_df.groupBy("block").agg(F.sum(length("piece"))).collect()
        )
        return original_map_stream(chunks_df, *args)

    monkeypatch.setattr(suffix_dedup, "map_stream", map_stream_spy)
    assert collect_results(
        remove_repeated_bytes(documents(spark, rows), block_bytes=2000)
    ) == brute_force_dedup(rows, 100)
    assert max(block_sizes) <= 2000


def test_skips_suffix_sort_for_windows_sharing_only_a_phrase(monkeypatch):
    rng = random.Random(3)
    phrase = b"a common phrase that is far shorter than a window"
    sorted_byte_counts = []
    texts = [rng.randbytes(60) + phrase + rng.randbytes(60) for _ in range(50)]
    chunks = [
        (0, doc_id, 0, 0, text)
        for doc_id, text in enumerate([*texts, texts[7][20:130]])
    ]

    def suffix_arrays_spy(data, sizes):
        sorted_byte_counts.append(len(data))
        return suffix_arrays(data, sizes)

    monkeypatch.setattr(suffix_dedup, "suffix_arrays", suffix_arrays_spy)
    full_text_ranges = [
        (doc_id, 0, 0, len(text) - 99) for doc_id, text in enumerate(texts)
    ]
    assert (
        list(suffix_dedup._find_earliest_windows(iter(chunks), 100)) == full_text_ranges
    )
    assert (
        list(suffix_dedup._find_earliest_windows(iter(chunks[:-1]), 100))
        == full_text_ranges
    )
    assert sorted_byte_counts == [2 * 110]


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    text = generate_text(1, 60)
    long_text = generate_text(2, 100_000)
    shared_prefix = generate_text(3, 60)
    rows = [
        (1, text),
        (1, text),
        (None, text),
        (2, None),
        (3, long_text + "!" + long_text),
        (4, "a" * 500_000),
    ]
    rows += [
        (5, shared_prefix + "+"),
        (5, shared_prefix + "-"),
        (6, "é" + "b" * 99),
        (7, "è©" + "b" * 99),
    ]
    actual = remove_repeated_bytes(
        with_conflicting_columns(documents(spark, rows), "kept_bytes")
    ).collect()
    assert_conflicting_columns_preserved(actual)
    expected = [
        (1, text),
        (1, text),
        (None, ""),
        (2, None),
        (3, long_text + "!"),
        (4, "a"),
        rows[-2],
        (7, "è"),
    ]
    assert in_any_order(
        (row.doc_id, row.text) for row in actual if row.doc_id != 5
    ) == in_any_order(expected)
    assert sorted(len(row.text) for row in actual if row.doc_id == 5) == [
        1,
        len(shared_prefix) + 1,
    ]
    assert [row.kept_bytes for row in actual if row.doc_id == 7] == ["è©".encode()[:-1]]


def test_handles_empty_input_and_empty_texts(spark):
    assert remove_repeated_bytes(documents(spark, [])).count() == 0
    assert collect_results(
        remove_repeated_bytes(documents(spark, [(1, ""), (2, None)]))
    ) == {1: (b"", []), 2: (b"", [])}


def test_query_matches_brute_force(spark, data_root):
    table = pq.read_table(data_root / "sf0.001" / "documents.parquet").to_pydict()
    expected = []
    for doc_id, (kept_bytes, spans) in brute_force_dedup(
        list(zip(table["doc_id"], table["text"])), 100
    ).items():
        n_removed = sum(stop - start for start, stop in spans)
        expected.append(
            (
                doc_id,
                len(kept_bytes) + n_removed,
                n_removed,
                len(spans),
                hashlib.sha256(kept_bytes).hexdigest(),
            )
        )
    assert (
        sorted(
            map(
                tuple,
                queries.repeated_bytes(spark, str(data_root / "sf0.001")).collect(),
            )
        )
        == expected
    )
