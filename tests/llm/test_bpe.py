"""Test BPE encoding and decoding against the ``tokenizers`` library as the reference implementation."""

import hashlib
import os
import random
import sys
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from fleetgrain.llm import bpe, queries
from fleetgrain.sources.scratch import create_small_dataframe
from tests.llm.made_up import (
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
    with_conflicting_columns,
)

EDGE_CASE_FRAGMENTS = [
    *"a e'\n\t\r.=0\xa0\x1c\x85　é中😀",
    "'s",
    "'LL",
    "  ",
    "the",
    "<|endoftext|>",
    "<|endoftext",
    "\x00",
]


@pytest.fixture(scope="module")
def file():
    return Path(os.environ["TOKENIZER_DIR"], bpe.DEFAULT_FILE)


@pytest.fixture(scope="module")
def library(file):
    return Tokenizer.from_file(str(file))


@pytest.fixture(scope="module")
def assert_same_ids(file, library):
    vocabulary = bpe.Vocabulary(file.read_text("utf-8"))

    def assert_matches_reference(text):
        ids = np.frombuffer(vocabulary.encode(text), "<u4")
        assert ids.tolist() == library.encode(text, add_special_tokens=False).ids
        assert vocabulary.decode(ids) == text

    return assert_matches_reference


@settings(max_examples=400, deadline=None)
@given(
    text=st.one_of(
        st.text(),
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=30).map("".join),
    )
)
def test_encode_matches_reference_for_arbitrary_text(assert_same_ids, text):
    assert_same_ids(text)


def test_encodes_long_words_and_repeated_characters(assert_same_ids):
    assert_same_ids("".join(random.Random(0).choices("etaoinshr", k=50_000)))
    assert_same_ids(
        " ".join(char * size for char in "a.=-0 \n" for size in range(1, 140))
    )


def test_pretokenization_matches_reference_across_unicode(assert_same_ids):
    code_points = [
        *range(0xD800),
        *range(0xE000, 0x14500),
        *range(0x14500, 0x34000, 7),
        sys.maxunicode,
    ]
    # The "'s" suffix is split as a contraction only after a letter, a digit or whitespace.
    assert_same_ids("".join(f"{chr(code_point)}'s " for code_point in code_points))


def test_handles_edge_case_rows_and_conflicting_columns(spark, library):
    rows = [
        (1, "Twice"),
        (1, "Twice"),
        (None, "a<|endoftext|> b"),
        (2, None),
        (3, ""),
        (4, generate_text(1, 100_000)),
    ]
    actual = bpe.decode(
        bpe.encode(
            with_conflicting_columns(documents(spark, rows), "token_ids", "source")
        )
    ).collect()
    assert_conflicting_columns_preserved(actual)
    assert len(actual) == len(rows)
    for row in actual:
        assert (row.token_ids, row.decoded) == (
            library.encode(row.text or "").ids,
            row.text or "",
        )
    assert bpe.encode(documents(spark, [])).count() == 0


def test_decode_matches_reference_for_arbitrary_ids(spark, library):
    rng = random.Random(1)
    id_lists = [
        rng.choices([*range(90, 260), 15496, 50256, 50257, 99999], k=12)
        for _ in range(200)
    ]
    df = create_small_dataframe(
        spark,
        [(ids,) for ids in [*id_lists, None, [], [None, -1, 15496]]],
        "token_ids array<int>",
    )
    expected = [
        *library.decode_batch(id_lists, skip_special_tokens=False),
        "",
        "",
        "Hello",
    ]
    assert [row.decoded for row in bpe.decode(df).collect()] == expected


def test_rejects_non_byte_level_tokenizer(spark, file):
    with pytest.raises(ValueError, match="byte-level"):
        bpe.encode(documents(spark, []), str(file.with_name("word_bpe_49k.json")))


def test_token_digests_query_matches_reference(spark, data_root, library):
    expected = []
    for doc in pq.read_table(data_root / "sf0.001" / "documents.parquet").to_pylist():
        ids = library.encode(doc["text"], add_special_tokens=False).ids
        payloads = (
            np.array(ids, "<u4").tobytes(),
            library.decode(ids, skip_special_tokens=False).encode(),
        )
        expected.append(
            (
                doc["doc_id"],
                len(ids),
                *(hashlib.sha256(payload).hexdigest() for payload in payloads),
            )
        )
    assert sorted(
        map(tuple, queries.token_digests(spark, str(data_root / "sf0.001")).collect())
    ) == sorted(expected)
