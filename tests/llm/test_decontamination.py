"""Test window fingerprints and the Hamming index against brute force, and detection of injected benchmark items."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from fleetgrain.llm import queries
from fleetgrain.llm.decontamination import (
    HammingIndex,
    drop_contaminated,
    flag_contaminated,
    window_fingerprints,
)
from fleetgrain.sources.scratch import create_small_dataframe
from tests.llm.made_up import (
    assert_conflicting_columns_preserved,
    documents,
    in_any_order,
    generate_text,
    with_conflicting_columns,
    words,
)


def benchmark(spark, items):
    return create_small_dataframe(spark, items, "item_id bigint, text string")


@pytest.mark.parametrize(
    "sizes",
    [range(1, 70), [4, 29, 255, 256, 700, 1500, 1501, 1600], [1499], [2000]],
    ids=str,
)
def test_window_fingerprints_match_bitwise_majority(sizes):
    hashes = np.random.default_rng(0).integers(0, 2**64, 1500, np.uint64) | np.uint64(
        0xFF
    )
    for size, fingerprints in zip(
        sizes, window_fingerprints(hashes, sizes, 1000), strict=True
    ):
        assert len(fingerprints) == min(max(len(hashes) - size + 1, 0), 1000)
        for start in range(0, len(fingerprints), 111):
            window = hashes[start : start + size]
            assert fingerprints[start] == sum(
                1 << bit for bit in range(64) if 2 * (window >> bit & 1).sum() > size
            )


@pytest.mark.parametrize("radius", [0, 3, 4, 11, 15])
def test_hamming_radius_search_matches_brute_force(radius):
    rng = np.random.default_rng(radius)
    indexed_fingerprints = rng.integers(0, 2**64, 40, np.uint64).repeat(2)
    flip_masks = [
        sum(
            1 << int(bit)
            for bit in rng.choice(64, rng.integers(radius + 3), replace=False)
        )
        for _ in range(3000)
    ]
    query_fingerprints = rng.choice(indexed_fingerprints, 3000) ^ np.array(
        flip_masks, np.uint64
    )
    expected = np.nonzero(
        np.bitwise_count(query_fingerprints[:, None] ^ indexed_fingerprints) <= radius
    )
    assert set(
        zip(*HammingIndex(indexed_fingerprints, radius).search(query_fingerprints))
    ) == set(zip(*expected))


@pytest.mark.parametrize("block_bytes", [2**27, 260_000])
def test_flags_benchmark_copies_without_false_positives(spark, block_bytes):
    item = words("item", 50)
    boilerplate = words("stock", 12)
    cjk_text = "这是一个为测试而编造的很短的问题"
    items = {
        1: item,
        2: words("long", 300),
        3: boilerplate + words(3, 30),
        4: boilerplate + words(4, 30),
        5: [cjk_text],
        6: item[:4],
    }
    cases = {
        "verbatim": (item, [(1.0, 1)]),
        "shouted": ([f"{word.upper()}!!\n" for word in item], [(1.0, 1)]),
        "edited": (item[:20] + ["other"] + item[21:], [(round(41 / 46, 9), 1)]),
        "two items": (items[2] + item, [(1.0, 2), (1.0, 1)]),
        "unspaced": ([f"前面{cjk_text}后面"], [(1.0, 5)]),
        "without the stock phrase": (
            items[3][4:],
            [(round(1 - 4 / (8 + 30 * math.log(6) / math.log(3.5)), 9), 3)],
        ),
        "half": (item[:25], []),
        "reversed": (item[::-1], []),
        "stock phrase": (boilerplate, []),
    }
    injected_texts = [" ".join(tokens) for tokens, _ in cases.values()]
    rows = [
        (doc_id, f"{generate_text(doc_id, 40)} {text} {generate_text(-doc_id, 40)}")
        for doc_id, text in enumerate(injected_texts, 1)
    ]
    benchmark_df = benchmark(
        spark, [(item_id, " ".join(tokens)) for item_id, tokens in items.items()]
    )
    actual = (
        flag_contaminated(documents(spark, rows), benchmark_df, block_bytes=block_bytes)
        .orderBy("doc_id")
        .collect()
    )
    assert {
        name: list(map(tuple, row.matches)) for name, row in zip(cases, actual)
    } == {name: matches for name, (_, matches) in cases.items()}


def test_edited_and_truncated_copies_match_brute_force(spark):
    def count_shingles(tokens):
        return Counter(zip(*(tokens[shift:] for shift in range(5))))

    # No two items share a shingle, so all shingles have equal weight. The last item contains duplicate shingles.
    rng = random.Random(0)
    items = [
        *(words(size, size) for size in (15, 30, 45, 60, 200)),
        words("twice", 20) * 2,
    ]
    texts = []
    for item in items * 20:
        edited, trim_count = list(item), rng.randrange(len(item) // 4)
        for position in rng.sample(range(len(item)), rng.randint(1, 2)):
            edited[position : position + rng.randint(0, 1)] = ["other"]
        padding = [
            words(len(texts) + seed_offset, rng.choice([0, 30]))
            for seed_offset in (0.1, 0.2)
        ]
        texts += [
            padding[0] + variant + padding[1]
            for variant in (edited, item[trim_count:], item[: len(item) - trim_count])
        ]
    expected = {}
    for doc_id, text in enumerate(texts):
        item = items[item_id := doc_id // 3 % len(items)]
        max_overlap = max(
            (
                count_shingles(text[start : start + len(item)]) & count_shingles(item)
            ).total()
            for start in range(len(text))
        )
        if (similarity := round(max_overlap / (len(item) - 4), 9)) >= 0.8:
            expected[doc_id, item_id] = similarity
    doc_rows, benchmark_rows = (
        list(enumerate(map(" ".join, token_lists))) for token_lists in (texts, items)
    )
    actual = flag_contaminated(
        documents(spark, doc_rows), benchmark(spark, benchmark_rows)
    ).collect()
    assert 0 < len(expected) < len(texts)
    assert {
        (row.doc_id, match.item_id): match.similarity
        for row in actual
        for match in row.matches
    } == expected


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    item = " ".join(tokens := words("item", 30))
    benchmark_df = benchmark(spark, [(None, item), (None, item), (2, None), (3, "")])
    clean = [
        (2, None),
        (3, ""),
        (4, " ".join(tokens[:15])),
        (5, " ".join(tokens[15:])),
        (1, generate_text(1, 50)),
    ]
    contaminated = [
        (1, item),
        (1, item),
        (None, item),
        (6, " ".join(tokens[:-2])),
        (7, f"{generate_text(2, 100_000)} {item}"),
    ]
    # At one of these offsets, the item spans a chunk boundary in a long text.
    contaminated += [
        (offset, f"{generate_text(offset, offset)} {item} {generate_text(-offset, 9)}")
        for offset in range(2**14 - 46, 2**14, 10)
    ]
    docs = with_conflicting_columns(documents(spark, clean + contaminated), "matches")
    actual = flag_contaminated(
        docs, with_conflicting_columns(benchmark_df, "doc_id")
    ).collect()
    assert_conflicting_columns_preserved(actual)
    expected = [(*row, False, 0) for row in clean] + [
        (*row, True, 1) for row in contaminated
    ]
    flags = [
        (row.doc_id, row.text, row.contaminated, len(row.matches)) for row in actual
    ]
    assert in_any_order(flags) == in_any_order(expected)
    clean_df = drop_contaminated(docs, benchmark_df)
    assert clean_df.columns == docs.columns and in_any_order(
        clean_df.select("doc_id", "text").collect()
    ) == in_any_order(clean)


def test_handles_empty_tables(spark):
    assert (
        drop_contaminated(
            documents(spark, [(1, generate_text(1, 30))]), benchmark(spark, [])
        ).count()
        == 1
    )
    assert (
        flag_contaminated(
            documents(spark, []), benchmark(spark, [(1, generate_text(1, 30))])
        ).count()
        == 0
    )


def test_contamination_query_flags_documents_containing_benchmark_items(
    spark, data_root
):
    data_dir = data_root / "sf0.01"
    docs, items = (
        pq.read_table(data_dir / f"{name}.parquet").to_pylist()
        for name in ("documents", "benchmark")
    )
    expected = {
        doc["doc_id"]: sum(
            item["text"].casefold() in doc["text"].casefold() for item in items
        )
        for doc in docs
    }
    result_df = queries.benchmark_contamination(spark, str(data_dir))
    assert (
        any(expected.values())
        and dict(result_df.select("doc_id", "n_items").collect()) == expected
    )
