"""Tests for Golay keys, connected components and near-duplicate detection against all-pairs comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq
import pytest
from xxhash import xxh64_intdigest

from fleetgrain.llm import golay, queries
from fleetgrain.llm.arrays import hamming_masks
from fleetgrain.llm.components import connected_components
from fleetgrain.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    build_fingerprint_edges,
    find_near_duplicates,
)
from fleetgrain.sources.scratch import create_small_dataframe
from tests.llm.made_up import (
    assert_conflicting_columns_preserved,
    documents,
    in_any_order,
    generate_text,
    with_conflicting_columns,
)


def plain_fingerprint(text):
    words = re.findall(
        "[^ \t-\r]+", "".join(char.lower() if char.isascii() else char for char in text)
    )
    shingles = (
        [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def least_reachable(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components |= dict.fromkeys(
                merged := components[src] | components[dst], merged
            )
    return {node: min(component) for node, component in components.items()}


@pytest.mark.parametrize(
    "text",
    [
        "",
        " \n",
        "One",
        "a\tB",
        "É É\xa0x Q\x1cr\x0bs\x85t",
        "a b c " * 3,
        generate_text(1, 99),
    ],
)
def test_fingerprint_matches_python_reference(text):
    assert fingerprint(text.encode()) == plain_fingerprint(text)


def test_golay_word_has_one_or_six_indices_matching_its_hamming_neighbours():
    words = np.random.default_rng(0).integers(0, 2**23, 300).astype(np.uint64)
    for word, indices in zip(words, golay.nearby_indices(words)):
        assert set(indices) == set(
            golay.nearby_indices(word ^ hamming_masks(1, 23))[:, 0]
        )
        assert len(set(indices)) in (1, 6)


@pytest.mark.parametrize("distance", [2, 4])
def test_fingerprints_within_hamming_distance_share_a_key(distance):
    rng = np.random.default_rng(distance)
    masks = hamming_masks(distance, 64)
    for centre in [np.uint64(0), *rng.integers(0, 2**64, 30, np.uint64)]:
        neighbours = centre ^ (
            masks if distance == 2 else rng.choice(masks, 5000, replace=False)
        )
        keys, fingerprints = golay.fuzzy_keys(neighbours, distance)
        assert set(
            fingerprints[
                np.isin(keys, golay.fuzzy_keys(np.array([centre]), distance)[0])
            ]
        ) == set(neighbours)


def test_key_collisions_are_rare_for_unrelated_fingerprints():
    keys, _ = golay.fuzzy_keys(
        np.random.default_rng(0).integers(0, 2**64, 50_000, np.uint64), 2
    )
    assert len(keys) - len(np.unique(keys)) < 5


@pytest.mark.parametrize(
    ("distance", "bucket_size"), [(2, 512), (2, 2), (1, 2), (3, 4)]
)
def test_edges_yield_same_components_as_all_pairs_comparison(
    spark, distance, bucket_size
):
    rng = random.Random(4)
    fingerprints = [rng.getrandbits(64) for _ in range(5)]
    while len(fingerprints) < 300:
        fingerprints.append(
            rng.choice(fingerprints)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        )
    signed = {value: value - (value >> 63 << 64) for value in fingerprints}
    close_pairs = [
        (signed[a], signed[b])
        for a, b in combinations(signed, 2)
        if (a ^ b).bit_count() <= distance
    ]
    fingerprints_df = create_small_dataframe(
        spark, [(signed[value],) for value in fingerprints], "fingerprint bigint"
    )
    edges = build_fingerprint_edges(fingerprints_df, distance, bucket_size).collect()
    assert least_reachable(signed.values(), edges) == least_reachable(
        signed.values(), close_pairs
    )


def test_connected_components_of_long_chain_star_and_cycles(spark):
    chain = random.Random(0).sample(range(-40, 40), 80)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(100, 200)),
        (600, 600),
        (701, 700),
        (700, 701),
    ]
    expected = least_reachable({node for edge in edges for node in edge}, edges)
    actual = connected_components(
        create_small_dataframe(spark, edges, "a bigint, b bigint")
    ).collect()
    assert sorted(map(tuple, actual)) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    long_text = generate_text(1, 100_000)
    other_text = generate_text(2, 50)
    rows = [
        (9, long_text),
        (9, long_text),
        (4, long_text + " more"),
        (None, long_text),
        (None, other_text),
        (6, None),
        (7, ""),
        (8, " \t"),
    ]
    rows += [(doc_id, "the same again") for doc_id in (30, 20, 20, 20, *range(40, 400))]
    docs_df = with_conflicting_columns(documents(spark, rows), "fingerprint", "row")
    actual = find_near_duplicates(docs_df).collect()
    assert_conflicting_columns_preserved(actual)
    component_ids = [4, 4, 4, 4, None, 6, 6, 6] + [20] * 364
    expected = [
        (doc_id, component_id)
        for (doc_id, _), component_id in zip(rows, component_ids, strict=True)
    ]
    assert in_any_order(
        (row.doc_id, row.component_id) for row in actual
    ) == in_any_order(expected)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert in_any_order(deduplicated_df.select("doc_id").collect()) == in_any_order(
        [(4,), (None,), (6,), (20,)]
    )


def test_handles_empty_input(spark):
    assert find_near_duplicates(documents(spark, [])).count() == 0


def test_query_matches_brute_force(spark, data_root):
    table = pq.read_table(data_root / "sf0.001" / "documents.parquet").to_pydict()
    fingerprints = dict(zip(table["doc_id"], map(plain_fingerprint, table["text"])))
    close_pairs = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    ]
    component_ids = least_reachable(fingerprints, close_pairs)
    actual = queries.simhash_components(spark, str(data_root / "sf0.001")).collect()
    assert sorted(map(tuple, actual)) == [
        (doc_id, f"{fingerprints[doc_id]:016x}", component_ids[doc_id])
        for doc_id in sorted(fingerprints)
    ]
