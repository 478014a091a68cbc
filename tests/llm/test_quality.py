"""Tests for text statistics, robust covariance estimation and quality filtering against reference results."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from fleetgrain.llm import queries
from fleetgrain.llm.quality import drop_low_quality, evaluate_quality
from fleetgrain.llm.robust_covariance import chi_square_quantile, fit_robust_covariance
from fleetgrain.llm.text_statistics import compute_text_statistics
from fleetgrain.sources.scratch import create_small_dataframe
from tests.llm.made_up import (
    documents,
    in_any_order,
    generate_text,
    with_conflicting_columns,
)

SCHEMA = "doc_id bigint, text string, lang string, source string"


def reference_statistics(text):
    word_pattern = re.compile("[^ \t-\r]+")
    words = word_pattern.findall(text)
    lines = [line for line in text.split("\n") if word_pattern.search(line)]
    trigrams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    trigram_counts = Counter(trigrams)
    chars = "".join(words)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols, n_uppercase = sum(char in "#*$%&|<>" for char in chars), sum(
        map(str.isupper, chars)
    )
    counts = (
        len(words),
        len(chars),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(lines),
    )
    return *counts, n_uppercase, sum(not char.isalpha() for char in chars)


def test_statistics_match_python_reference(spark):
    rng, fragments = random.Random(0), [
        "a ",
        "b ",
        "a\n",
        "\n",
        "É# ",
        "\t",
        "😀|\x0b",
        "x\xa0y ",
        "\r\n",
        "a b a ",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(400)]
    rows = list(
        enumerate(
            [
                *texts,
                None,
                "a a",
                "a a a",
                "a a a a",
                generate_text(1, 30_000) * 2,
                "w " * 30_000,
            ]
        )
    )
    actual = compute_text_statistics(documents(spark, rows)).collect()
    assert sorted(map(tuple, actual)) == [
        (doc_id, *reference_statistics(text or "")) for doc_id, text in rows
    ]


def test_chi_square_quantiles_match_published_tables():
    actual = [
        chi_square_quantile(*args) for args in ((0.95, 1), (0.975, 6), (0.999, 10))
    ]
    assert actual == pytest.approx([3.841, 14.449, 29.588], abs=1e-3)


def test_estimates_are_robust_to_one_third_outliers_per_group(spark):
    rng = np.random.default_rng(0)
    true_params = {
        1: ([0, 0, 5], [[1, 0.9, 0], [0.9, 1, 0], [0, 0, 4]]),
        2: ([9, -9, 0], np.diag([0.25, 1, 1])),
    }
    rows = []
    for scope, (mean, covariance) in true_params.items():
        inliers, outliers = rng.multivariate_normal(mean, covariance, 2000), rng.normal(
            mean, 0.5, (1000, 3)
        ) + [6, -6, 0]
        rows += [(scope, point.tolist()) for point in (*inliers, *outliers)]
    rows += [(3, [1.0, 2.0, 3.0])] * 5
    estimates = fit_robust_covariance(
        create_small_dataframe(spark, rows, "scope bigint, point array<double>"),
        [0.01] * 3,
    ).collect()
    true_params[3] = ([1, 2, 3], np.eye(3) / 10_000)
    assert len(estimates) == len(true_params)
    for row in estimates:
        mean, covariance = true_params[row.scope]
        assert row.centre == pytest.approx(mean, abs=0.15)
        assert np.linalg.eigvals(
            np.reshape(row.precision, (3, 3)) @ covariance
        ) == pytest.approx([1] * 3, abs=0.2)


def test_quality_is_evaluated_per_language_and_source(spark):
    def generate_table_text(seed):
        return generate_text(seed, 90).replace(" ", " | ")

    rows = [
        (doc_id, generate_text(doc_id, 60 + 9 * doc_id), "xx", "books")
        for doc_id in range(60)
    ]
    rows += [
        (doc_id, generate_table_text(doc_id), "xx", "tables")
        for doc_id in range(100, 140)
    ]
    outliers = {
        200: (generate_table_text(1), "books"),
        201: (generate_text(1, 90), "tables"),
        202: (generate_text(2, 90).upper(), "books"),
    }
    # The duplicates outnumber the clean texts in their group, and the "tiny" group is too small to fit its own model.
    outliers |= {
        doc_id: (generate_text(3, 90).replace(" ", "$$$ "), "books")
        for doc_id in range(300, 400)
    }
    outliers[203] = generate_table_text(2), "tiny"
    rows += [
        (doc_id, text, "xx", source) for doc_id, (text, source) in outliers.items()
    ] + [(204, generate_text(4, 90), "xx", "tiny")]
    actual = evaluate_quality(create_small_dataframe(spark, rows, SCHEMA)).collect()
    assert len(actual) == len(rows) and not any(row.base_failed for row in actual)
    assert {row.doc_id for row in actual if not row.kept} == set(outliers)


def test_rejects_repetitive_text_unless_typical_for_source(spark):
    def generate_repetitive_text(seed, n_words):
        lines = generate_text(seed, n_words).split("\n")
        return "\n".join(f"{line}\n{generate_text('refrain', 2)}" for line in lines)

    rows = [
        (doc_id, generate_text(doc_id, 60 + 9 * doc_id), "xx", "books")
        for doc_id in range(60)
    ]
    rows += [
        (doc_id, generate_repetitive_text(doc_id, 3 * doc_id), "xx", "songs")
        for doc_id in range(100, 140)
    ]
    outliers = {
        200: generate_repetitive_text(200, 360),
        201: " ".join([generate_text(201, 300), *generate_text(201, 80).split()]),
    }
    rows += [(doc_id, text, "xx", "books") for doc_id, text in outliers.items()]
    actual = evaluate_quality(create_small_dataframe(spark, rows, SCHEMA)).collect()
    assert not any(row.base_failed for row in actual)
    assert {row.doc_id for row in actual if not row.kept} == set(outliers)


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    accepted_rows = [
        (doc_id, generate_text(doc_id, 50 + doc_id), None, None) for doc_id in range(8)
    ]
    accepted_rows += [
        accepted_rows[0],
        (None, generate_text(9, 70), "xx", None),
        (10, generate_text(10, 50_000), None, "long"),
    ]
    rejected_rows = [
        (0, generate_text(0, 49), None, None),
        (None, None, None, None),
        (11, "", "xx", "a"),
    ]
    rejected_rows.append((12, "a b c " * 40, "yy", "a"))
    docs_df = with_conflicting_columns(
        create_small_dataframe(spark, accepted_rows + rejected_rows, SCHEMA),
        "kept",
        "point",
        "n_words",
    )
    result_df = drop_low_quality(docs_df)
    assert result_df.columns == docs_df.columns
    assert in_any_order(row[:4] for row in result_df.collect()) == in_any_order(
        accepted_rows
    )


def test_handles_empty_input(spark):
    assert evaluate_quality(create_small_dataframe(spark, [], SCHEMA)).count() == 0


def test_query_agrees_with_held_out_labels(spark, data_root):
    labels = pq.read_table(data_root / "sf0.01" / "labels.parquet").to_pandas()
    results = (
        queries.document_quality(spark, str(data_root / "sf0.01"))
        .toPandas()
        .merge(labels)
    )
    assert not results.kept[results.base_failed].any()
    base_passed = results[~results.base_failed]
    assert (
        base_passed.kept[base_passed.quality == 1].mean() > 0.99
        and base_passed.kept[base_passed.quality == 0].mean() < 0.05
    )
