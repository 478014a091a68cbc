"""Tests for cosine similarity against a Python reference, and licence detection in a synthetic repository."""

import math
from collections import Counter

import pytest

from fleetgrain.llm.license_templates import (
    ALL_RIGHTS_RESERVED,
    STANDARD_TEXTS,
    built_in_templates,
    template_texts,
)
from fleetgrain.llm.licenses import (
    MIN_SIMILARITY,
    scan_licenses,
    compute_template_similarities,
)
from fleetgrain.sources.scratch import create_small_dataframe
from tests.llm.made_up import in_any_order, generate_text, with_conflicting_columns

SCHEMA = "doc_id bigint, repo string, path string, text string"
TEMPLATE_SCHEMA = "license string, text string"


def to_comment_block(text):
    words = text.split()
    return "".join(
        f"# {' '.join(words[start : start + 9])}\n" for start in range(0, len(words), 9)
    )


def test_similarities_match_python_reference(spark):
    templates = [
        ("A", "free to use and to share"),
        ("A", "free for all"),
        ("B", "not free to use"),
    ]
    texts = ["free to use and to share", "free free to use at home", "nothing alike"]

    def count_terms(text):
        return Counter([*text.split(), *zip(text.split(), text.split()[1:])])

    def compute_tfidf(text):
        doc_freqs = {
            term: len(
                {
                    license_id
                    for license_id, template in templates
                    if term in count_terms(template)
                }
            )
            for term in count_terms(text)
        }
        idf = {
            term: 1 + math.log(3 / (1 + doc_freq))
            for term, doc_freq in doc_freqs.items()
        }
        weights = {
            term: (1 + math.log(term_freq)) * idf[term]
            for term, term_freq in count_terms(text).items()
        }
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    expected = {}
    for text in texts[:2]:
        for license_id, template in templates:
            cosine = sum(
                weight * compute_tfidf(template).get(term, 0)
                for term, weight in compute_tfidf(text).items()
            )
            expected[text, license_id] = max(
                cosine, expected.get((text, license_id), 0)
            )
    notices_df = create_small_dataframe(
        spark, [(text,) for text in texts], "text string"
    )
    notices_df = notices_df.selectExpr("text", "xxhash64(text) AS text_hash")
    result_df = compute_template_similarities(
        notices_df,
        create_small_dataframe(spark, templates * 2 + [(None, None)], TEMPLATE_SCHEMA),
    )
    similarities = {
        (row.text, row.license): row.similarity
        for row in result_df.join(notices_df, "text_hash").collect()
    }
    assert similarities == pytest.approx(expected, abs=1e-6)


def test_notices_and_inheritance_with_edge_case_rows_and_conflicting_columns(spark):
    # The files and copyright holders are fictional.
    copyright_notice = "Copyright (c) 2020 Some Body. All rights reserved."
    code = "def main():\n    pass\n"
    mit_text = f"{copyright_notice}\n\n{STANDARD_TEXTS['MIT']}\n\nThe above copyright notice shall be included in all copies.\n"
    files = [
        ("r", "LICENSE", mit_text, "MIT", None),
        ("r", "src/deep/er/a.py", code, "MIT", "LICENSE"),
        (
            "r",
            "src/b.py",
            f"# {copyright_notice}\n#\n{to_comment_block(STANDARD_TEXTS['BSD-3-Clause'])}\n{code}",
            "BSD-3-Clause",
            None,
        ),
        (
            "r",
            "src/c.py",
            f"{to_comment_block(STANDARD_TEXTS['LGPL-2.1'])}\n{code}",
            "LGPL-2.1",
            None,
        ),
        (
            "r",
            "src/d.py",
            f"// SPDX-License-Identifier: MPL-2.0\n{code}",
            "MPL-2.0",
            None,
        ),
        ("r", "vendor/COPYING.txt", STANDARD_TEXTS["GPL-2.0"], "GPL-2.0", None),
        ("r", "./vendor//lib/e.c", None, "GPL-2.0", "vendor/COPYING.txt"),
        ("r", "vendor/lib/LICENSE", "", "GPL-2.0", "vendor/COPYING.txt"),
        (
            "r",
            "vendored/f.txt",
            "She lost her driving licence under the old bridge.",
            "MIT",
            "LICENSE",
        ),
        ("r", None, code, "MIT", "LICENSE"),
        (
            "r",
            "book.txt",
            f"{generate_text(1, 50_000)}\nShared and licensed under CC BY-NC 4.0.",
            "CC-BY-NC-4.0",
            None,
        ),
        ("other", "src/g.py", code, None, None),
        ("other", "h.txt", copyright_notice, ALL_RIGHTS_RESERVED, None),
        (None, "LICENCE-A", "Released under the ISC Licence.", "ISC", None),
        (
            None,
            "LICENCE-B",
            "Licensed under the Apache License, Version 2.0.",
            "Apache-2.0",
            None,
        ),
        (None, "i.py", code, "ISC", "LICENCE-A"),
    ]
    rows = [(doc_id or None, *file) for doc_id, file in enumerate(files)] * 2
    files_df = create_small_dataframe(spark, [row[:4] for row in rows], SCHEMA)
    result_df = scan_licenses(with_conflicting_columns(files_df, "license", "folder"))
    expected = [
        (doc_id, path, license_id, inherited_from)
        for doc_id, _, path, _, license_id, inherited_from in rows
    ]
    assert in_any_order(
        result_df.select("doc_id", "path", "license", "inherited_from").collect()
    ) == in_any_order(expected)


def test_detects_every_template_as_license_file_and_inline_notice(spark):
    files = [
        ("LICENSE", "Released under the ISC License.", "ISC"),
        ("short/LICENSE", "MIT", "MIT"),
    ]
    files += [
        ("german.txt", "Mit oder ohne? Mit.", None),
        ("name.txt", "Unlicense", "Unlicense"),
    ]
    for i, (license_id, text) in enumerate(template_texts()):
        files += [
            (f"{i}/LICENSE", text, license_id),
            (f"{i}.txt", f"{generate_text(i, 40)}\n{text}", license_id),
        ]
    rows = [(doc_id, "r", path, text) for doc_id, (path, text, _) in enumerate(files)]
    result_df = scan_licenses(create_small_dataframe(spark, rows, SCHEMA))
    assert dict(result_df.select("path", "own_license").collect()) == {
        path: license_id for path, _, license_id in files
    }


def test_detects_fragments_meeting_similarity_threshold_except_single_words_in_prose(
    spark,
):
    tokenized_templates = [text.lower().split() for _, text in template_texts()]
    fragments = sorted(
        {
            " ".join(part)
            for tokens in tokenized_templates
            for i in range(len(tokens))
            for part in (tokens[:i], tokens[i:])
        }
    )
    files_df = create_small_dataframe(
        spark,
        [(doc_id, "r", text, text) for doc_id, text in enumerate(fragments)],
        SCHEMA,
    )
    matches_df = compute_template_similarities(
        files_df, built_in_templates(spark)
    ).filter(f"similarity >= {MIN_SIMILARITY}")
    expected = files_df.selectExpr("doc_id", "xxhash64(text) AS text_hash").join(
        matches_df, "text_hash", "left_semi"
    )
    actual = scan_licenses(files_df).filter("own_license IS NOT NULL")
    actual, expected = (
        {fragments[row.doc_id] for row in df.collect()} for df in (actual, expected)
    )
    assert actual == expected - {"apache", "isc", "mit"}


def test_custom_templates_supply_their_own_keywords(spark):
    # A fictional licence.
    templates_df = create_small_dataframe(
        spark, [("Cake", "Take it and bake us a cake.")], TEMPLATE_SCHEMA
    )
    files_df = create_small_dataframe(
        spark,
        [(1, "r", "a.txt", f"{generate_text(1, 40)} Take it and bake a cake.")],
        SCHEMA,
    )
    assert scan_licenses(files_df, templates_df).first().license == "Cake"


def test_handles_empty_input(spark):
    assert (
        scan_licenses(
            create_small_dataframe(spark, [], SCHEMA),
            create_small_dataframe(spark, [], TEMPLATE_SCHEMA),
        ).count()
        == 0
    )
