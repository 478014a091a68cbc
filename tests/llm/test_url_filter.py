"""Tests for URL parsing, rule precedence and model accuracy on held-out URLs."""

import random

import pytest

from fleetgrain.llm.url_filter import ALLOW, BLOCK, Rule, UrlModel, classify_urls
from fleetgrain.sources.scratch import create_small_dataframe
from tests.llm.made_up import (
    VOCABULARY,
    assert_conflicting_columns_preserved,
    with_conflicting_columns,
)

RULES = [
    Rule(ALLOW, "test", "/"),
    Rule(BLOCK, "shop.test", "/en/"),
    Rule(ALLOW, "www.shop.test", "/en/"),
]
LABELLED_SCHEMA = "url string, blocked boolean"


def generate_urls(seed, count):
    """Generate labelled synthetic URLs. Blocked URLs contain a spam keyword in the host or path."""
    rng, rows = random.Random(seed), []
    for i in range(count):
        parts = rng.choices(VOCABULARY, k=4)
        parts[rng.randrange(4)] = rng.choice(
            ["casino", "pills", "jackpot"] if i % 2 else ["news", "garden"]
        )
        rows.append(("https://{}{}.test/{}-{}".format(*parts), bool(i % 2)))
    return rows


@pytest.fixture(scope="module")
def model(spark):
    rows = generate_urls(0, 300) + [(None, True), ("https://unlabelled.test/", None)]
    return UrlModel.fit(
        with_conflicting_columns(
            create_small_dataframe(spark, rows * 2, LABELLED_SCHEMA),
            "label",
            "features",
        )
    )


def test_classifies_held_out_urls_accurately(spark, model):
    predictions = classify_urls(
        create_small_dataframe(spark, generate_urls(1, 400), LABELLED_SCHEMA), model
    ).collect()
    assert sum((row.verdict == BLOCK) == row.blocked for row in predictions) >= 392


def test_url_parsing_and_rule_precedence(spark):
    expected = {
        "https://Shop.TEST/en/A?x=/#y": ("shop.test", "/en/A", "shop.test/en/", BLOCK),
        "http://a.www.shop.test/en/": (
            "a.www.shop.test",
            "/en/",
            "www.shop.test/en/",
            ALLOW,
        ),
        "http://myshop.test/en/1": ("myshop.test", "/en/1", "test/", ALLOW),
        "http://shop.test/EN/": ("shop.test", "/EN/", "test/", ALLOW),
        "http://shop.test?to=http://b.test/en/": ("shop.test", "", None, BLOCK),
        "x://É.test:80/a\nb#c": ("É.test:80", "/a\nb", None, BLOCK),
        "shop.test/en/": ("", "", None, BLOCK),
        "": ("", "", None, BLOCK),
        None: ("", "", None, BLOCK),
    }
    block_all_model = UrlModel.fit(
        create_small_dataframe(spark, [("http://only.test/", True)], LABELLED_SCHEMA)
    )
    actual = classify_urls(
        create_small_dataframe(spark, [(url,) for url in expected], "url string"),
        block_all_model,
        RULES,
    ).collect()
    assert {
        row.url: (row.host, row.path, row.rule, row.verdict) for row in actual
    } == expected


def test_handles_edge_case_rows_and_conflicting_columns(spark, model):
    urls = ["http://tie.test/"] * 2 + [
        "http://long.example/" + "é-" * 100_000 + "casino-jackpot-pills",
        None,
    ]
    pages_df = with_conflicting_columns(
        create_small_dataframe(spark, [(url,) for url in urls], "url string"),
        "host",
        "verdict",
    )
    actual = classify_urls(
        pages_df, model, [Rule(ALLOW, "tie.test", "/"), Rule(BLOCK, "tie.test", "/")]
    ).collect()
    assert_conflicting_columns_preserved(actual)
    assert [row.verdict for row in actual[:3]] == [BLOCK] * 3 and 0 < actual[
        3
    ].block_probability < 1
    assert classify_urls(pages_df.limit(0), model).count() == 0
    untrained_model = UrlModel.fit(create_small_dataframe(spark, [], LABELLED_SCHEMA))
    assert {
        row.verdict for row in classify_urls(pages_df, untrained_model).collect()
    } == {ALLOW}


def test_classification_plan_has_no_shuffle_or_python_udf(
    spark, model, data_root, capsys
):
    pages_df = spark.read.parquet(str(data_root / "sf0.001" / "pages.parquet"))
    classify_urls(pages_df, model, RULES).select("verdict").explain()
    plan = capsys.readouterr().out
    assert "struct<url:string>" in plan and not any(
        keyword in plan for keyword in ("Exchange", "Python", "Arrow", "UDF")
    )
